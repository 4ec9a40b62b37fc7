"""Find credentials in texts: known forms by pattern, others by the entropy of their characters.

Everything is a column expression, so the search runs inside Spark's own operators.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions import with_columns_once
from tabreg.llm.store import text_of


@dataclass(frozen=True)
class Form:
    """A pattern; a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: Known forms of credentials, in the order in which equal starts are listed.
KNOWN_FORMS = (
    Form("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Form("access", r"AKIA[A-Z0-9]+", 0, 16),
    Form("hex", r"[0-9a-f]+", 0, 32),
)

#: Strings that may be keys: unbroken runs of the characters of Base64 and its URL form.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

#: Character classes, narrowest first, and the entropy in bits that a window of a key reaches.
ENTROPY_CLASSES = ((r"[0-9a-fA-F-]+", 3.0), (r"[0-9A-Z_=-]+|[0-9a-z_=-]+", 3.6), (r".+", 3.8))

#: Harmless strings: without a digit or without a letter, and version 1 to 5 UUIDs.
ALLOWED = (r"[^0-9]+", r"[^A-Za-z]+",
           r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[1-5][0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")


def _fast(form: Form) -> str:
    """The pattern with its minimum length built in, where that finds the same matches."""
    return {"access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}.get(form.kind, form.pattern)


def _spans(text: Column, pattern: str, number: int, keep) -> Column:
    """Start and end of every match that ``keep`` accepts, in code points, end exclusive.

    The pieces between the matches and the matches themselves add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)

    def step(state: Column, one: Column) -> Column:
        start = state["at"] + one["between"]
        stop = start + F.length(one["found"])
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(keep(one["found"]), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.zip_with(found, between, lambda f, b: F.struct(f.alias("found"), b.alias("between")))
    pairs = F.filter(pairs, lambda p: p["found"].isNotNull())
    none = F.array().cast("array<struct<start:int,kind:int,stop:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda s: s["spans"])).otherwise(none)


def window_entropy(value: Column, width: int = 20) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``width`` characters in a row.

    The state holds the window and the sum of n * log2(n) over its character counts n. A step
    counts only the characters that enter and leave.
    """
    def weight(n: Column) -> Column:
        return n * F.log2(F.greatest(n, F.lit(1)))

    def count(window: Column, code: Column) -> Column:
        return F.size(F.filter(window, lambda other: other == code))

    def leave(state: Column) -> Column:
        gone = F.element_at(state["window"], 1)
        n = count(state["window"], gone)
        return F.struct(F.slice(state["window"], 2, width).alias("window"),
                        (state["sum"] + weight(n - 1) - weight(n)).alias("sum"), state["best"].alias("best"))

    def enter(state: Column, code: Column) -> Column:
        n = count(state["window"], code)
        total = state["sum"] + weight(n + 1) - weight(n)
        full = F.size(state["window"]) == width - 1
        bits = F.when(full, F.lit(math.log2(width)) - total / width).otherwise(0.0)
        return F.struct(F.concat(state["window"], F.array(code)).alias("window"), total.alias("sum"),
                        F.greatest(state["best"], bits).alias("best"))

    def step(state: Column, code: Column) -> Column:
        ready = F.when(F.size(state["window"]) == width, leave(state)).otherwise(state)
        return F.aggregate(F.array(code), ready, enter)

    empty = F.struct(F.array().cast("array<int>").alias("window"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    codes = F.transform(F.split(value, ""), F.ascii)
    return F.when(F.length(value) >= width, F.aggregate(codes, empty, step, lambda s: s["best"])).otherwise(0.0)


def _random_looking(value: Column) -> Column:
    """Whether a candidate is not on the allow-list and reaches the entropy of its class."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(f"^(?:{pattern})$")
    least = F.lit(0.0)
    for pattern, bits in reversed(ENTROPY_CLASSES):
        least = F.when(value.rlike(f"^(?:{pattern})$"), bits).otherwise(least)
    return F.when(allowed, False).otherwise(window_entropy(value) >= least)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``known`` and ``spans``.

    Both are arrays of ``(start, kind, stop)`` by start, then kind; ``known`` holds the matches of
    ``KNOWN_FORMS`` (``kind`` is the place there), ``spans`` also the random-looking strings that
    touch none of them (``kind`` is the number of known forms). Matches of one form do not overlap.
    A NULL or empty text has none. Repeated rows are searched each; other columns are ignored.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    known = [_spans(text, _fast(form), number, lambda found, form=form: F.length(
        F.regexp_extract(found, form.pattern, form.group)) >= form.least) for number, form in enumerate(KNOWN_FORMS)]
    rows = with_columns_once(rows, {
        "known": F.array_sort(F.concat(*known)),
        "random": _spans(text, CANDIDATE, len(KNOWN_FORMS), _random_looking),
    })
    apart = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["stop"]) & (r["start"] < k["stop"])))
    return rows.select("doc_id", "known", F.array_sort(F.concat("known", apart)).alias("spans"))


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*[F.lit(form.kind) for form in KNOWN_FORMS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")
