"""Link tool calls with their results, order them, and write them as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.llm.store import stored

#: How arguments refer to the result of an earlier call: {"$result": "<call id>"}.
_REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def canonical_json(value: object) -> str:
    """JSON with sorted keys, no blanks and no escapes beyond the necessary ones."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def argument_problems(arguments: object, schema: dict) -> list[str]:
    """Where arguments break a schema of ``type, properties, required, enum``; references pass."""
    problems: list[str] = []

    def check(value: object, rule: dict, path: str) -> None:
        if isinstance(value, dict) and set(value) == {"$result"}:
            return
        kind = rule.get("type")
        if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
            problems.append(f"{path}: not of type {kind}")
            return
        if "enum" in rule and value not in rule["enum"]:
            problems.append(f"{path}: not an allowed value")
        if isinstance(value, dict) and "properties" in rule:
            problems.extend(f"{path}.{name}: missing" for name in rule.get("required", []) if name not in value)
            for name in sorted(value):
                if name in rule["properties"]:
                    check(value[name], rule["properties"][name], f"{path}.{name}")
                else:
                    problems.append(f"{path}.{name}: unknown")

    check(arguments, schema, "arguments")
    return problems


def _chain_depths(calls: list) -> list[tuple[str, int]]:
    """Depths of one conversation's calls, each settled once all calls that it needs are."""
    known = {call["call_id"] for call in calls}
    open_needs = {call["call_id"]: sum(need in known for need in call["needs"]) for call in calls}
    users: dict[str, list[str]] = {}
    for call in calls:
        for need in call["needs"]:
            users.setdefault(need, []).append(call["call_id"])
    settled = [(name, 0) for name, n in open_needs.items() if not n]
    for name, depth in settled:
        for user in users.get(name, ()):
            open_needs[user] -= 1
            if not open_needs[user]:
                settled.append((user, depth + 1))
    return settled


def _depths(calls: DataFrame) -> DataFrame:
    """Length of the longest chain of references below each call; calls in a circle are left out.

    References stay within a conversation, so each is settled at once, however long its chains are.
    """
    depths = F.udf(_chain_depths, "array<struct<call_id:string,depth:int>>", useArrow=False)
    return (
        calls.groupBy("conv_id").agg(F.collect_list(F.struct("call_id", "needs")).alias("calls"))
        .select("conv_id", F.inline(depths("calls")))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per distinct call: ``conv_id, call_id, depth, turn, status, problems, record``.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments`` (JSON text), ``results`` has
    ``conv_id, turn, call_id, content``. Rows are sorted by conversation, depth and turn, so a call
    comes after all calls whose results it uses. ``record`` is the call with its arguments and
    result as canonical JSON. ``status`` is ``ok``, ``no_result``, ``invalid`` (see ``problems``) or
    ``circular``.

    Of calls, or results, that repeat an identifier in a conversation, the first by turn counts.
    Rows without a conversation or call identifier cannot be linked and are left out, as are results
    of unknown calls. NULL arguments count as ``{}``. Arguments that cannot be written as JSON again (no
    JSON, ``NaN``, half a surrogate pair, numbers out of range, or very deep nesting) are a problem of their
    call, and the record holds their text.
    """
    keys = ["conv_id", "call_id"]
    linked = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first_call = F.min(F.struct(F.col("turn"), F.col("tool"), F.coalesce("arguments", F.lit("{}")).alias("arguments")))
    firsts = stored(
        calls.where(linked).groupBy(keys).agg(first_call.alias("call")).select(*keys, "call.*")
        .withColumn("needs", F.array_distinct(F.regexp_extract_all("arguments", F.lit(_REFERENCE), F.lit(1)))), "calls")
    answers = results.where(linked).groupBy(keys).agg(
        F.min(F.struct(F.col("turn"), F.col("content"))).alias("answer")).select(*keys, "answer")
    known = firsts.select("conv_id", F.col("call_id").alias("need"))
    lost = (
        firsts.select(*keys, F.explode("needs").alias("need")).join(known, ["conv_id", "need"], "left_anti")
        .groupBy(keys).agg(F.array_sort(F.collect_set("need")).alias("lost"))
    )
    rows = (
        firsts.drop("needs").join(_depths(firsts), keys, "left").join(answers, keys, "left").join(lost, keys, "left")
        .select(*keys, "depth", "turn", "tool", "arguments", F.col("answer").isNotNull().alias("answered"),
                F.col("answer.content").alias("content"), F.coalesce("lost", F.array().cast("array<string>")).alias("lost"))
    )

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [_record(row, schemas) for row in batch.itertuples(index=False)]
            yield batch[["conv_id", "call_id", "depth", "turn"]].assign(
                status=[x[0] for x in out], problems=[x[1] for x in out], record=[x[2] for x in out])

    schema = T.StructType([
        *rows.select("conv_id", "call_id", "depth", "turn").schema.fields, T.StructField("status", T.StringType()),
        T.StructField("problems", T.ArrayType(T.StringType())), T.StructField("record", T.StringType())])
    # Sorting reads its input twice, so it comes before the records are written; each task keeps the order.
    return rows.orderBy("conv_id", F.col("depth").asc_nulls_last(), "turn", "call_id").mapInPandas(written, schema)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _read_arguments(text: str) -> tuple[object, str | None]:
    """The arguments, or their text with the reason why they cannot be written as JSON again."""
    try:
        arguments = json.loads(text, parse_constant=_no_constant)
    except ValueError:
        return text, "arguments: not JSON"
    except RecursionError:
        return text, "arguments: nested too deeply"
    try:
        canonical_json([[arguments]]).encode()  # as deep as in a record
    except UnicodeEncodeError:
        return text, "arguments: half of a surrogate pair"
    except ValueError:
        return text, "arguments: a number out of range"
    except RecursionError:
        return text, "arguments: nested too deeply"
    return arguments, None


def _record(row, schemas: dict[str, dict]) -> tuple[str, list[str], str]:
    problems = [f"reference to unknown call {name}" for name in row.lost]
    arguments, unreadable = _read_arguments(row.arguments)
    if unreadable:
        problems.append(unreadable)
    elif row.tool in schemas:
        problems += argument_problems(arguments, schemas[row.tool])
    else:
        problems.append("unknown tool")
    record = {"arguments": arguments, "id": row.call_id, "name": row.tool}
    if row.answered:
        record["result"] = row.content
    circular = pd.isna(row.depth)
    status = "circular" if circular else "invalid" if problems else "ok" if row.answered else "no_result"
    return status, problems, canonical_json(record)
