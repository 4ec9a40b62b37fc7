"""Compare query results with DuckDB and with each other."""

import datetime
import decimal
import math
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("car_listings", "listing_feed", "score_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(norm(v)))
                 for v in row)


def same_rows(got, expected, rel=1e-9) -> bool:
    """Multisets equal, floats compared with a relative tolerance."""
    a = sorted((tuple(norm(v) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(norm(v) for v in r) for r in expected), key=_sort_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif u != v:
                return False
    return True
