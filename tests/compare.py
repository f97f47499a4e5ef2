"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

LANDED = ["pool_feed", "pool_points", "token_market", "asset_platforms", "staged_pools"]


def duckdb_rows(sql: str, landing_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landing_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def normalise(rows, digits: int = 7) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v if not isinstance(v, float) else float(f"{v:.4g}")))
                 for v in row)


def _match_with_tolerance(a: Counter, b: Counter, rel: float = 1e-6) -> bool:
    left = sorted(a.elements(), key=_sort_key)
    right = sorted(b.elements(), key=_sort_key)
    return len(left) == len(right) and all(_close(x, y, rel) for x, y in zip(left, right))


def assert_same_rows(spark_df, sql: str, landing_dir: str, digits: int = 7) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, landing_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    only_spark = a - b
    only_duck = b - a
    if only_spark or only_duck:
        # Values on a rounding boundary of the digit key: match the leftovers with a tolerance.
        if _match_with_tolerance(only_spark, only_duck):
            return
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in DuckDB; "
        f"e.g. spark {list(only_spark)[:3]} duckdb {list(only_duck)[:3]}")
