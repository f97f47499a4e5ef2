"""Deterministic winners per key.

Winners are picked with a ``min``/``max`` over a struct of the ordering
columns followed by the payload.  That is an aggregate, so Spark combines
partial winners map-side before the shuffle: a hot key (one pool holding a
large share of all rows) is reduced inside each input task instead of being
shipped whole to a single reducer, as a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_fields(order: Sequence[Column | str], nulls_last_flag) -> list[Column]:
    fields = []
    for i, o in enumerate(order):
        c = F.col(o) if isinstance(o, str) else o
        fields.append(nulls_last_flag(c).alias(f"_n{i}"))
        fields.append(c.alias(f"_o{i}"))
    return fields


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order`` (ascending, nulls last).

    Rows equal in every ordering column are told apart by the payload, so the
    result never depends on row order or partitioning.
    """
    keys = list(keys)
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    fields = _order_fields(order, lambda c: c.isNull()) + [F.col(p) for p in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_w"))
    return best.select(*keys, *[F.col("_w")[p].alias(p) for p in payload])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the largest by ``order`` (descending, nulls last)."""
    keys = list(keys)
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    fields = _order_fields(order, lambda c: c.isNotNull()) + [F.col(p) for p in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_w"))
    return best.select(*keys, *[F.col("_w")[p].alias(p) for p in payload])
