"""Column-limit checks that quarantine rows instead of failing a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATIONS = "_violations"


def violations(df: DataFrame, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Add an array of (column_name, reason) for every failed check.

    Checks are evaluated in one projection; a row is valid when the array is
    empty.  A check whose condition is null counts as passed.
    """
    items = [F.when(F.coalesce(cond, F.lit(False)),
                    F.struct(F.lit(name).alias("column_name"), F.lit(reason).alias("reason")))
             for name, reason, cond in checks]
    return df.withColumn(VIOLATIONS, F.filter(F.array(*items), lambda v: v.isNotNull()))


def valid_rows(df: DataFrame) -> DataFrame:
    return df.where(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)


def rejected_rows(df: DataFrame, table_name: str, ref: str, *keep: str) -> DataFrame:
    """One row per (row, violated column, reason) with the row's reference and its columns ``keep``."""
    return (df.where(F.size(VIOLATIONS) > 0)
            .select(*keep, F.lit(table_name).alias("table_name"), F.col(ref).cast("string").alias("ref"),
                    F.explode(VIOLATIONS).alias("v"))
            .select(*keep, "table_name", "ref", "v.column_name", "v.reason"))
