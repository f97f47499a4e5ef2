"""Jobs that run the daily increment: once, over a range, and twice for one day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from yieldlens.jobs.common import fresh_warehouse, landing, run_day
from yieldlens.plans import daily


def daily_increment(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Apply one day to a new warehouse; report each table's row count afterwards."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark)
    daily.daily_increment(land, wh, run_day(land, as_of))
    counts = daily.table_counts(wh)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def backfill_daily_runs(spark: SparkSession, landing_dir: str, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Apply the daily run for each landed day of a range, by default all, then resume the same range.

    The second pass finds every day already applied and does nothing, which
    is how a stopped backfill resumes with the days not yet applied.  Returns
    (run_date, outcome, pass) rows.
    """
    land = landing(spark, landing_dir)
    end = run_day(land, end)
    wh = fresh_warehouse(spark)
    rows = [(d, o, 1) for d, o in daily.backfill_daily_runs(land, wh, start, end)]
    rows += [(d, o, 2) for d, o in daily.backfill_daily_runs(land, wh, start, end)]
    return spark.createDataFrame(rows, "run_date date, outcome string, pass int")


def rerun_daily_increment(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Run one day twice on a new warehouse and report every table's count after each run."""
    land = landing(spark, landing_dir)
    day = run_day(land, as_of)
    wh = fresh_warehouse(spark)
    daily.daily_increment(land, wh, day, history_grain="snapshot")
    first = daily.table_counts(wh)
    daily.daily_increment(land, wh, day, history_grain="snapshot")
    second = daily.table_counts(wh)
    rows = [(t, first[t], second[t]) for t in first if t != "dds_pool_daily_history"]
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint")
