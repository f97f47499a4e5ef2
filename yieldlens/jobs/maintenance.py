"""Jobs that keep a long-lived warehouse right and fast to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.jobs.common import fresh_warehouse, landing, run_day
from yieldlens.jobs.detail import daily_history_once
from yieldlens.plans import daily, maintenance
from yieldlens.sources.warehouse import EXTRA_TABLES, TABLES, Warehouse


def correct_pool_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the history as all daily runs do, correct what the source revised later, and list the changes."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark)
    wh.insert_if_absent("dds", "pool_daily_history", daily_history_once(land), ["pool_id", "date_"])
    return maintenance.correct_history(land, wh)


def table_sizes(wh: Warehouse) -> DataFrame:
    """Rows and files of every table that exists: table_name, rows, files."""
    sizes = [wh.read(*t).agg(F.lit(".".join(t)).alias("table_name"), F.count("*").alias("rows")).crossJoin(wh.files(*t).agg(F.count("*").alias("files")))
             for t in [*TABLES, *EXTRA_TABLES] if wh.exists(*t)]
    out = sizes[0]
    for rows in sizes[1:]:
        out = out.unionByName(rows)
    return out


def compact_warehouse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Apply all landed days, merge the small files that this leaves, and report each table before and after."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark)
    daily.backfill_daily_runs(land, wh, None, run_day(land, None))
    before = table_sizes(wh).collect()
    maintenance.compact(wh)
    after = {r["table_name"]: r for r in table_sizes(wh).collect()}
    rows = [(r["table_name"], r["rows"], after[r["table_name"]]["rows"], r["files"], after[r["table_name"]]["files"]) for r in before]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, files_before long, files_after long")
