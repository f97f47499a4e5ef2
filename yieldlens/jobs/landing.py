"""Jobs over the landed responses: scans, triage and duplicate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.jobs.common import landing
from yieldlens.sources import landed


def scan_pools(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed listing row with a declared schema and its run date."""
    return landed.scan_pools(landing(spark, landing_dir))


def scan_pool_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Successful history points with typed time and day from the text timestamp."""
    return landed.scan_pool_history(landing(spark, landing_dir))


def scan_asset_platforms(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The platform listing in response order."""
    return landed.scan_asset_platforms(landing(spark, landing_dir))


def scan_token_market(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One flat typed row per readable token market reply."""
    return landed.scan_token_market(landing(spark, landing_dir))


def reply_outcome():
    """Listing and history replies are ok on status success and failed otherwise."""
    return F.when(F.col("status") == "success", "ok").otherwise("failed")


def token_outcome():
    """A token reply with an error is skipped, one with a rate-limit status must be retried, others are ok."""
    return F.when(F.col("error").isNotNull(), "skip").when(F.col("status").isNotNull(), "retry").otherwise("ok")


def triage_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count landed responses per source, day and outcome (ok, skip, retry, failed).

    See ``reply_outcome`` and ``token_outcome`` for the rules.
    """
    land = landing(spark, landing_dir)
    pools = land.pool_feed().select(F.lit("pools").alias("source"), "fetched_at", reply_outcome().alias("outcome"))
    history = land.pool_points().select(F.lit("history").alias("source"), "fetched_at", reply_outcome().alias("outcome"))
    tokens = land.token_market().select(F.lit("tokens").alias("source"), "fetched_at", token_outcome().alias("outcome"))
    return (pools.unionByName(history).unionByName(tokens)
            .groupBy("source", F.to_date("fetched_at").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("rows")))


def landing_duplicates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows, distinct rows and exact duplicates per landed table and landing day.

    Distinct rows are counted per day by hashing whole rows in one
    aggregate (nulls equal each other), after which only per-day counts move.
    """
    land = landing(spark, landing_dir)

    def per_day(name: str, df: DataFrame) -> DataFrame:
        day = F.to_date("fetched_at").alias("day")
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        return (distinct.groupBy(day)
                .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                .select(F.lit(name).alias("table_name"), "day", "rows", "distinct_rows",
                        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows")))

    return (per_day("pool_feed", land.pool_feed())
            .unionByName(per_day("pool_points", land.pool_points()))
            .unionByName(per_day("token_market", land.token_market())))
