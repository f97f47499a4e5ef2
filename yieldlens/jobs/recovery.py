"""Jobs that find and repair what failed fetches left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.jobs.common import fresh_warehouse, landing
from yieldlens.jobs.landing import reply_outcome, token_outcome
from yieldlens.plans import recovery


def missing_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """History and token requests of each daily run that got no usable response on its day, to be fetched again.

    A reply that a token is unlisted is an answer.
    """
    land = landing(spark, landing_dir)
    histories, documents = recovery.requests_of_runs(land)
    points = land.pool_points().select("fetched_at", F.lit("").alias("platform"), F.col("pool_id").alias("id"), "status")
    market = land.token_market().select("fetched_at", "platform", F.col("address").alias("id"), "status", "error")
    history = recovery.unanswered(histories, points, reply_outcome() == "ok").withColumn("source", F.lit("history"))
    tokens = recovery.unanswered(documents, market, token_outcome().isin("ok", "skip")).withColumn("source", F.lit("tokens"))
    return history.unionByName(tokens).select("run_date", "source", "platform", "id", "reason")


def restore_failed_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Restore the pool snapshots of days whose listing failed into a new warehouse, and list them."""
    return recovery.restore_failed_days(landing(spark, landing_dir), fresh_warehouse(spark)).drop("rewardtokens")
