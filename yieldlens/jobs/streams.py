"""Jobs that ingest the landed tables as streams into insert-once tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlens.session import fresh_folder
from yieldlens.streaming import ingest


def stream_history_points(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream landed history points into one point per pool and day, first landing winning."""
    target = ingest.stream_history_points(spark, landing_dir, fresh_folder(spark, "stream"))
    return ingest.read_target(spark, target).select("pool_id", "day", "point_ts", "fetched_at", "tvlusd", "apy",
                                       "apybase", "apyreward")


def stream_pool_snapshots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the pool listing into daily kept-pool snapshots, each pool and day once."""
    target = ingest.stream_pool_snapshots(spark, landing_dir, fresh_folder(spark, "stream"))
    return ingest.read_target(spark, target).select("pool_id", "date_", "chain", "project", "symbol", "tvlusd", "apy",
                                       "apybase", "apyreward")


def stream_token_snapshots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream token market replies into one typed snapshot per request key and day."""
    target = ingest.stream_token_snapshots(spark, landing_dir, fresh_folder(spark, "stream"))
    return ingest.read_target(spark, target).select("platform", "address", "date_", "symbol", "tvl", "mcap_to_tvl",
                                       "fdv_to_tvl", "mcap", "market_cap_rank", "fdv", "price_change_24h",
                                       "price_change_7d", "price_change_30d", "price_change_60d",
                                       "price_change_200d")
