"""Scans of the landed responses.

A landed table is everything named ``<name>*.parquet`` in a landing folder:
single files and folders of part files.  Every scan declares its schema, so a missing
or retyped column fails fast instead of being inferred, and Catalyst can push
filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from yieldlens.functions.points import point_day, point_time, wall_clock
from yieldlens.sources import schemas

# Legacy staging rows written by the earlier row-by-row loader.
STAGED_POOLS = StructType([
    StructField("id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("chain", StringType()),
    StructField("project", StringType()),
    StructField("symbol", StringType()),
    StructField("tvlusd", LongType()),
    StructField("apybase", DecimalType(8, 5)),
    StructField("apyreward", DecimalType(8, 5)),
    StructField("apy", DecimalType(8, 5)),
    StructField("rewardtokens", StringType()),
    StructField("pool_id", StringType()),
])


def landed_files(root: str, name: str) -> str:
    """The pattern that all files and folders of a landed table match, for batch and stream readers."""
    return f"{root.rstrip('/')}/{name}*.parquet"


@dataclass(frozen=True)
class Landing:
    """A folder of landed responses: pool listings, history, token documents."""

    spark: SparkSession
    root: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(landed_files(self.root, name))

    def pool_feed(self) -> DataFrame:
        return self._read("pool_feed", schemas.POOL_FEED)

    def pool_points(self) -> DataFrame:
        return self._read("pool_points", schemas.POOL_POINTS)

    def token_market(self) -> DataFrame:
        return self._read("token_market", schemas.TOKEN_MARKET)

    def asset_platforms(self) -> DataFrame:
        return self._read("asset_platforms", schemas.ASSET_PLATFORMS)

    def staged_pools(self) -> DataFrame:
        return self._read("staged_pools", STAGED_POOLS)


def scan_pools(landing: Landing) -> DataFrame:
    """Every landed listing row, typed, with its run date; nothing filtered."""
    feed = landing.pool_feed()
    return feed.select(
        "pool", F.to_date("fetched_at").alias("run_date"), "fetched_at", "status",
        "chain", "project", "symbol", "tvlUsd", "apy", "apyBase", "apyReward",
        "rewardTokens", "poolMeta",
    )


def history_points(landing: Landing, since: dt.date | None = None) -> DataFrame:
    """Usable history points: successful replies with a written timestamp.

    Adds ``point_ts`` (the written wall-clock time, any offset ignored) and
    ``day`` (the written date) and keeps the landed text and values.  ``since``
    keeps points that landed, or are dated, on that day or later; written
    times begin with their date, so the Parquet reader can skip the rest.
    """
    points = landing.pool_points()
    if since is not None:
        points = points.where((F.col("fetched_at") >= wall_clock(dt.datetime.combine(since, dt.time()))) | (F.col("timestamp") >= since.isoformat()))
    return (points
            .where((F.col("status") == "success") & F.col("timestamp").isNotNull())
            .select("pool_id", "timestamp",
                    point_time("timestamp").alias("point_ts"),
                    point_day("timestamp").alias("day"),
                    "fetched_at", "tvlUsd", "apy", "apyBase", "apyReward"))


def scan_pool_history(landing: Landing) -> DataFrame:
    """Parsed history points tagged with the requested pool; copies stay."""
    return history_points(landing).select(
        "pool_id", "point_ts", "day", "fetched_at", "tvlUsd", "apy", "apyBase", "apyReward")


def scan_asset_platforms(landing: Landing) -> DataFrame:
    """The platform listing in response order, text exactly as landed."""
    return landing.asset_platforms().select("seq", "id", "name").orderBy("seq")


def readable_documents(landing: Landing) -> DataFrame:
    """Token replies that carry market data: no error, no rate-limit status."""
    market = landing.token_market()
    md = F.col("market_data")
    return (market
            .where(F.col("error").isNull() & F.col("status").isNull() & md.isNotNull())
            .select(
                "platform", "address", "fetched_at", "symbol",
                md["total_value_locked"]["usd"].alias("tvl_usd"),
                md["mcap_to_tvl_ratio"].alias("mcap_to_tvl_ratio"),
                md["fdv_to_tvl_ratio"].alias("fdv_to_tvl_ratio"),
                md["market_cap"]["usd"].alias("market_cap_usd"),
                md["market_cap_rank"].alias("market_cap_rank"),
                md["fully_diluted_valuation"]["usd"].alias("fdv_usd"),
                md["price_change_percentage_24h"].alias("price_change_24h"),
                md["price_change_percentage_7d"].alias("price_change_7d"),
                md["price_change_percentage_30d"].alias("price_change_30d"),
                md["price_change_percentage_60d"].alias("price_change_60d"),
                md["price_change_percentage_200d"].alias("price_change_200d"),
            ))


def scan_token_market(landing: Landing) -> DataFrame:
    """One flat, typed row per readable token reply; copies stay."""
    return readable_documents(landing)
