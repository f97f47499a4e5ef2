"""Declared schemas of the landed inputs.

Numbers are read as doubles and cast later, so a fractional value in a field
that ends up as an integer is rounded rather than lost.
"""

from pyspark.sql.types import (
    ArrayType, DoubleType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _usd() -> StructType:
    return StructType([StructField("usd", DoubleType())])


POOL_FEED = StructType([
    StructField("pool", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("status", StringType()),
    StructField("chain", StringType()),
    StructField("project", StringType()),
    StructField("symbol", StringType()),
    StructField("tvlUsd", DoubleType()),
    StructField("apy", DoubleType()),
    StructField("apyBase", DoubleType()),
    StructField("apyReward", DoubleType()),
    StructField("rewardTokens", ArrayType(StringType())),
    StructField("poolMeta", StringType()),
])

POOL_POINTS = StructType([
    StructField("pool_id", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("status", StringType()),
    StructField("timestamp", StringType()),
    StructField("tvlUsd", DoubleType()),
    StructField("apy", DoubleType()),
    StructField("apyBase", DoubleType()),
    StructField("apyReward", DoubleType()),
])

MARKET_DATA = StructType([
    StructField("total_value_locked", _usd()),
    StructField("mcap_to_tvl_ratio", DoubleType()),
    StructField("fdv_to_tvl_ratio", DoubleType()),
    StructField("market_cap", _usd()),
    StructField("market_cap_rank", DoubleType()),
    StructField("fully_diluted_valuation", _usd()),
    StructField("price_change_percentage_24h", DoubleType()),
    StructField("price_change_percentage_7d", DoubleType()),
    StructField("price_change_percentage_30d", DoubleType()),
    StructField("price_change_percentage_60d", DoubleType()),
    StructField("price_change_percentage_200d", DoubleType()),
])

TOKEN_MARKET = StructType([
    StructField("platform", StringType()),
    StructField("address", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("error", StringType()),
    StructField("status", StructType([
        StructField("error_code", LongType()),
        StructField("error_message", StringType()),
    ])),
    StructField("symbol", StringType()),
    StructField("name", StringType()),
    StructField("market_data", MARKET_DATA),
])

ASSET_PLATFORMS = StructType([
    StructField("seq", LongType()),
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("chain_identifier", LongType()),
    StructField("shortname", StringType()),
])
