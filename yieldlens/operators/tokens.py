"""Reward tokens: distinct keys, platform ids, market documents, staging form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.functions.numeric import SMALLINT_MAX, to_bigint
from yieldlens.operators.dedup import last_per_key
from yieldlens.operators.quality import violations

# Chains whose platform id is fixed regardless of the platform listing.
PLATFORM_OVERRIDES = (
    ("Arbitrum", "arbitrum-one"),
    ("Polygon", "polygon-pos"),
    ("BSC", "binance-smart-chain"),
    ("Tron", "tron"),
)

MARKET_DOUBLES = ["tvl_usd", "mcap_to_tvl_ratio", "fdv_to_tvl_ratio", "market_cap_usd",
                  "market_cap_rank", "fdv_usd", "price_change_24h", "price_change_7d",
                  "price_change_30d", "price_change_60d", "price_change_200d"]
PRICE_CHANGES = ["price_change_24h", "price_change_7d", "price_change_30d",
                 "price_change_60d", "price_change_200d"]
# Column limits of the staging reward-token table.
TOKEN_LIMITS = {"symbol": 10, "chain": 30}


def distinct_reward_tokens(kept: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (chain, address) named by the kept pools; null elements skipped.

    ``by`` adds grouping columns such as the run date.  The distinct is an
    aggregate, so the many pools naming a popular token collapse map-side.
    """
    return (kept.select(*by, "chain", F.explode("rewardTokens").alias("address"))
            .where(F.col("address").isNotNull())
            .distinct())


def platform_map(platforms: DataFrame) -> DataFrame:
    """Chain name -> platform id used for token market requests.

    Entries without an id are dropped, the last listed entry of a name wins,
    and the fixed overrides replace or add their names.  Names match exactly.
    """
    spark: SparkSession = platforms.sparkSession
    listed = (platforms.where(F.col("id").isNotNull() & (F.col("id") != "") & F.col("name").isNotNull())
              .groupBy(F.col("name").alias("chain"))
              .agg(F.max_by("id", "seq").alias("platform")))
    overrides = spark.createDataFrame(list(PLATFORM_OVERRIDES), "chain string, platform string")
    return listed.join(overrides, "chain", "left_anti").unionByName(overrides)


def resolve_token_platform(tokens: DataFrame, pmap: DataFrame) -> DataFrame:
    """Attach each token's platform id; a chain without one gets ''."""
    return (tokens.join(pmap, "chain", "left")
            .withColumn("platform", F.coalesce(F.col("platform"), F.lit(""))))


def latest_documents(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The latest readable document per (platform, address[, by])."""
    return last_per_key(documents, [*by, "platform", "address"], ["fetched_at"],
                        payload=["fetched_at", "symbol", *MARKET_DOUBLES])


def enrich_reward_tokens(resolved: DataFrame, documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach each token's market document; tokens without one drop out."""
    docs = latest_documents(documents.where(F.col("platform") != ""), by)
    return (resolved.where(F.col("platform") != "")
            .join(docs, [*by, "platform", "address"], "inner")
            .select(*by, "chain", "address", "platform", "symbol", *MARKET_DOUBLES))


def staged_token_columns(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Staging form of enriched tokens with a list of violations.

    Whole-number fields are rounded half away from zero; a missing tvl, ratio,
    market cap, rank or fdv becomes -1 and a missing price change 0.
    """
    def whole(c: str) -> Column:
        return F.coalesce(to_bigint(c), F.lit(-1).cast("bigint"))

    def ratio(c: str) -> Column:
        return F.coalesce(F.col(c).cast("float"), F.lit(-1.0).cast("float"))

    rank = F.round(F.col("market_cap_rank"), 0)
    staged = enriched.select(
        *by, "symbol", "chain", F.col("address").alias("contract_addr"),
        whole("tvl_usd").alias("tvl"), ratio("mcap_to_tvl_ratio").alias("mcap_to_tvl"),
        ratio("fdv_to_tvl_ratio").alias("fdv_to_tvl"), whole("market_cap_usd").alias("mcap"),
        F.coalesce(rank.try_cast("smallint"), F.lit(-1).cast("smallint")).alias("market_cap_rank"),
        whole("fdv_usd").alias("fdv"),
        *[F.coalesce(F.col(c).cast("float"), F.lit(0.0).cast("float")).alias(c) for c in PRICE_CHANGES],
        rank.alias("_rank"),
    )
    checks = [("symbol", "null", F.col("symbol").isNull()),
              ("chain", "null", F.col("chain").isNull()),
              ("market_cap_rank", "out_of_range", F.col("_rank") > SMALLINT_MAX)]
    checks += [(name, "too_long", F.length(name) > limit) for name, limit in TOKEN_LIMITS.items()]
    return violations(staged, checks).drop("_rank")
