"""Jobs of the staging step: the stablecoin filter, staging rows and token lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.functions.imputation import impute_both_missing, impute_one_missing
from yieldlens.functions.tokens import token_list_to_text as list_to_text
from yieldlens.jobs.common import fresh_warehouse, landing, run_day
from yieldlens.operators import pools, tokens
from yieldlens.operators.quality import valid_rows
from yieldlens.plans import daily, staging

KEPT_COLUMNS = ["pool", "run_date", "chain", "project", "symbol", "tvlUsd", "apy", "apyBase", "apyReward",
                "rewardTokens"]


def filter_stable_pools(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Listed rows of every day that are plain USDT, USDC or DAI pools over 1M USD with a non-zero yield."""
    kept = staging.kept_pools_all_days(landing(spark, landing_dir), skip_failed_days=False)
    return kept.select(*KEPT_COLUMNS)


def stage_pools(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Kept pools of every day in staging form: rounded values, -1 for a missing component."""
    staged = staging.staged_pools_all_days(landing(spark, landing_dir), skip_failed_days=False)
    return staged.select("pool_id", "run_date", "chain", "project", "symbol", "tvlusd", "apybase",
                         "apyreward", "apy", "rewardtokens")


def impute_apy_both_missing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Staged pools where both yield components are missing take the whole yield as reward."""
    staged = stage_pools(spark, landing_dir).select("pool_id", "run_date", "apy", "apybase", "apyreward")
    return impute_both_missing(staged)


def impute_apy_one_missing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """After the both-missing rule, any component still missing becomes 0."""
    return impute_one_missing(impute_apy_both_missing(spark, landing_dir))


def token_list_to_text(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each kept pool's reward-token list in the legacy staging text form."""
    kept = staging.kept_pools_all_days(landing(spark, landing_dir), skip_failed_days=False)
    return kept.select(F.col("pool").alias("pool_id"), "run_date",
                       list_to_text("rewardTokens").alias("rewardtokens"))


def history_for_kept_pools(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """History points of the pools the run day's stablecoin filter keeps."""
    land = landing(spark, landing_dir)
    day = run_day(land, as_of)
    return staging.kept_points_of_day(land, day).select(
        "pool_id", "timestamp", "fetched_at", "tvlUsd", "apy", "apyBase", "apyReward")


def stage_pool_history(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The run day's staged history: points of kept pools landed by the end of the day."""
    land = landing(spark, landing_dir)
    day = run_day(land, as_of)
    return valid_rows(staging.staged_history_candidates(land, day)).select(
        "pool_id", "ts", "tvlusd", "apy", "apybase", "apyreward")


def platform_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Chain name -> platform id for token market requests."""
    return tokens.platform_map(landing(spark, landing_dir).asset_platforms())


def distinct_reward_tokens(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct (chain, address) named by the run day's kept pools."""
    land = landing(spark, landing_dir)
    return tokens.distinct_reward_tokens(staging.kept_pools_of_day(land, run_day(land, as_of)))


def resolve_token_platform(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each distinct reward token of the run day with its platform id ('' when none)."""
    land = landing(spark, landing_dir)
    distinct = tokens.distinct_reward_tokens(staging.kept_pools_of_day(land, run_day(land, as_of)))
    return tokens.resolve_token_platform(distinct, tokens.platform_map(land.asset_platforms()))


def _enriched(land, day: dt.date) -> DataFrame:
    kept = staging.kept_pools_of_day(land, day)
    distinct = tokens.distinct_reward_tokens(kept)
    resolved = tokens.resolve_token_platform(distinct, tokens.platform_map(land.asset_platforms()))
    docs = pools.rows_of_day(staging.documents_by_day(land), day)
    return tokens.enrich_reward_tokens(resolved, docs)


def enrich_reward_tokens(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each distinct reward token of the run day with its latest readable market document."""
    land = landing(spark, landing_dir)
    return _enriched(land, run_day(land, as_of))


def stage_reward_tokens(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Enriched reward tokens in staging form, with defaults for missing market values."""
    land = landing(spark, landing_dir)
    staged = tokens.staged_token_columns(_enriched(land, run_day(land, as_of)))
    return valid_rows(staged)


def load_staging(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Write the run day's three staging tables into a new warehouse; return staged pools.

    The run fails when the day's listing envelope is not a success; rows over
    column limits are quarantined with a reason instead of being staged.
    """
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark)
    daily.load_staging(land, wh, run_day(land, as_of))
    return wh.read("stg", "pools")


def check_columns(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stage the run day into a new warehouse and return its quarantined rows.

    One row per (table, ref, column, reason); only valid rows reach staging.
    """
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark)
    daily.load_staging(land, wh, run_day(land, as_of))
    return wh.read("audit", "rejected_rows").select("table_name", "ref", "column_name", "reason").distinct()
