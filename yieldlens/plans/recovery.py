"""Making up for fetches that failed: requests to repeat, and run days without a listing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.operators import pools, tokens
from yieldlens.operators.dedup import last_per_key
from yieldlens.operators.history import daily_series
from yieldlens.operators.numeric_checks import history_point_is_valid
from yieldlens.operators.quality import valid_rows
from yieldlens.plans import detail, staging
from yieldlens.plans.concurrency import run_together
from yieldlens.sources.landed import Landing, history_points
from yieldlens.sources.warehouse import Warehouse

RESTORED = ("audit", "restored_pools")


def unanswered(requests: DataFrame, replies: DataFrame, answered: Column) -> DataFrame:
    """The ``requests`` (run_date, platform, id) without an answer on their day, with a reason.

    The reason is ``refused`` if any of ``replies`` (fetched_at, platform, id) landed that day, else ``none``.
    """
    keys = ["run_date", "platform", "id"]
    replies = replies.withColumn("run_date", F.to_date("fetched_at")).groupBy(*keys).agg(F.max(answered).alias("answered"))
    open_ = requests.distinct().join(replies, keys, "left").where("answered is null or not answered")
    return open_.select(*keys, F.when(F.col("answered").isNull(), "none").otherwise("refused").alias("reason"))


def last_listings(landing: Landing, failed: Sequence[dt.date]) -> DataFrame:
    """For each of the ``failed`` days and each pool listed before, its latest listing by a fetch that did not fail.

    Columns pool, run_date (the failed day), listed_on, chain, project, symbol, rewardTokens.
    """
    feed = landing.pool_feed().withColumn("listed_on", F.to_date("fetched_at")).where(~F.col("listed_on").isin(list(failed)))
    later = F.filter(F.array(*[F.lit(day) for day in sorted(failed)]), lambda day: day > F.col("listed_on"))
    facts = ["listed_on", "chain", "project", "symbol", "rewardTokens"]
    # One listing per pool is left between two failed days, before it is repeated for all later ones.
    latest = last_per_key(feed.withColumn("next", F.try_element_at(later, F.lit(1))).where("next is not null"), ["pool", "next"], ["fetched_at"], ["fetched_at", *facts])
    return last_per_key(latest.withColumn("run_date", F.explode(later)), ["pool", "run_date"], ["fetched_at"], facts)


def restorable_pools(landing: Landing, failed: Sequence[dt.date]) -> DataFrame:
    """Pool snapshots of the ``failed`` days, by name: the last listing with that day's values from the landed history.

    They pass the same filter, rounding, imputation and limits as listed pools.
    """
    points = history_points(landing).where(F.col("day").isin(list(failed))).where(history_point_is_valid())
    values = daily_series(points).select(F.col("pool_id").alias("pool"), F.col("day").alias("run_date"), "tvlUsd", "apy", "apyBase", "apyReward")
    listed = last_listings(landing, failed).join(values, ["pool", "run_date"])
    listed = listed.withColumns({"status": F.lit(pools.SUCCESS), "fetched_at": F.col("run_date").cast("timestamp_ntz")})
    staged = valid_rows(pools.staged_pool_columns(pools.keep_stable_pools(listed), column_limits=False, keep=["listed_on"]))
    return valid_rows(detail.pool_snapshot_candidates(staged, day_col="run_date", keep=["listed_on"]))


def restore_failed_days(landing: Landing, wh: Warehouse) -> DataFrame:
    """Store the pool snapshots that failed listing fetches have cost; returns all restored ones, by name.

    Their dimension values, bridge pairs and the day's snapshots of their reward tokens are stored
    too.  Nothing stored changes, and a second run adds nothing.  ``audit.restored_pools`` tells
    restored snapshots from listed ones; it is written first, so a stopped run is completed by the next.
    """
    failed = sorted(r["run_date"] for r in pools.failed_days(landing.pool_feed()).collect())
    if failed:
        stored = wh.read("dds", "pools", failed).select("pool_id", "date_")
        new = restorable_pools(landing, failed).join(stored, ["pool_id", "date_"], "left_anti")
        wh.insert_if_absent(*RESTORED, new, ["pool_id", "date_"])
    restored = wh.read(*RESTORED)
    if not failed or restored.isEmpty():
        return restored
    by_day = restored.withColumn("run_date", F.col("date_"))
    token_rows = valid_rows(staging.staged_token_candidates(by_day, landing))
    snapshots = restored.select(
        detail.pool_snapshot_id().alias("id"), "pool_id", detail.chain_id().alias("chain_id"), detail.project_id().alias("project_id"),
        detail.symbol_id().alias("symbol_id"), "tvlusd", "apybase", "apyreward", "apy", "date_")
    run_together(
        lambda: wh.insert_if_absent("dds", "stable_symbols", detail.symbol_dim(restored), ["symbol"]),
        lambda: wh.insert_if_absent("dds", "chains", detail.chain_dim(restored, token_rows), ["chain"]),
        lambda: wh.insert_if_absent("dds", "projects", detail.project_dim(restored), ["project_name"]),
        lambda: wh.insert_if_absent("dds", "pools_rewtokens_rel", detail.bridge_pairs(restored), ["pool_id", "rew_token_addr"]),
        lambda: wh.insert_if_absent("dds", "reward_tokens", detail.token_snapshots(token_rows, day_col="run_date"), ["contract_addr", "date_"], dates=failed),
    )
    wh.insert_if_absent("dds", "pools", snapshots, ["pool_id", "date_"], dates=failed)
    return restored


def requests_of_runs(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """What each daily run asks for: histories of its kept pools, and market documents of their reward tokens.

    Both have run_date, platform ('' for histories) and id.  Chains that share a platform share its requests.
    """
    kept = staging.kept_pools_all_days(landing)
    resolved = tokens.resolve_token_platform(tokens.distinct_reward_tokens(kept, ["run_date"]), tokens.platform_map(landing.asset_platforms()))
    return (kept.select("run_date", F.lit("").alias("platform"), F.col("pool").alias("id")),
            resolved.select("run_date", "platform", F.col("address").alias("id")))
