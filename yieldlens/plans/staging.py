"""Staging: landed responses of a run day into the three staging tables.

Every function here is a pure DataFrame plan.  Plans for one run day filter
the landed tables by that day's fetch-time range, which Parquet can prune;
plans for all run days carry ``run_date`` as a key instead of looping, so a
backfill of many days is one job per table rather than one per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.functions.points import wall_clock
from yieldlens.operators import history as hist
from yieldlens.operators.dedup import last_per_key
from yieldlens.operators import pools, tokens
from yieldlens.operators.quality import rejected_rows, valid_rows
from yieldlens.sources.landed import Landing, history_points, readable_documents


class RunFailed(RuntimeError):
    """The day's pool listing envelope was not successful; nothing is written."""


def check_listing_day(landing: Landing, day: dt.date) -> None:
    """Fail the run when any listing row of the day is not a success."""
    if not pools.failed_days(pools.rows_of_day(landing.pool_feed(), day)).isEmpty():
        raise RunFailed(f"pool listing of {day} has a non-success envelope")


def kept_pools_of_day(landing: Landing, day: dt.date) -> DataFrame:
    """Stable pools listed on ``day``; filtered in the scan, so only kept rows are shuffled."""
    return pools.listing_rows(pools.keep_stable_pools(pools.rows_of_day(landing.pool_feed(), day)))


def kept_pools_all_days(landing: Landing, skip_failed_days: bool = True) -> DataFrame:
    feed = landing.pool_feed()
    kept = pools.listing_rows(pools.keep_stable_pools(feed))
    return pools.without_failed_days(kept, feed) if skip_failed_days else kept


def _single_listing_per_day(kept: DataFrame) -> DataFrame:
    # Should a pool be listed by two fetches of one day, the later one stands.
    return last_per_key(kept, ["pool", "run_date"], ["fetched_at"])


def staged_pool_candidates(kept: DataFrame, column_limits: bool = True) -> DataFrame:
    return pools.staged_pool_columns(_single_listing_per_day(kept), column_limits)


# -- history ---------------------------------------------------------------

def kept_points_of_day(landing: Landing, day: dt.date) -> DataFrame:
    """History points of the day's kept pools."""
    return hist.points_for_pools(history_points(landing), kept_pools_of_day(landing, day))


def staged_history_candidates(landing: Landing, day: dt.date, marks: DataFrame | None = None) -> DataFrame:
    """The day's history in staging form; with ``marks``, without what earlier runs have staged.

    ``marks`` (see ``detail.history_marks``) tells for a pool which run last stored its history.
    Only what landed since is read for such pools.  Pools without a mark need their whole past.
    """
    if marks is None:
        return hist.staged_history_columns(hist.points_landed_by(kept_points_of_day(landing, day), day))
    kept = kept_pools_of_day(landing, day).select("pool").distinct()
    marked = kept.join(marks, kept.pool == marks.pool_id, "left").select("pool", "staged_upto", "landed_upto")
    oldest, unmarked = marked.agg(F.min("staged_upto"), F.count_if(F.col("staged_upto").isNull())).first()
    points = []
    if oldest is not None:
        known = marked.where("staged_upto is not null").withColumnRenamed("pool", "pool_id")
        fresh = hist.points_landed_by(history_points(landing, since=oldest), day).join(known, "pool_id")
        points.append(fresh.where(hist.not_yet_staged(hist.landed_day())).drop("staged_upto", "landed_upto"))
    if unmarked or not points:
        new = hist.points_for_pools(history_points(landing), marked.where("staged_upto is null"))
        points.append(hist.points_landed_by(new, day))
    return hist.staged_history_columns(points[0] if len(points) == 1 else points[0].unionByName(points[1]))


# -- reward tokens ---------------------------------------------------------

def documents_by_day(landing: Landing) -> DataFrame:
    return readable_documents(landing).withColumn("run_date", F.to_date("fetched_at"))


def enriched_tokens(kept: DataFrame, landing: Landing, docs: DataFrame | None = None) -> DataFrame:
    """Tokens named by kept pools, per run day, with their market documents."""
    by = ["run_date"]
    distinct = tokens.distinct_reward_tokens(kept, by)
    resolved = tokens.resolve_token_platform(distinct, tokens.platform_map(landing.asset_platforms()))
    docs = documents_by_day(landing) if docs is None else docs
    return tokens.enrich_reward_tokens(resolved, docs, by)


def staged_token_candidates(kept: DataFrame, landing: Landing, docs: DataFrame | None = None) -> DataFrame:
    """The same tokens in staging form, with a list of violations."""
    return tokens.staged_token_columns(enriched_tokens(kept, landing, docs), ["run_date"])


@dataclass
class StagedDay:
    """The three staging tables of one run day, or of several, plus the quarantined rows."""

    pools: DataFrame
    history: DataFrame | None
    tokens: DataFrame | None
    rejects: DataFrame
    cached: tuple = ()

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def stage_day(landing: Landing, day: dt.date, load_ts: dt.datetime | None = None, marks: DataFrame | None = None,
              history: bool = True, tokens: bool = True) -> StagedDay:
    """Plans for one day's staging rows; rows over column limits are quarantined.

    ``marks`` leaves out history that earlier runs have staged.  Without ``history`` or ``tokens``
    those landed tables are not read and their staging tables stay empty.
    """
    load_ts = load_ts or dt.datetime.now().replace(microsecond=0)
    kept = kept_pools_of_day(landing, day)
    # Each candidate set feeds both its staging table and the quarantine, so
    # it is computed once and kept in executor memory (spilling to disk).
    pool_rows = staged_pool_candidates(kept).persist()
    token_rows = history_rows = None
    rejects = rejected_rows(pool_rows, "pools", "pool_id")
    if tokens:
        docs = pools.rows_of_day(readable_documents(landing), day).withColumn("run_date", F.to_date("fetched_at"))
        token_rows = staged_token_candidates(kept, landing, docs).persist()
        rejects = rejects.unionByName(rejected_rows(token_rows, "tokens", "contract_addr"))
    if history:
        history_rows = staged_history_candidates(landing, day, marks).persist()
        rejects = rejects.unionByName(rejected_rows(history_rows, "history", "pool_id"))
    staged_pools = valid_rows(pool_rows).select(
        wall_clock(load_ts).alias("ts"), "chain", "project", "symbol", "tvlusd",
        "apybase", "apyreward", "apy", "rewardtokens", "pool_id")
    return StagedDay(
        pools=staged_pools,
        history=valid_rows(history_rows) if history else None,
        tokens=valid_rows(token_rows).drop("run_date") if tokens else None,
        rejects=rejects.distinct(),
        cached=tuple(x for x in (pool_rows, token_rows, history_rows) if x is not None),
    )


def stage_days(landing: Landing, days: Sequence[dt.date], marks: DataFrame | None = None) -> StagedDay:
    """Like ``stage_day`` for many days at once; every table has the ``run_date`` as well.

    Without ``marks``, history is that of each run day: the points of its pools that had landed by
    then.  With them, each point has one run day, the first that finds it landed.
    """
    kept = kept_pools_all_days(landing).where(F.col("run_date").isin(list(days))).persist()
    pool_rows = staged_pool_candidates(kept).persist()
    token_rows = staged_token_candidates(kept, landing).persist()
    points = hist.points_for_pools(history_points(landing), kept).where("day is not null and fetched_at is not null")
    points = points.withColumn("landed", hist.landed_day()).where(F.col("landed") <= F.lit(max(days)))
    points = hist.staged_history_columns(points, "landed").persist()
    runs = kept.select(F.col("pool").alias("pool_id"), "run_date").distinct()

    def per_run(rows: DataFrame) -> DataFrame:
        if marks is None:
            return rows.join(runs, "pool_id").where("landed <= run_date").drop("landed")
        # A pool's run days are one short list, so points stay as many as they are.
        listed = runs.groupBy("pool_id").agg(F.sort_array(F.collect_list("run_date")).alias("runs")).join(marks, "pool_id", "left")
        fresh = rows.join(listed, "pool_id").where(hist.not_yet_staged(F.col("landed")))
        first = F.try_element_at(F.filter("runs", lambda run: run >= F.col("landed")), F.lit(1))
        return fresh.withColumn("run_date", first).where("run_date is not null").drop("landed", "runs", "staged_upto", "landed_upto")

    rejects = (rejected_rows(pool_rows, "pools", "pool_id", "run_date")
               .unionByName(rejected_rows(per_run(points), "history", "pool_id", "run_date"))
               .unionByName(rejected_rows(token_rows, "tokens", "contract_addr", "run_date"))
               .distinct())
    return StagedDay(valid_rows(pool_rows), per_run(valid_rows(points)), valid_rows(token_rows), rejects,
                     cached=(kept, pool_rows, token_rows, points))


def staged_pools_all_days(landing: Landing, skip_failed_days: bool = True,
                          column_limits: bool = False) -> DataFrame:
    """Staged pool rows of every run day, keyed by (pool_id, run_date).

    Rows whose yields do not fit the yield type are left out; with
    ``column_limits`` the staging table's other limits apply too.
    """
    return valid_rows(staged_pool_candidates(kept_pools_all_days(landing, skip_failed_days), column_limits))


def staged_tokens_all_days(landing: Landing) -> DataFrame:
    """Valid staged token rows of every successful run day, with run_date."""
    return valid_rows(staged_token_candidates(kept_pools_all_days(landing), landing))
