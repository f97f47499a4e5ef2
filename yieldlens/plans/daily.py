"""The daily run and runs over date ranges.

One run day D: stage the day's landed responses, migrate staging into the
detail layer, clear staging, rescore every stored reward-token snapshot and
rebuild both marts.  All steps run in one Spark application; parents are
written before children and every detail write skips known keys, so a run
stopped part-way can be started again for the same day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.operators.pools import failed_days
from yieldlens.plans import staging
from yieldlens.plans.concurrency import run_together
from yieldlens.plans.detail import history_marks, migrate_days, migrate_to_detail
from yieldlens.plans.marts import refresh_marts
from yieldlens.plans.scoring import score_days, score_reward_tokens
from yieldlens.sources.landed import Landing
from yieldlens.sources.warehouse import STAGING, Warehouse

# Days that a backfill stores, and logs, together.
GROUP_DAYS = 31

# The tables whose row counts a run reports, in warehouse order.
REPORTED_TABLES = [
    ("stg_pools", "stg", "pools"), ("stg_pool_history", "stg", "pool_history"),
    ("stg_reward_tokens", "stg", "reward_tokens"), ("stable_symbols", "dds", "stable_symbols"),
    ("chains", "dds", "chains"), ("projects", "dds", "projects"), ("dds_pools", "dds", "pools"),
    ("dds_pool_history", "dds", "pool_history"), ("dds_pool_daily_history", "dds", "pool_daily_history"), ("dds_reward_tokens", "dds", "reward_tokens"),
    ("pools_rewtokens_rel", "dds", "pools_rewtokens_rel"),
    ("reward_tokens_clusters", "dds", "reward_tokens_clusters"),
    ("main_datamart", "cdm", "main_datamart"), ("reward_tokens_datamart", "cdm", "reward_tokens_datamart"),
]


def load_staging(landing: Landing, wh: Warehouse, day: dt.date, load_ts: dt.datetime | None = None,
                 marks: DataFrame | None = None, history: bool = True, tokens: bool = True) -> staging.StagedDay:
    """Write one day's staging tables; fail the run on a bad listing envelope.

    Rows over column limits go to the quarantine table with a reason.  See
    ``staging.stage_day`` for what the other arguments leave out.
    """
    staging.check_listing_day(landing, day)
    staged = staging.stage_day(landing, day, load_ts, marks, history, tokens)
    try:
        # Each staging write fills the cache of its own candidate rows; the
        # quarantine then reads all three caches instead of recomputing them.
        tables = {"pools": staged.pools, "pool_history": staged.history, "reward_tokens": staged.tokens}
        run_together(*[(lambda name=name, rows=rows: wh.append("stg", name, rows)) for name, rows in tables.items() if rows is not None])
        wh.append("audit", "rejected_rows", staged.rejects.withColumn("run_date", F.lit(day)))
    finally:
        staged.release()
    return staged


def clear_staging(wh: Warehouse) -> None:
    run_together(*[(lambda layer=layer, name=name: wh.truncate(layer, name)) for layer, name in STAGING])


def daily_increment(landing: Landing, wh: Warehouse, day: dt.date,
                    load_ts: dt.datetime | None = None, history_grain: str = "pool") -> DataFrame:
    """Apply one day's landed data to the warehouse; returns unscored snapshots.

    History is kept once per pool and day, and a run stages only points that landed since the
    last one.  ``history_grain='snapshot'`` keeps a copy per snapshot and stages all history.
    """
    unscored = load_and_score(landing, wh, day, load_ts, history_grain)
    refresh_marts(wh, day, history_grain)
    log_run(wh, day)
    return unscored


def load_and_score(landing: Landing, wh: Warehouse, day: dt.date, load_ts: dt.datetime | None = None,
                   history_grain: str = "pool", replace_scores: bool = False, history: bool = True) -> DataFrame:
    """The daily run up to the marts, or without ``history`` only what token scores need; returns unscored snapshots."""
    wh.create_layers()
    # Rows left in staging by a run that stopped part-way belong to that run; a
    # new run starts from empty staging so they are never migrated under its date.
    clear_staging(wh)
    marks = history_marks(wh) if history_grain == "pool" and history else None
    load_staging(landing, wh, day, load_ts, marks, history)
    migrate_to_detail(wh, day, history_grain, history)
    clear_staging(wh)
    return score_reward_tokens(wh, day, replace=replace_scores)


def log_run(wh: Warehouse, *days: dt.date) -> None:
    wh.append("audit", "run_log", wh.spark.createDataFrame(
        [(day, dt.datetime.now().replace(microsecond=0)) for day in days], "run_date date, finished_at timestamp_ntz"))


def applied_days(wh: Warehouse) -> set[dt.date]:
    """Run days in the run log: loaded and scored."""
    return {r["run_date"] for r in wh.read("audit", "run_log").select("run_date").distinct().collect()}


def run_days(landing: Landing, start: dt.date | None, end: dt.date) -> list[dt.date]:
    """Landed listing days in [start, end], in order; without a start, from the first one."""
    days = landing.pool_feed().select(F.to_date("fetched_at").alias("run_date")).distinct().where(F.col("run_date") <= F.lit(end))
    if start is not None:
        days = days.where(F.col("run_date") >= F.lit(start))
    return sorted(r["run_date"] for r in days.collect())


def backfill_daily_runs(landing: Landing, wh: Warehouse, start: dt.date | None, end: dt.date,
                        history_grain: str = "pool", group_days: int = GROUP_DAYS) -> list[tuple[dt.date, str]]:
    """Apply the daily run for each landed day of a range.

    Days not yet applied are staged, migrated and scored ``group_days`` at a time, with
    one job per table, and leave what daily runs in their order would.  A group is
    logged once it is stored; a backfill stopped before that does the group
    again, which adds no second rows and replaces its scores.  A day whose
    listing failed is reported and skipped.  Both marts are built once, for
    the last applied day, also when nothing was left to apply: a stop may
    have left them behind.  Returns (day, outcome) per day.
    """
    outcomes = load_days(landing, wh, start, end, history_grain, group_days)
    applied = [day for day, outcome in outcomes if outcome != "failed"]
    if applied:
        refresh_marts(wh, applied[-1], history_grain)
    return outcomes


def load_days(landing: Landing, wh: Warehouse, start: dt.date | None, end: dt.date,
              history_grain: str = "pool", group_days: int = GROUP_DAYS) -> list[tuple[dt.date, str]]:
    """The backfill up to the marts; returns (day, outcome) per day."""
    done = applied_days(wh)
    failed = {r["run_date"] for r in failed_days(landing.pool_feed()).collect()}
    outcomes = [(day, "already_applied" if day in done else "failed" if day in failed else "applied")
                for day in run_days(landing, start, end)]
    days = [day for day, outcome in outcomes if outcome == "applied"]
    if days:
        wh.create_layers()
        clear_staging(wh)
    for k in range(0, len(days), group_days):
        group = days[k:k + group_days]
        staged = staging.stage_days(landing, group, history_marks(wh) if history_grain == "pool" else None)
        try:
            migrate_days(wh, staged, group, history_grain)
        finally:
            staged.release()
        score_days(wh, group, done)
        log_run(wh, *group)
        done.update(group)
    return outcomes


def table_counts(wh: Warehouse) -> dict[str, int]:
    counts = run_together(*[(lambda layer=layer, name=name: wh.count(layer, name))
                            for _, layer, name in REPORTED_TABLES])
    return {label: n for (label, _, _), n in zip(REPORTED_TABLES, counts)}
