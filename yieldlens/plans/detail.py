"""Detail layer: dimensions, daily pool and token snapshots, history, bridge.

Dimension ids are stable hashes of the natural key (see
``functions.keys``), so facts get their ids by a projection instead of a
join against the dimension tables; each dimension is still written so marts
can turn ids back into names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.functions.imputation import impute_yields
from yieldlens.functions.keys import surrogate_key
from yieldlens.operators.dedup import first_per_key
from yieldlens.operators.history import daily_points
from yieldlens.operators.quality import rejected_rows, valid_rows, violations
from yieldlens.operators.tokens import PRICE_CHANGES
from yieldlens.plans.concurrency import run_together
from yieldlens.plans.staging import StagedDay
from yieldlens.sources.warehouse import Warehouse

# Detail-layer length limits, stricter than staging for project names.
DETAIL_LIMITS = {"project": 40, "chain": 30, "symbol": 4}
MARKET_COLUMNS = ["tvl", "mcap_to_tvl", "fdv_to_tvl", "mcap", "market_cap_rank", "fdv", *PRICE_CHANGES]


def symbol_id(c="symbol"):
    return surrogate_key(c)


def chain_id(c="chain"):
    return surrogate_key(c)


def project_id(c="project"):
    return surrogate_key(c)


def pool_snapshot_id(pool="pool_id", day="date_"):
    return surrogate_key(pool, day)


def token_snapshot_id(addr="contract_addr", day="date_"):
    return surrogate_key(addr, day)


# -- dimensions ------------------------------------------------------------

def symbol_dim(staged_pools: DataFrame) -> DataFrame:
    return staged_pools.select("symbol").distinct().select(symbol_id().alias("id"), "symbol")


def chain_dim(staged_pools: DataFrame, staged_tokens: DataFrame) -> DataFrame:
    names = staged_pools.select("chain").unionByName(staged_tokens.select("chain")).distinct()
    names = names.where(F.length("chain") <= DETAIL_LIMITS["chain"])
    return names.select(chain_id().alias("id"), "chain")


def project_dim(staged_pools: DataFrame) -> DataFrame:
    names = staged_pools.select(F.col("project").alias("project_name")).distinct()
    names = names.where(F.length("project_name") <= DETAIL_LIMITS["project"])
    return names.select(project_id("project_name").alias("id"), "project_name")


# -- pool snapshots --------------------------------------------------------

def pool_snapshot_candidates(staged_pools: DataFrame, day_col: str | None = None,
                             day: dt.date | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Imputed snapshot rows with names, their columns ``keep`` and a list of detail-limit violations."""
    date_ = F.col(day_col) if day_col else F.lit(day)
    rows = staged_pools.select(*keep, "pool_id", date_.cast("date").alias("date_"), "chain", "project", "symbol",
                               "tvlusd", "apybase", "apyreward", "apy", "rewardtokens")
    rows = impute_yields(rows)
    checks = [(name, "too_long", F.length(name) > limit) for name, limit in DETAIL_LIMITS.items()]
    return violations(rows, checks)


def pool_snapshots(candidates: DataFrame) -> DataFrame:
    """Valid snapshots with dimension ids, one per (pool_id, date_)."""
    rows = valid_rows(candidates)
    rows = first_per_key(rows, ["pool_id", "date_"], ["tvlusd", "apy", "apybase", "apyreward", "chain",
                                                      "project", "symbol"])
    return rows.select(pool_snapshot_id().alias("id"), "pool_id", chain_id().alias("chain_id"),
                       project_id().alias("project_id"), symbol_id().alias("symbol_id"),
                       "tvlusd", "apybase", "apyreward", "apy", "date_", "chain", "project", "symbol")


def snapshot_rejects(candidates: DataFrame, *keep: str) -> DataFrame:
    return rejected_rows(candidates, "dds_pools", "pool_id", *keep)


# -- token snapshots -------------------------------------------------------

def token_snapshots(staged_tokens: DataFrame, day_col: str | None = None, day: dt.date | None = None) -> DataFrame:
    """One token snapshot per (address, day): the smallest chain name wins.

    Rows equal in every column collapse first; an address staged on two
    chains keeps the row of the smaller chain, then of the smaller values.
    """
    date_ = F.col(day_col) if day_col else F.lit(day)
    rows = staged_tokens.select(date_.cast("date").alias("date_"), "symbol", "chain", "contract_addr",
                                *MARKET_COLUMNS)
    rows = rows.where(F.length("chain") <= DETAIL_LIMITS["chain"])
    best = first_per_key(rows, ["contract_addr", "date_"], ["chain", *MARKET_COLUMNS, "symbol"])
    return best.select(token_snapshot_id().alias("id"), "symbol", chain_id().alias("chain"),
                       F.col("chain").alias("chain_name"), "contract_addr", *MARKET_COLUMNS, "date_")


# -- bridge ----------------------------------------------------------------

def bridge_pairs(staged_pools: DataFrame, list_col: str = "rewardtokens") -> DataFrame:
    """Distinct (pool, token address) pairs; null and empty lists give none."""
    return (staged_pools.select("pool_id", F.explode(list_col).alias("rew_token_addr"))
            .where(F.col("rew_token_addr").isNotNull())
            .distinct())


# -- history ---------------------------------------------------------------

def history_points_per_day(staged_history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One imputed point per (pool, day) from staged history; ``by`` adds grouping columns."""
    return impute_yields(daily_points(staged_history, by=by)).select(
        *by, "pool_id", "date_", "tvlusd", "apy", "apybase", "apyreward")


def history_facts(points_per_day: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Attach each daily point to every stored snapshot of its pool.

    Each snapshot owns its own copy of the pool's history, so the table
    grows with snapshots x days; ``history_once`` keeps one copy per pool.
    """
    snaps = snapshots.select(F.col("id").alias("snapshot_id"), "pool_id")
    return (points_per_day.join(snaps, "pool_id")
            .select(F.col("snapshot_id").alias("pool_id"), "date_", "tvlusd", "apy", "apybase", "apyreward"))


def insert_history_once(wh: Warehouse, points: DataFrame, staged: DataFrame, days: Sequence[dt.date]) -> None:
    """Store the points of the run ``days`` whose pool and day are new, looking only into their months.

    The log keeps for each run the latest fetch among its ``staged`` rows, or the day's start without any.
    """
    months = [r[0] for r in points.select(F.trunc("date_", "month")).distinct().collect()]
    if months:
        wh.insert_if_absent("dds", "pool_daily_history", points, ["pool_id", "date_"], dates=months)
    seen = {r[0]: r[1] for r in staged.groupBy("run_date").agg(F.max("fetched_at")).collect()}
    log = [(day, max(dt.datetime.combine(day, dt.time()), seen.get(day, dt.datetime.min))) for day in days]
    wh.append("audit", "history_log", wh.spark.createDataFrame(log, wh.schema("audit", "history_log")))


def history_marks(wh: Warehouse) -> DataFrame:
    """For each pool the last run that stored its history once per pool: pool_id, staged_upto (its day), landed_upto (its latest fetch)."""
    days = wh.read("audit", "history_log").groupBy(F.col("run_date").alias("date_")).agg(F.max("landed_upto").alias("landed_upto"))
    last = wh.read("dds", "pools").join(F.broadcast(days), "date_").groupBy("pool_id").agg(F.max(F.struct("date_", "landed_upto")).alias("last"))
    return last.select("pool_id", F.col("last.date_").alias("staged_upto"), "last.landed_upto")


# -- migration -------------------------------------------------------------

def migrate_to_detail(wh: Warehouse, day: dt.date, history_grain: str = "pool", history: bool = True) -> None:
    """Move the staging batch into the detail layer, inserting only new keys.

    ``history_grain='pool'`` stores each pool's day once in ``dds.pool_daily_history``,
    the first stored value winning, and notes the day in ``audit.history_log``, so that the next
    run stages later points only.  ``'snapshot'`` attaches each daily point to every stored
    snapshot of its pool; that table grows with snapshots x days.  Without
    ``history`` none is stored.

    Parents are written before children, so a stopped migration can simply
    be run again; a pool's history is inserted only after its snapshot.
    """
    stg_pools = wh.read("stg", "pools")
    stg_tokens = wh.read("stg", "reward_tokens")
    stg_history = wh.read("stg", "pool_history")

    tokens = token_snapshots(stg_tokens, day=day)
    candidates = pool_snapshot_candidates(stg_pools, day=day).cache()
    try:
        # Dimensions, token snapshots, pool snapshots and bridge pairs do not
        # depend on each other; history needs the stored pool snapshots.
        run_together(
            lambda: wh.insert_if_absent("dds", "stable_symbols", symbol_dim(stg_pools), ["symbol"]),
            lambda: wh.insert_if_absent("dds", "chains", chain_dim(stg_pools, stg_tokens), ["chain"]),
            lambda: wh.insert_if_absent("dds", "projects", project_dim(stg_pools), ["project_name"]),
            lambda: wh.insert_if_absent("dds", "reward_tokens", tokens, ["contract_addr", "date_"], dates=[day]),
            lambda: wh.insert_if_absent("dds", "pools", pool_snapshots(candidates), ["pool_id", "date_"],
                                        dates=[day]),
            lambda: wh.append("audit", "rejected_rows",
                              snapshot_rejects(candidates).withColumn("run_date", F.lit(day))),
            lambda: wh.insert_if_absent("dds", "pools_rewtokens_rel", bridge_pairs(stg_pools),
                                        ["pool_id", "rew_token_addr"]),
        )
    finally:
        candidates.unpersist()

    if not history:
        return
    points = history_points_per_day(stg_history)
    if history_grain == "pool":
        insert_history_once(wh, points, stg_history.withColumn("run_date", F.lit(day)), [day])
    elif history_grain == "snapshot":
        facts = history_facts(points, wh.read("dds", "pools"))
        wh.insert_if_absent("dds", "pool_history", facts, ["pool_id", "date_"])
    else:
        raise ValueError(f"unknown history grain {history_grain!r}")


def migrate_days(wh: Warehouse, staged: StagedDay, days: Sequence[dt.date], history_grain: str = "pool") -> None:
    """Move many staged run days into the detail layer, with one job per table.

    The tables end up as if the days had been migrated one after the other.
    A stored history row is never replaced, so a snapshot has each point as
    its own run day saw it, and later points as the first run day that had them.
    """
    if history_grain not in ("snapshot", "pool"):
        raise ValueError(f"unknown history grain {history_grain!r}")
    candidates = pool_snapshot_candidates(staged.pools, day_col="run_date").persist()
    points = history_points_per_day(staged.history, by=["run_date"]).persist()
    try:
        run_together(
            lambda: wh.insert_if_absent("dds", "stable_symbols", symbol_dim(staged.pools), ["symbol"]),
            lambda: wh.insert_if_absent("dds", "chains", chain_dim(staged.pools, staged.tokens), ["chain"]),
            lambda: wh.insert_if_absent("dds", "projects", project_dim(staged.pools), ["project_name"]),
            lambda: wh.insert_if_absent("dds", "reward_tokens", token_snapshots(staged.tokens, day_col="run_date"),
                                        ["contract_addr", "date_"], dates=days),
            lambda: wh.insert_if_absent("dds", "pools", pool_snapshots(candidates), ["pool_id", "date_"], dates=days),
            lambda: wh.append("audit", "rejected_rows", staged.rejects.unionByName(
                snapshot_rejects(candidates, "date_").withColumnRenamed("date_", "run_date"))),
            lambda: wh.insert_if_absent("dds", "pools_rewtokens_rel", bridge_pairs(staged.pools),
                                        ["pool_id", "rew_token_addr"]),
        )
        first = first_per_key(points, ["pool_id", "date_"], ["run_date"])
        if history_grain == "pool":
            insert_history_once(wh, first, staged.history, days)
            return
        snaps = wh.read("dds", "pools").select(F.col("id").alias("snapshot_id"), "pool_id", F.col("date_").alias("snapshot_date"))
        seen = points.join(snaps.withColumnRenamed("snapshot_date", "run_date"), ["pool_id", "run_date"])
        later = first.join(snaps, "pool_id").where((F.col("snapshot_date") < F.col("run_date")) | ~F.col("snapshot_date").isin(list(days)))
        values = [F.col("snapshot_id").alias("pool_id"), "date_", "tvlusd", "apy", "apybase", "apyreward"]
        wh.insert_if_absent("dds", "pool_history", seen.select(*values).unionByName(later.select(*values)), ["pool_id", "date_"])
    finally:
        candidates.unpersist()
        points.unpersist()
