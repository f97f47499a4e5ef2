"""Jobs of the detail layer: dimensions, snapshots, history, bridge and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldlens.functions.imputation import impute_yields
from yieldlens.functions.tokens import token_text_to_list
from yieldlens.jobs.common import fresh_warehouse, landing, run_day, with_chain_names
from yieldlens.operators.dedup import first_per_key
from yieldlens.operators.numeric_checks import history_point_is_valid
from yieldlens.operators.quality import valid_rows
from yieldlens.plans import daily, detail, staging
from yieldlens.functions.numeric import to_apy, to_bigint
from yieldlens.sources.landed import history_points
from yieldlens.sources.warehouse import TABLES, Warehouse

POOL_COLUMNS = ["pool_id", "date_", "chain", "project", "symbol", "tvlusd", "apybase", "apyreward", "apy"]
MARKET = detail.MARKET_COLUMNS


def _staged_pools(land) -> DataFrame:
    return staging.staged_pools_all_days(land)


def dim_symbols(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct stablecoin symbols of every run day's staged pools."""
    return detail.symbol_dim(_staged_pools(landing(spark, landing_dir))).select("symbol")


def dim_projects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct project names (at most 40 characters) of every run day's staged pools."""
    return detail.project_dim(_staged_pools(landing(spark, landing_dir))).select("project_name")


def dim_chains(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct chains named by staged pools or staged reward tokens on any run day."""
    land = landing(spark, landing_dir)
    return detail.chain_dim(_staged_pools(land), staging.staged_tokens_all_days(land)).select("chain")


def surrogate_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stable ids of every dimension value: symbols, chains and projects."""
    land = landing(spark, landing_dir)
    pools = _staged_pools(land)
    parts = [("symbols", detail.symbol_dim(pools), "symbol"),
             ("chains", detail.chain_dim(pools, staging.staged_tokens_all_days(land)), "chain"),
             ("projects", detail.project_dim(pools), "project_name")]
    out = None
    for name, dim, key in parts:
        rows = dim.select(F.lit(name).alias("dimension"), F.col(key).alias("natural_key"), "id")
        out = rows if out is None else out.unionByName(rows)
    return out


def _pools_with_names(wh: Warehouse) -> DataFrame:
    return (wh.read("dds", "pools")
            .join(wh.read("dds", "chains").select(F.col("id").alias("chain_id"), "chain"), "chain_id")
            .join(wh.read("dds", "projects").select(F.col("id").alias("project_id"),
                                                    F.col("project_name").alias("project")), "project_id")
            .join(wh.read("dds", "stable_symbols").select(F.col("id").alias("symbol_id"), "symbol"), "symbol_id"))


def load_pools(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Insert every run day's pool snapshots (dimension ids for names) into a new warehouse.

    Each run day's batch is written with insert-if-absent on (pool_id,
    date_); the table is read back.
    """
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark)
    snaps = detail.pool_snapshots(detail.pool_snapshot_candidates(_staged_pools(land), day_col="run_date"))
    wh.insert_if_absent("dds", "pools", snaps, ["pool_id", "date_"])
    return wh.read("dds", "pools").select("pool_id", "date_", "chain_id", "project_id", "symbol_id",
                                          "tvlusd", "apybase", "apyreward", "apy")


def load_reward_tokens(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Insert every run day's reward-token snapshots, keyed by (address, date)."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark)
    staged = staging.staged_tokens_all_days(land)
    wh.insert_if_absent("dds", "chains", detail.chain_dim(_staged_pools(land), staged), ["chain"])
    snaps = detail.token_snapshots(staged, day_col="run_date")
    wh.insert_if_absent("dds", "reward_tokens", snaps, ["contract_addr", "date_"])
    stored = with_chain_names(wh.read("dds", "reward_tokens"), wh)
    return stored.select("contract_addr", "date_", "symbol", "chain", *MARKET)


def pool_token_bridge(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Insert every (pool, reward token) pair ever listed by a staged pool; pairs never expire."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark)
    wh.insert_if_absent("dds", "pools_rewtokens_rel", detail.bridge_pairs(_staged_pools(land)),
                        ["pool_id", "rew_token_addr"])
    return wh.read("dds", "pools_rewtokens_rel")


def staged_and_migrated(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None, tokens: bool = True):
    """A new warehouse after staging and migrating one run day, with history per snapshot."""
    land = landing(spark, landing_dir)
    day = run_day(land, as_of)
    wh = fresh_warehouse(spark)
    daily.load_staging(land, wh, day, tokens=tokens)
    detail.migrate_to_detail(wh, day, history_grain="snapshot")
    return wh, day


def history_with_pool_ids(wh: Warehouse) -> DataFrame:
    """Stored history with the snapshot id replaced by pool id and snapshot date."""
    snaps = wh.read("dds", "pools").select(F.col("id").alias("snapshot_id"), "pool_id",
                                           F.col("date_").alias("snapshot_date"))
    return (wh.read("dds", "pool_history").withColumnRenamed("pool_id", "snapshot_id")
            .join(snaps, "snapshot_id"))


def load_pool_history(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The run day's history attached to the pool snapshots, one point per day."""
    wh, _ = staged_and_migrated(spark, landing_dir, as_of, tokens=False)
    return history_with_pool_ids(wh).select("pool_id", "snapshot_date", "date_", "tvlusd", "apy",
                                            "apybase", "apyreward")


def migrate_to_detail(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stage and migrate the run day into a new warehouse; return the pool snapshots with names."""
    wh, _ = staged_and_migrated(spark, landing_dir, as_of)
    return _pools_with_names(wh).select(*POOL_COLUMNS)


# -- history stored once per pool -------------------------------------------

def daily_history_once(land) -> DataFrame:
    """One point per (pool, day), from the first run day that could store it.

    For pool P and day d the storing run R is the first run day on or after
    d on which P was kept and a point of (P, d) had landed.  That is an as-of
    lookup: kept days and (P, d) requests are merged in one window per pool,
    ordered by date, and each request takes the nearest kept day at or after
    it.  The window holds one pool's run days and history days, bounded by
    the calendar.  The winner is then picked among points landed by R.
    """
    kept = (staging.kept_pools_all_days(land).select(F.col("pool").alias("pool_id"), "run_date")
            .distinct())
    points = history_points(land).where(history_point_is_valid())
    points = points.withColumn("landed", F.to_date("fetched_at"))
    needs = (points.groupBy("pool_id", "day").agg(F.min("landed").alias("first_landed"))
             .withColumn("after", F.greatest("day", "first_landed")))
    events = (kept.select("pool_id", F.col("run_date").alias("at"), F.lit(0).alias("kind"),
                          F.lit(None).cast("date").alias("day"))
              .unionByName(needs.select("pool_id", F.col("after").alias("at"), F.lit(1).alias("kind"), "day")))
    w = (Window.partitionBy("pool_id").orderBy(F.col("at").desc(), F.col("kind").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stored_on = (events.withColumn("run", F.min(F.when(F.col("kind") == 0, F.col("at"))).over(w))
                 .where((F.col("kind") == 1) & F.col("run").isNotNull())
                 .select("pool_id", "day", "run"))
    eligible = points.join(stored_on, ["pool_id", "day"]).where(F.col("landed") <= F.col("run"))
    best = first_per_key(eligible, ["pool_id", "day"],
                         ["point_ts", "fetched_at", "tvlUsd", "apy", "apyBase", "apyReward"],
                         payload=["tvlUsd", "apy", "apyBase", "apyReward"])
    rows = best.select(
        "pool_id", F.col("day").alias("date_"), to_bigint("tvlUsd").alias("tvlusd"), to_apy("apy").alias("apy"),
        to_apy("apyBase").alias("apybase"), to_apy("apyReward").alias("apyreward"))
    return impute_yields(rows)


def load_pool_history_once(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store each pool's daily history once per pool and day, first stored value winning."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark)
    wh.insert_if_absent("dds", "pool_daily_history", daily_history_once(land), ["pool_id", "date_"])
    return wh.read("dds", "pool_daily_history")


# -- legacy staging ---------------------------------------------------------

def legacy_pool_token_bridge(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct (pool, token) pairs parsed from the legacy text token lists."""
    legacy = landing(spark, landing_dir).staged_pools()
    return (legacy.select("pool_id", F.explode(token_text_to_list("rewardtokens")).alias("rew_token_addr"))
            .distinct())


def migrate_legacy_staging(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the legacy staged pools into a new detail layer, the first load winning.

    A rerun of the legacy load left some pools staged twice under new ids;
    per (pool_id, day) the row with the earliest load time, then the smallest
    id, is kept.  Dimensions, snapshots and bridge pairs are inserted if
    absent; rows over detail limits are quarantined.
    """
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark)
    legacy = land.staged_pools().withColumn("date_", F.to_date("ts"))
    first = first_per_key(legacy, ["pool_id", "date_"], ["ts", "id"])
    staged = first.withColumn("rewardtokens", token_text_to_list("rewardtokens"))
    candidates = detail.pool_snapshot_candidates(staged, day_col="date_")
    valid = valid_rows(candidates)
    wh.insert_if_absent("dds", "stable_symbols", detail.symbol_dim(valid), ["symbol"])
    wh.insert_if_absent("dds", "chains", detail.chain_dim(valid, valid.select("chain")), ["chain"])
    wh.insert_if_absent("dds", "projects", detail.project_dim(valid), ["project_name"])
    wh.insert_if_absent("dds", "pools", detail.pool_snapshots(candidates), ["pool_id", "date_"])
    # Every load's lists count, also those of rows that a rerun repeated.
    listed = legacy.withColumn("rewardtokens", token_text_to_list("rewardtokens"))
    wh.insert_if_absent("dds", "pools_rewtokens_rel", detail.bridge_pairs(listed), ["pool_id", "rew_token_addr"])
    wh.append("audit", "rejected_rows", detail.snapshot_rejects(candidates).withColumn("run_date", F.lit(None)))
    return _pools_with_names(wh).select(*POOL_COLUMNS)


# -- audits ----------------------------------------------------------------

def key_violations(wh: Warehouse) -> DataFrame:
    """Duplicate keys and dangling references of a built warehouse, one count per check."""
    def dupes(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        return g.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")) \
            .select(F.lit(name).alias("check_name"), "violations")

    def dangling(name: str, child: DataFrame, col: str, parent: DataFrame) -> DataFrame:
        missing = child.select(F.col(col).alias("_k")).join(parent.select(F.col("id").alias("_k")), "_k", "left_anti")
        return missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations")) \
            .select(F.lit(name).alias("check_name"), "violations")

    pools = wh.read("dds", "pools")
    tokens = wh.read("dds", "reward_tokens")
    checks = [
        dupes("unique_symbol", wh.read("dds", "stable_symbols"), ["symbol"]),
        dupes("unique_chain", wh.read("dds", "chains"), ["chain"]),
        dupes("unique_project_name", wh.read("dds", "projects"), ["project_name"]),
        dupes("unique_pool_snapshot", pools, ["pool_id", "date_"]),
        dupes("unique_history_point", wh.read("dds", "pool_history"), ["pool_id", "date_"]),
        dupes("unique_token_snapshot", tokens, ["contract_addr", "date_"]),
        dupes("unique_bridge_pair", wh.read("dds", "pools_rewtokens_rel"), ["pool_id", "rew_token_addr"]),
        dangling("pool_chain_exists", pools, "chain_id", wh.read("dds", "chains")),
        dangling("pool_project_exists", pools, "project_id", wh.read("dds", "projects")),
        dangling("pool_symbol_exists", pools, "symbol_id", wh.read("dds", "stable_symbols")),
        dangling("history_snapshot_exists", wh.read("dds", "pool_history"), "pool_id", pools),
        dangling("token_chain_exists", tokens, "chain", wh.read("dds", "chains")),
        dangling("score_snapshot_exists", wh.read("dds", "reward_tokens_clusters"), "rew_token_id", tokens),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def id_collisions(wh: Warehouse) -> DataFrame:
    """Surrogate ids shared by two natural keys, per table (0 everywhere when ids are sound).

    Ids are hashes of natural keys, so a collision would join one fact to two
    dimension rows; this audit counts the rows involved.
    """
    tables = [("stable_symbols", ["symbol"]), ("chains", ["chain"]), ("projects", ["project_name"]),
              ("pools", ["pool_id", "date_"]), ("reward_tokens", ["contract_addr", "date_"])]
    out = None
    for name, keys in tables:
        per_id = (wh.read("dds", name).select("id", *keys).distinct()
                  .groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
        row = per_id.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")) \
            .select(F.lit(f"{name}_id_collision").alias("check_name"), "violations")
        out = row if out is None else out.unionByName(row)
    return out


def check_keys(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Run the daily job for one day into a new warehouse and audit its keys."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark)
    daily.daily_increment(land, wh, run_day(land, as_of), history_grain="snapshot")
    return key_violations(wh)


def create_layers(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Create the layers, stage one day, create them again, and list every table.

    The second creation must leave existing tables and their rows untouched,
    so the staged rows are still counted afterwards.
    """
    land = landing(spark, landing_dir)
    wh = Warehouse(spark, fresh_warehouse(spark).root)
    daily.load_staging(land, wh, run_day(land, as_of))
    wh.create_layers(with_marts=True)
    rows = []
    for layer, name in TABLES:
        schema = wh.schema(layer, name)
        rows.append(wh.read(layer, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
            F.lit(schema.simpleString()).alias("columns"), "rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
