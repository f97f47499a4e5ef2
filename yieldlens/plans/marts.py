"""Marts: risk-adjusted pool yields and the rated reward-token facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.operators.dedup import last_per_key
from yieldlens.operators.history import LAGS, calendar_lags, row_lags
from yieldlens.plans.concurrency import run_together
from yieldlens.plans.scoring import COEF_DENOMINATOR, HORIZONS, coef_numerator
from yieldlens.sources.warehouse import Warehouse

LAG_COLUMNS = [c for n in LAGS for c in (f"tvllag{n}d", f"apylag{n}d")]
MAIN_COLUMNS = ["pool_id", "project_name", "symbol", "chain", "tvlusd", "apy", "apybase", "apyreward",
                "apyreward_coef", "apyreward_weighted", "apy_weighted", "date_", *LAG_COLUMNS]


def score_numerator() -> Column:
    """120 x a score row's coefficient, recomputed exactly from its ratings."""
    return coef_numerator(F.col("mcap_rating"), [F.col(f"stability_{h}") for h in HORIZONS])


def scored_snapshots(tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """Every (token snapshot, score row) pair with the score's exact numerator."""
    s = scores.select(F.col("rew_token_id").alias("id"), F.col("date_").alias("score_date"),
                      score_numerator().alias("num"))
    return tokens.select("id", "contract_addr", "chain", "date_").join(s, "id")


def coef_per_pool(bridge: DataFrame, per_key: DataFrame, keys=("rew_token_addr",)) -> DataFrame:
    """Mean coefficient per pool from per-token sums; 0 when nothing matched.

    Scores are reduced to (numerator sum, count) per token before they meet
    the bridge, so a token named by many pools joins as a single row, and
    each pool's mean is one exact division.
    """
    joined = bridge.join(per_key, list(keys), "left")
    return joined.groupBy("pool_id").agg(
        F.coalesce(F.sum("num") / (F.lit(float(COEF_DENOMINATOR)) * F.sum("cnt")), F.lit(0.0))
        .alias("apyreward_coef"))


def pool_reward_coef(bridge: DataFrame, tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean over every score row of every snapshot whose address is in the pool's list.

    Matching is by address alone, on any chain and date, so a token scored on
    many dates weighs that many times; unscored tokens are ignored and a pool
    with none scored gets 0.
    """
    per_address = (scored_snapshots(tokens, scores)
                   .groupBy(F.col("contract_addr").alias("rew_token_addr"))
                   .agg(F.sum("num").alias("num"), F.count(F.lit(1)).alias("cnt")))
    return coef_per_pool(bridge, per_address)


def pool_reward_coef_latest_scores(bridge: DataFrame, tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """Variant: each address counts once, with the score of its latest snapshot."""
    per_address = (scored_snapshots(tokens, scores)
                   .groupBy(F.col("contract_addr").alias("rew_token_addr"))
                   .agg(F.max_by("num", F.struct("date_", "score_date")).alias("num"),
                        F.lit(1).cast("bigint").alias("cnt")))
    return coef_per_pool(bridge, per_address)


def pool_reward_coef_by_chain(bridge: DataFrame, tokens: DataFrame, scores: DataFrame,
                              pool_chains: DataFrame) -> DataFrame:
    """Variant: a token counts only on the pool's own chain.

    ``pool_chains`` gives each pool's chain id (from its latest snapshot).
    """
    per_key = (scored_snapshots(tokens, scores)
               .groupBy(F.col("contract_addr").alias("rew_token_addr"), F.col("chain").alias("chain_id"))
               .agg(F.sum("num").alias("num"), F.count(F.lit(1)).alias("cnt")))
    keyed = bridge.join(pool_chains.select("pool_id", "chain_id"), "pool_id", "left")
    return coef_per_pool(keyed, per_key, keys=("rew_token_addr", "chain_id"))


def history_lags_on(history: DataFrame, day: dt.date, calendar: bool = False) -> DataFrame:
    """Lags of every history row dated ``day``.

    Only snapshots with a row on ``day`` and rows up to ``day`` can matter,
    so both are cut before the window; the date filter on the window's
    output stays above it, as moving it below would null every lag.
    """
    on_day = history.where(F.col("date_") == F.lit(day))
    if calendar:
        earlier = history.where((F.col("date_") < F.lit(day)) & (F.col("date_") >= F.lit(day - dt.timedelta(days=max(LAGS)))))
        lags = calendar_lags(on_day.select("pool_id", "date_"), earlier)
        return on_day.join(lags, ["pool_id", "date_"])
    upto = history.where(F.col("date_") <= F.lit(day)).join(on_day.select("pool_id"), "pool_id", "left_semi")
    return row_lags(upto).where(F.col("date_") == F.lit(day))


def main_datamart_rows(wh: Warehouse, day: dt.date, *, latest_only: bool = False,
                       keep_unrewarded: bool = False, calendar_lags: bool = False,
                       coef: DataFrame | None = None, history_grain: str = "pool") -> DataFrame:
    """Each pool snapshot with a history point on ``day``: yield, coefficient, lags.

    Every stored snapshot of a pool shares its history, so a pool
    with N snapshots gives N rows, each dated by its snapshot.  Pools that
    never listed a reward token drop out unless ``keep_unrewarded``.  With
    ``history_grain='snapshot'`` the lags come from each snapshot's own copy.
    """
    snaps = wh.read("dds", "pools")
    if history_grain == "pool":
        pool_lags = history_lags_on(wh.read("dds", "pool_daily_history"), day, calendar_lags) \
            .select("pool_id", *LAG_COLUMNS)
        lags = pool_lags.join(snaps.select("id", "pool_id"), "pool_id").drop("pool_id")
    else:
        lags = history_lags_on(wh.read("dds", "pool_history"), day, calendar_lags) \
            .select(F.col("pool_id").alias("id"), *LAG_COLUMNS)
    if coef is None:
        coef = pool_reward_coef(wh.read("dds", "pools_rewtokens_rel"), wh.read("dds", "reward_tokens"),
                                wh.read("dds", "reward_tokens_clusters"))
    rows = (lags.join(snaps, "id")
            .join(wh.read("dds", "chains").withColumnRenamed("id", "chain_id"), "chain_id")
            .join(wh.read("dds", "projects").withColumnRenamed("id", "project_id"), "project_id")
            .join(wh.read("dds", "stable_symbols").withColumnRenamed("id", "symbol_id"), "symbol_id")
            .join(coef, "pool_id", "left" if keep_unrewarded else "inner"))
    rows = rows.withColumn("apyreward_coef", F.coalesce("apyreward_coef", F.lit(0.0)))
    rows = rows.withColumns({
        "apyreward_weighted": F.col("apyreward").cast("double") * F.col("apyreward_coef"),
        "apy_weighted": F.col("apybase").cast("double") + F.col("apyreward").cast("double") * F.col("apyreward_coef"),
    })
    if latest_only:
        rows = last_per_key(rows, ["pool_id"], ["date_"])
    return rows.select(*MAIN_COLUMNS)


def reward_tokens_datamart_rows(wh: Warehouse) -> DataFrame:
    """Every token snapshot with each score row naming it; the score date is hidden."""
    tokens = wh.read("dds", "reward_tokens")
    scores = wh.read("dds", "reward_tokens_clusters").drop("date_")
    return tokens.join(scores, tokens["id"] == scores["rew_token_id"])\
        .select(*[tokens[c] for c in tokens.columns], *[scores[c] for c in scores.columns])


def refresh_token_mart(wh: Warehouse) -> None:
    wh.overwrite("cdm", "reward_tokens_datamart", reward_tokens_datamart_rows(wh))


def refresh_marts(wh: Warehouse, day: dt.date, history_grain: str = "pool") -> None:
    """Recompute both marts in full and overwrite them (two concurrent jobs)."""
    run_together(lambda: wh.overwrite("cdm", "main_datamart",
                                      main_datamart_rows(wh, day, history_grain=history_grain)),
                 lambda: refresh_token_mart(wh))
