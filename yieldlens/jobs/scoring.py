"""Jobs of the scoring step, fitted over every run day's token snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, ShortType, StringType, StructField, StructType

from yieldlens.jobs.common import fresh_warehouse, landing, run_day
from yieldlens.operators import kmeans
from yieldlens.plans import daily, detail, scoring, staging

SNAPSHOT_KEYS = ("contract_addr", "date_")
# A refined fit that still moves after so many rounds is an error, never a result.
LEARNED_ROUNDS = 1000


def token_snapshots_all_days(land) -> DataFrame:
    """Every run day's reward-token snapshots as the detail layer stores them."""
    return detail.token_snapshots(staging.staged_tokens_all_days(land), day_col="run_date")


def _snapshots(spark, landing_dir) -> DataFrame:
    return token_snapshots_all_days(landing(spark, landing_dir))


def saved_snapshots(land) -> DataFrame:
    """The same snapshots computed once, for a fit and for the ratings that follow it."""
    return kmeans.checkpointed(token_snapshots_all_days(land))


def token_risk_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Six risk features per scorable snapshot: five absolute price changes and log market cap."""
    return scoring.risk_features(_snapshots(spark, landing_dir)).select(*SNAPSHOT_KEYS, "feature", "x")


def _model(spark, landing_dir, order: str = "abs_mean"):
    snaps = saved_snapshots(landing(spark, landing_dir))
    return snaps, scoring.fit_scores(snaps, order)


def kmeans_token_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feature, the fitted clusters in ascending centre order with member counts."""
    _, model = _model(spark, landing_dir)
    rows = [(f, c.number, c.centre / scoring.SCALE, c.members)
            for f, cs in model.fit.clusters.items() for c in cs]
    schema = "feature string, cluster int, centre double, members bigint"
    return spark.createDataFrame(rows, schema)


def cluster_means(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean raw value per non-empty cluster: signed price change or market cap."""
    _, model = _model(spark, landing_dir)
    rows = [(f, c.number, float(c.raw_mean())) for f, cs in model.fit.clusters.items() for c in cs if c.members]
    return spark.createDataFrame(rows, "feature string, cluster int, raw_mean double")


def rank_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rating 1..m of every non-empty cluster: steadier price or larger market cap rates higher."""
    _, model = _model(spark, landing_dir)
    rows = [(f, n, r) for f, ratings in model.ratings.items() for n, r in sorted(ratings.items())]
    return spark.createDataFrame(rows, StructType([
        StructField("feature", StringType()), StructField("cluster", IntegerType()),
        StructField("rating", ShortType())]))


def _rated(spark, landing_dir, order: str = "abs_mean") -> DataFrame:
    snaps, model = _model(spark, landing_dir, order)
    return scoring.rate_snapshots(snaps, model, keys=SNAPSHOT_KEYS)


STABILITY_COLUMNS = [f"stability_{h}" for h in scoring.HORIZONS]


def stability_ratings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Price-stability rating per horizon of each scorable snapshot, 5 the steadiest."""
    return _rated(spark, landing_dir).select(*SNAPSHOT_KEYS, *STABILITY_COLUMNS)


def stability_ratings_mean_abs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Variant stability rating ranking clusters by mean absolute price change."""
    return _rated(spark, landing_dir, "mean_abs").select(*SNAPSHOT_KEYS, *STABILITY_COLUMNS)


def mcap_rating(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Market-cap rating of each scorable snapshot, 5 the largest."""
    return _rated(spark, landing_dir).select(*SNAPSHOT_KEYS, "mcap_rating")


def reward_token_coef(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Risk coefficient in 0..1 blending market-cap rating and weighted stability."""
    return _rated(spark, landing_dir).select(*SNAPSHOT_KEYS, "rew_token_coef")


def unscored_tokens_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Token snapshots that cannot be scored because their market cap is missing."""
    snaps = _snapshots(spark, landing_dir)
    return scoring.unscorable(snaps).select(*SNAPSHOT_KEYS, F.col("chain_name").alias("chain"), "symbol")


def approx_feature_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate 10/30/50/70/90 % quantiles of each risk feature (actual values)."""
    probs = [t / 10 for t in kmeans.INITIAL_TENTHS]
    feats = scoring.risk_features(_snapshots(spark, landing_dir))
    q = feats.groupBy("feature").agg(F.percentile_approx("x", probs, 10000).alias("q"))
    return q.select("feature", F.posexplode("q").alias("i", "x")) \
        .select("feature", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "x")


def token_cluster_assignments_learned(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cluster label and rating per (snapshot, feature) from a fit refined to exact means.

    Starts from the reproducible fit and runs Lloyd rounds on the unscaled
    values with exact cluster means until the assignment stops changing, so
    every value is nearest its own cluster's mean.
    """
    snaps = saved_snapshots(landing(spark, landing_dir))
    feats = scoring.risk_features(snaps)
    distinct_v = kmeans.checkpointed(kmeans.compress(feats))
    start = kmeans.fit_kmeans(distinct_v)
    distinct_x = kmeans.checkpointed(kmeans.compress(feats, value="x"))
    centres = {f: [c.centre / scoring.SCALE for c in cs if c.members] for f, cs in start.clusters.items()}
    refined = kmeans.lloyd(distinct_x, "x", centres, update=kmeans.exact_mean, max_rounds=LEARNED_ROUNDS,
                           sum_type="decimal(24,12)")
    unsettled = sorted(f for f, n in refined.rounds.items() if n >= LEARNED_ROUNDS)
    if unsettled:
        raise RuntimeError(f"clusters of {unsettled} still move after {LEARNED_ROUNDS} rounds")
    out = None
    for f, cs in refined.clusters.items():
        order = "mean" if f == scoring.MCAP_FEATURE else "abs_mean"
        ratings = kmeans.rating_order(cs, order)
        part = feats.where(F.col("feature") == f).select(
            *SNAPSHOT_KEYS, "feature", kmeans.nearest_centre("x", [c.centre for c in cs]).alias("cluster"),
            kmeans.rating_of("x", cs, ratings).alias("rating"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("cluster", F.col("cluster").cast("int"))


def score_reward_tokens(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Run one day into a new warehouse; return the appended, dated score rows."""
    land = landing(spark, landing_dir)
    day = run_day(land, as_of)
    wh = fresh_warehouse(spark)
    daily.load_and_score(land, wh, day, history=False)
    return wh.read("dds", "reward_tokens_clusters")


def token_rating_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How each token's ratings and coefficient move between consecutive scored snapshots.

    All run days' snapshots are rated in one fit; per address, each snapshot
    is paired with the previous one by date.  The window holds one token's
    snapshots, bounded by the number of run days.
    """
    rated = _rated(spark, landing_dir)
    w = Window.partitionBy("contract_addr").orderBy("date_")
    cols = ["mcap_rating", *STABILITY_COLUMNS, "rew_token_coef"]
    out = rated.select(*SNAPSHOT_KEYS, *cols, F.lag("date_").over(w).alias("prev_date"),
                       *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols])
    return out.select(*SNAPSHOT_KEYS, "prev_date", "mcap_rating", "prev_mcap_rating", "rew_token_coef",
                      "prev_rew_token_coef",
                      (F.col("rew_token_coef") - F.col("prev_rew_token_coef")).alias("coef_change"),
                      sum((F.col(c) != F.col(f"prev_{c}")).cast("int") for c in cols[:-1]).alias("ratings_changed"))
