"""Risk ratings of reward-token snapshots.

Six features are derived per snapshot: the absolute price change over five
horizons and the log market cap.  Each is clustered into at most five groups
with the reproducible k-means; clusters are ranked into ratings (steadier
price or larger market cap rates higher) and the ratings blend into a
coefficient between 0 and 1 that discounts a pool's reward yield.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.operators import kmeans
from yieldlens.operators.growing_kmeans import fit_growing

# Price-change horizons in the order of their stability weights 1..5.
HORIZONS = ("24h", "7d", "30d", "60d", "200d")
PRICE_FEATURES = tuple(f"pc_{h}" for h in HORIZONS)
MCAP_FEATURE = "mcap"
FEATURES = PRICE_FEATURES + (MCAP_FEATURE,)
# Columns with the clustered values.
VALUES = {feature: f"v_{feature}" for feature in FEATURES}
# Stability weights of the horizons; they sum to 15.
STABILITY_WEIGHTS = (1, 2, 3, 4, 5)
# Values are clustered as integers in millionths of the feature.
SCALE = 1_000_000
# Raw price changes are summed exactly at this decimal type.
RAW_TYPE = "decimal(38,10)"


def scorable(snapshots: DataFrame) -> DataFrame:
    """Snapshots with a known market cap; -1 marks a missing one."""
    return snapshots.where(F.col("mcap") >= 0)


def unscorable(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(F.col("mcap") < 0)


def feature_x_sql(feature: str) -> str:
    """SQL for the clustered quantity of a feature, as a double."""
    if feature == MCAP_FEATURE:
        return "ln(CAST(mcap AS DOUBLE) + 1.0D)"
    return f"abs(CAST(price_change_{feature[3:]} AS DOUBLE))"


def scaled_sql(x_sql: str) -> str:
    """SQL for x in millionths, rounded half away from zero, as bigint."""
    return f"CAST(round(({x_sql}) * {float(SCALE)}D, 0) AS BIGINT)"


def feature_x(feature: str) -> Column:
    return F.expr(feature_x_sql(feature))


def feature_raw(feature: str) -> Column:
    """The untransformed measure averaged per cluster to rank it."""
    if feature == MCAP_FEATURE:
        return F.col("mcap").cast("decimal(38,0)")
    return F.col(f"price_change_{feature[3:]}").cast(RAW_TYPE)


def risk_features(snapshots: DataFrame, keys=("contract_addr", "date_")) -> DataFrame:
    """Long form: one row per (snapshot, feature) with x, its scaled value and raw measure."""
    parts = [F.struct(F.lit(f).alias("feature"), feature_x(f).alias("x"),
                      feature_raw(f).cast(RAW_TYPE).alias("raw")) for f in FEATURES]
    return (scorable(snapshots)
            .select(*keys, F.explode(F.array(*parts)).alias("f"))
            .select(*keys, "f.feature", "f.x", "f.raw")
            .withColumn("v", F.expr(scaled_sql("x"))))


@dataclass
class TokenScores:
    """A fitted model: clusters per feature and their ratings."""

    fit: kmeans.Fit
    ratings: dict[str, dict[int, int]]

    def rating(self, feature: str) -> Column:
        clusters = self.fit.clusters.get(feature)
        if not clusters:
            return F.lit(None).cast("smallint")
        return kmeans.rating_of(scaled_sql(feature_x_sql(feature)), clusters, self.ratings[feature])

    def rating_columns(self) -> dict[str, Column]:
        cols = {f"stability_{h}": self.rating(f"pc_{h}") for h in HORIZONS}
        cols["mcap_rating"] = self.rating(MCAP_FEATURE)
        return cols


def fit_scores(snapshots: DataFrame, stability_order: str = "abs_mean") -> TokenScores:
    """Fit all six features over the given snapshots at once.

    ``stability_order`` ranks price clusters by the absolute mean change
    ('abs_mean', the warehouse's rule) or by the mean absolute change
    ('mean_abs').
    """
    features = risk_features(snapshots)
    distinct = kmeans.checkpointed(kmeans.compress(features))
    fit = kmeans.fit_kmeans(distinct)
    ratings = {f: kmeans.rating_order(cs, "mean" if f == MCAP_FEATURE else stability_order)
               for f, cs in fit.clusters.items()}
    return TokenScores(fit, ratings)


def coef_numerator(mcap_rating: Column, stabilities: list[Column]) -> Column:
    """120 x coefficient, an integer: 15*mcap + sum(w_i * s_i) - 30.

    The coefficient averages (mcap - 1)/4 and (weighted stability - 1)/4 with
    weights 1..5 over 15 on the fixed 1..5 scale, so it lies in 0..1.
    """
    total = F.lit(15) * mcap_rating.cast("int")
    for w, s in zip(STABILITY_WEIGHTS, stabilities):
        total = total + F.lit(w) * s.cast("int")
    return total - F.lit(30)


COEF_DENOMINATOR = 120


def coef_from_ratings(df: DataFrame) -> Column:
    num = coef_numerator(F.col("mcap_rating"), [F.col(f"stability_{h}") for h in HORIZONS])
    return num.cast("double") / F.lit(float(COEF_DENOMINATOR))


def rate_snapshots(snapshots: DataFrame, model: TokenScores, keys=("contract_addr", "date_")) -> DataFrame:
    """Ratings and coefficient per scorable snapshot, in one projection."""
    rated = scorable(snapshots).select(*keys, *[c.alias(n) for n, c in model.rating_columns().items()])
    return rated.withColumn("rew_token_coef", coef_from_ratings(rated))


def score_reward_tokens(wh, day, stability_order: str = "abs_mean", replace: bool = False):
    """Rate every stored token snapshot and append dated score rows.

    Each run refits over all stored snapshots and appends a full set of rows
    without a key, so repeated runs repeat scores (and the pool coefficient
    averages over all of them); ``replace`` drops the day's earlier rows instead,
    as those of a run that stopped part-way.  Snapshots that cannot be scored because their
    market cap is missing are reported among the rejected rows and returned.
    """
    snapshots = wh.read("dds", "reward_tokens")
    wh.append("audit", "rejected_rows", unscorable(snapshots).select(
        F.lit(day).alias("run_date"), F.lit("reward_tokens").alias("table_name"),
        F.col("contract_addr").alias("ref"), F.lit("mcap").alias("column_name"),
        F.lit("missing").alias("reason")))
    scored = scorable(snapshots)
    if scored.limit(1).count() == 0:
        return unscorable(snapshots)
    model = fit_scores(snapshots, stability_order)
    rows = rate_snapshots(snapshots, model, keys=("id",))
    write = wh.replace_days if replace else wh.append
    write("dds", "reward_tokens_clusters",
          rows.select(F.col("id").alias("rew_token_id"), *[c for c in rows.columns if c != "id"],
                      F.lit(day).alias("date_")))
    return unscorable(snapshots)


def score_days(wh, days, applied=()) -> None:
    """Score many run days at once, each as ``score_reward_tokens`` would after its own load.

    A run day sees the snapshots up to it and those of the days ``applied`` before.
    All days' features are fitted together; earlier scores of the days are replaced.
    """
    days = sorted(days)
    earlier = F.size(F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d < F.col("date_")))
    since = F.when(F.col("date_").isin(list(applied)), 0).otherwise(earlier)
    stored = wh.read("dds", "reward_tokens").withColumn("since", since).where(F.col("since") < len(days))
    later = F.explode(F.slice(F.array(*[F.lit(d) for d in days]), F.col("since") + 1, len(days)))
    wh.append("audit", "rejected_rows", unscorable(stored).select(
        later.alias("run_date"), F.lit("reward_tokens").alias("table_name"), F.col("contract_addr").alias("ref"),
        F.lit("mcap").alias("column_name"), F.lit("missing").alias("reason")))
    fit = fit_growing(risk_features(stored, keys=("since",)), [day.isoformat() for day in days])
    if fit.clusters:
        # Values are worked out once per snapshot, before it is repeated for its run days.
        values = with_values(scorable(stored)).select(F.col("id").alias("rew_token_id"), later.alias("run_date"), *VALUES.values())
        rows = rated_by_day(values, fit, "rew_token_id", F.col("run_date").alias("date_"))
        wh.replace_days("dds", "reward_tokens_clusters", rows.withColumn("rew_token_coef", coef_from_ratings(rows)))


def rate_by_day(snapshots: DataFrame, *keep: str) -> DataFrame | None:
    """Ratings of the snapshots of each ``run_date``, fitted over that day's rows alone, beside the columns ``keep``.

    All days' features are clustered in the same rounds.  Without a scorable snapshot there are none.
    """
    features = risk_features(snapshots, keys=("run_date",)).withColumn("feature", F.concat_ws(" ", "run_date", "feature"))
    fit = kmeans.fit_kmeans(kmeans.checkpointed(kmeans.compress(features)))
    return rated_by_day(with_values(scorable(snapshots)), fit, *keep) if fit.clusters else None


def with_values(snapshots: DataFrame) -> DataFrame:
    """Snapshots with the clustered value of each feature."""
    return snapshots.withColumns({name: F.expr(scaled_sql(feature_x_sql(f))) for f, name in VALUES.items()})


def rated_by_day(snapshots: DataFrame, fit: kmeans.Fit, *keep: str | Column) -> DataFrame:
    """Ratings of snapshots with their values by the clusters of their ``run_date``, named "day feature", beside the columns ``keep``."""
    ratings = {}
    for feature in FEATURES:
        fitted = {key.split()[0]: clusters for key, clusters in fit.clusters.items() if key.endswith(f" {feature}")}
        ratings[feature] = kmeans.rating_by_key(VALUES[feature], "CAST(run_date AS STRING)", fitted,
                                                "mean" if feature == MCAP_FEATURE else "abs_mean")
    return snapshots.select(*keep, *[ratings[f"pc_{h}"].alias(f"stability_{h}") for h in HORIZONS], ratings[MCAP_FEATURE].alias("mcap_rating"))
