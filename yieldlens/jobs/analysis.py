"""Jobs that question the marts: where value sits, what was left out, how ratings held up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldlens.jobs.common import landing
from yieldlens.jobs.scoring import reward_token_coef, saved_snapshots
from yieldlens.jobs.staging import filter_stable_pools
from yieldlens.operators import pools
from yieldlens.operators.history import daily_series, landed_day
from yieldlens.operators.numeric_checks import history_point_is_valid
from yieldlens.operators.quality import VIOLATIONS
from yieldlens.plans import detail, scoring, staging
from yieldlens.sources.landed import Landing, history_points

# Days that each price-change horizon looks ahead.
HORIZON_DAYS = {"24h": 1, "7d": 7, "30d": 30, "60d": 60, "200d": 200}


def pool_tvl_drawdowns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each pool's deepest fall of locked value from an earlier peak, and the day it was made up for."""
    return drawdowns(daily_series(history_points(landing(spark, landing_dir))))


def drawdowns(series: DataFrame) -> DataFrame:
    """The deepest fall of ``tvlUsd`` per pool_id, from one row per pool and day.

    A fall is 1 - later / earlier.  Of equal falls the earliest trough and then the earliest peak
    is given; a pool that never falls has its first day with value as both.  Null and negative values are
    skipped, pools that never hold value are left out.  Windows hold one pool's days.
    """
    days = series.where("tvlUsd >= 0").select("pool_id", "day", F.col("tvlUsd").alias("tvl"))
    so_far = Window.partitionBy("pool_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    falls = days.withColumn("peak", F.max("tvl").over(so_far)).where("peak > 0").withColumn("fall", 1 - F.col("tvl") / F.col("peak"))
    deepest = falls.groupBy("pool_id").agg(F.min(F.struct((-F.col("fall")).alias("rise"), "day", "tvl")).alias("trough")).select(
        "pool_id", F.col("trough.day").alias("trough_day"), F.col("trough.tvl").alias("trough_tvl"), (-F.col("trough.rise")).alias("drawdown"))
    # Several earlier days can give the same fall, all of them where nothing is left.
    before = days.join(deepest, "pool_id").where("day <= trough_day and tvl > 0").where(1 - F.col("trough_tvl") / F.col("tvl") == F.col("drawdown"))
    peaks = before.groupBy("pool_id", "trough_day", "trough_tvl", "drawdown").agg(F.min(F.struct("day", "tvl")).alias("peak")).select(
        "pool_id", F.col("peak.day").alias("peak_day"), "trough_day", F.col("peak.tvl").alias("peak_tvl"), "trough_tvl", F.abs("drawdown").alias("drawdown"))
    after = days.join(peaks.select("pool_id", "trough_day", "peak_tvl"), "pool_id").where("day > trough_day and tvl >= peak_tvl")
    recovered = after.groupBy("pool_id").agg(F.min("day").alias("recovered_day"))
    return peaks.join(recovered, "pool_id", "left").withColumn("recovered_day", F.when(F.col("drawdown") > 0, F.col("recovered_day")))


def _with_share(sums: DataFrame, totals: DataFrame) -> DataFrame:
    """``sums`` with each row's part of its day's total; a day is one row of ``totals``."""
    return sums.join(totals, "run_date").withColumn("share", F.col("tvl_usd") / F.col("total")).drop("total")


def pool_tvl_concentration(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each chain and project's share of the value locked in kept stable pools, per run day."""
    kept = filter_stable_pools(spark, landing_dir)
    sums = kept.groupBy("run_date", "chain", "project").agg(F.count_distinct("pool").alias("pools"), F.sum("tvlUsd").alias("tvl_usd"))
    return _with_share(sums, sums.groupBy("run_date").agg(F.sum("tvl_usd").alias("total")))


def reward_token_exposure(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The value locked in pools that list each reward token, per run day, beside the token's risk coefficient.

    A pool counts in full for each token of its list, once however often the list repeats it.
    """
    kept = filter_stable_pools(spark, landing_dir)
    listed = kept.select("run_date", "pool", "tvlUsd", F.explode(F.array_distinct("rewardTokens")).alias("address")).where("address is not null")
    sums = listed.groupBy("run_date", "address").agg(F.count_distinct("pool").alias("pools"), F.sum("tvlUsd").alias("tvl_usd"))
    shares = _with_share(sums, kept.groupBy("run_date").agg(F.sum("tvlUsd").alias("total")))
    coef = reward_token_coef(spark, landing_dir).select(F.col("contract_addr").alias("address"), F.col("date_").alias("run_date"), "rew_token_coef")
    return shares.join(coef, ["run_date", "address"], "left").select("run_date", "address", "pools", "tvl_usd", "share", "rew_token_coef")


def mart_exclusion_reasons(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For every listed pool and fetch, whether the main mart of that day publishes it, or the first rule that keeps it out.

    All days are judged in one plan; copies of a landed row count once.
    """
    land = landing(spark, landing_dir)
    feed = land.pool_feed()
    listed = pools.listing_rows(feed)
    staged = pools.staged_pool_columns(listed, keep=["pool", F.col("tvlUsd").alias("listed_tvl"), F.col("apy").alias("listed_apy")])
    failed = pools.failed_days(feed).withColumn("failed", F.lit(True))
    points = history_points(land).where(history_point_is_valid()).where(landed_day() == F.col("day"))
    points = points.select(F.col("pool_id").alias("pool"), F.col("day").alias("run_date")).distinct().withColumn("has_point", F.lit(True))
    rows = staged.join(F.broadcast(failed), "run_date", "left").join(points, ["pool", "run_date"], "left")
    too_long = F.lit(False)
    for name, limit in detail.DETAIL_LIMITS.items():
        too_long = too_long | (F.length(name) > limit)
    reason = (F.when(F.col("failed"), "failed_day")
              .when(~F.col("symbol").isin(*pools.STABLE_SYMBOLS), "symbol")
              .when(F.col("listed_tvl").isNull() | (F.col("listed_tvl") <= pools.MIN_TVL_USD), "tvl")
              .when(F.col("listed_apy").isNull() | (F.col("listed_apy") == 0), "apy")
              .when((F.size(VIOLATIONS) > 0) | too_long, "limits")
              .when(F.col("has_point").isNull(), "no_point")
              .when(F.coalesce(F.size(F.filter("rewardtokens", lambda a: a.isNotNull())), F.lit(0)) <= 0, "no_token")
              .otherwise("published"))
    return rows.select("pool", "fetched_at", "run_date", reason.alias("reason"))


def backtest_stability_ratings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far prices moved after each stability rating, per horizon, over all run days.

    A day's ratings are fitted over its own snapshots, so nothing later is known to them.
    """
    return stability_outcomes(landing(spark, landing_dir))


def stability_outcomes(land: Landing) -> DataFrame:
    """(horizon, rating, snapshots, mean_abs_change): the absolute price change that the token's document shows one horizon later.

    Snapshots without such a document, on the same chain and address, are left out for that horizon.
    """
    tokens = staging.enriched_tokens(staging.kept_pools_all_days(land), land)
    snapshots = saved_snapshots(land).withColumn("run_date", F.col("date_"))
    rated = scoring.rate_by_day(snapshots, "run_date", F.col("chain_name").alias("chain"), F.col("contract_addr").alias("address"))
    if rated is None:
        return land.spark.createDataFrame([], "horizon string, rating smallint, snapshots bigint, mean_abs_change double")

    def by_horizon(rows: DataFrame, value, day) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), day(n).alias("seen_on"), value(h).alias("value")) for h, n in HORIZON_DAYS.items()]))
        return rows.select("chain", "address", each.alias("h")).select("chain", "address", "h.horizon", "h.seen_on", "h.value")

    forecasts = by_horizon(rated, lambda h: F.col(f"stability_{h}"), lambda n: F.date_add("run_date", n)).withColumnRenamed("value", "rating")
    outcomes = by_horizon(tokens, lambda h: F.abs(f"price_change_{h}"), lambda n: F.col("run_date")).where("value is not null")
    met = forecasts.join(outcomes, ["chain", "address", "horizon", "seen_on"])
    return met.groupBy("horizon", "rating").agg(F.count("*").alias("snapshots"), F.avg("value").alias("mean_abs_change"))
