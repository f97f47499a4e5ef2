"""Jobs auditing the landed history and the reward-token lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldlens.jobs.common import landing
from yieldlens.operators.history import daily_series
from yieldlens.plans import staging
from yieldlens.sources.landed import history_points, readable_documents

# Daily fetches began on this day.
FIRST_DAILY_FETCH = dt.date(2024, 5, 1)


def pool_daily_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One clean landed point per pool and day across copies, re-landings and intraday points."""
    return daily_series(history_points(landing(spark, landing_dir))).select(
        "pool_id", "day", "point_ts", "tvlUsd", "apy", "apyBase", "apyReward")


def history_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First and last day, days present and days missing in each pool's history."""
    days = history_points(landing(spark, landing_dir)).select("pool_id", "day").distinct()
    g = days.groupBy("pool_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                    F.count(F.lit(1)).alias("days_present"))
    return g.withColumn("missing_days",
                        (F.datediff("last_day", "first_day") + 1 - F.col("days_present")).cast("bigint"))


def late_history_points(spark: SparkSession, landing_dir: str, start: dt.date = FIRST_DAILY_FETCH) -> DataFrame:
    """Points dated ``start`` or later that landed two or more days after their own date.

    History before the first daily fetch is backfilled by it and is never late.
    """
    points = history_points(landing(spark, landing_dir))
    late = points.withColumn("lag_days", F.datediff(F.to_date("fetched_at"), F.col("day"))).where(
        (F.col("day") >= F.lit(start)) & (F.col("lag_days") >= 2))
    return late.select("pool_id", "timestamp", "fetched_at", "day", "lag_days").distinct()


def history_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Points landed again with different values: version count, first and last locked value."""
    points = history_points(landing(spark, landing_dir))
    values = F.struct("tvlUsd", "apy", "apyBase", "apyReward")
    first_key = F.struct(F.col("fetched_at"), F.col("tvlUsd").isNull(), F.col("tvlUsd"))
    last_key = F.struct(F.col("fetched_at"), F.col("tvlUsd").isNotNull(), -F.col("tvlUsd"))
    g = points.groupBy("pool_id", "point_ts").agg(
        F.count_distinct(values).alias("versions"),
        F.min_by("tvlUsd", first_key).alias("first_tvl"),
        F.max_by("tvlUsd", last_key).alias("last_tvl"))
    return g.where(F.col("versions") >= 2)


def address_chain_collisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Token addresses with readable market documents on two or more platforms.

    Addresses and platforms are first reduced to distinct pairs; a platform
    list per address is bounded by the platform listing.
    """
    pairs = readable_documents(landing(spark, landing_dir)).select("address", "platform").distinct()
    g = pairs.groupBy("address").agg(F.count(F.lit(1)).alias("n_platforms"),
                                     F.sort_array(F.collect_list("platform")).alias("platforms"))
    return g.where(F.col("n_platforms") >= 2)


def stale_bridge_pairs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bridge pairs whose token is missing from the pool's latest kept listing."""
    staged = staging.staged_pools_all_days(landing(spark, landing_dir))
    listed = (staged.select("pool_id", "run_date", F.explode("rewardtokens").alias("rew_token_addr"))
              .where(F.col("rew_token_addr").isNotNull())
              .groupBy("pool_id", "rew_token_addr").agg(F.max("run_date").alias("last_listed")))
    latest = staged.groupBy("pool_id").agg(F.max("run_date").alias("latest_day"))
    return (listed.join(latest, "pool_id").where(F.col("last_listed") < F.col("latest_day"))
            .select("pool_id", "rew_token_addr", "last_listed"))


def pool_token_periods(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every period in which a kept pool listed a reward token, as the bridge pairs have no dates."""
    return token_periods(staging.staged_pools_all_days(landing(spark, landing_dir)))


def token_periods(staged: DataFrame) -> DataFrame:
    """(pool_id, rew_token_addr, valid_from, valid_to, days, is_current) from pool_id, run_date and rewardtokens.

    A period is a longest stretch of a pool's successive rows that all list the token, whatever the
    days between them; ``is_current`` if it reaches the pool's last row.  Windows hold one pool's run days.
    """
    days = Window.partitionBy("pool_id").orderBy("run_date")
    numbered = staged.select("pool_id", "run_date", "rewardtokens", F.row_number().over(days).alias("nth"),
                             F.lead("run_date").over(days).isNull().alias("last"))
    listed = (numbered.select("pool_id", "run_date", "nth", "last", F.explode(F.array_distinct("rewardtokens")).alias("rew_token_addr"))
              .where("rew_token_addr is not null"))
    # In a stretch without a gap, the pool's count of days and the token's grow together.
    stretch = F.col("nth") - F.row_number().over(Window.partitionBy("pool_id", "rew_token_addr").orderBy("run_date"))
    return (listed.withColumn("stretch", stretch).groupBy("pool_id", "rew_token_addr", "stretch")
            .agg(F.min("run_date").alias("valid_from"), F.max("run_date").alias("valid_to"), F.count("*").alias("days"), F.max("last").alias("is_current"))
            .drop("stretch"))


def approx_distinct_reward_tokens(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct reward tokens named by kept pools per run day and chain (HyperLogLog)."""
    kept = staging.kept_pools_all_days(landing(spark, landing_dir), skip_failed_days=False)
    tokens = kept.select("run_date", "chain", F.explode("rewardTokens").alias("address")) \
        .where(F.col("address").isNotNull())
    return tokens.groupBy("run_date", "chain").agg(
        F.greatest(F.approx_count_distinct("address", 0.01), F.lit(1)).cast("bigint").alias("n_tokens"))


def approx_apy_quantiles_by_chain(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate median and 90th percentile yield of kept pools per run day and chain."""
    kept = staging.kept_pools_all_days(landing(spark, landing_dir), skip_failed_days=False)
    q = kept.groupBy("run_date", "chain").agg(F.percentile_approx("apy", [0.5, 0.9], 10000).alias("q"))
    return q.select("run_date", "chain", F.col("q")[0].alias("apy_p50"), F.col("q")[1].alias("apy_p90"))
