"""Pool listings: dedup, run days, the stablecoin filter and staging form."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.functions.numeric import apy_in_range, to_apy, to_bigint
from yieldlens.functions.points import wall_clock
from yieldlens.operators.quality import violations

# The stablecoin symbols a pool must list exactly (case and spaces count).
STABLE_SYMBOLS = ("USDT", "USDC", "DAI")
# A pool must hold more than this much value locked, in USD.
MIN_TVL_USD = 1e6
# The listing envelope status of a usable fetch.
SUCCESS = "success"

# Column limits of the staging pools table.
POOL_LIMITS = {"chain": 30, "project": 50, "symbol": 5, "pool_id": 36}


def listing_rows(feed: DataFrame) -> DataFrame:
    """Landed listing rows with their run date; exact copies count once.

    Rows equal in (pool, fetched_at) are copies of one landed entry, so the
    dedup hashes those two columns instead of the whole row.
    """
    return (feed.dropDuplicates(["pool", "fetched_at"])
            .withColumn("run_date", F.to_date("fetched_at")))


def rows_of_day(rows: DataFrame, day: dt.date, column: str = "fetched_at") -> DataFrame:
    """Rows whose timestamp falls on ``day``, as a range Parquet can prune."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return rows.where((F.col(column) >= wall_clock(start)) & (F.col(column) < wall_clock(end)))


def failed_days(feed: DataFrame) -> DataFrame:
    """Run days with any landed row whose status is not success."""
    return feed.where(F.col("status") != SUCCESS).select(F.to_date("fetched_at").alias("run_date")).distinct()


def without_failed_days(rows: DataFrame, feed: DataFrame) -> DataFrame:
    """``rows`` of run days whose listing in ``feed`` did not fail.

    The failed-day list holds at most one row per calendar day, so it is
    broadcast.
    """
    return rows.join(F.broadcast(failed_days(feed)), "run_date", "left_anti")


def is_stable_pool(symbols=STABLE_SYMBOLS, min_tvl: float = MIN_TVL_USD) -> Column:
    """The stablecoin filter, for ``where``: a null in any tested column fails it.

    A plain conjunction, so that every part reaches the Parquet reader.
    """
    return ((F.col("status") == SUCCESS)
            & F.col("symbol").isin(*symbols)
            & (F.col("tvlUsd") > F.lit(min_tvl))
            & (F.col("apy") != 0))


def keep_stable_pools(rows: DataFrame, symbols=STABLE_SYMBOLS, min_tvl: float = MIN_TVL_USD) -> DataFrame:
    return rows.where(is_stable_pool(symbols, min_tvl))


def staged_pool_columns(kept: DataFrame, column_limits: bool = True, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Project kept listing rows, with their columns ``keep``, into staging form, with a list of violations.

    tvl is rounded to a whole number, yields to five decimals (half away from
    zero); a missing yield component is written as -1.  A yield that does not
    fit numeric(8,5) always violates; ``column_limits`` adds the staging
    table's text lengths and non-null rules.
    """
    def yield_or_marker(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit(-1.0)).otherwise(F.col(c))

    staged = kept.select(
        *keep, F.col("pool").alias("pool_id"), "run_date", "fetched_at", "chain", "project", "symbol",
        to_bigint("tvlUsd").alias("tvlusd"),
        to_apy(yield_or_marker("apyBase")).alias("apybase"),
        to_apy(yield_or_marker("apyReward")).alias("apyreward"),
        to_apy("apy").alias("apy"),
        F.col("rewardTokens").alias("rewardtokens"),
        yield_or_marker("apyBase").alias("_base"), yield_or_marker("apyReward").alias("_reward"),
        F.col("apy").alias("_apy"),
    )
    checks = []
    if column_limits:
        checks += [(name, "too_long", F.length(name) > limit) for name, limit in POOL_LIMITS.items()]
        checks += [(name, "null", F.col(name).isNull()) for name in ("chain", "project", "symbol", "pool_id")]
        checks.append(("tvlusd", "null", F.col("tvlusd").isNull()))
    for name, raw in (("apy", "_apy"), ("apybase", "_base"), ("apyreward", "_reward")):
        if column_limits:
            checks.append((name, "null", F.col(raw).isNull()))
        checks.append((name, "out_of_range", F.col(raw).isNotNull() & ~apy_in_range(raw)))
    return violations(staged, checks).drop("_base", "_reward", "_apy")
