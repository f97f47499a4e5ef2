"""History points: staging form, one point per pool and day, and lags."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.functions.numeric import apy_in_range, to_apy, to_bigint
from yieldlens.functions.points import wall_clock
from yieldlens.operators.dedup import first_per_key
from yieldlens.operators.quality import violations

# The landed columns of a history point; rows equal in all of them are copies.
LANDED_POINT_COLUMNS = ["pool_id", "timestamp", "fetched_at", "tvlUsd", "apy", "apyBase", "apyReward"]
# Lags of the marts, counted in history rows (or calendar days in a variant).
LAGS = (7, 30, 90)


def end_of_day(day: dt.date) -> Column:
    return wall_clock(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))


def points_for_pools(points: DataFrame, pool_ids: DataFrame) -> DataFrame:
    """History points of the given pools (a semi-join on the exact id)."""
    return points.join(pool_ids.select(F.col("pool").alias("pool_id")).distinct(), "pool_id", "left_semi")


def points_landed_by(points: DataFrame, day: dt.date) -> DataFrame:
    """Points dated on or before ``day`` that had landed by the end of it."""
    return points.where((F.col("day") <= F.lit(day)) & (F.col("fetched_at") < end_of_day(day)))


def landed_day() -> Column:
    """The first day whose run can store a point: it has landed and its own date has come."""
    return F.greatest("day", F.to_date("fetched_at"))


def not_yet_staged(landed: Column) -> Column:
    """Whether a point is new to a pool whose history was last stored by the run of day ``staged_upto``.

    That run saw everything fetched up to ``landed_upto``; responses land in the order of their fetches.
    """
    return F.col("staged_upto").isNull() | (landed > F.col("staged_upto")) | (F.col("fetched_at") > F.col("landed_upto"))


def staged_history_columns(points: DataFrame, *keep: str) -> DataFrame:
    """Staging form of history points, and their columns ``keep``, with a list of violations.

    Exact copies count once; re-landed copies of a point stay.  A missing
    yield component is written as -1.
    """
    def yield_or_marker(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit(-1.0)).otherwise(F.col(c))

    staged = points.dropDuplicates(LANDED_POINT_COLUMNS).select(
        *keep, "pool_id", F.col("point_ts").alias("ts"), "fetched_at",
        to_bigint("tvlUsd").alias("tvlusd"), to_apy("apy").alias("apy"),
        to_apy(yield_or_marker("apyBase")).alias("apybase"),
        to_apy(yield_or_marker("apyReward")).alias("apyreward"),
        F.col("apy").alias("_apy"), yield_or_marker("apyBase").alias("_base"),
        yield_or_marker("apyReward").alias("_reward"), F.col("tvlUsd").alias("_tvl"),
    )
    checks = [("tvlusd", "null", F.col("_tvl").isNull()),
              ("apy", "null", F.col("_apy").isNull()),
              ("ts", "null", F.col("ts").isNull())]
    for name, raw in (("apy", "_apy"), ("apybase", "_base"), ("apyreward", "_reward")):
        checks.append((name, "out_of_range", F.col(raw).isNotNull() & ~apy_in_range(raw)))
    return violations(staged, checks).drop("_apy", "_base", "_reward", "_tvl")


def _missing_as_null(c: str) -> Column:
    return F.when(F.col(c) == -1, F.lit(None)).otherwise(F.col(c))


def daily_points(staged: DataFrame, pool_col: str = "pool_id", by: Sequence[str] = ()) -> DataFrame:
    """One staged point per pool and day; ``by`` adds grouping columns such as the run date.

    The winner has the earliest written time, then the earliest landing, then
    the smallest values (a missing component sorts last).
    """
    with_day = staged.withColumn("date_", F.to_date("ts"))
    order = ["ts", "fetched_at", "tvlusd", "apy", _missing_as_null("apybase"), _missing_as_null("apyreward")]
    return first_per_key(with_day, [*by, pool_col, "date_"], order,
                         payload=["ts", "fetched_at", "tvlusd", "apy", "apybase", "apyreward"])


def daily_series(points: DataFrame) -> DataFrame:
    """One landed point per pool and day, values as landed, nulls kept."""
    order = ["point_ts", "fetched_at", "tvlUsd", "apy", "apyBase", "apyReward"]
    return first_per_key(points, ["pool_id", "day"], order,
                         payload=["point_ts", "fetched_at", "tvlUsd", "apy", "apyBase", "apyReward"])


def row_lags(history: DataFrame, part: str = "pool_id", order: str = "date_",
             lags: Sequence[int] = LAGS, tvl: str = "tvlusd", apy: str = "apy") -> DataFrame:
    """Locked value and yield N rows earlier in the pool's history.

    All lags share one window specification, so Spark plans one exchange,
    one sort and one window operator.  The window holds one pool's daily rows,
    bounded by the length of its history in days.
    """
    w = Window.partitionBy(part).orderBy(order)
    cols = {}
    for n in lags:
        cols[f"tvllag{n}d"] = F.lag(tvl, n).over(w)
        cols[f"apylag{n}d"] = F.lag(apy, n).over(w)
    return history.withColumns(cols)


def calendar_lags(targets: DataFrame, history: DataFrame, part: str = "pool_id",
                  day: str = "date_", lags: Sequence[int] = LAGS,
                  tvl: str = "tvlusd", apy: str = "apy") -> DataFrame:
    """Locked value and yield of the row dated exactly N days earlier.

    ``targets`` holds (part, day) rows; each looks up N days back with one
    equi-join on (part, wanted day), then the N answers are folded back into
    columns.  A gap never borrows a neighbouring day.
    """
    wanted = targets.select(part, day, F.explode(F.array(*[F.lit(n) for n in lags])).alias("_n")) \
        .withColumn("_want", F.date_sub(F.col(day), F.col("_n")))
    found = history.select(F.col(part), F.col(day).alias("_want"), F.col(tvl).alias("_tvl"),
                           F.col(apy).alias("_apy"))
    joined = wanted.join(found, [part, "_want"], "left")
    aggs = []
    for n in lags:
        aggs.append(F.max(F.when(F.col("_n") == n, F.col("_tvl"))).alias(f"tvllag{n}d"))
        aggs.append(F.max(F.when(F.col("_n") == n, F.col("_apy"))).alias(f"apylag{n}d"))
    return joined.groupBy(part, day).agg(*aggs)
