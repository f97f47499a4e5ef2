"""Drawdowns, backtests and exclusion reasons against brute force, hand-computed cases and the marts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.golden import DAY1, DAY2, TOKENS, write_landing
from yieldlens.jobs import analysis
from yieldlens.sources import schemas
from yieldlens.sources.landed import Landing

FIRST = dt.date(2024, 1, 1)


def deepest_fall(days: list[tuple[dt.date, float | None]]) -> tuple | None:
    """All pairs of days of one pool."""
    known = sorted((d, v) for d, v in days if v is not None and v >= 0)
    pairs = [(-(1 - later / earlier), trough, peak, earlier, later)
             for peak, earlier in known if earlier > 0 for trough, later in known if trough >= peak]
    if not pairs:
        return None
    rise, trough, peak, earlier, later = min(pairs)
    back = min((d for d, v in known if d > trough and v >= earlier), default=None) if rise < 0 else None
    return peak, trough, earlier, later, abs(rise), back


def test_drawdowns_equal_brute_force(spark):
    r = random.Random(5)
    pools = {f"p{k}": [(FIRST + dt.timedelta(days=d), r.choice([None, -1.0, 0.0, 1.0, 2.0, 3.0, 1e9, 0.1])) for d in range(40) if r.random() < 0.7] for k in range(60)}
    pools["rising"] = [(FIRST + dt.timedelta(days=d), float(d)) for d in range(5)]
    pools["empty"] = [(FIRST, 0.0), (FIRST + dt.timedelta(days=1), None)]
    # Values so close that their falls are equal as numbers.
    pools["close"] = [(FIRST + dt.timedelta(days=d), v) for d, v in enumerate([1e15, 1e15 + 0.125, 1e-9, 2e15])]
    rows = spark.createDataFrame([(p, d, v) for p, days in pools.items() for d, v in days], "pool_id string, day date, tvlUsd double")
    found = {x.pool_id: tuple(x[c] for c in ("peak_day", "trough_day", "peak_tvl", "trough_tvl", "drawdown", "recovered_day")) for x in analysis.drawdowns(rows).collect()}
    assert found == {p: fall for p, days in pools.items() if (fall := deepest_fall(days)) is not None}
    assert found["rising"][4:] == (0.0, None) and "empty" not in found


def test_ratings_are_judged_by_the_next_day_alone(spark, tmp_path):
    folder = write_landing(spark, str(tmp_path))
    # On the second day every price moved a thousand times as far; one fit over both days would rate all of the first day alike.
    market = spark.read.schema(schemas.TOKEN_MARKET).parquet(f"{folder}/token_market.parquet")
    second = F.to_date("fetched_at") == F.lit(DAY2)
    day = F.when(second, F.col("market_data.price_change_percentage_24h") * 1000).otherwise(F.col("market_data.price_change_percentage_24h"))
    moved = market.withColumn("market_data", F.when(F.col("market_data").isNotNull(), F.col("market_data").withField("price_change_percentage_24h", day)))
    moved.write.parquet(f"{tmp_path}/moved/token_market.parquet")
    for name in ("pool_feed", "pool_points", "asset_platforms"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/moved/{name}.parquet")
    found = [tuple(r) for r in analysis.stability_outcomes(Landing(spark, f"{tmp_path}/moved")).orderBy("rating").collect()]
    # The first day's changes are 1, -5, 10, -20, 50 and -50; the last two share a cluster whose mean is 0.
    assert found == [("24h", 1, 1, 20_000.0), ("24h", 2, 1, 10_000.0), ("24h", 3, 1, 5000.0), ("24h", 4, 1, 1000.0), ("24h", 5, 2, 50_000.0)]
    assert len(TOKENS) == 6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shares_of_a_day_sum_to_one(spark, scale):
    shares = analysis.pool_tvl_concentration(spark, data_dir(scale))
    assert shares.where("share <= 0 or share > 1").isEmpty()
    assert all(r.total == pytest.approx(1) for r in shares.groupBy("run_date").agg(F.sum("share").alias("total")).collect())
