"""Column functions: text forms, timestamps, rounding, imputation, keys."""

import datetime as dt
import decimal
from hypothesis import strategies as st
from pyspark.sql import functions as F

from yieldlens.functions.imputation import impute_both_missing, impute_yields
from yieldlens.functions.keys import surrogate_key
from yieldlens.functions.numeric import to_apy, to_bigint
from yieldlens.functions.points import point_day, point_time

addresses = st.lists(st.text(alphabet="0123456789abcdefABCDEFx", min_size=1, max_size=12), max_size=6)


def test_point_time_shapes(spark):
    texts = ["2024-03-05T00:00:00.000Z", "2024-03-05T00:00:00Z", "2024-03-05 00:00:00",
             "2024-03-05T01:30:00+02:00", "2024-03-04T22:00:00-05:00", "not a time"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string") \
        .select(point_time("t").alias("ts"), point_day("t").alias("d")).collect()
    assert [r["ts"] for r in rows[:5]] == [
        dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5),
        dt.datetime(2024, 3, 5, 1, 30), dt.datetime(2024, 3, 4, 22)]
    assert rows[4]["d"] == dt.date(2024, 3, 4)
    assert rows[5]["ts"] is None and rows[5]["d"] is None


def test_rounding_is_half_away_from_zero(spark):
    r = spark.createDataFrame([(2.5, -2.5, 1.234565, 999.999994, 999.999995)], "a double, b double, c double, d double, e double") \
        .select(to_bigint("a"), to_bigint("b"), to_apy("c"), to_apy("d"), to_apy("e")).first()
    assert (r[0], r[1]) == (3, -3)
    assert r[2] == decimal.Decimal("1.23457")
    assert r[3] == decimal.Decimal("999.99999")
    assert r[4] is None


def test_imputation_laws(spark):
    rows = [("both", 5.0, -1.0, -1.0), ("base", 5.0, -1.0, 2.0), ("reward", 5.0, 3.0, -1.0),
            ("none", 5.0, 3.0, 2.0), ("neg", -1.0, -1.0, -1.0), ("nulls", 4.0, None, None)]
    df = spark.createDataFrame(rows, "k string, apy double, apybase double, apyreward double") \
        .select("k", *[F.col(c).cast("decimal(8,5)").alias(c) for c in ("apy", "apybase", "apyreward")])
    out = {r["k"]: (float(r["apy"]), float(r["apybase"]), float(r["apyreward"])) for r in impute_yields(df).collect()}
    assert out == {"both": (5, 0, 5), "base": (5, 0, 2), "reward": (5, 3, 0), "none": (5, 3, 2),
                   "neg": (-1, 0, 0), "nulls": (4, 0, 4)}
    single = {r["k"]: float(r["apyreward"]) for r in impute_both_missing(df).collect()}
    assert single["reward"] == -1.0


def test_surrogate_keys_are_stable_and_distinct(spark):
    df = spark.createDataFrame([("Ethereum",), ("ethereum",), ("Arbitrum",)], "c string")
    ids = [r[0] for r in df.select(surrogate_key("c")).collect()]
    again = [r[0] for r in df.repartition(3).select(surrogate_key("c")).collect()]
    assert sorted(ids) == sorted(again) and len(set(ids)) == 3 and all(i >= 0 for i in ids)
