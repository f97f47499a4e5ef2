"""The reproducible k-means: exact on separated data, independent of partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from yieldlens.operators import growing_kmeans, kmeans


def _features(spark, values, partitions):
    rows = [(f, int(v), float(v)) for f, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "feature string, v bigint, raw double") \
        .withColumn("raw", F.col("raw").cast("decimal(38,10)"))
    return df.repartition(partitions)


def test_separated_groups_are_found(spark):
    values = {"f": [1, 2, 3, 100, 101, 102, 1000, 1001, 5000, 5001, 9000, 9002]}
    fit = kmeans.fit_kmeans(kmeans.compress(_features(spark, values, 3)))
    assert [c.members for c in fit.clusters["f"]] == [3, 3, 2, 2, 2]
    assert [c.centre for c in fit.clusters["f"]] == [2, 101, 1000, 5000, 9001]


@pytest.mark.parametrize("partitions", [1, 5])
def test_fit_does_not_depend_on_partitioning(spark, partitions):
    rng = random.Random(7)
    values = {"a": [rng.randint(0, 10_000) for _ in range(400)], "b": [rng.randint(0, 50) for _ in range(300)],
              "c": [7, 7, 7]}
    shuffled = {k: rng.sample(v, len(v)) for k, v in values.items()}
    base = kmeans.fit_kmeans(kmeans.compress(_features(spark, values, 1)))
    other = kmeans.fit_kmeans(kmeans.compress(_features(spark, shuffled, partitions)))
    for f in values:
        assert [(c.centre, c.members, c.raw_sum) for c in base.clusters[f]] == \
               [(c.centre, c.members, c.raw_sum) for c in other.clusters[f]]
    assert len(base.clusters["c"]) == 1


def test_initial_ranks_use_exact_arithmetic():
    assert kmeans.initial_ranks(10) == [1, 3, 5, 7, 9]
    assert kmeans.initial_ranks(5) == [1, 2, 3, 4, 5]
    assert kmeans.initial_ranks(1) == [1, 1, 1, 1, 1]


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(3)
    vals = sorted(set(rng.randint(0, 10**9) for _ in range(5000)))
    df = spark.createDataFrame([("g", v, 1) for v in vals], "feature string, v bigint, cnt bigint")
    ranks = [1, 17, 2500, 4999, len(vals)]
    got = kmeans.kth_smallest(df, "v", lambda n: ranks)
    assert [got["g"][r] for r in ranks] == [vals[r - 1] for r in ranks]


@pytest.mark.parametrize("parts", [2, 7, 50_000])
def test_ranks_are_found_by_counting_whatever_the_values(spark, monkeypatch, parts):
    monkeypatch.setattr(kmeans, "MOST_COUNTS", parts)
    rng = random.Random(8)
    # Most values of one feature lie in a thousandth of its range.
    values = {"narrow": sorted({rng.randint(0, 10**6) for _ in range(900)} | {-10**12, 10**12}), "one": [5], "two": [-3, 4], "row": list(range(100))}
    df = spark.createDataFrame([(f, v) for f, vs in values.items() for v in vs], "feature string, v bigint").repartition(3)
    got = kmeans.kth_smallest(df, "v", kmeans.initial_ranks)
    assert got == {f: {r: vs[r - 1] for r in kmeans.initial_ranks(len(vs))} for f, vs in values.items()}


def test_rating_orders():
    from decimal import Decimal
    cs = [kmeans.Cluster(1, 10, 2, Decimal(0), Decimal(100)), kmeans.Cluster(2, 20, 1, Decimal(-20), Decimal(20)),
          kmeans.Cluster(3, 30, 0)]
    assert kmeans.rating_order(cs, "abs_mean") == {2: 1, 1: 2}
    assert kmeans.rating_order(cs, "mean_abs") == {1: 1, 2: 2}
    assert kmeans.rating_order(cs, "mean") == {2: 1, 1: 2}


@pytest.mark.parametrize("shares", [2, 200])
def test_growing_values_are_stored_once_and_fitted_as_each_run_would(spark, monkeypatch, shares):
    monkeypatch.setattr(growing_kmeans, "SHARES", shares)
    rng = random.Random(5)
    runs = ["a", "b", "c"]
    # Nothing is known of "late" in the first run; many values come again in later runs.
    rows = [("wide", rng.randint(0, 2), int(rng.paretovariate(0.5) * 100), rng.randint(-50, 50)) for _ in range(600)]
    rows += [("low", rng.randint(0, 2), rng.randint(-9, 9), 1) for _ in range(200)] + [("late", rng.randint(1, 2), 7, 3) for _ in range(4)]
    values = spark.createDataFrame(rows, "feature string, since int, v bigint, raw int").withColumn("raw", F.col("raw").cast("decimal(38,10)"))
    repeated = values.withColumn("run", F.explode(F.expr("sequence(since, 2)")))
    named = repeated.withColumn("feature", F.concat_ws(" ", F.expr("element_at(array('a', 'b', 'c'), run + 1)"), "feature"))
    assert growing_kmeans.fit_growing(values, runs) == kmeans.fit_kmeans(kmeans.compress(named))
    widest = []
    totals = growing_kmeans._running_totals
    monkeypatch.setattr(growing_kmeans, "_running_totals", lambda rows, *rest: widest.append(rows.count()) or totals(rows, *rest))
    growing_kmeans.fit_growing(values, runs)
    assert max(widest) <= len(rows)
