"""Streams resume after a stop without loss or duplicates."""

import os

from pyspark.sql import functions as F

from tests.golden import write_landing
from yieldlens.operators.history import daily_series
from yieldlens.sources.landed import Landing, history_points
from yieldlens.streaming import ingest


def test_history_stream_resumes(spark, tmp_path):
    src = write_landing(spark, str(tmp_path / "src"))
    points = spark.read.parquet(f"{src}/pool_points.parquet")
    # Copies and a re-landed revision arriving later must not change the first landing.
    copies = points.where(F.col("pool_id") == "p3")
    revised = copies.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 2 DAYS")) \
        .withColumn("tvlUsd", F.col("tvlUsd") + 1)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    points.coalesce(1).write.parquet(str(tmp_path / "part1"))
    out = str(tmp_path / "out")
    part1 = [f for f in os.listdir(tmp_path / "part1") if f.endswith(".parquet")][0]
    os.link(tmp_path / "part1" / part1, f"{landing}/pool_points-1.parquet")
    target = ingest.stream_history_points(spark, landing, out)
    first = spark.read.parquet(target.path).count()

    copies.unionByName(revised).coalesce(1).write.parquet(str(tmp_path / "part2"))
    part2 = [f for f in os.listdir(tmp_path / "part2") if f.endswith(".parquet")][0]
    os.link(tmp_path / "part2" / part2, f"{landing}/pool_points-2.parquet")
    target = ingest.stream_history_points(spark, landing, out)
    result = spark.read.parquet(target.path)
    assert result.count() == first
    expected = daily_series(history_points(Landing(spark, src))).select("pool_id", "day", "tvlUsd")
    got = result.select("pool_id", "day", F.col("tvlusd").cast("double").alias("tvlUsd"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streams_read_folders_and_files_alike(spark, tmp_path):
    src = write_landing(spark, str(tmp_path / "src"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    streams = {"pool_points": ingest.stream_history_points, "pool_feed": ingest.stream_pool_snapshots,
               "token_market": ingest.stream_token_snapshots}
    for stream in streams.values():
        assert ingest.read_target(spark, stream(spark, landing, out)).isEmpty()
    halves = {name: spark.read.parquet(f"{src}/{name}.parquet").withColumn("half", F.abs(F.hash("fetched_at")) % 2)
              for name in streams}
    for half in (0, 1):
        for name, rows in halves.items():
            rows.where(F.col("half") == half).drop("half").repartition(2).write.parquet(
                f"{landing}/{name}{'-more' * half}.parquet")
        for stream in streams.values():
            stream(spark, landing, out)
    for name, stream in streams.items():
        target = stream(spark, landing, out)
        whole = ingest.read_target(spark, stream(spark, src, str(tmp_path / "whole")))
        keys = ingest.read_target(spark, target).select(*target.keys)
        assert keys.count() == whole.count() > 0
        assert keys.exceptAll(whole.select(*target.keys)).isEmpty()
    landed = Landing(spark, landing)
    assert landed.pool_points().count() == halves["pool_points"].count()
