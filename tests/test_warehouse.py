"""Warehouse writes: create-if-absent, insert-if-absent, quarantine."""

from pyspark.sql import functions as F

from tests.golden import DAY1, write_landing
from yieldlens.plans import daily, staging
from yieldlens.sources.landed import Landing
from yieldlens.sources.warehouse import TABLES, Warehouse


def test_create_layers_is_idempotent(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert len(wh.create_layers()) == len(TABLES) == 11
    wh.append("dds", "chains", spark.createDataFrame([(1, "Ethereum")], "id bigint, chain string"))
    assert wh.create_layers() == []
    assert wh.count("dds", "chains") == 1


def test_insert_if_absent_adds_nothing_twice(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.create_layers()
    batch = spark.createDataFrame([("p", "0x1"), ("p", "0x2")], "pool_id string, rew_token_addr string")
    wh.insert_if_absent("dds", "pools_rewtokens_rel", batch, ["pool_id", "rew_token_addr"])
    wh.insert_if_absent("dds", "pools_rewtokens_rel", batch, ["pool_id", "rew_token_addr"])
    assert wh.count("dds", "pools_rewtokens_rel") == 2


def test_failed_listing_day_writes_nothing(spark, tmp_path):
    landing_dir = write_landing(spark, str(tmp_path / "landing"), days=(DAY1,))
    feed = spark.read.parquet(f"{landing_dir}/pool_feed.parquet")
    # A made-up failed fetch on the same day.
    bad = feed.limit(1).withColumn("status", F.lit("error")).withColumn("pool", F.lit("p9"))
    feed.unionByName(bad).write.parquet(str(tmp_path / "landing2" / "pool_feed.parquet"))
    for name in ("pool_points", "token_market", "asset_platforms", "staged_pools"):
        spark.read.parquet(f"{landing_dir}/{name}.parquet").write.parquet(str(tmp_path / "landing2" / f"{name}.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_layers()
    land = Landing(spark, str(tmp_path / "landing2"))
    try:
        daily.load_staging(land, wh, DAY1)
        raise AssertionError("the run should fail")
    except staging.RunFailed:
        pass
    assert wh.count("stg", "pools") == 0
    outcomes = daily.backfill_daily_runs(land, wh, DAY1, DAY1)
    assert outcomes == [(DAY1, "failed")]


def test_long_names_are_quarantined(spark, tmp_path):
    landing_dir = write_landing(spark, str(tmp_path / "landing"), days=(DAY1,))
    feed = spark.read.parquet(f"{landing_dir}/pool_feed.parquet")
    # A made-up project name of 45 characters: fits staging, too long for the detail layer.
    long_name = "x" * 45
    feed = feed.withColumn("project", F.when(F.col("pool") == "p1", F.lit(long_name)).otherwise(F.col("project")))
    feed.write.parquet(str(tmp_path / "l2" / "pool_feed.parquet"))
    for name in ("pool_points", "token_market", "asset_platforms", "staged_pools"):
        spark.read.parquet(f"{landing_dir}/{name}.parquet").write.parquet(str(tmp_path / "l2" / f"{name}.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    daily.daily_increment(Landing(spark, str(tmp_path / "l2")), wh, DAY1)
    rejected = wh.read("audit", "rejected_rows").where(F.col("table_name") == "dds_pools").collect()
    assert [(r["ref"], r["column_name"], r["reason"]) for r in rejected] == [("p1", "project", "too_long")]
    assert wh.read("dds", "pools").where(F.col("pool_id") == "p1").count() == 0
