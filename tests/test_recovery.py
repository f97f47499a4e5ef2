"""Token periods, requests to repeat and restored days on hand-computed rows.

All names, addresses and figures are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.golden import DAY1, DAY2, TOKENS, write_landing
from yieldlens.jobs import detail, history, recovery as jobs
from yieldlens.plans import daily, recovery
from yieldlens.sources import schemas
from yieldlens.sources.landed import Landing
from yieldlens.sources.warehouse import Warehouse

FIRST = dt.date(2024, 3, 1)


def test_periods_break_only_on_days_without_the_token(spark):
    lists = {"a": {0: ["x", "y", "x"], 1: ["x", None], 5: ["x"], 6: None, 7: ["X", "y"], 8: ["x"]}, "b": {3: ["x"]}, "c": {1: []}}
    staged = spark.createDataFrame([(p, FIRST + dt.timedelta(days=d), tokens) for p, days in lists.items() for d, tokens in days.items()],
                                   "pool_id string, run_date date, rewardtokens array<string>")
    found = sorted((r.pool_id, r.rew_token_addr, (r.valid_from - FIRST).days, (r.valid_to - FIRST).days, r.days, r.is_current)
                   for r in history.token_periods(staged).collect())
    assert found == [("a", "X", 7, 7, 1, False), ("a", "x", 0, 5, 3, False), ("a", "x", 8, 8, 1, True), ("a", "y", 0, 0, 1, False),
                     ("a", "y", 7, 7, 1, False), ("b", "x", 3, 3, 1, True)]


def test_periods_date_the_bridge(spark):
    periods = history.pool_token_periods(spark, data_dir("sf0.01")).cache()
    pairs = {tuple(r) for r in periods.select("pool_id", "rew_token_addr").collect()}
    current = {tuple(r) for r in periods.where("is_current").select("pool_id", "rew_token_addr").collect()}
    assert pairs == {(r.pool_id, r.rew_token_addr) for r in detail.pool_token_bridge(spark, data_dir("sf0.01")).collect()}
    assert pairs - current == {(r.pool_id, r.rew_token_addr) for r in history.stale_bridge_pairs(spark, data_dir("sf0.01")).collect()}


def change(spark, folder: str, name: str, out: str, edit) -> None:
    schema = {"pool_feed": schemas.POOL_FEED, "pool_points": schemas.POOL_POINTS, "token_market": schemas.TOKEN_MARKET}[name]
    edit(spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")).write.parquet(f"{out}/{name}.parquet")


def test_requests_without_an_answer(spark, tmp_path):
    folder, out = write_landing(spark, str(tmp_path / "full")), str(tmp_path / "holes")
    second = F.to_date("fetched_at") == F.lit(DAY2)
    refused = F.when(second & (F.col("pool_id") == "p2"), "error").otherwise(F.col("status"))
    limit = F.from_json(F.lit('{"error_code": 429}'), schemas.TOKEN_MARKET["status"].dataType)
    limited = F.when(second & (F.col("address") == TOKENS["B"][0]), limit).otherwise(F.col("status"))
    change(spark, folder, "pool_feed", out, lambda df: df.union(df))
    change(spark, folder, "pool_points", out, lambda df: df.where(~(second & (F.col("pool_id") == "p1"))).withColumn("status", refused))
    change(spark, folder, "token_market", out, lambda df: df.where(~(second & (F.col("address") == TOKENS["A"][0]))).withColumn("status", limited))
    spark.read.parquet(f"{folder}/asset_platforms.parquet").write.parquet(f"{out}/asset_platforms.parquet")
    assert jobs.missing_responses(spark, folder).isEmpty()
    assert sorted(tuple(r)[1:] for r in jobs.missing_responses(spark, out).where(F.col("run_date") == F.lit(DAY2)).collect()) == [
        ("history", "", "p1", "none"), ("history", "", "p2", "refused"),
        ("tokens", "ethereum", TOKENS["A"][0], "none"), ("tokens", "ethereum", TOKENS["B"][0], "refused")]
    assert jobs.missing_responses(spark, out).where(F.col("run_date") == F.lit(DAY1)).isEmpty()


def test_a_failed_day_is_restored_once(spark, tmp_path, monkeypatch):
    folder, out = write_landing(spark, str(tmp_path / "full")), str(tmp_path / "failed")
    second = F.to_date("fetched_at") == F.lit(DAY2)
    # The second day's listing fails; its points tell of two pools with enough value, one of which was never kept for its symbol.
    values = {"p1": 7e6, "p7": 9e6}
    value = F.coalesce(*[F.when(second & (F.col("pool_id") == p), v) for p, v in values.items()], F.col("tvlUsd"))
    change(spark, folder, "pool_feed", out, lambda df: df.withColumn("status", F.when(second, "error").otherwise(F.col("status"))))
    change(spark, folder, "pool_points", out, lambda df: df.union(df.where("pool_id = 'p1'").withColumn("pool_id", F.lit("p7"))).withColumn("tvlUsd", value))
    change(spark, folder, "token_market", out, lambda df: df)
    spark.read.parquet(f"{folder}/asset_platforms.parquet").write.parquet(f"{out}/asset_platforms.parquet")
    landing, wh = Landing(spark, out), Warehouse(spark, str(tmp_path / "warehouse"))
    daily.load_and_score(landing, wh, DAY1)
    tables = [("dds", t) for t in ("pools", "reward_tokens", "pools_rewtokens_rel", "chains", "projects", "stable_symbols")]

    def stored() -> dict:
        return {t: sorted(map(str, wh.read(*t).collect())) for t in tables}

    before = stored()
    # Stopped before the snapshots are stored.
    with monkeypatch.context() as patch:
        patch.setattr(recovery, "run_together", lambda *_: 1 / 0)
        try:
            recovery.restore_failed_days(landing, wh)
        except ZeroDivisionError:
            pass
    assert stored() == before
    restored = recovery.restore_failed_days(landing, wh).collect()
    assert [(r.pool_id, r.date_, r.listed_on, r.symbol, r.tvlusd, float(r.apy), float(r.apybase), float(r.apyreward)) for r in restored] == [
        ("p1", DAY2, DAY1, "USDC", 7_000_000, 10.1, 0.0, 10.1)]
    after = stored()
    assert {t[1]: len(after[t]) - len(before[t]) for t in tables} == {
        "pools": 1, "reward_tokens": 2, "pools_rewtokens_rel": 0, "chains": 0, "projects": 0, "stable_symbols": 0}
    assert all(set(before[t]) <= set(after[t]) for t in tables)
    recovery.restore_failed_days(landing, wh)
    assert stored() == after


def test_nothing_to_restore(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    assert recovery.restore_failed_days(Landing(spark, write_landing(spark, str(tmp_path / "full"))), wh).isEmpty()
