"""Changing stored rows, stopped replacements, incremental history, compaction and resumed backfills."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from tests.golden import DAY1, DAY2, write_landing
from yieldlens.jobs.common import fresh_warehouse
from yieldlens.jobs.maintenance import table_sizes
from yieldlens.plans import daily, maintenance
from yieldlens.sources import schemas
from yieldlens.sources.landed import Landing
from yieldlens.sources.warehouse import EXTRA_TABLES, TABLES, Warehouse

DAYS = [DAY2 + dt.timedelta(days=n) for n in range(5)]


def rows(wh: Warehouse, layer: str, name: str) -> list[str]:
    return sorted(map(str, wh.read(layer, name).collect()))


def history(spark, *days: tuple) -> "DataFrame":
    schema = "pool_id string, date_ date, tvlusd long, apy decimal(8,5), apybase decimal(8,5), apyreward decimal(8,5)"
    return spark.createDataFrame([(p, d, t, None, None, None) for p, d, t in days], schema)


def test_update_changes_only_the_given_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    march, april = dt.date(2024, 3, 5), dt.date(2024, 4, 5)
    wh.append("dds", "pool_daily_history", history(spark, ("a", march, 1), ("b", march, 2), ("a", april, 3)))
    april_files = {r.path for r in wh.files("dds", "pool_daily_history").where(F.col("partition") == F.lit(dt.date(2024, 4, 1))).collect()}
    wh.update("dds", "pool_daily_history", history(spark, ("a", march, 10), ("new", march, 9)), ["pool_id", "date_"])
    found = {(r.pool_id, r.date_): r.tvlusd for r in wh.read("dds", "pool_daily_history").collect()}
    assert found == {("a", march): 10, ("b", march): 2, ("a", april): 3}
    assert april_files <= {r.path for r in wh.files("dds", "pool_daily_history").collect()}
    wh.update("dds", "pool_daily_history", history(spark).limit(0), ["pool_id", "date_"])
    assert wh.count("dds", "pool_daily_history") == 3


class Stopped(Exception):
    """Stands for a lost driver."""


@pytest.mark.parametrize("table", [("dds", "pool_daily_history"), ("dds", "pools_rewtokens_rel")])
@pytest.mark.parametrize("stop_at", ["before the new rows are complete", "before they are in place", "half-way into the table"])
def test_a_stopped_replacement_loses_nothing(spark, tmp_path, monkeypatch, table, stop_at):
    wh, day = Warehouse(spark, str(tmp_path)), dt.date(2024, 3, 5)
    old, new = ((history(spark, ("a", day, 1), ("b", day, 2)), history(spark, ("a", day, 7), ("b", day, 8))) if table[1] == "pool_daily_history" else
                [spark.createDataFrame([(p, x) for p in "ab"], "pool_id string, rew_token_addr string") for x in ("0x1", "0x2")])
    wh.append(*table, old)
    before = rows(wh, *table)
    write, writes = Warehouse._write, []

    def stopping(self, df, layer, name, path, mode, only_own_partitions=False):
        writes.append(path)
        if len(writes) == 1 and stop_at == "before the new rows are complete" or len(writes) == 2 and stop_at == "before they are in place":
            raise Stopped
        if len(writes) == 2 and stop_at == "half-way into the table":
            write(self, df.limit(1), layer, name, path, mode, only_own_partitions)
            raise Stopped
        write(self, df, layer, name, path, mode, only_own_partitions)

    monkeypatch.setattr(Warehouse, "_write", stopping)
    with pytest.raises(Stopped):
        wh.replace(*table, new)
    monkeypatch.undo()
    after = before if stop_at == "before the new rows are complete" else rows_of(wh, table, new)
    assert rows(wh, *table) == after
    wh.append(*table, new.limit(0))
    assert rows(wh, *table) == after == sorted(map(str, wh._stored(*table, wh.path(*table)).select(*wh.schema(*table).fieldNames()).collect()))


def rows_of(wh: Warehouse, table: tuple[str, str], df) -> list[str]:
    return sorted(map(str, df.select(*wh.schema(*table).fieldNames()).collect()))


def test_compaction_merges_files_and_keeps_rows(spark, tmp_path):
    landing = Landing(spark, write_landing(spark, str(tmp_path / "landing"), DAYS[:3]))
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    for day in DAYS[:3]:
        daily.load_and_score(landing, wh, day)
    for pool in "xyz":
        wh.append("dds", "pool_daily_history", history(spark, (pool, DAYS[0], 1)))
    tables = [t for t in [*TABLES, *EXTRA_TABLES] if wh.exists(*t)]
    before, sizes = {t: rows(wh, *t) for t in tables}, {r.table_name: r.files for r in table_sizes(wh).collect()}
    maintenance.compact(wh)
    assert {t: rows(wh, *t) for t in tables} == before
    after = {r.table_name: r.files for r in table_sizes(wh).collect()}
    assert all(after[t] <= n for t, n in sizes.items()) and sum(after.values()) < sum(sizes.values()) / 2
    assert after["dds.pools"] == 3 and after["dds.pools_rewtokens_rel"] == 1
    paths = {r.path for t in tables for r in wh.files(*t).collect()}
    maintenance.compact(wh)
    assert {r.path for t in tables for r in wh.files(*t).collect()} == paths


def test_corrected_history(spark, tmp_path):
    folder, later = str(tmp_path), DAY1 + dt.timedelta(days=9)
    write_landing(spark, folder, [DAY1])
    wh = fresh_warehouse(spark)
    daily.load_and_score(Landing(spark, folder), wh, DAY1)
    stored = rows(wh, "dds", "pool_daily_history")
    at = f"{DAY1.isoformat()}T00:00:00.000Z"
    when = dt.datetime.combine(later, dt.time(3))
    # Made-up landings: p3's day revised twice, p1's landed again unchanged, p5's too large to store, and a day that no run stored.
    revised = [("p3", when, "success", at, 7.0, 0.5, None, None), ("p3", when + dt.timedelta(hours=1), "success", at, 8.4, 0.5, 0.2, None),
               ("p1", when, "success", at, 100_000.0, 10.0, None, None), ("p5", when, "success", at, 5.0, 2000.0, None, None),
               ("p3", when, "success", "2020-01-01T00:00:00.000Z", 5.0, 1.0, None, None)]
    spark.createDataFrame(revised + revised[:1], schemas.POOL_POINTS).write.parquet(f"{folder}/pool_points-revised.parquet")
    for since in (later + dt.timedelta(days=1), later):
        changes = maintenance.correct_history(Landing(spark, folder), wh, since).collect()
        assert len(changes) == (since == later)
    changed = changes[0].asDict()
    assert {k: changed[k] for k in ("pool_id", "date_", "old_tvlusd", "tvlusd")} == {"pool_id": "p3", "date_": DAY1, "old_tvlusd": 1000, "tvlusd": 8}
    assert [float(changed[k]) for k in ("old_apy", "apy", "old_apybase", "apybase", "old_apyreward", "apyreward")] == [0.1, 0.5, 0.0, 0.2, 0.1, 0.0]
    kept = rows(wh, "dds", "pool_daily_history")
    assert len(kept) == len(stored) and len(set(kept) - set(stored)) == 1
    assert maintenance.correct_history(Landing(spark, folder), wh).isEmpty()


def test_pools_kept_again_get_what_they_missed(spark, tmp_path):
    folder = write_landing(spark, str(tmp_path / "all"), DAYS[:3])
    # p3 is not listed on the second day, on which its point landed.
    feed = spark.read.parquet(f"{folder}/pool_feed.parquet").where(~((F.col("pool") == "p3") & (F.to_date("fetched_at") == F.lit(DAYS[1]))))
    for name in ("pool_points", "token_market", "asset_platforms"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(str(tmp_path / "some" / f"{name}.parquet"))
    feed.write.parquet(str(tmp_path / "some" / "pool_feed.parquet"))
    late = [("p3", dt.datetime.combine(DAYS[1], dt.time(5)), "success", f"{DAYS[1].isoformat()} 00:00:00", 5.0, 1.0, None, None)]
    spark.createDataFrame(late, schemas.POOL_POINTS).write.parquet(str(tmp_path / "some" / "pool_points-late.parquet"))
    landing, daily_runs, together = Landing(spark, str(tmp_path / "some")), fresh_warehouse(spark), fresh_warehouse(spark)
    for day in DAYS[:3]:
        daily.load_and_score(landing, daily_runs, day)
    daily.load_days(landing, together, None, DAYS[2])
    found = rows(daily_runs, "dds", "pool_daily_history")
    assert found == rows(together, "dds", "pool_daily_history") and any("p3" in r and str(DAYS[1].day) in r and "tvlusd=5" in r for r in found)


def test_a_backfill_stopped_in_its_third_group_starts_again_there(spark, tmp_path, monkeypatch):
    landing = Landing(spark, write_landing(spark, str(tmp_path), DAYS))
    whole, stopped = fresh_warehouse(spark), fresh_warehouse(spark)
    daily.load_days(landing, whole, None, DAYS[-1], group_days=2)
    log, groups = daily.log_run, []

    def logging(wh, *days):
        groups.append(days)
        if len(groups) == 3:
            raise Stopped
        log(wh, *days)

    monkeypatch.setattr(daily, "log_run", logging)
    with pytest.raises(Stopped):
        daily.load_days(landing, stopped, None, DAYS[-1], group_days=2)
    assert daily.applied_days(stopped) == set(DAYS[:4])
    outcomes = daily.load_days(landing, stopped, None, DAYS[-1], group_days=2)
    assert [o for _, o in outcomes] == ["already_applied"] * 4 + ["applied"] and groups[3] == (DAYS[4],)
    for table in [t for t in TABLES if t[0] == "dds"] + [("dds", "pool_daily_history")]:
        assert rows(stopped, *table) == rows(whole, *table), table


def test_tables_are_merged_side_by_side(monkeypatch):
    class TwoTables:
        def exists(self, layer, name):
            return (layer, name) in (("dds", "pools"), ("dds", "chains"))

    both = threading.Barrier(2)
    monkeypatch.setattr(maintenance, "_compact_table", lambda *table: both.wait(timeout=10))
    maintenance.compact(TwoTables())
    assert not both.broken
