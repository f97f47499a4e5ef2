"""Run-level jobs on the small landing folder: rerun laws, resumable backfill, layers."""

import datetime as dt

import pytest

from tests.golden import DAY1, DAY2, write_landing
from yieldlens.jobs import detail, runs
from yieldlens.jobs.common import fresh_warehouse, landing
from yieldlens.plans import daily, staging
from yieldlens.sources.warehouse import TABLES


@pytest.fixture(scope="module")
def landing_dir(spark, tmp_path_factory):
    return write_landing(spark, str(tmp_path_factory.mktemp("landing")))


def test_backfill_resumes(spark, landing_dir):
    rows = [(r["run_date"], r["outcome"], r["pass"]) for r in
            runs.backfill_daily_runs(spark, landing_dir, start=DAY1).collect()]
    assert rows == [(DAY1, "applied", 1), (DAY2, "applied", 1),
                    (DAY1, "already_applied", 2), (DAY2, "already_applied", 2)]


def test_backfill_covers_all_landed_days_by_default(spark, tmp_path):
    days = [DAY2 + dt.timedelta(days=n) for n in (0, 5, 9)]
    folder = write_landing(spark, str(tmp_path), days)
    rows = runs.backfill_daily_runs(spark, folder).collect()
    assert [r["run_date"] for r in rows if r["pass"] == 1 and r["outcome"] == "applied"] == days


@pytest.mark.parametrize("grain", ["pool", "snapshot"])
def test_backfill_equals_daily_runs_in_order(spark, landing_dir, grain):
    land, one, many = landing(spark, landing_dir), fresh_warehouse(spark), fresh_warehouse(spark)
    for day in (DAY1, DAY2):
        daily.load_and_score(land, one, day, history_grain=grain)
    daily.load_days(land, many, DAY1, DAY2, grain)
    for layer, name in [k for k in TABLES if k[0] == "dds"] + [("dds", "pool_daily_history"), ("audit", "rejected_rows")]:
        rows = [sorted(map(str, wh.read(layer, name).collect())) for wh in (one, many)]
        assert rows[0] == rows[1], name


def test_points_that_land_after_the_staged_days_are_left_for_later(spark, landing_dir):
    staged = staging.stage_days(landing(spark, landing_dir), [DAY1])
    try:
        landed = {r["landed"] for r in staged.cached[-1].select("landed").distinct().collect()}
        assert landed and max(landed) <= DAY1
    finally:
        staged.release()


def test_create_layers_keeps_rows(spark, landing_dir):
    rows = {(r["layer"], r["table_name"]): r["rows"] for r in detail.create_layers(spark, landing_dir).collect()}
    assert len(rows) == 11
    assert rows[("stg", "pools")] == 5
    assert rows[("dds", "pools")] == 0
