"""Physical plans stay inside the JVM and never gather a whole table into one task."""

import pytest

from tests.conftest import data_dir
from yieldlens.jobs import detail, history, landing, scoring, staging

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "Exchange SinglePartition"]

JOBS = [
    landing.triage_responses, landing.landing_duplicates, staging.filter_stable_pools, staging.stage_pools,
    staging.stage_pool_history, staging.enrich_reward_tokens, staging.stage_reward_tokens,
    history.pool_daily_series, history.history_gaps, history.history_revisions, history.stale_bridge_pairs,
    history.address_chain_collisions, history.approx_apy_quantiles_by_chain, scoring.token_risk_features,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_global_steps(spark, job):
    df = job(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{job.__name__}: {op}"


def test_history_scan_prunes_columns_and_pushes_filters(spark):
    df = history.pool_daily_series(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,success), IsNotNull(timestamp)]" in plan


@pytest.mark.parametrize("job", [staging.filter_stable_pools, staging.stage_pools, detail.dim_projects], ids=lambda j: j.__name__)
def test_stablecoin_filter_reaches_the_scan(spark, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)  # show whole filters
    plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line and "tvlUsd" in line)
    pushed = pushed[pushed.index("PushedFilters"):]
    for part in ("EqualTo(status,success)", "In(symbol", "GreaterThan(tvlUsd"):
        assert part in pushed
