"""Jobs without one exact answer, checked against brute force on the landed tables."""

import math
from collections import defaultdict

import pytest

from tests.compare import duckdb_rows
from tests.conftest import data_dir
from yieldlens.jobs import history, scoring, staging


@pytest.fixture(scope="module")
def landing_dir():
    return data_dir("sf0.01")


def _rank_ok(sorted_values, x, p, slack):
    n = len(sorted_values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == x]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_feature_quantiles_are_within_rank_bounds(spark, landing_dir):
    features = defaultdict(list)
    for r in scoring.token_risk_features(spark, landing_dir).collect():
        features[r["feature"]].append(r["x"])
    rows = scoring.approx_feature_quantiles(spark, landing_dir).collect()
    assert len(rows) == 5 * len(features)
    for r in rows:
        values = sorted(features[r["feature"]])
        assert _rank_ok(values, r["x"], r["p"], max(1, 0.01 * len(values)))


def test_apy_quantiles_are_within_rank_bounds(spark, landing_dir):
    groups = defaultdict(list)
    for r in staging.filter_stable_pools(spark, landing_dir).collect():
        groups[(r["run_date"], r["chain"])].append(r["apy"])
    rows = history.approx_apy_quantiles_by_chain(spark, landing_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[(r["run_date"], r["chain"])])
        slack = max(1, 0.01 * len(values))
        assert _rank_ok(values, r["apy_p50"], 0.5, slack) and _rank_ok(values, r["apy_p90"], 0.9, slack)


def test_distinct_tokens_within_five_percent(spark, landing_dir):
    _, exact = duckdb_rows("""
        SELECT CAST(fetched_at AS DATE) AS run_date, chain, count(DISTINCT t) AS n
        FROM (SELECT DISTINCT * FROM pool_feed
              WHERE status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
                AND apy IS NOT NULL AND apy <> 0), unnest(rewardTokens) AS u(t)
        WHERE t IS NOT NULL GROUP BY ALL""", landing_dir)
    exact = {(d, c): n for d, c, n in exact}
    got = {(r["run_date"], r["chain"]): r["n_tokens"]
           for r in history.approx_distinct_reward_tokens(spark, landing_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= max(0.05 * exact[k], 0.5) for k in exact)


def test_learned_assignments_are_sound(spark, landing_dir):
    rows = scoring.token_cluster_assignments_learned(spark, landing_dir).collect()
    features = {(r["contract_addr"], r["date_"], r["feature"]): r for r in rows}
    x_of = {(r["contract_addr"], r["date_"], r["feature"]): r["x"]
            for r in scoring.token_risk_features(spark, landing_dir).collect()}
    assert set(features) == set(x_of)
    by_feature = defaultdict(list)
    for key, r in features.items():
        by_feature[key[2]].append((x_of[key], r["cluster"], r["rating"]))
    for feature, items in by_feature.items():
        labels = {c for _, c, _ in items}
        assert len(labels) <= 5
        label_of_x = {}
        for x, c, _ in items:
            assert label_of_x.setdefault(x, c) == c
        means = {c: sum(x for x, cc, _ in items if cc == c) / sum(1 for _, cc, _ in items if cc == c) for c in labels}
        ranges = sorted((min(x for x, cc, _ in items if cc == c), max(x for x, cc, _ in items if cc == c))
                        for c in labels)
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
        for x, c, _ in items:
            own = abs(x - means[c])
            assert all(own <= abs(x - m) * (1 + 1e-9) + 1e-12 for m in means.values())
        ratings = {c: r for _, c, r in items}
        assert sorted(ratings.values()) == list(range(1, len(labels) + 1))
