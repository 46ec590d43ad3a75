"""Tests for sketches, hashing and resampling against exact or brute-force results."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators import signal_sets, similarity, store_audits
from rulescreen.queries import daily_store, statistics
from tests.builders import day, make_df
from tests.compare import back_returns, run_reference_query, run_sql


def test_approx_quantiles_have_rank_error_within_one_percent(spark, any_dir):
    factors = (
        run_reference_query("compact_daily_store", any_dir)
        .to_pandas()
        .query("factor == factor and factor != 1")
    )
    by_month = dict(
        list(factors.factor.groupby(factors.trade_date.astype(str).str[:7]))
    )
    estimates = daily_store.approx_return_quantiles(spark, any_dir).collect()
    assert {row.month_year: row.observations for row in estimates} == {
        month: len(v) for month, v in by_month.items()
    }
    for row in estimates:
        assert list(row[2:]) == sorted(row[2:])
        for name, level in store_audits.QUANTILES.items():
            values = by_month[row.month_year]
            assert (values < row[name]).sum() <= (level + 0.01) * len(values) + 1
            assert (values <= row[name]).sum() >= (level - 0.01) * len(values) - 1


def test_active_branch_counts_are_exact_at_low_cardinality(spark, any_dir):
    exact_sql = """SELECT span, count(*), count(DISTINCT branch), count(DISTINCT branch) FILTER (condition_met = 1)
        FROM daily_returns, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS spans(span)
        GROUP BY span"""
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_sql, any_dir).to_pylist()
    )
    assert (
        sorted(daily_store.approx_active_branches(spark, any_dir).collect()) == expected
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    daily_df = spark.range(200_000).selectExpr(
        "string(id) AS branch",
        "DATE'2024-01-01' + int(id div 4000) AS trade_date",
        "int(id < 50000) AS condition_met",
    )
    estimates, estimates_with_duplicates = (
        {
            row.span: row[2:]
            for row in store_audits.estimate_active_branches(df).collect()
        }
        for df in (daily_df, daily_df.union(daily_df.limit(70_000)).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert estimates["all"] == pytest.approx((200_000, 50_000), rel=0.05)
    assert estimates["2024-02"][1] == 0


def test_nearest_neighbors_are_valid_candidates_with_high_recall(spark, any_dir):
    overlaps = run_reference_query("signal_overlaps", any_dir).to_pylist()
    jaccard_scores = defaultdict(dict)
    for pair in overlaps:
        if not pair["same_signal"]:
            jaccard_scores[pair["branch"]][pair["other"]] = (
                pair["both_days"] / pair["either_days"]
            )
    neighbors = daily_store.nearest_twin_branch(spark, any_dir).collect()
    assert sorted(row.branch for row in neighbors) == sorted(
        {pair["branch"] for pair in overlaps}
    )
    for row in neighbors:
        assert row.similarity == jaccard_scores[row.branch].get(row.twin)
        assert row.twin is None or row.similarity >= 0.7
    max_scores = {
        branch: max(scores.values())
        for branch, scores in jaccard_scores.items()
        if scores
    }
    hits = [
        (row.similarity or 0) >= max_scores[row.branch] - 0.1
        for row in neighbors
        if max_scores.get(row.branch, 0) >= 0.8
    ]
    assert hits
    assert sum(hits) >= int(0.95 * len(hits))


@pytest.fixture
def compared(monkeypatch):
    """Count the candidate pairs of signal sets compared day by day, keyed by the number of sets searched."""
    pair_counts = defaultdict(int)
    similar_pairs = signal_sets.similar_pairs

    def spy_on_similar_pairs(pairs, sets, threshold):
        pair_counts[sets.count()] += pairs.select("node", "other").distinct().count()
        return similar_pairs(pairs, sets, threshold)

    monkeypatch.setattr(signal_sets, "similar_pairs", spy_on_similar_pairs)
    return pair_counts


def test_near_duplicates_in_dense_sets_are_found_with_subquadratic_comparisons(
    spark, compared
):
    # Synthetic rules that fire on 85% of days. Each shares random draws with one other rule, giving a similarity of 0.87.
    random_expr = "if(pmod(hash(rule div 2, day, 1), 100) < 55, hash(rule div 2, day, 2), hash(rule, day, 3))"
    columns = aliased_exprs(
        branch="concat('rsi-2-T', rule, '-<-80-1-B')",
        trade_date="date_from_unix_date(day)",
    )
    for num_rules in (300, 600):
        days_df = spark.range(num_rules * 800).select(
            *aliased_exprs(rule="id div 800", day="int(id % 800)")
        )
        neighbors_df = similarity.find_near_duplicates(
            days_df.select(
                *columns,
                *aliased_exprs(condition_met=f"int(pmod({random_expr}, 100) < 85)"),
            )
        )
        assert neighbors_df.where("similarity > 0.82").count() >= 0.95 * num_rules
    assert compared[600] < 3.3 * compared[300]
    assert compared[600] < 0.3 * 600**2


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(3, 4)])
def test_clusters_near_threshold_match_all_pairs_comparison(spark, threshold):
    rng, days_by_branch = np.random.default_rng(4), {}
    for size in (1, 4, 9, 10, 19, 45, 90, 200):
        base_days = rng.choice(400, size, replace=False)
        for variant in range(30):
            num_dropped, num_added = rng.integers(0, 2 + size * (1 - threshold) // 1, 2)
            days = {
                *rng.permutation(base_days)[num_dropped:],
                *rng.choice(400, num_added),
            }
            days_by_branch[f"rsi-{size}-AAA-<-{variant}-1-BBB"] = days or {0}
    assert_exact_clusters(spark, days_by_branch, threshold)


def test_dense_sets_are_clustered_exactly_with_subquadratic_comparisons(
    spark, compared
):
    rng = np.random.default_rng(5)
    for num_rules in (200, 800):
        # Synthetic rules that fire on 342 of 400 days, in pairs with similarity exactly at or just below the threshold.
        days_by_branch = {}
        for pair_index in range(num_rules // 2):
            days = rng.permutation(400).tolist()
            num_swapped = 18 + pair_index % 2
            days_by_branch[f"rsi-2-AAA-<-{pair_index}-1-BBB"] = set(days[:342])
            days_by_branch[f"rsi-3-AAA-<-{pair_index}-1-BBB"] = set(
                days[num_swapped : 342 + num_swapped]
            )
        assert_exact_clusters(spark, days_by_branch, Fraction(9, 10))
    assert compared[800] < 9 * compared[200]
    assert compared[800] < 0.4 * 800 * 799 / 2


def assert_exact_clusters(spark, days_by_branch, threshold):
    clusters = {branch: {branch} for branch in days_by_branch}
    for (branch, days), (other, other_days) in combinations(days_by_branch.items(), 2):
        intersection_size = len(days & other_days)
        if intersection_size >= threshold * (
            len(days) + len(other_days) - intersection_size
        ):
            merged = clusters[branch] | clusters[other]
            clusters |= dict.fromkeys(merged, merged)

    rows = [
        (branch, day(int(offset)), 1)
        for branch, days in days_by_branch.items()
        for offset in days
    ]
    compacted_df = make_df(
        spark, rows, "branch string, trade_date date, condition_met int"
    )
    actual_df = similarity.find_signal_families(compacted_df, threshold)
    assert sorted(actual_df.collect()) == sorted(
        (branch, min(cluster), len(cluster)) for branch, cluster in clusters.items()
    )


def test_bootstrap_intervals_match_percentiles_and_are_deterministic(spark, any_dir):
    returns = back_returns(any_dir)
    intervals = sorted(statistics.bootstrap_mean_return(spark, any_dir).collect())
    assert [row.branch for row in intervals] == sorted(returns.index)
    resample_indices = np.random.default_rng(99).integers(
        0, returns.shape[1], (20_000, returns.shape[1])
    )
    for row in intervals:
        series = returns.loc[row.branch].to_numpy()
        p03, p07, p93, p97 = np.percentile(
            series[resample_indices].mean(axis=1), [3, 7, 93, 97]
        )
        assert row.mean_gross == pytest.approx(series.mean(), abs=1e-12)
        assert p03 - 1e-12 <= row.lower_gross <= p07 + 1e-12
        assert p93 - 1e-12 <= row.upper_gross <= p97 + 1e-12
        assert np.ptp(series) > 0 or row[1:] == (series[0],) * 3
    assert (
        sorted(statistics.bootstrap_mean_return(spark, any_dir).collect()) == intervals
    )


def test_data_snooping_p_values_match_independent_simulation(spark, any_dir):
    returns = back_returns(any_dir)
    centered = returns.sub(returns.mean(axis=1), axis=0).to_numpy()
    rng = np.random.default_rng(7)
    null_distribution = np.array(
        [
            rng.choice(centered, centered.shape[1], axis=1).mean(axis=1).max()
            for _ in range(10_000)
        ]
    )
    results = sorted(
        statistics.data_snooping_test(spark, any_dir).collect(),
        key=lambda row: row.mean_gross,
    )
    assert sorted(row.branch for row in results) == sorted(returns.index)
    p_values = [row.adjusted_p for row in results]
    assert p_values == sorted(p_values, reverse=True)
    assert p_values == pytest.approx(
        [(null_distribution >= row.mean_gross - 1).mean() for row in results], abs=0.03
    )
