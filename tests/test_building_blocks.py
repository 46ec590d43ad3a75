"""Tests for ranking, salted join and graph operators against plain Python results."""

import random
from collections import Counter

import pytest

from rulescreen.operators import ranking
from rulescreen.operators.graphs import connected_components, find_roots
from rulescreen.operators.keyed import salted_join
from tests.builders import INF, make_df

SCORES_SCHEMA = "batch int, branch string, score double"


def test_ranking_puts_infinity_first_nulls_last_and_ignores_float_noise(spark):
    rows = [
        (1, "null", None),
        (1, "b", 2 + 1e-9),
        (1, "a", 2.0),
        (1, "B", 2.0),
        (1, "inf", INF),
        (1, "low", -INF),
    ]
    ranked_df = ranking.top_branches(
        make_df(spark, rows, SCORES_SCHEMA), "score", 6
    ).orderBy("rank")
    assert [row.branch for row in ranked_df.collect()] == [
        "inf",
        "B",
        "a",
        "b",
        "low",
        "null",
    ]


@pytest.mark.parametrize("top_n", [7, 26_000])
def test_top_branches_handles_small_and_large_top_n(spark, top_n):
    scores_df = spark.range(90_000).selectExpr(
        "int(id < 10) AS batch", "string(id) AS branch", "double(-id) AS score"
    )
    ranked_df = ranking.top_branches(scores_df, "score", top_n, ["batch"]).where(
        "batch = 0"
    )
    assert tuple(
        ranked_df.selectExpr("count(*)", "every(rank = -score - 9)").first()
    ) == (top_n, True)


def test_tie_bounds_are_consistent_across_partitions_and_blocks(spark):
    scores_df = spark.range(150_000).selectExpr(
        "int(id < 100) AS batch",
        "string(id) AS branch",
        "double(if(id BETWEEN 5000 AND 144999, 5000, id)) AS score",
    )
    bounds_df = ranking.with_tie_bounds(scores_df, "score", ["batch"]).where(
        "score IN (99, 100, 5000, 149999)"
    )
    assert sorted(
        bounds_df.groupBy("score", "first_tied", "last_tied", "total").count().collect()
    ) == [
        (99, 1, 1, 100, 1),
        (100, 149_900, 149_900, 149_900, 1),
        (5000, 5001, 145_000, 149_900, 140_000),
        (149_999, 1, 1, 149_900, 1),
    ]


def test_salted_join_returns_all_matches_and_spreads_hot_key_across_partitions(spark):
    large_df = spark.range(20_000).selectExpr(
        "if(id < 19000, 0, id) AS key", "id AS member"
    )
    small_df = spark.range(30).selectExpr(
        "if(id < 20, 0, 19000 + id) AS key", "id AS partner"
    )
    joined = (
        salted_join(large_df, small_df, ["key"], "member")
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
    )
    assert (
        joined.num_rows
        == joined.group_by(["member", "partner"]).aggregate([]).num_rows
        == 19_000 * 20 + 10
    )
    assert max(Counter(joined["task"].to_pylist()).values()) < joined.num_rows / 3


def test_find_roots_resolves_long_paths(spark):
    pointers_df = spark.range(100_001).selectExpr(
        "id AS node", "if(id = 100000, id, greatest(id - 1, 0)) AS target"
    )
    expected = [*((node, 0, node) for node in range(100_000)), (100_000, 100_000, 0)]
    assert sorted(find_roots(pointers_df).collect()) == expected


@pytest.mark.parametrize("edges_per_task", [0, 30, 1000])
def test_connected_components_labels_chains_with_random_node_ids(spark, edges_per_task):
    nodes = random.Random(2).sample(range(1000), 60)
    chains = [nodes[:40], nodes[40:58], nodes[58:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    labels_df = connected_components(
        make_df(spark, edges + edges[:3], "node bigint, other bigint"), edges_per_task
    )
    assert dict(labels_df.collect()) == {
        node: min(chain) for chain in chains for node in chain
    }
