"""Tests for nearest neighbor search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rulescreen.llm import queries
from rulescreen.llm.neighbors import Search, nearest_neighbors
from rulescreen.llm.neighbors.cells import build_norm_ranges
from rulescreen.llm.neighbors.projection import Projection, chi_square_quantile
from rulescreen.llm.neighbors.shard import Shard
from tests.builders import make_df

SCHEMA = "vec_id bigint, embedding array<double>"


def check_and_compute_recall(results, vectors, query_ids, k):
    """Validate each query's ranks and scores, and return the mean recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        neighbors = sorted(tuple(row)[1:] for row in results if row[0] == query_id)
        ranks, ids, actual_scores = zip(*neighbors)
        assert ranks == tuple(range(1, k + 1))
        assert actual_scores == pytest.approx(scores[list(ids)], abs=1e-12)
        assert neighbors == sorted(neighbors, key=lambda hit: (-hit[2], hit[1]))
        hits += len(
            set(ids)
            & set(
                [
                    vec_id
                    for vec_id in np.argsort(-scores, kind="stable")
                    if vec_id != query_id
                ][:k]
            )
        )
    return hits / (k * len(query_ids))


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*args) for args in [(0.95, 1), (0.5, 2), (0.99, 10)]
    ]
    assert quantiles == pytest.approx([3.841459, 2 * math.log(2), 23.209251], abs=1e-6)


def test_search_visits_few_leaves_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(80, 32)).repeat(100, axis=0) + 0.1 * rng.normal(
        size=(8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = Shard.of(Projection.draw(32, 1, 10, 0.99, 0), np.arange(8000), vectors, 5)
    leaf_visits, verify = [], Shard._verify
    monkeypatch.setattr(
        Shard,
        "_verify",
        lambda *args: leaf_visits.append(len(args[2])) or verify(*args),
    )
    query_ids = np.arange(0, 8000, 100)
    query_indices, ids, scores = shard.search(
        query_ids, vectors[query_ids], np.full(80, -np.inf), 5
    )
    assert sum(leaf_visits) < 0.15 * len(query_ids) * shard.tree.leaves
    assert (
        check_and_compute_recall(
            list(zip(query_ids[query_indices], [1, 2, 3, 4, 5] * 80, ids, scores)),
            vectors,
            query_ids,
            5,
        )
        >= 0.95
    )


def test_norm_ranges_isolate_outliers_and_respect_range_limit():
    assert build_norm_ranges(
        [(1.0, 600), (0.999, 400), (3.0, 1), (2.0, 1)], 50, 16
    ) == {1.0: 1000, 3.0: 2}
    ranges = build_norm_ranges([(1.01**step, 1000) for step in range(500)], 50, 16)
    assert (4 < len(ranges) <= 16, sum(ranges.values()), max(ranges)) == (
        True,
        500_000,
        1.01**499,
    )


def test_norm_outlier_does_not_expand_search_radius_to_other_clusters(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(80, 32)).repeat(50, axis=0) + 0.1 * rng.normal(
        size=(4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 3
    candidate_count = spark.sparkContext.accumulator(0)
    verify = Shard._verify

    def counting_verify(
        shard, leaf, query_batch, query_points, squared_radii, lower_bounds
    ):
        leaf_points = shard.points[shard.offsets[leaf] : shard.offsets[leaf + 1]]
        candidate_count.add(
            int(
                (
                    ((query_points[:, None] - leaf_points) ** 2).sum(axis=2)
                    <= squared_radii[:, None]
                ).sum()
            )
        )
        return verify(
            shard, leaf, query_batch, query_points, squared_radii, lower_bounds
        )

    monkeypatch.setattr(Shard, "_verify", counting_verify)
    df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    results = nearest_neighbors(
        df.where("vec_id % 50 = 0"), df, 5, Search(shard_rows=500)
    ).collect()
    assert check_and_compute_recall(results, vectors, range(0, 4000, 50), 5) >= 0.95
    assert 0 < candidate_count.value < 0.05 * 80 * 4000


def test_recall_across_cells_shards_and_blocks_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 12)) * rng.uniform(0.2, 3, (900, 1))
    vectors[::3] = 1.5 * vectors[np.linalg.norm(vectors, axis=1).argmax()]
    df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    small_task_config = Search(shard_rows=150, block_queries=30)
    results = nearest_neighbors(
        df.where("vec_id % 20 = 0"), df, 8, small_task_config
    ).collect()
    assert check_and_compute_recall(results, vectors, range(0, 900, 20), 8) >= 0.95
    assert [row.neighbor_id for row in sorted(results) if row.query_id == 0] == list(
        range(3, 27, 3)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [math.inf]),
        (None, [1.0]),
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0, 3.0]),
    ]
    df = make_df(spark, valid_rows + invalid_rows, SCHEMA).withColumns(
        {"score": F.lit("old"), "id": F.lit(0)}
    )
    results = nearest_neighbors(df.where("vec_id NOT IN (2, 4)"), df, 20).collect()
    assert sorted(results) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, -1),
        (3, 1, 2, 4),
        (3, 2, 1, 2),
        (3, 3, 4, -2),
    ]


def test_empty_input_returns_no_neighbors(spark):
    df = make_df(spark, [], SCHEMA)
    assert nearest_neighbors(df, df, 3).collect() == []


def test_query_has_high_recall(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    assert table["vec_id"].to_pylist() == list(range(len(table)))
    results = queries.embedding_neighbors(spark, data_dir).collect()
    assert (
        check_and_compute_recall(
            results,
            np.array(table["embedding"].to_pylist()),
            range(0, len(table), 20),
            20,
        )
        >= 0.95
    )
