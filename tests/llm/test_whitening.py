"""Tests for rank-one updates and whitening against a dense eigendecomposition. All vectors are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rulescreen.llm import queries
from rulescreen.llm.storage import load_classifier, save_classifier
from rulescreen.llm.whitening import fit_whitening, identity_error, whiten
from rulescreen.llm.whitening.fitting import compute_spectrum
from rulescreen.llm.whitening.secular import add_rank_one, deflate
from rulescreen.llm.whitening.spectrum import Spectrum
from tests.builders import INF, NAN, make_df, write_table
from tests.llm.corpora import collect_sorted_by_id

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [NAN, 1.0, 2.0],
    [1.0, -INF, 2.0],
    [1e300, 1.0, 2.0],
    [1.0, 2.0],
]
EDGE_CASE_FLOAT_STRATEGY = st.sampled_from(
    [0.0, 1e-30, 1e-15, 1e-8, 1.0, 1 + 2e-16, 1 + 3e-15, 1 + 1e-12, 1e8]
) | st.floats(1e-3, 9)


def vectors(spark, rows, partitions=3):
    embeddings = rows.tolist() if isinstance(rows, np.ndarray) else rows
    return make_df(spark, enumerate(embeddings), VECTORS_SCHEMA).repartition(partitions)


def make_correlated_vectors(count, dimension, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, dimension)) @ rng.normal(size=(dimension, dimension))


def whiten_with_numpy(rows, components):
    centered = rows - rows.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centered.T @ centered / len(rows))
    top_variances = variances[::-1][:components]
    eigenvectors = eigenvectors[:, ::-1][:, :components]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(top_variances))]
    )
    return (
        centered @ eigenvectors / np.sqrt(top_variances),
        top_variances / variances.sum(),
    )


def assert_valid_eigendecomposition(eigenvalues, eigenvectors, matrix, tolerance=1e-13):
    assert (
        np.abs(eigenvectors * eigenvalues @ eigenvectors.T - matrix).max()
        <= tolerance * np.abs(matrix).max()
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
        <= tolerance
    )
    assert (np.diff(eigenvalues) >= 0).all()


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            EDGE_CASE_FLOAT_STRATEGY, EDGE_CASE_FLOAT_STRATEGY, st.sampled_from([-1, 1])
        ),
        min_size=1,
        max_size=12,
    )
)
def test_rank_one_update_is_accurate_for_equal_close_and_tiny_values(entries):
    poles, magnitudes, signs = map(np.array, zip(*sorted(entries)))
    update = magnitudes * signs
    assert_valid_eigendecomposition(
        *add_rank_one(poles, np.eye(len(poles)), update),
        np.diag(poles) + np.outer(update, update),
    )


def test_deflation_leaves_one_weight_per_distinct_pole():
    weights, _ = deflate(
        np.array([0, 0, 0, 0.5, 1]), np.array([0.3, 0, 0.4, 1e-20, 0.1]), np.eye(5)
    )
    assert np.abs(weights) == pytest.approx([0, 0, 0.5, 0, 0.1], abs=0)


@pytest.mark.parametrize("block_rows", [1, 7, 300])
def test_spectrum_is_independent_of_block_size(block_rows):
    rows = make_correlated_vectors(300, 12) + 50
    spectrum = Spectrum.empty(12)
    for start in range(0, len(rows), block_rows):
        spectrum = spectrum.with_rows(rows[start : start + block_rows])
    assert_valid_eigendecomposition(
        spectrum.values, spectrum.vectors, np.cov(rows.T, bias=True) * len(rows), 1e-12
    )


def test_partitions_with_different_means_merge_to_global_spectrum_before_refinement(
    spark,
):
    rows = make_correlated_vectors(700, 6) + np.arange(700)[:, None] / 50
    spectrum = compute_spectrum(
        vectors(spark, rows).repartitionByRange(70, "vec_id").select("embedding"), 6
    )
    assert spectrum.count == len(rows)
    assert_valid_eigendecomposition(
        spectrum.values, spectrum.vectors, np.cov(rows.T, bias=True) * len(rows), 1e-12
    )


@pytest.mark.parametrize(("components", "partitions"), [(3, 1), (3, 11), (None, 4)])
def test_whitening_matches_dense_reference_with_large_offset_and_duplicates(
    spark, components, partitions
):
    rows = np.concatenate([make_correlated_vectors(400, 24), np.ones((200, 24))]) + 1e6
    df = vectors(spark, rows, partitions)
    whitening, (expected, explained) = fit_whitening(df, components), whiten_with_numpy(
        rows, components
    )
    whitened = np.array(
        [row.whitened for row in collect_sorted_by_id(whiten(df, whitening), "vec_id")]
    )
    assert whitened == pytest.approx(expected, abs=1e-6)
    assert whitening.explained == pytest.approx(explained)
    assert identity_error(df, whitening) < 1e-9
    assert identity_error(vectors(spark, 2 * rows - 1e6), whitening) == pytest.approx(3)


def test_ignores_invalid_vectors_and_replaces_conflicting_columns(spark):
    rows = make_correlated_vectors(20, 3)
    df = vectors(spark, [*rows.tolist(), *INVALID_VECTORS]).withColumns(
        dict.fromkeys(("whitened", "size"), F.lit("old"))
    )
    result = collect_sorted_by_id(whiten(df, fit_whitening(df)), "vec_id")
    assert np.array([row.whitened for row in result[:20]]) == pytest.approx(
        whiten_with_numpy(rows, 3)[0]
    )
    assert [(row.whitened, row.size) for row in result[20:]] == [(None, "old")] * len(
        INVALID_VECTORS
    )


@pytest.mark.parametrize(
    ("rows", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[1.0, 2.0]], 0),
        ([[0.1, 0.7, 1e5 / 3]] * 50, 0),
        ([[1.0, 2.0, 3.0], [3.0, 2.0, 0.0]], 1),
        ([[1.0], [2.0], [4.0]], 1),
        (np.concatenate([np.eye(20), -np.eye(20)]), 8),
    ],
)
def test_drops_zero_variance_components_and_handles_equal_variances(
    spark, rows, components
):
    whitening = fit_whitening(vectors(spark, rows), 8)
    assert len(whitening.variances) == components
    assert identity_error(vectors(spark, rows), whitening) < 1e-12
    assert len(whiten(vectors(spark, rows), whitening).collect()) == len(rows)


def test_save_and_load_preserves_whitened_output(spark, tmp_path):
    df = vectors(spark, make_correlated_vectors(30, 4))
    save_classifier(spark, fitted := fit_whitening(df, 2), f"{tmp_path}/whitening.json")
    loaded = load_classifier(spark, f"{tmp_path}/whitening.json")
    assert collect_sorted_by_id(whiten(df, loaded), "vec_id") == collect_sorted_by_id(
        whiten(df, fitted), "vec_id"
    )


def test_query_matches_exact_integer_arithmetic_and_dense_eigendecomposition(
    spark, data_dir, tmp_path
):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    invalid_embeddings = [
        None,
        *(
            [invalid_value, *embeddings[0][1:]]
            for invalid_value in (None, NAN, INF, -1e30)
        ),
    ]
    write_table(
        tmp_path / "embeddings.parquet",
        enumerate(embeddings + invalid_embeddings),
        VECTORS_SCHEMA,
    )
    fixed_point = np.array(
        [
            [math.floor(1024 * entry) + 100_000 for entry in vector]
            for vector in embeddings
        ],
        object,
    )
    expected, explained = whiten_with_numpy(fixed_point.astype(float), 8)
    result = (
        queries.whitened_embeddings(spark, str(tmp_path))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    assert result.component.tolist() == list(range(1, 9)) * len(embeddings)
    assert set(result.n) == {len(embeddings)}
    assert (
        result.deviation.tolist()
        == ((len(embeddings) * fixed_point - fixed_point.sum(axis=0)) ** 2)
        .sum(axis=1)
        .repeat(8)
        .tolist()
    )
    assert result.whitened.to_numpy() == pytest.approx(expected.ravel(), abs=1e-9)
    assert result.explained.to_numpy() == pytest.approx(
        np.tile(explained, len(embeddings)), rel=1e-12
    )
    assert 0 < result.identity_error.max() == result.identity_error.min() < 1e-12


def test_query_handles_empty_input_and_int64_overflow_in_deviation(spark, tmp_path):
    write_table(tmp_path / "none" / "embeddings.parquet", [], VECTORS_SCHEMA)
    write_table(
        tmp_path / "huge" / "embeddings.parquet",
        [(1, [1e9]), (2, [-1e9])],
        VECTORS_SCHEMA,
    )
    assert queries.whitened_embeddings(spark, f"{tmp_path}/none").collect() == []
    overflow_rows = collect_sorted_by_id(
        queries.whitened_embeddings(spark, f"{tmp_path}/huge"), "vec_id"
    )
    assert [(row.deviation, round(row.whitened, 9)) for row in overflow_rows] == [
        (None, 1),
        (None, -1),
    ]
