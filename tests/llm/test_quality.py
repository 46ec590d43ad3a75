"""Tests for the quality classifier: document statistics, gradient-boosted trees and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rulescreen.llm import queries
from rulescreen.llm.quality import Boosting, score_quality, train_quality_classifier
from rulescreen.llm.quality.boosting import fit_forest
from rulescreen.llm.quality.statistics import document_statistics
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_vocabulary,
    make_random_text,
)


def test_statistics_match_hand_computed_values():
    statistics = document_statistics(pa.array([None, "Go on.\ngo on.\n## 12", ""]))
    expected = {
        "words": 6,
        "lines": 3,
        "digit_bytes": 2 / 19,
        "symbol_bytes": 2 / 19,
        "mean_word_size": 14 / 6,
        "capitalized_words": 1 / 6,
        "words_closed_by_a_sign": 3 / 6,
        "distinct_words": 4 / 6,
        "commonest_word": 2 / 6,
        "repeated_phrases": 0,
        "repeated_lines": 1 / 3,
        "lines_closed_by_a_period": 2 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[0] or values[2] for values in statistics.values())


def test_forest_learns_feature_interaction_and_matches_per_row_traversal():
    matrix = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((matrix[:, 0] > 0.3) ^ (matrix[:, 1] > -0.2)).astype(int)
    forest = fit_forest(matrix[:2000], labels[:2000], Boosting(trees=30, depth=3))
    assert np.mean((forest.probabilities(matrix[2000:]) >= 0.5) == labels[2000:]) > 0.97

    def predict_by_traversal(row):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaf_values
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probabilities(matrix[:50]) == pytest.approx(
        [predict_by_traversal(row) for row in matrix[:50]]
    )


def test_histogram_splits_match_exhaustive_split_search():
    rng = np.random.default_rng(1)
    settings = Boosting(trees=5, depth=3, min_leaf_rows=20)
    matrix = rng.integers(0, 8, (600, 3)).astype(float)
    labels = (matrix[:, 0] * matrix[:, 1] + rng.normal(0, 8, 600) > 12).astype(int)

    def grow_tree(mask, depth):
        def score_node(node_mask):
            return gradients[node_mask].sum() ** 2 / (
                hessians[node_mask].sum() + settings.penalty
            )

        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in matrix.T
            for threshold in range(7)
        ]
        valid_splits = [
            split
            for split in splits
            if depth and min(map(np.sum, split)) >= settings.min_leaf_rows
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if sum(map(score_node, best_split)) > score_node(mask):
            return sum(grow_tree(child_mask, depth - 1) for child_mask in best_split)
        return mask * gradients[mask].sum() / (hessians[mask].sum() + settings.penalty)

    margins = np.full(600, np.log((labels.sum() + 1) / (601 - labels.sum())))
    for _ in range(settings.trees):
        predicted = 1 / (1 + np.exp(-margins))
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        margins = margins + settings.learning_rate * grow_tree(
            np.ones(600, bool), settings.depth
        )
    assert fit_forest(matrix, labels, settings).probabilities(matrix) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_separates_clean_from_corrupted_texts_and_handles_edge_cases(spark):
    rng = random.Random(0)
    vocabulary = make_vocabulary(300)
    clean = [make_random_text(rng, vocabulary, rng.randint(20, 90)) for _ in range(60)]
    # Deliberately corrupted texts serve as synthetic negative examples.
    corrupted = [text.replace(" ", " | ") for text in clean[:30]] + [
        text.upper().replace(" ", "!! ") for text in clean[30:]
    ]
    df = documents(spark, [*clean, *corrupted, *EDGE_CASE_TEXTS]).withColumns(
        {"is_good": F.lit("old"), "labels": F.lit(7)}
    )
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id < 60)) for doc_id in range(0, 120, 2)],
        "doc_id bigint, quality int",
    )
    scored = collect_sorted_by_id(
        score_quality(df.union(df), train_quality_classifier(df.union(df), labels_df))
    )
    assert scored[::2] == scored[1::2]
    assert [row.is_good for row in scored[:240:2]] == [True] * 60 + [False] * 60
    assert [row.quality_score for row in scored[240:246:2]] == [0, 0, 0]
    assert all(0 <= row.quality_score <= 1 for row in scored)


def test_model_trained_without_labels_accepts_any_text_with_words(spark):
    df = documents(spark, ["some text", None])
    forest = train_quality_classifier(
        df.limit(0), make_df(spark, [], "doc_id bigint, quality int")
    )
    assert [row[2:] for row in collect_sorted_by_id(score_quality(df, forest))] == [
        (0.5, True),
        (0.0, False),
    ]
    assert score_quality(df.limit(0), forest).collect() == []


def test_query_is_accurate_on_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    labels_df = queries.read_table(spark, data_dir, "labels")
    scores_df = queries.quality_scores(spark, data_dir)
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.97

    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert collect_sorted_by_id(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_by_id(scores_df)
