"""Tests for the toxicity classifier chain. The hand-built corpus uses synthetic abusive words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulescreen.llm import queries
from rulescreen.llm.toxicity import Chain, score_toxicity, train_toxicity_chain
from rulescreen.llm.toxicity.chain import Link, Occurrences, fit_links
from rulescreen.llm.toxicity.terms import hash_whole_words
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_vocabulary,
    make_random_text,
)


def train_two_link_chain(words, labels):
    """Train two links on single-word texts. Both use the same labels, but the second has no word features."""
    occurrences = Occurrences.of(np.unique(words), words, np.arange(len(words) + 1))
    vocab_size = len(np.unique(words))
    candidates = {(0, fold): range(vocab_size) for fold in range(-1, 3)}
    return occurrences, fit_links(
        occurrences,
        np.column_stack([labels, labels]),
        np.arange(len(words)) % 3,
        candidates,
        vocab_size,
        0.1,
    )


def test_later_link_uses_earlier_link_probability_as_feature():
    words = np.arange(200) % 5
    occurrences, links = train_two_link_chain(words, words == 0)
    assert links[1].category_weights[0] > 3
    assert (
        (
            Chain(np.arange(5), dict(zip("ab", links))).probabilities(occurrences)[:, 1]
            > 0.5
        )
        == (words == 0)
    ).all()


def test_overfitted_earlier_link_gets_low_weight():
    labels = np.arange(120) % 4 == 0
    occurrences, (first_link, second_link) = train_two_link_chain(
        np.arange(120), labels
    )
    assert (
        (first_link.probabilities(occurrences, np.zeros((120, 0))) > 0.5) == labels
    ).all()
    assert second_link.category_weights[0] < 0.5


def test_all_predictive_words_in_large_vocabulary_get_nonzero_weights():
    words = np.arange(6000) % 1200
    _, (link, _) = train_two_link_chain(words, words < 600)
    assert np.flatnonzero(link.word_weights).tolist() == list(range(600))


def test_sparse_chain_matches_dense_reference():
    def fit_logistic(features, targets):
        weights, penalty_mask = (
            np.zeros(features.shape[1]),
            np.arange(features.shape[1]) > 0,
        )
        for _ in range(6000):
            gradient = (
                targets - 1 / (1 + np.exp(-features @ weights))
            ) @ features - penalty_mask * (1 + 0.01 * weights)
            weights = np.maximum(
                weights + gradient / 150, np.where(penalty_mask, 0, -np.inf)
            )
        return lambda rows: 1 / (1 + np.exp(-rows @ weights))

    rng = np.random.default_rng(0)
    folds = np.arange(300) % 3
    has_word = rng.random((300, 40)) < 0.1
    first_labels = has_word[:, :3].any(axis=1) ^ (rng.random(300) < 0.05)
    labels = np.column_stack(
        [first_labels, (first_labels | has_word[:, 3]) ^ (rng.random(300) < 0.05)]
    ).astype(float)
    train_features = inference_features = np.column_stack([np.ones(300), has_word])
    for targets in labels.T:
        fold_predictions = [
            fit_logistic(train_features[folds != fold], targets[folds != fold])(
                train_features
            )
            for fold in range(3)
        ]
        inference_features = np.column_stack(
            [
                inference_features,
                fit_logistic(train_features, targets)(inference_features),
            ]
        )
        train_features = np.column_stack(
            [train_features, np.choose(folds, fold_predictions)]
        )

    occurrences = Occurrences(300, *np.nonzero(has_word.T)[::-1])
    candidates = {
        (category, fold): range(40) for category in (0, 1) for fold in range(-1, 3)
    }
    chain = Chain(
        np.arange(40),
        dict(zip("ab", fit_links(occurrences, labels, folds, candidates, 40, 1.0))),
    )
    assert chain.probabilities(occurrences) == pytest.approx(
        inference_features[:, -2:], abs=0.03
    )


def test_detects_categories_in_unseen_texts_and_handles_edge_cases(spark):
    rng = random.Random(0)
    vocabulary = make_vocabulary(400)
    flags = [(int(doc_id % 5 == 0), int(doc_id % 7 == 0)) for doc_id in range(420)]
    texts = [
        f"{make_random_text(rng, vocabulary, 40)}{' Zork!' * rude}{' grixx' * menacing}"
        for rude, menacing in flags
    ]
    long_toxic_text = f"{make_random_text(rng, vocabulary, 100_000)} ZORK"
    df = documents(spark, [*texts, long_toxic_text, *EDGE_CASE_TEXTS]).withColumns(
        {"is_toxic": F.lit(3), "words": F.lit("old")}
    )
    label_rows = [
        (doc_id, *doc_flags, max(doc_flags))
        for doc_id, doc_flags in enumerate(flags[:300])
    ] + [(301, None, 1, 1)]
    labels_df = make_df(
        spark, label_rows * 2, "doc_id bigint, rude int, menacing int, toxic int"
    )
    seed_words = {"seeded": ["Grixx"], "absent": ["nowhere"]}
    chain = train_toxicity_chain(
        df.union(df), labels_df, ["rude", "menacing", "toxic"], seed_words
    )
    assert list(chain.links) == ["seeded", "other_abuse", "rude", "menacing", "toxic"]
    delimiter_results = collect_sorted_by_id(
        score_toxicity(
            documents(spark, ['you "zork" ta', "you “zork” ta", "you\xa0zork\xa0ta"]),
            chain,
        )
    )
    assert (
        delimiter_results[0][2:] == delimiter_results[1][2:] == delimiter_results[2][2:]
    )
    scored = collect_sorted_by_id(score_toxicity(df, chain))
    assert [
        (row.rude_score > 0.5, row.menacing_score > 0.5) for row in scored[300:420]
    ] == flags[300:]
    assert [row.seeded_score > 0.5 for row in scored[300:420]] == [
        menacing for _, menacing in flags[300:]
    ]
    assert [row.is_toxic for row in scored] == [*map(max, flags), True] + [False] * len(
        EDGE_CASE_TEXTS
    )


def test_detects_unseen_word_forms_by_stem(spark):
    rng = random.Random(1)
    vocabulary = make_vocabulary(400)
    flags = [doc_id % 5 == 0 for doc_id in range(400)]
    texts = [
        f"{make_random_text(rng, vocabulary, 40)}{f' Zörk{suffix}' * flag}"
        for suffix, flag in zip(vocabulary, flags)
    ]
    df = documents(spark, texts)
    labels_df = make_df(
        spark, [*enumerate(map(int, flags[:300]))], "doc_id bigint, toxic int"
    )
    assert [
        row.is_toxic
        for row in collect_sorted_by_id(
            score_toxicity(df, train_toxicity_chain(df, labels_df))
        )
    ] == flags


def test_weak_signals_accumulate_within_but_not_across_passages(spark):
    terms = [f"sign{letter}" for letter in "abcdefgh"]
    chain = Chain(
        np.sort(hash_whole_words(terms)),
        {"toxic": Link(-5.0, np.zeros(0), np.ones(len(terms)))},
    )
    texts = [
        (" harmless" * 2000 + " ").join(terms),
        "harmless " * 20_000 + " ".join(terms),
    ]
    assert [
        row.is_toxic
        for row in collect_sorted_by_id(score_toxicity(documents(spark, texts), chain))
    ] == [False, True]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    df = documents(spark, ["zork", None])
    chain = train_toxicity_chain(
        df.limit(0), make_df(spark, [], "doc_id bigint, toxic int")
    )
    assert [row.is_toxic for row in score_toxicity(df, chain).collect()] == [
        False,
        False,
    ]
    assert score_toxicity(df.limit(0), chain).collect() == []
    with pytest.raises(ValueError, match="different names"):
        train_toxicity_chain(df, df, seed_words={"toxic": ["zork"]})


def test_query_is_accurate_on_held_out_labels(spark, data_dir, tmp_path):
    labels_df = queries.read_table(spark, data_dir, "labels")
    labels_df.where("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    held_out = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels_df.where("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.is_toxic for row in held_out if not row.toxic]) <= 0.03
    assert np.mean([row.is_toxic for row in held_out if row.toxic]) >= 0.5
