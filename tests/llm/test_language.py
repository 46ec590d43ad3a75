"""Tests for language identification. The hand-built corpus uses synthetic languages."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rulescreen.llm import queries
from rulescreen.llm.language import identify_language, train_language_model
from rulescreen.llm.language.bits import (
    NUM_BUCKETS,
    predict_bit_scores,
    fit_bit_classifiers,
    ngram_buckets,
)
from rulescreen.llm.language.codes import (
    build_codewords,
    decoding_weights,
    weighted_losses,
)
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_vocabulary,
    make_random_text,
)

SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = [onset + vowel for onset in "bdgklmnrst" for vowel in "aeiouä"]
VOCABULARIES = {
    f"l{seed:02}": make_vocabulary(300, random.Random(seed).sample(SYLLABLES, 14), seed)
    for seed in range(12)
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    samples = [
        (make_random_text(rng, words, 60), lang)
        for lang, words in VOCABULARIES.items()
        for _ in range(20)
    ]
    samples += [(None, "l00"), ("123", "digits"), ("unlabelled", None)]
    df = make_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(samples)] * 2, SCHEMA
    )
    return train_language_model(
        df.withColumns({"language": F.lit(1), "id": F.lit(2)}), max_rows_per_language=15
    )


@pytest.mark.parametrize("classes", [2, 4, 5, 12, 100])
def test_codewords_correct_bit_errors(classes):
    code = build_codewords(classes)
    min_distance = min(
        (code[i] != code[j]).sum() for i in range(classes) for j in range(i)
    )
    assert min_distance >= code.shape[1] / 4
    assert (np.abs(code.sum(axis=0)) < classes).all()
    corrupted = code * np.where(
        np.arange(code.shape[1]) < (min_distance - 1) // 2, -1, 1
    )
    losses = weighted_losses(corrupted, code, decoding_weights(np.ones(code.shape)))
    assert losses.argmin(axis=1).tolist() == list(range(classes))


def test_bits_are_weighted_by_per_class_accuracy():
    code = np.array([[1, 1], [-1, -1]])
    accuracy = np.array([[0.9, 0.3], [0.5, 0.5]])
    (losses,) = weighted_losses(np.array([[1, -1]]), code, decoding_weights(accuracy))
    assert losses == pytest.approx(
        [0.75 / math.e + 0.25 * math.e, 0.5 * math.e + 0.5 / math.e]
    )


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    rng = random.Random(1)
    langs = [*VOCABULARIES] * 10
    texts = [make_random_text(rng, VOCABULARIES[lang], 30) for lang in langs]
    long_text = f"{make_random_text(rng, VOCABULARIES['l01'], 20_000)} {make_random_text(rng, VOCABULARIES['l02'], 90_000)}"
    results = collect_sorted_by_id(
        identify_language(
            documents(spark, [*texts, texts[0].upper(), long_text]), model
        )
    )
    assert model.languages == [*VOCABULARIES]
    assert [(row.language, row.is_ambiguous) for row in results] == [
        (lang, False) for lang in [*langs, "l00", "l02"]
    ]


def test_evenly_mixed_languages_are_ambiguous(spark, model):
    rng = random.Random(2)
    vocab_a = VOCABULARIES["l03"]
    vocab_b = VOCABULARIES["l04"]
    texts = [
        f"{make_random_text(rng, vocab_a, size)} {make_random_text(rng, vocab_b, 1000 - size)}"
        for size in range(0, 1001, 10)
    ]
    ambiguous_ids = [
        row.doc_id
        for row in identify_language(documents(spark, texts), model).collect()
        if row.is_ambiguous
    ]
    assert ambiguous_ids
    assert 30 < min(ambiguous_ids) <= max(ambiguous_ids) < 70


def test_unknown_languages_are_ambiguous(spark, model):
    rng = random.Random(3)
    unknown_vocabularies = [
        make_vocabulary(300, rng.sample(SYLLABLES, 14), seed) for seed in range(40)
    ]
    df = documents(
        spark, [make_random_text(rng, words, 200) for words in unknown_vocabularies]
    )
    margin_only_count = (
        identify_language(df, model, max_loss=math.inf).where("is_ambiguous").count()
    )
    assert (
        identify_language(df, model).where("is_ambiguous").count()
        >= 36
        > margin_only_count
    )


def test_handles_edge_case_texts_and_empty_input(spark, model):
    df = documents(spark, [*EDGE_CASE_TEXTS, "€ 🙂 ½"]).withColumn("language", F.lit(1))
    results = collect_sorted_by_id(identify_language(df, model))
    assert [row.doc_id for row in results if row[2:] == ("und", 0, True)] == [
        0,
        1,
        2,
        3,
        5,
        9,
    ]
    assert all(
        row.language in VOCABULARIES and 0 < row.language_score <= 1
        for row in [results[4], *results[6:9]]
    )
    assert identify_language(df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, True)), ([(0, "one", "xx")], ("xx", 1, False))],
)
def test_fewer_than_two_languages(spark, rows, expected):
    model = train_language_model(make_df(spark, rows, SCHEMA))
    assert identify_language(documents(spark, ["text"]), model).first()[2:] == expected


def test_scales_to_three_hundred_languages(spark):
    def make_text(language_index, seed):
        letters = [chr(0x4E00 + 64 * language_index + 7 * i) for i in range(6)]
        return " ".join(make_vocabulary(60, letters, seed))

    train_df = make_df(
        spark, [(i, make_text(i, 0), f"l{i:03}") for i in range(300)], SCHEMA
    )
    test_df = documents(spark, [make_text(i, 1) for i in range(300)])
    results = collect_sorted_by_id(
        identify_language(test_df, train_language_model(train_df))
    )
    assert [row.language for row in results] == [f"l{i:03}" for i in range(300)]


def test_bit_classifiers_match_naive_bayes_on_exact_ngram_counts():
    def extract_ngrams(text):
        padded = f" {text} ".encode() + b"\xff" * 3
        return [
            padded[start : start + order]
            for order in (2, 3, 4)
            for start in range(len(padded) - 3)
        ]

    def smoothed_frequency(ngram, texts):
        return (
            0.98
            * np.mean(
                [
                    extract_ngrams(text).count(ngram) / len(extract_ngrams(text))
                    for text in texts
                ]
            )
            + 0.02 / NUM_BUCKETS
        )

    train_texts = ["abab ba", "cdc dab", "efe fce"]
    test_texts = ["bab", "cd ef", "xyz"]
    code = build_codewords(3)
    bucket_counts = [
        np.unique(ngram_buckets(pa.array([text]))[0], return_counts=True)
        for text in train_texts
    ]
    languages = np.repeat(range(3), [len(buckets) for buckets, _ in bucket_counts])
    bit_scores = predict_bit_scores(
        fit_bit_classifiers(languages, *map(np.concatenate, zip(*bucket_counts)), code),
        pa.array(test_texts),
    )
    for signs, actual in zip(code.T, bit_scores.T):
        class_texts = [
            [text for text, sign in zip(train_texts, signs) if sign == label]
            for label in (1, -1)
        ]
        log_ratios = {
            text: np.log(
                [
                    smoothed_frequency(ngram, class_texts[0])
                    / smoothed_frequency(ngram, class_texts[1])
                    for ngram in extract_ngrams(text)
                ]
            )
            for text in train_texts + test_texts
        }
        min_pos, max_neg = min(log_ratios[text].mean() for text in class_texts[0]), max(
            log_ratios[text].mean() for text in class_texts[1]
        )
        scaled = [
            (2 * log_ratios[text] - min_pos - max_neg) / (min_pos - max_neg)
            for text in test_texts
        ]
        assert actual == pytest.approx(
            [math.tanh(scores.sum() / (len(scores) + 30)) for scores in scaled],
            abs=1e-6,
        )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        queries.document_languages(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        np.mean(
            [row.lang_pred == row.lang and not row.is_ambiguous for row in held_out]
        )
        >= 0.98
    )
