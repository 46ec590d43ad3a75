"""Tests for text blocks, hashing, the task wrapper and bounded sampling."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rulescreen.llm import tasks
from rulescreen.llm.arrays import slice_by_size, distinct
from rulescreen.llm.sampling import bounded_sample, labelled_sample
from rulescreen.llm.texts import NON_SPACE, split_words
from tests.builders import make_df
from tests.llm.corpora import collect_sorted_by_id, documents


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb \n\0é", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], NON_SPACE)
    expected = [
        re.findall(r"[^ \n]+", (text or "").replace("A", "a")) for text in texts
    ]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    flat_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(flat_words, words.hashes.tolist())))
        == len(set(flat_words))
        == len(set(words.hashes.tolist()))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), max_size=30))
def test_distinct_separates_hashes_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    for actual, expected in zip(
        distinct(hashes), np.unique(hashes, return_index=True, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


def test_oversized_row_gets_its_own_block():
    assert list(slice_by_size(np.array([2, 3, 9, 1, 0]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_computed_columns_overwrite_existing_columns_and_evaluate_once_when_filtered(
    spark,
):
    df = documents(spark, ["ab", "c"]).withColumns(
        {"size": F.lit("old"), "odd.name": F.lit(1)}
    )
    computed_df = tasks.with_computed_columns(
        df, [F.col("text")], lambda texts: [[*map(len, texts.to_pylist())]], "size long"
    )
    filtered_df = computed_df.where("size > 1")
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert [row.asDict() for row in filtered_df.collect()] == [
        {"doc_id": 0, "text": "ab", "size": 2, "odd.name": 1}
    ]


def test_rejects_oversized_model_and_skips_broadcast_for_oversized_table(
    spark, monkeypatch
):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr(tasks, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(11)
    assert tasks.broadcast_if_small(df) is df
    with pytest.raises(ValueError, match="too large"):
        tasks.with_computed_columns(df, [F.col("id")], lambda ids: [ids], "copy long")


def test_sample_is_bounded_per_group_and_ignores_partitioning_and_duplicates(spark):
    keys_df = spark.range(5000).withColumn(
        "kind", F.expr("if(id < 7, 'rare', 'common')")
    )
    sample = collect_sorted_by_id(bounded_sample(keys_df, 50, per="kind"), "id")
    assert [row.kind for row in sample] == ["rare"] * 7 + ["common"] * 50
    assert (
        collect_sorted_by_id(
            bounded_sample(keys_df.union(keys_df).repartition(3), 50, per="kind"), "id"
        )
        == sample
    )


def test_global_sample_matches_single_group_sample_and_handles_empty_input(spark):
    keys_df = spark.range(5000).withColumn("kind", F.lit("only"))
    sample = collect_sorted_by_id(
        bounded_sample(keys_df.union(keys_df).repartition(3), 50), "id"
    )
    assert len(sample) == 50
    assert sample == collect_sorted_by_id(bounded_sample(keys_df, 50, per="kind"), "id")
    assert bounded_sample(keys_df.limit(0), 50).isEmpty()


def test_labelled_sample_drops_null_and_unmatched_labels(spark):
    labels_df = make_df(
        spark,
        [(0, 0), (0, 1), (1, None), (2, 0), (9, 1), (None, 1)],
        "doc_id bigint, good int",
    )
    docs_df = documents(spark, ["a", "b", None])
    sample_df = labelled_sample(
        docs_df.union(docs_df), labels_df, ["good"], 10, "doc_id", "text"
    )
    assert collect_sorted_by_id(sample_df, "id") == [(0, [1], "a"), (2, [0], None)]
