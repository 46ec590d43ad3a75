"""Tests for winnowing-based decontamination against a brute-force sliding window search."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rulescreen.llm import crowds, queries
from rulescreen.llm.decontamination import find_contamination
from rulescreen.llm.decontamination.winnowing import (
    BenchmarkIndex,
    expand_fingerprint_hits,
    winnow,
)
from rulescreen.llm.texts import ALPHANUMERIC, split_words
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

ITEMS_SCHEMA = "item_id bigint, text string"
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from("aab"), max_size=18).map(" ".join), min_size=1, max_size=4
)
BROADCAST_AND_JOIN_CASES = pytest.mark.parametrize(
    "route", [{}, {"max_index_bytes": 0}], ids=["broadcast", "join"]
)


def find_hits_naively(text, items, window):
    """Return the sorted positions of the matched words and the sorted IDs of the matching benchmark items."""
    words = re.findall(r"\w+", text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(r"\w+", item_text)
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(str(item_id))
    return sorted(hit_positions), sorted(item_ids)


def positions(spans):
    assert all(
        prev_span["end_word"] < next_span["start_word"]
        for prev_span, next_span in zip(spans, spans[1:])
    )
    return [
        position
        for span in spans
        for position in range(span["start_word"], span["end_word"])
    ]


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY, st.integers(1, 11))
def test_index_matches_naive_search_on_repetitive_texts(texts, items, window):
    index = BenchmarkIndex.of(
        pa.table({"item_id": [*map(str, range(len(items)))], "text": items}), window
    )
    _, spans, item_ids = index.match(pa.array(texts))
    expected = [find_hits_naively(text, enumerate(items), window) for text in texts]
    assert (
        list(zip(map(positions, spans.to_pylist()), item_ids.to_pylist())) == expected
    )


def test_winnowing_selects_two_sevenths_of_ngrams():
    hashes = np.random.default_rng(0).integers(0, 2**63, 50_000).astype(np.uint64)
    assert len(
        winnow(hashes, np.array([0]), np.array([50_000]), 10)[0]
    ) == pytest.approx(50_000 * 2 / 7, rel=0.02)


def test_repeated_words_and_shared_template_are_indexed_and_expanded_once():
    repeated_text = "ha " * 200_000
    template = " ".join(f"w{i}" for i in range(500))
    items = [repeated_text, *(f"{template} answer{i}" for i in range(1000))]
    index = BenchmarkIndex.of(
        pa.table({"item_id": [*map(str, range(len(items)))], "text": items}), 10
    )
    assert (len(index.passages), len(index.members)) == (
        1 + 491 + 1000,
        1 + 1000 + 1000,
    )
    starts, _, _ = expand_fingerprint_hits(
        split_words(pa.array([repeated_text]), ALPHANUMERIC),
        index.sizes,
        np.flatnonzero,
    )
    assert len(starts) == 200_000 - 9
    _, spans, item_ids = index.match(pa.array([repeated_text, template]))
    assert [len(positions(doc_spans)) for doc_spans in spans.to_pylist()] == [
        200_000,
        500,
    ]
    assert item_ids.value_lengths().to_pylist() == [1, 1000]


@BROADCAST_AND_JOIN_CASES
def test_detects_contamination_in_edge_case_rows(spark, route):
    passage = "one two three four five six seven eight nine ten"
    items = [
        (10, f"zero {passage}"),
        (9, passage),
        (9, passage),
        (None, "Café_au"),
        (3, "?!"),
        (4, None),
    ]
    padded_passage = "x " * 400_000 + passage.upper().replace(" ", ",\n")
    texts = [
        "é, CAFé-AU lait",
        "CAFÉ au",
        passage[:-4],
        padded_passage,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts).withColumns(
        {"n_hit": F.lit("old"), "item_ids": F.lit(0)}
    )
    actual = collect_sorted_by_id(
        find_contamination(
            docs_df.union(docs_df), make_df(spark, items, ITEMS_SCHEMA), **route
        )
    )
    assert actual[::2] == actual[1::2]
    assert [
        (row.n_words, row.n_hit, row.hit_spans, row.item_ids) for row in actual[:10:2]
    ] == [
        (4, 2, [(1, 3, 4, 12)], []),
        (2, 0, [], []),
        (9, 0, [], []),
        (400_010, 10, [(400_000, 400_010, 800_000, 800_057)], ["10", "9"]),
        (0, 0, [], []),
    ]
    assert {row.doc_id for row in actual if row.is_contaminated} == {0, 3}


@BROADCAST_AND_JOIN_CASES
def test_handles_empty_tables(spark, route):
    docs_df = documents(spark, ["a b"])
    items_df = make_df(spark, [(1, "a")], ITEMS_SCHEMA)
    unmatched_df = find_contamination(docs_df, items_df.limit(0), **route)
    assert unmatched_df.select("n_words", "is_contaminated").collect() == [(2, False)]
    assert find_contamination(docs_df.limit(0), items_df, **route).collect() == []


def test_benchmark_over_broadcast_limit_gives_same_result_in_single_scan(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "MIN_SLICE_ROWS", 3)
    rng = random.Random(0)
    rows_scanned = spark.sparkContext.accumulator(0)
    texts = [" ".join(rng.choices("abc", k=size)) for size in [12] * 10 + [40] * 30]
    docs_df = documents(spark, [*texts[10:], *texts[10:], None]).withColumn(
        "digest", F.lit(1)
    )
    items_df = make_df(spark, list(enumerate(texts[:10])), ITEMS_SCHEMA)
    broadcast_result = collect_sorted_by_id(
        find_contamination(docs_df, items_df, window=5)
    )
    instrumented_df = docs_df.mapInArrow(
        lambda batches: (rows_scanned.add(len(batch)) or batch for batch in batches),
        docs_df.schema,
    )
    assert (
        collect_sorted_by_id(
            find_contamination(instrumented_df, items_df, window=5, max_index_bytes=200)
        )
        == broadcast_result
    )
    assert rows_scanned.value == len(broadcast_result)
    expected = [
        find_hits_naively(row.text or "", enumerate(texts[:10]), 5)
        for row in broadcast_result
    ]
    assert [
        (positions(row.hit_spans), row.item_ids) for row in broadcast_result
    ] == expected


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = pa.table(conn.sql(queries.get_reference_sql("benchmark_overlaps")))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlaps(spark, data_dir), expected)
