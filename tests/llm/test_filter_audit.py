"""Tests for the filter order audit against a brute-force run of every filter permutation. All texts are synthetic."""

import random
import re
from itertools import permutations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rulescreen.llm import queries
from rulescreen.llm.filter_audit import (
    FILTER_COLUMNS,
    TextLimits,
    audit_filter_orders,
    flag_documents,
)
from rulescreen.llm.filter_audit.counters import PackedCounters
from tests.builders import make_df, write_table
from tests.compare import assert_rows_match_tuples, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_vocabulary,
)

DOCUMENTS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int, toxic int"
WORDS = make_vocabulary(300)
BOUNDARY_TEXTS = [
    " ".join(WORDS[:99]),
    "\v".join(WORDS[:100]),
    "\xa0".join(WORDS[:100]),
    "\x1c".join(WORDS[:100]),
    " ".join(WORDS[:80] + WORDS[:20]),
    " ".join(WORDS[:79] + WORDS[:21]),
    " ".join(WORDS[:79] + [word.capitalize() for word in WORDS[:21]]),
    "A" + "🙂" * 9,
    "A" + "🙂" * 8,
    "ÄÖÜ",
    *"#$%&*|+",
]


def evaluate_filters(rows):
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(set(text) & set("#$%&*|")),
            "E": any(other[0] < doc_id and (other[1] or "") == text for other in rows),
        }


def apply_filter_permutations(rows, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} for column in (1, 2)
    )
    flags_by_id = dict(zip((row[0] for row in rows), evaluate_filters(rows)))
    for lang in {row[2] or "" for row in rows}:
        doc_ids, steps = {row[0] for row in rows if (row[2] or "") == lang}, []
        for order in map("".join, permutations("ABCDE")):
            remaining = set(doc_ids)
            for step, filter_name in enumerate(order, 1):
                failing = {
                    doc_id for doc_id in doc_ids if flags_by_id[doc_id][filter_name]
                }
                removed = failing & remaining
                already_removed = failing - remaining
                remaining = remaining - failing
                exclusive = {
                    doc_id
                    for doc_id in failing
                    if sum(flags_by_id[doc_id].values()) == 1
                }
                steps.append(
                    (
                        order,
                        step,
                        *map(
                            len,
                            (
                                remaining,
                                removed,
                                already_removed,
                                exclusive,
                                removed & good_ids,
                                removed & toxic_ids,
                            ),
                        ),
                    )
                )
        totals = {
            filter_name: sum(
                row[3] for row in steps if row[0][row[1] - 1] == filter_name
            )
            for filter_name in "ABCDE"
        }
        yield from ((lang, *row, totals[row[0][row[1] - 1]]) for row in steps)


def test_audit_matches_brute_force_filter_permutations(spark, tmp_path):
    rng = random.Random(1)
    base_texts = [
        " ".join(rng.choices(WORDS[: rng.choice([40, 300])], k=size))
        for size in range(85, 125)
    ]
    noisy_texts = [
        rng.choice([str.upper, str, str])(text) + rng.choice(["", "", " #"])
        for text in base_texts
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *BOUNDARY_TEXTS,
        *noisy_texts,
        *rng.choices(noisy_texts, k=30),
        None,
    ]
    doc_ids = rng.sample(range(-(2**40), 2**40), len(texts))
    rows = [
        (doc_id, text, rng.choice(["en", "de", "", None]))
        for doc_id, text in zip(doc_ids, texts)
    ]
    labels = [
        (doc_id, *rng.choices([0, 1, 1, 2, None], k=2)) for doc_id in [*doc_ids[::2], 7]
    ]
    write_table(tmp_path / "documents.parquet", rows, DOCUMENTS)
    write_table(tmp_path / "labels.parquet", labels, LABELS)
    assert_rows_match_tuples(
        queries.filter_order_audit(spark, str(tmp_path)).toArrow(),
        apply_filter_permutations(rows, labels),
    )


def test_audit_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "labels"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(conn.sql(queries.get_reference_sql("filter_order_audit")))
    assert_same_rows(queries.filter_order_audit(spark, data_dir), expected)


def test_flags_edge_case_and_boundary_texts(spark):
    texts = EDGE_CASE_TEXTS + BOUNDARY_TEXTS
    flags = [
        dict(zip(FILTER_COLUMNS, row[1:]))
        for row in collect_sorted_by_id(flag_documents(documents(spark, texts)))
    ]
    assert flags == list(evaluate_filters(list(enumerate(texts))))


def test_rows_with_same_or_null_id_are_not_flagged_as_duplicates(spark):
    df = make_df(
        spark,
        [(None, "a"), (2, "a"), (2, "a"), (3, "a"), (None, "b")],
        "doc_id bigint, text string",
    )
    counts_df = flag_documents(df).groupBy("doc_id", "is_copy").count()
    assert set(counts_df.collect()) == {(None, False, 2), (2, False, 2), (3, True, 1)}


@pytest.mark.parametrize(
    ("symbols", "has_symbol"), [("", False), ("^]é", True), ("a-z", False)]
)
def test_supports_custom_limits_and_conflicting_columns(spark, symbols, has_symbol):
    conflicting_columns = {
        name: F.lit(name)
        for name in ("is_short", "digest", "kept", "id", "part", "mask")
    }
    df = documents(spark, ["bé"]).withColumns(conflicting_columns)
    flagged_df = flag_documents(
        df,
        TextLimits(min_words=1, forbidden_symbols=symbols),
        keep=list(conflicting_columns),
    )
    assert flagged_df.first() == (
        0,
        "digest",
        "kept",
        "id",
        "part",
        "mask",
        False,
        False,
        False,
        has_symbol,
        False,
    )
    audit_df = audit_filter_orders(flagged_df, {"D": "has_symbol"}, "mask")
    assert audit_df.collect() == [
        ("mask", "D", 1, not has_symbol, has_symbol, 0, has_symbol, has_symbol)
    ]


def test_audit_accepts_custom_predicates_and_treats_null_as_passing(spark):
    filters = {"x": F.expr("id % 2 = 0"), "y": F.expr("nullif(id, 0) < 4")}
    audit_df = audit_filter_orders(
        spark.range(10), filters, losses={"small": F.expr("id < 3")}
    )
    assert sorted(audit_df.collect()) == [
        ("", "xy", 1, 5, 5, 0, 4, 2, 9),
        ("", "xy", 2, 3, 2, 1, 2, 1, 5),
        ("", "yx", 1, 7, 3, 0, 2, 2, 5),
        ("", "yx", 2, 3, 4, 1, 4, 1, 9),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filter_orders(
            flag_documents(documents(spark, [])), FILTER_COLUMNS
        ).collect()
        == []
    )


def test_packed_counters_do_not_overflow_at_max_counts():
    counters = PackedCounters(filters=5, losses=1)
    half = 2**62
    kept, removed, *_, lost = counters.unpack(
        counters.pack(1, half, half) + counters.pack(1, half - 1, 1)
    )
    assert set(kept) == set(removed) == {0, 2**63 - 1}
    assert (lost == (removed > 0) * (half + 1)).all()
    assert len(removed) == 600


@pytest.mark.parametrize(
    ("filters", "losses"), [({}, {}), ({"AB": "id"}, {}), ({"A": "id"}, {"Kept": "id"})]
)
def test_rejects_ambiguous_filter_and_loss_names(spark, filters, losses):
    with pytest.raises(ValueError, match="(?i)name"):
        audit_filter_orders(spark.range(1), filters, losses=losses)
