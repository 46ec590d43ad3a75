"""Tests that each pipeline stage removes exactly the bad records seeded for it. The corpus is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rulescreen.session import as_table
from tests.builders import make_df
from tests.llm.corpora import collect_sorted_by_id, make_vocabulary, make_random_text

CLEAN_DOC_COUNT = 80
CONFLICTING_COLUMNS = (
    "is_good",
    "language",
    "is_ambiguous",
    "class_id",
    "n_hit",
    "original",
    "id",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    vocabularies = {
        "aa": make_vocabulary(400),
        "bb": make_vocabulary(400, ("og", "up", "ab", "yd", "ec", "iv", "ow")),
    }
    rows = [
        (make_random_text(rng, vocabularies[lang], rng.randint(100, 160)), lang)
        for lang in [*vocabularies] * (CLEAN_DOC_COUNT // 2)
    ]
    rows[-1] = make_random_text(rng, vocabularies["bb"], 90_000), None
    passage = make_random_text(rng, vocabularies["aa"], 16)
    rows += [
        rows[0],
        (f"{rows[1][0]} Ogup abyd.", "bb"),
        (f"{make_random_text(rng, vocabularies['aa'], 96)} {passage}", "aa"),
    ]
    rows += [
        (None, "aa"),
        ("", None),
        *((text.upper().replace(" ", " ## "), lang) for text, lang in rows[:20]),
    ]
    docs_df = make_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id bigint, text string, lang string",
    )
    docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id < CLEAN_DOC_COUNT + 3))
        for doc_id in range(len(rows))
        if doc_id % 3
    ]
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    make_df(spark, [(1, passage)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_filter_drops_expected_rows_and_preserves_columns(spark, folder):
    source_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs_df = source_df.union(source_df.where("doc_id = 0"))
    source_rows = collect_sorted_by_id(source_df)
    expected = [
        [0, *range(CLEAN_DOC_COUNT + 3)],
        [0, *range(CLEAN_DOC_COUNT + 3)],
        [*range(CLEAN_DOC_COUNT), CLEAN_DOC_COUNT + 2],
        [*range(CLEAN_DOC_COUNT)],
    ]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.PIPELINE_STAGES[:-1], expected, strict=True
    ):
        docs_df = as_table(stage(spark, docs_df, folder))
        assert collect_sorted_by_id(docs_df) == [
            source_rows[doc_id] for doc_id in expected_ids
        ]
    conflicting_df = source_df.withColumns(
        dict.fromkeys(("token_ids", "n_tokens", "decoded", "round_trips"), F.lit("own"))
    )
    tokenized_rows = collect_sorted_by_id(
        corpus_pipeline.tokenize(spark, conflicting_df, folder)
    )
    assert [(row.round_trips, row.n_tokens > 0) for row in tokenized_rows] == [
        (True, bool(row.text)) for row in source_rows
    ]


def test_language_filter_drops_texts_without_letters_unless_corpus_is_unlabelled(
    spark, folder
):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    filtered_df = corpus_pipeline.keep_clear_language(spark, docs_df, folder)
    assert collect_sorted_by_id(docs_df.exceptAll(filtered_df).select("doc_id")) == [
        (CLEAN_DOC_COUNT + 3,),
        (CLEAN_DOC_COUNT + 4,),
    ]
    unlabelled_df = docs_df.withColumn("lang", F.lit(None).cast("string"))
    assert (
        corpus_pipeline.keep_clear_language(spark, unlabelled_df, folder).count()
        == docs_df.count()
    )


def test_empty_tables_pass_through_all_stages(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == []
    assert result_df.columns[-3:] == ["token_ids", "n_tokens", "round_trips"]
