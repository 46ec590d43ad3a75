"""Tests that encoding deduplicated chunks matches SentencePiece on whole texts. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rulescreen.llm import queries
from rulescreen.llm.pieces import PieceModel, decode_pieces, encode_pieces, encoding
from rulescreen.llm.pieces.chunks import Chunked, ChunkCache
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

FRAGMENTS = ["  ", " " * 17, "the", "The", "12", "<s>", *"  ▁a\n\r\t;é東🙂\0▂"]
# Appended to a serialized model, these enable extra whitespace removal, disable the dummy prefix, and add a piece.
SQUEEZING = b"\x1a\x02\x20\x01"
NO_PREFIX = b"\x1a\x02\x18\x00"
CROSS_WORD_PIECE = b"\x0a\x0c\x0a\x0a" + "▁the▁a".encode()


@pytest.fixture(scope="module")
def model():
    return queries.load_default_piece_model()


def make_random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def assert_matches_sentencepiece(
    spark, model, texts, block_bytes=20_000, **encode_options
):
    encoded_df = encode_pieces(
        documents(spark, texts),
        model,
        with_decoded=True,
        block_bytes=block_bytes,
        **encode_options,
    )
    expected_ids = model.processor().encode(
        [text or "" for text in texts], **encode_options
    )
    expected_texts = model.processor().decode(expected_ids)
    assert [row[1:] for row in collect_sorted_by_id(encoded_df)] == list(
        zip(expected_ids, map(len, expected_ids), expected_texts)
    )


@pytest.mark.parametrize(
    "framing",
    [{}, {"add_eos": True}, {"add_bos": True}, {"add_bos": True, "add_eos": True}],
)
def test_round_trip_matches_sentencepiece_on_edge_case_and_random_texts(
    spark, model, framing
):
    assert_matches_sentencepiece(
        spark, model, [*EDGE_CASE_TEXTS, *make_random_texts(1500), None, ""], **framing
    )


@pytest.mark.parametrize(
    ("change", "splits"),
    [(SQUEEZING, True), (NO_PREFIX, True), (CROSS_WORD_PIECE, False)],
)
def test_respects_normalizer_options_and_cross_word_pieces(
    spark, model, change, splits
):
    patched_model = PieceModel(model.content + change)
    texts = ["in  the a", *make_random_texts(300)]
    assert patched_model.splits_at_markers() == splits
    assert patched_model.processor().encode(texts[0]) != model.processor().encode(
        texts[0]
    )
    assert_matches_sentencepiece(spark, patched_model, texts, add_eos=True)


def test_handles_empty_texts_and_empty_input(spark, model):
    assert_matches_sentencepiece(spark, model, [None, ""], add_eos=True)
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_segments_each_distinct_word_once(spark, model, monkeypatch):
    segmented_count = spark.sparkContext.accumulator(0)
    original_segmenter = PieceModel.segmenter

    def counting_segmenter(self):
        delegate = original_segmenter(self)
        return SimpleNamespace(
            encode=lambda chunks, **_: segmented_count.add(len(chunks))
            or delegate.encode(chunks)
        )

    monkeypatch.setattr(PieceModel, "segmenter", counting_segmenter)
    texts = [f"the word{i % 50} the" for i in range(3000)]
    assert len(
        encode_pieces(documents(spark, texts), model, block_bytes=5000).collect()
    ) == len(texts)
    assert segmented_count.value == 51


def test_encodes_blocks_with_missing_lookup_results(spark, model, monkeypatch):
    original = encoding._EncodingStages.answer
    monkeypatch.setattr(
        encoding._EncodingStages,
        "answer",
        lambda self, batches: (batch[1:] for batch in original(self, batches)),
    )
    assert_matches_sentencepiece(spark, model, make_random_texts(1500))


def test_plan_scans_input_once_and_reuses_exchange(spark, model, data_dir, capsys):
    encoded_df = encode_pieces(queries.read_table(spark, data_dir, "documents"), model)
    encoded_df.toArrow()
    encoded_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan"),
        plan.count("- Exchange"),
        plan.count("ReusedExchange"),
    ) == (1, 2, 1)


def test_preserves_partition_count_and_sizes(spark, model):
    encoded_df = encode_pieces(
        spark.range(800, numPartitions=8).selectExpr("string(id) AS text"), model
    )
    assert [
        size for _, size in encoded_df.groupBy(F.spark_partition_id()).count().collect()
    ] == [100] * 8


def test_preserves_duplicate_rows_and_passthrough_columns_and_replaces_conflicting_columns(
    spark, model
):
    extra_columns = (
        "'old' AS n_tokens",
        "1 AS token_ids",
        "2 AS decoded",
        "map('a', array(1)) AS kept",
    )
    df = spark.range(2).selectExpr(
        "'a' AS text", *extra_columns, "DATE'2024-01-02' AS `a.b`"
    )
    decoded_df = decode_pieces(encode_pieces(df, model), model)
    assert decoded_df.columns == ["decoded", "kept", "a.b", "token_ids", "n_tokens"]
    assert decoded_df.collect() == [("a", *df.first()[-2:], [264], 1)] * 2
    # Deliberately invalid UTF-8 bytes.
    invalid_utf8_df = encode_pieces(
        spark.range(1).selectExpr("string(X'61FF') AS text"), model
    )
    assert invalid_utf8_df.first().token_ids == model.processor().encode("a�")


def test_decoding_matches_sentencepiece_and_skips_invalid_ids(spark, model):
    rng = random.Random(0)
    processor = model.processor()
    pieces = [
        "<unk>",
        "<s>",
        "</s>",
        "▁",
        "▁▁",
        "▁a",
        "a",
        "<0x20>",
        "<0xC3>",
        "<0xA9>",
        "<0xE2>",
        "<0x96>",
        "<0x81>",
    ]
    valid_ids = processor.piece_to_id(pieces)
    sequences = [
        rng.choices([*valid_ids, None, -1, 32_000, 2**40], k=rng.randrange(7))
        for _ in range(4000)
    ]
    df = spark.createDataFrame(
        pa.table({"doc_id": range(len(sequences) + 1), "token_ids": [*sequences, None]})
    )
    expected = processor.decode(
        [[token_id for token_id in ids if token_id in valid_ids] for ids in sequences]
    )
    assert [row.decoded for row in collect_sorted_by_id(decode_pieces(df, model))] == [
        *expected,
        "",
    ]


def test_chunks_keep_word_markers_and_are_sorted_by_frequency():
    parts = [
        Chunked.of(pa.array(texts), at_markers=True)
        for texts in (["▁▁b▁a▁"], [""], ["▁a", "c▁a"])
    ]
    chunked = Chunked.united(parts)
    assert [chunk.decode() for chunk in chunked.chunks.to_pylist()] == [
        "▁a",
        "▁▁b",
        "▁",
        "c",
    ]
    assert (chunked.positions.tolist(), chunked.offsets.tolist()) == (
        [1, 0, 2, 0, 3, 0],
        [0, 3, 3, 4, 6],
    )


@pytest.mark.parametrize(("max_bytes", "times"), [(1000, 1), (10, 3)])
def test_cache_resets_when_full_and_returns_same_ids(max_bytes, times):
    encode_counts = Counter()
    stub_segmenter = SimpleNamespace(
        encode=lambda chunks, **_: encode_counts.update(chunks)
        or [[len(chunk)] for chunk in chunks]
    )
    cache = ChunkCache(stub_segmenter, max_bytes)
    for _ in range(3):
        assert cache.ids_of(
            pa.array([b"a", b"bcd", b"a"], pa.large_binary())
        ).to_pylist() == [[1], [3], [1]]
    assert encode_counts == {b"a": times, b"bcd": times}


def test_query_digests_match_sentencepiece(spark, model, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    encodings = model.processor().encode(table["text"].to_pylist(), add_eos=True)
    text_pairs = zip(
        (" ".join(map(str, ids)) for ids in encodings),
        model.processor().decode(encodings),
    )
    digests = [
        [hashlib.sha256(text.encode()).hexdigest() for text in pair]
        for pair in text_pairs
    ]
    expected = [
        (doc_id, len(ids), *pair)
        for doc_id, ids, pair in zip(table["doc_id"].to_pylist(), encodings, digests)
    ]
    assert collect_sorted_by_id(queries.piece_round_trip(spark, data_dir)) == expected
