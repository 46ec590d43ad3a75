"""Tests for byte-pair encoding against the tokenizers library and a naive pairwise merge implementation."""

import hashlib
import os
import random
import struct
import sys

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulescreen.llm import queries
from rulescreen.llm.bpe import (
    Vocabulary,
    decode,
    encode,
    load_vocabulary,
    round_trip,
    trie,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

BYTE_IDS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


def apply_merges_naively(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
            i += 1
    return tokens


@settings(deadline=None)
@given(
    st.randoms(use_true_random=False),
    st.sets(st.text("ab", min_size=1, max_size=24), max_size=12),
)
def test_trie_encoding_matches_naive_merges(rng, words):
    token_ids = dict(BYTE_IDS)
    tokens = [b"a", b"b"]
    merges = []
    for _ in range(25):
        pair = rng.choice(tokens), rng.choice(tokens)
        if (token := b"".join(pair)) not in token_ids and len(token) < 9:
            token_ids[token] = len(token_ids)
            tokens.append(token)
            merges.append(pair)
    encoded = dict(
        trie.encode_words(
            map(str.encode, words), Vocabulary.from_merges(token_ids, merges, {})
        )
    )
    expected = {
        word: apply_merges_naively(word, merges) for word in map(str.encode, words)
    }
    assert encoded == {
        word: [token_ids[subword] for subword in subwords]
        for word, subwords in expected.items()
    }


def test_trie_shares_common_prefixes():
    assert trie.build_trie([b"tea", b"team", b"ten", b"a"]) == [
        (0, b"a"),
        (0, b"tea"),
        (3, b"team"),
        (2, b"ten"),
    ]


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    spark, library, vocabulary
):
    rng = random.Random(1)
    fragments = [
        *" \n\t\x1c\x85\xa0\u3000'stmdé7½!<",
        "  ",
        "re",
        "ve",
        "ll",
        "'s",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(f"a{chr(code_point)}'s" for code_point in code_points[:30_000]),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(3000)]
    rows = collect_sorted_by_id(
        decode(encode(documents(spark, texts), vocabulary), vocabulary)
    )
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [row.token_ids for row in rows] == [encoding.ids for encoding in expected]
    assert [(row.decoded, row.n_tokens) for row in rows] == [
        (row.text or "", len(row.token_ids)) for row in rows
    ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library, vocabulary):
    rng = random.Random(2)
    id_sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(4)] for _ in range(500)
    ]
    df = spark.createDataFrame(
        [*enumerate([None, [None, -1, 64], *id_sequences])],
        "doc_id bigint, token_ids array<int>",
    )
    expected = ["", "a", *library.decode_batch(id_sequences, skip_special_tokens=False)]
    assert [
        row.decoded for row in collect_sorted_by_id(decode(df, vocabulary))
    ] == expected


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark, vocabulary):
    df = documents(spark, ["a"]).withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(1)}
    )
    assert (
        decode(encode(df.union(df), vocabulary), vocabulary).collect()
        == [(0, "a", [64], "a", 1)] * 2
    )
    assert round_trip(df, vocabulary).collect() == [(0, "a", [64], "a", 1)]
    assert (
        decode(encode(df.limit(0), vocabulary, packed=True), vocabulary).collect() == []
    )


def test_rejects_unsupported_tokenizers_and_out_of_order_merges():
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    with pytest.raises(ValueError, match="no earlier merge"):
        Vocabulary.from_merges(
            {**BYTE_IDS, b"ab": 256, b"abc": 257}, [(b"ab", b"c"), (b"a", b"b")], {}
        )


def test_round_trip_query_hashes_match_reference_tokenizer(spark, data_dir, library):
    expected = []
    for row in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            library.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_by_id(queries.token_round_trip(spark, data_dir)) == expected
