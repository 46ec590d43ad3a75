"""Encode text to token ids and decode it back, without a shuffle."""

import struct
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.llm.arrays import lengths_to_offsets
from rulescreen.llm.bpe.splitting import character_classes, word_offsets
from rulescreen.llm.bpe.trie import encode_words
from rulescreen.llm.bpe.vocabulary import NO_TOKEN, Vocabulary
from rulescreen.llm.tasks import sanitize_utf8, with_computed_columns
from rulescreen.llm.texts import binary_array, flatten_to_bytes, list_array

# Larger blocks put more words in each trie, which increases prefix sharing.
_BLOCK_SIZE_BYTES = 2 << 20
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MEMO_BYTES, _MEMO_BYTES_PER_WORD = 96 << 20, 130


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    The ids are an array or, if ``packed``, a binary value of little-endian uint32s, the format used by training
    shards. Null or empty text yields no tokens. Special token strings in the text are encoded as those tokens.
    Runtime is linear in text length, even for a single long word.

    Duplicate rows produce identical results, empty input yields empty output, and same-named columns are overwritten.
    """
    encoder = _Encoder(vocabulary, character_classes(), packed)
    return with_computed_columns(
        df, [sanitize_utf8(text_column)], encoder, encoder.schema, _BLOCK_SIZE_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token ids, including special tokens, into a ``decoded`` column.

    Null decodes to an empty string. Null, unknown and truncated packed ids are skipped. Invalid UTF-8 bytes are
    replaced with U+FFFD. Duplicate rows produce identical results, empty input yields empty output, and an existing
    ``decoded`` column is overwritten.
    """
    decoder = partial(_decode_block, pa.array(vocabulary.tokens, pa.large_binary()))
    return with_computed_columns(df, [F.col(ids_column)], decoder, "decoded string")


def round_trip(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one Python worker to avoid transferring the ids to a second worker."""
    encoder = _Encoder(vocabulary, character_classes(), packed)
    encode_decode = partial(
        _encode_and_decode_block,
        encoder,
        pa.array(vocabulary.tokens, pa.large_binary()),
    )
    return with_computed_columns(
        df,
        [sanitize_utf8(text_column)],
        encode_decode,
        f"{encoder.schema}, decoded string",
        _BLOCK_SIZE_BYTES,
    )


@dataclass
class _Encoder:
    """Per-task block encoder with a memory-bounded cache of word encodings shared across blocks."""

    vocabulary: Vocabulary
    classes: np.ndarray
    packed: bool
    memo: dict[bytes, bytes] = field(default_factory=dict)
    memo_bytes: int = 0

    @property
    def schema(self) -> str:
        return f"token_ids {'binary' if self.packed else 'array<int>'}, n_tokens long"

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = flatten_to_bytes(texts)
        word_boundaries = word_offsets(
            data, text_offsets, self.classes, self.vocabulary.special_tokens
        )
        words = binary_array(data, word_boundaries).dictionary_encode()
        packed_ids, packed_offsets = flatten_to_bytes(
            self._encodings(words.dictionary.to_pylist()).take(words.indices)
        )
        byte_offsets = packed_offsets[np.searchsorted(word_boundaries, text_offsets)]
        token_offsets = byte_offsets // _TOKEN_ID_DTYPE.itemsize
        if self.packed:
            return binary_array(packed_ids, byte_offsets), np.diff(token_offsets)
        return list_array(np.frombuffer(packed_ids, "<i4"), token_offsets), np.diff(
            token_offsets
        )

    def _encodings(self, words: list[bytes]) -> pa.Array:
        if not self.memo or self.memo_bytes > _MEMO_BYTES:
            self.memo = {
                token: _pack_token_ids([token_id])
                for token, token_id in self.vocabulary.special_tokens.items()
            }
            self.memo_bytes = 0
        for word, ids in encode_words(
            [word for word in words if word not in self.memo], self.vocabulary
        ):
            self.memo[word] = encoding = _pack_token_ids(ids)
            self.memo_bytes += _MEMO_BYTES_PER_WORD + len(word) + len(encoding)
        return pa.array([self.memo[word] for word in words], pa.large_binary())


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_and_decode_block(
    encoder: _Encoder, tokens: pa.Array, texts: pa.Array
) -> tuple:
    ids, counts = encoder(texts)
    return ids, counts, *_decode_block(tokens, ids)


def _decode_block(tokens: pa.Array, encodings: pa.Array) -> tuple[list[str]]:
    if pa.types.is_nested(encodings.type):
        ids = encodings.flatten().fill_null(NO_TOKEN).to_numpy()
        lengths = encodings.value_lengths().fill_null(0).to_numpy()
    else:
        packed = encodings.fill_null(b"").to_pylist()
        rows = [
            np.frombuffer(row, _TOKEN_ID_DTYPE, len(row) // _TOKEN_ID_DTYPE.itemsize)
            for row in packed
        ]
        ids, lengths = np.concatenate(rows), np.array([len(row) for row in rows])
    data, byte_offsets = flatten_to_bytes(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    return (
        [
            data[start:end].decode(errors="replace")
            for start, end in pairwise(
                byte_offsets[lengths_to_offsets(lengths)].tolist()
            )
        ],
    )
