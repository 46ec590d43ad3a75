"""Vectorized tokenization of text blocks stored as flat byte buffers, avoiding per-word Python overhead."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulescreen.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_size,
    mix64,
    lengths_to_offsets,
    ranges,
)

BLOCK_BYTES = 1 << 19
# Fixed per-row cost counted toward the block size, since results use memory even for empty texts.
_ROW_OVERHEAD_BYTES = 256
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Translation tables that map word bytes to 1 and delimiters to 0. All non-ASCII bytes count as word bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
NON_NEWLINE = bytes(byte not in b"\r\n" for byte in range(256))


def block_slices(*columns: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices whose texts or lists fit in one block. An oversized row gets its own block and is never split."""
    lengths = [
        pc.list_value_length(c) if pa.types.is_nested(c.type) else pc.binary_length(c)
        for c in columns
    ]
    row_sizes = sum(
        length.fill_null(0).to_numpy().astype(np.int64) for length in lengths
    )
    return slice_by_size(row_sizes + _ROW_OVERHEAD_BYTES, block_bytes)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks based on the size of their ``text`` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes=block_bytes):
            yield batch[row_slice]


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert numeric lists to a float64 matrix, zero-padded to the longest list or ``min_width``, whichever is larger."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each byte offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class Words:
    """A tokenized block: the hash and byte range of each word, and the word and byte offsets of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array, alphabet: bytes) -> Words:
    """Tokenize texts into maximal runs of ``alphabet`` bytes, lowercasing A-Z before hashing. Nulls yield no words."""
    data, byte_offsets = flatten_to_bytes(texts)
    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    hashes = hash_spans(data.lower(), starts, ends - starts)
    return Words(
        hashes, starts, ends, np.searchsorted(starts, byte_offsets), byte_offsets
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks, salting each with the remaining length so the chunk hashes can be summed."""
    view = sliding_uint64_view(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(chunks) + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * ranges(1, extra_chunk_counts)
    extra_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return hashes
