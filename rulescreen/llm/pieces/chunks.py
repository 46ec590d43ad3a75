"""Split texts into chunks (a run of space markers followed by a word) and cache their token ids."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from rulescreen.llm.arrays import lengths_to_offsets
from rulescreen.llm.pieces.model import SPACE_MARKER
from rulescreen.llm.texts import binary_array, block_slices, flatten_to_bytes

ID_LIST_TYPE = pa.list_(pa.int32())
MAX_CACHE_BYTES = 96 << 20
_MARKER_BYTES = SPACE_MARKER.encode()


@dataclass(frozen=True)
class Chunked:
    """Dictionary-encoded texts: ``positions`` indexes the distinct ``chunks``, and ``offsets`` splits ``positions`` by text."""

    chunks: pa.Array
    positions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, normalized_texts: pa.Array, at_markers: bool) -> "Chunked":
        """Split normalized texts before each run of space markers. If ``at_markers`` is false, each text is one chunk."""
        data, text_offsets = flatten_to_bytes(normalized_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if at_markers:
            marker_offsets = _find_marker_offsets(data)
            is_boundary[marker_offsets] = True
            is_boundary[marker_offsets + len(_MARKER_BYTES)] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = binary_array(data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    @classmethod
    def united(cls, parts: Sequence["Chunked"]) -> "Chunked":
        """Concatenate parts and merge their dictionaries, most frequent chunks first so that most indices are small."""
        encoded = pa.concat_arrays([part.chunks for part in parts]).dictionary_encode()
        index_maps = np.split(
            encoded.indices.to_numpy(),
            np.cumsum([len(part.chunks) for part in parts])[:-1],
        )
        counts = np.zeros(len(encoded.dictionary), np.int64)
        for part, index_map in zip(parts, index_maps):
            counts[index_map] += np.bincount(part.positions)
        frequency_order = np.argsort(-counts, kind="stable")
        ranks = np.empty(len(counts), np.int32)
        ranks[frequency_order] = np.arange(len(ranks))
        positions = np.concatenate(
            [
                ranks[index_map][part.positions]
                for part, index_map in zip(parts, index_maps)
            ]
        )
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(part.offsets) for part in parts])
        )
        return cls(encoded.dictionary.take(frequency_order), positions, offsets)


class ChunkCache:
    """A cache of token ids by chunk. Chunks are tokenized on a cache miss.

    The cache is cleared once it exceeds ``max_bytes``, which costs time but does not affect results.
    """

    def __init__(
        self, segmenter: SentencePieceProcessor, max_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._segmenter = segmenter
        self._max_bytes = max_bytes
        self._clear()

    def ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the list of token ids for each chunk."""
        if self._chunks.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        num_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        uncached = encoded.dictionary[num_cached:]
        new_ids = (
            self._segmenter.encode(uncached[block].to_pylist(), num_threads=1)
            for block in block_slices(uncached)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(pa.array(ids, ID_LIST_TYPE) for ids in new_ids)]
        )
        self._chunks = encoded.dictionary
        return self._ids.take(encoded.indices[num_cached:])

    def _clear(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], ID_LIST_TYPE
        )


def _find_marker_offsets(data: bytes) -> np.ndarray:
    """Return the byte offsets of space markers. Valid UTF-8 never ends mid-character, so the lookahead stays in bounds."""
    byte_values = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(byte_values == _MARKER_BYTES[0])
    return starts[
        (byte_values[starts + 1] == _MARKER_BYTES[1])
        & (byte_values[starts + 2] == _MARKER_BYTES[2])
    ]
