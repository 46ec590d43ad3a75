"""When two texts count as near copies, and the three things that tasks compute from texts to find out."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rulescreen.llm.arrays import (
    hash_columns,
    mix64,
    offsets_to_row_indices,
    reduce_rows,
)
from rulescreen.llm.near_duplicates.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from rulescreen.llm.texts import binary_array, list_array, matrix_to_list_array

PARITY_BITS = 1024
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Texts are linked from a probability Jaccard similarity of ``threshold`` on.

    Words are runs of anything but ASCII white space, in any letter case. With the default bands, a pair exactly at
    the threshold shares no band three times in a million, and a pair at 0.85 less than once in a hundred million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(f"Not a usable similarity: {self!r}")

    @property
    def max_odds(self) -> float:
        """A text's *odds* are its unshared weight over its shared weight. Those of linked texts add up to at most this.

        That holds because the similarity is at most 1 / (1 + the sum of both odds).
        """
        return 1 / (self.threshold - 2 * _ROUNDING_TOLERANCE) - 1

    def sketch(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """A 128-bit digest of each text's weighted shingles, and the bucket of each band of its signature."""
        shingles = weighted_shingles(texts, self.shingle_words)
        terms = hash_columns([shingles.hashes, shingles.weights])
        digests = np.column_stack(
            [
                reduce_rows(np.add, lane, shingles.offsets)
                for lane in (terms, mix64(terms))
            ]
        )
        slots = compute_signatures(shingles, self.bands * self.band_slots).reshape(
            len(texts), self.bands, self.band_slots
        )
        buckets = hash_columns([np.arange(self.bands), *np.moveaxis(slots, 2, 0)])
        return binary_array(
            digests.tobytes(), 16 * np.arange(len(texts) + 1)
        ), matrix_to_list_array(buckets.view(np.int64))

    def shingles(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]:
        """Each text's shingles with their weights, their number, the weight that comes from repeats, and its *parity*.

        Every distinct shingle flips one bit of the parity. Two texts therefore differ in at least as many shingles as
        their parities differ in bits.
        """
        found = weighted_shingles(texts, self.shingle_words)
        listed = pa.StructArray.from_arrays(
            [found.hashes.view(np.int64), found.weights], ["shingle", "weight"]
        )
        repeats = reduce_rows(np.add, found.weights - 1, found.offsets)
        flipped = (
            offsets_to_row_indices(found.offsets) * PARITY_BITS
            + found.hashes.view(np.int64) % PARITY_BITS
        )
        parity = np.packbits(
            np.bincount(flipped, minlength=len(texts) * PARITY_BITS) & 1
        ).view(np.int64)
        parities = matrix_to_list_array(parity.reshape(len(texts), -1))
        return (
            list_array(listed, found.offsets),
            np.diff(found.offsets),
            repeats,
            parities,
        )

    def verify(self, texts: pa.Array, others: pa.Array) -> tuple[np.ndarray]:
        """Whether the exact similarity of each pair reaches the threshold."""
        distinct = pa.concat_arrays([texts, others]).fill_null("").dictionary_encode()
        shingles = weighted_shingles(distinct.dictionary, self.shingle_words)
        pairs = distinct.indices.to_numpy().reshape(2, -1).T.tolist()
        similarities = np.array(
            [
                probability_jaccard(shingles.of(left), shingles.of(right))
                for left, right in pairs
            ]
        )
        return (similarities >= self.threshold - _ROUNDING_TOLERANCE,)
