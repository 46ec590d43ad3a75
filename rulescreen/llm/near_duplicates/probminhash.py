"""Weighted word shingles, their ProbMinHash signatures and their exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulescreen.llm.arrays import (
    GOLDEN_GAMMA,
    count_values_per_row,
    hash_columns,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
)
from rulescreen.llm.texts import NON_SPACE, split_words

_ARRIVALS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingle hashes in ascending order, weighted by their count in that text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of the text at ``row``."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.hashes[row_slice], self.weights[row_slice]


def weighted_shingles(texts: pa.Array, size: int) -> Shingles:
    """Count all shingles of ``size`` lowercased words. A shorter text has one shingle, or none if it has no words."""
    words = split_words(pc.utf8_lower(texts), NON_SPACE)
    offsets = lengths_to_offsets(np.maximum(words.counts, size))
    padded = np.zeros(offsets[-1] + size, np.uint64)
    padded[ranges(offsets[:-1], words.counts)] = words.hashes
    window_hashes = hash_columns(
        padded[shift : shift + offsets[-1]] for shift in range(size)
    )
    counts = np.where(words.counts > 0, np.diff(offsets) - size + 1, 0)
    return Shingles(
        *count_values_per_row(
            window_hashes[ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
        )
    )


def compute_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Compute one signature per text. A slot's collision probability equals the probability Jaccard similarity.

    Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to a random slot, which
    keeps the hash of its earliest arrival. A shingle stops once its arrival time passes the latest time stored in any
    of its text's slots.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * num_slots, np.inf)
    signatures = np.zeros(num_texts * num_slots, np.uint64)
    hashes = shingles.hashes
    weights = shingles.weights
    row_indices = offsets_to_row_indices(shingles.offsets)
    last_times = np.zeros(len(hashes))
    stop_times = np.full(num_texts, np.inf)
    num_drawn = 0
    while len(hashes):
        batch_size = min(num_slots, max(1, _ARRIVALS_PER_BATCH // len(hashes)))
        random_bits = mix64(
            np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
            + hashes
        )
        times = np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / -weights
        times[0] += last_times
        for step in range(1, batch_size):
            times[step] += times[step - 1]
        slot_indices = row_indices * num_slots + (
            (random_bits & 0xFFFFFF) * num_slots >> 24
        ).view(np.int64)
        np.minimum.at(min_times, slot_indices.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[slot_indices] == times)
        signatures[slot_indices.ravel()[min_indices]] = hashes[
            min_indices % len(hashes)
        ]
        np.max(min_times.reshape(num_texts, num_slots), axis=1, out=stop_times)
        active = np.flatnonzero(times[-1] < stop_times[row_indices])
        hashes = hashes[active]
        weights = weights[active]
        row_indices = row_indices[active]
        last_times = times[-1][active]
        num_drawn += batch_size
    return signatures.reshape(num_texts, num_slots)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).

    After sorting by x / y, the maximum is the y term before i and the x term from i onward, so two cumulative sums
    replace the inner loop. Without repeated shingles, this equals the standard Jaccard similarity.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_sums = left[1].sum() - (np.cumsum(x) - x)
    y_sums = right[1].sum() - y.sum() + (np.cumsum(y) - y)
    return float((1 / (x_sums / x + y_sums / y)).sum())
