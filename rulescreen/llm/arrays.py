"""NumPy helpers for hashing and for ragged arrays, stored as flat values with row ``offsets``."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_HASH_CHUNK_ROWS = 12_000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of integer columns, in chunks that fit the CPU cache. Column order matters."""
    operands = [GOLDEN_GAMMA, *columns, None]
    flags = ["external_loop", "buffered", "zerosize_ok"]
    dtypes = [np.uint64] * len(operands)
    op_flags = [["readonly"]] * (len(operands) - 1) + [["writeonly", "allocate"]]
    with np.nditer(
        operands,
        flags,
        op_flags,
        dtypes,
        order="C",
        casting="unsafe",
        buffersize=_HASH_CHUNK_ROWS,
    ) as chunks:
        for *inputs, output in chunks:
            output[...] = reduce(lambda state, column: mix64(state + column), inputs)
        return chunks.operands[-1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with a ufunc such as ``np.add`` or ``np.maximum``. Empty rows yield 0."""
    non_empty = offsets[:-1] < offsets[1:]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 64-bit hashes in ascending order and return them with their original indices.

    Sorting values is much faster than argsort, so each index is packed into the low bits of its hash. The second
    sort only corrects the few positions where the overwritten bits affected the order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    ordered = hashes.take(order)
    correction = (
        np.argsort(ordered, kind="stable")
        if (ordered[1:] < ordered[:-1]).any()
        else slice(None)
    )
    return ordered[correction], order[correction]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique hashes, their first-occurrence indices and the inverse indices, like ``np.unique``."""
    ordered, order = sort_hashes(hashes)
    runs = run_offsets(ordered)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = offsets_to_row_indices(runs)
    return ordered.take(runs[:-1]), order.take(runs[:-1]), inverse


def count_values_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts, and the row offsets of the result."""
    ordered = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        ordered[start:end].sort()
    runs = run_offsets(ordered, offsets_to_row_indices(offsets))
    return ordered[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``targets`` found in the sorted ``keys``, and their first positions in ``keys``."""
    positions = np.searchsorted(keys, targets)
    in_bounds = np.flatnonzero(positions < len(keys))
    matched_indices = in_bounds[keys[positions[in_bounds]] == targets[in_bounds]]
    return matched_indices, positions[matched_indices]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
