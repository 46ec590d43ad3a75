"""Counts shuffled as compressed columns. One Spark row per n-gram would take several times the size of the corpus."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rulescreen.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    run_offsets,
    sort_hashes,
)

# A run is the part of a tally that belongs to one shard. Each of its columns is a list of compressed byte planes.
RUN_SCHEMA = "shard long, size long, columns array<array<binary>>"
_BYTE_PLANES_TYPE = pa.list_(pa.list_(pa.binary()))
_MERGE_THRESHOLD_ROWS = 3_000_000
_NUM_SORTED_KEYS = 2


@dataclass(frozen=True)
class Tally:
    """Columns of non-negative integers: grouping ``keys`` and additive ``counts``."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.counts[0])

    def __getitem__(self, rows: np.ndarray) -> "Tally":
        return Tally(
            [key.take(rows) for key in self.keys],
            [count.take(rows) for count in self.counts],
        )

    def summed(self) -> "Tally":
        """Group by key and sum the counts."""
        hashes, order = sort_hashes(hash_columns(self.keys))
        offsets = run_offsets(hashes)
        sums = [
            narrowed(np.diff(lengths_to_offsets(count.take(order)).take(offsets)))
            for count in self.counts
        ]
        first_indices = order.take(offsets[:-1])
        return Tally([key.take(first_indices) for key in self.keys], sums)

    def runs(self, num_shards: int) -> pa.RecordBatch:
        """Partition the rows by shard and serialize each partition as a compressed run.

        The last key's remainder can be recovered from the shard id, so only its quotient is sent. Each run is sorted by
        its leading keys, which are delta-encoded.
        """
        shard_ids = assign_shards(self.keys, num_shards)
        keys = [*self.keys[:-1], narrowed(self.keys[-1] // np.uint32(num_shards))]
        order = np.argsort(shard_ids, kind="stable")
        payload = Tally(keys, self.counts)
        offsets = run_offsets(shard_ids.take(order))
        packed = [
            _packed(payload[order[start:end]])
            for start, end in pairwise(offsets.tolist())
        ]
        run_shard_ids = shard_ids[order[offsets[:-1]]].astype(np.int64)
        return pa.record_batch(
            {
                "shard": run_shard_ids,
                "size": np.diff(offsets),
                "columns": pa.array(packed, _BYTE_PLANES_TYPE),
            }
        )


def assign_shards(keys: Sequence[np.ndarray], num_shards: int) -> np.ndarray:
    """Return each row's shard id. It depends on all keys, so frequent words do not cause skew."""
    return narrowed(
        _fast_modulo(
            _compute_shard_offset(keys[:-1]) + _fast_modulo(keys[-1], num_shards),
            num_shards,
        )
    )


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def merge_tallies(tallies: Iterable[Tally], num_keys: int, num_counts: int) -> Tally:
    """Sum tallies with the given numbers of key and count columns. Memory scales with distinct keys, not input rows."""
    empty_column = np.zeros(0, np.uint8)
    pending = [Tally([empty_column] * num_keys, [empty_column] * num_counts)]
    pending_rows = 0
    for tally in tallies:
        pending.append(tally)
        pending_rows += len(tally)
        if pending_rows > max(_MERGE_THRESHOLD_ROWS, len(pending[0])):
            pending = [_concat_tallies(pending).summed()]
            pending_rows = 0
    return _concat_tallies(pending).summed()


def merge_runs(
    batches: Iterable[pa.RecordBatch], num_shards: int, num_keys: int, num_counts: int
) -> Tally:
    """Decode one shard's runs and sum their counts by key."""

    def decode_run(run: dict) -> Tally:
        columns = [_decompress(planes, run["size"]) for planes in run["columns"]]
        *leading_keys, quotients = _delta_decode(columns[:num_keys])
        remainders = _fast_modulo(
            num_shards
            + run["shard"]
            - _fast_modulo(_compute_shard_offset(leading_keys), num_shards),
            num_shards,
        )
        return Tally(
            [
                *map(narrowed, leading_keys),
                narrowed(quotients * np.uint64(num_shards) + remainders),
            ],
            columns[num_keys:],
        )

    return merge_tallies(
        (
            decode_run(run)
            for batch in batches
            for run in batch.to_pylist()
            if run["size"]
        ),
        num_keys,
        num_counts,
    )


def _compute_shard_offset(leading_keys: Sequence[np.ndarray]) -> np.ndarray:
    return (hash_columns(leading_keys) >> 33).astype(np.uint32)


def _fast_modulo(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute the remainder by floor division, which is several times faster than NumPy's modulo for a constant divisor."""
    return values - values // np.uint32(divisor) * np.uint32(divisor)


def _packed(run: Tally) -> list[list[bytes]]:
    sorted_run = run[
        np.argsort(
            reduce(
                lambda high, low: high.astype(np.uint64) << 32 | low,
                run.keys[:_NUM_SORTED_KEYS],
            )
        )
    ]
    return [
        _compress(column)
        for column in (*_delta_encode(sorted_run.keys), *sorted_run.counts)
    ]


def _delta_encode(keys: list[np.ndarray]) -> list[np.ndarray]:
    """Delta-encode the sorted key columns, resetting the base to 0 wherever an earlier key changes."""
    deltas = list(keys)
    same_prefix = np.ones(len(keys[0]) - 1, bool)
    for i, key in enumerate(keys[:_NUM_SORTED_KEYS]):
        deltas[i] = key.astype(np.uint64)
        deltas[i][1:] -= key[:-1] * same_prefix
        same_prefix &= key[1:] == key[:-1]
    return deltas


def _delta_decode(deltas: list[np.ndarray]) -> list[np.ndarray]:
    keys = [np.cumsum(deltas[0], dtype=np.uint64)]
    for key_deltas in deltas[1:_NUM_SORTED_KEYS]:
        prefix_sums = np.cumsum(key_deltas, dtype=np.uint64)
        group_offsets = run_offsets(*keys)
        keys.append(
            prefix_sums
            - np.repeat(
                (prefix_sums - key_deltas)[group_offsets[:-1]], np.diff(group_offsets)
            )
        )
    return keys + deltas[_NUM_SORTED_KEYS:]


def _concat_tallies(tallies: Sequence[Tally]) -> Tally:
    keys = [np.concatenate(parts) for parts in zip(*(tally.keys for tally in tallies))]
    return Tally(
        keys,
        [np.concatenate(parts) for parts in zip(*(tally.counts for tally in tallies))],
    )


def _compress(column: np.ndarray) -> list[bytes]:
    shifts = range(0, int(column.max()).bit_length(), 8)
    return [
        pa.compress((column >> shift).astype(np.uint8), "zstd", asbytes=True)
        for shift in shifts
    ]


def _decompress(planes: list[bytes], num_rows: int) -> np.ndarray:
    column = np.zeros(num_rows, np.min_scalar_type(256 ** len(planes) - 1))
    for byte_index, plane in enumerate(planes):
        column |= (
            np.frombuffer(pa.decompress(plane, num_rows, "zstd"), np.uint8).astype(
                column.dtype
            )
            << 8 * byte_index
        )
    return column
