"""Fingerprint benchmark items with winnowing and match documents against them.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003). Each window of
words selects its minimum k-gram hash, regardless of position. Two texts that share a window therefore share a
fingerprint at the same offset in it. Each hit is expanded to the few windows around it, and each of those is looked
up once among the benchmark's distinct windows. Runtime is therefore linear, however repetitive either side is.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulescreen.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_size,
    distinct,
    find_sorted,
    hash_columns,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    reduce_rows,
    run_offsets,
)
from rulescreen.llm.texts import (
    ALPHANUMERIC,
    Words,
    list_array,
    split_words,
    iter_text_blocks,
)

SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in SPAN_FIELDS)}>>"
_IDS_PER_BATCH = 1 << 19
_NO_ID = -1


def winnow(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected positions and fingerprints, given each text's first word index and word count.

    k is half of ``window``, rounded up. Ties within a window go to the rightmost k-gram.
    """
    window_starts = ranges(starts, np.maximum(counts - window + 1, 0))
    if not len(window_starts):
        return window_starts, hashes[:0]
    k = (window + 1) // 2
    kgram_hashes = hash_columns(
        hashes[shift : len(hashes) - k + 1 + shift] for shift in range(k)
    )
    # Encode each k-gram's offset within the window in the low bits, so one minimum yields both hash and offset.
    max_offset = window - k
    offset_mask = (1 << (window - k).bit_length()) - 1
    sort_keys = kgram_hashes | np.uint64(offset_mask)
    minima = np.full(len(kgram_hashes) - max_offset, np.iinfo(np.uint64).max)
    for offset in range(max_offset + 1):
        np.minimum(
            minima,
            sort_keys[offset : offset + len(minima)] - np.uint64(offset),
            out=minima,
        )
    is_selected = np.zeros(len(kgram_hashes), bool)
    is_selected[
        window_starts + (~minima[window_starts] & offset_mask).view(np.int64)
    ] = True
    return np.flatnonzero(is_selected), kgram_hashes[is_selected]


def item_windows(window: int, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each item's window size, fingerprints and *passages* (the hashes of all its windows).

    An item shorter than ``window`` uses its own length as the window size.
    """
    words = split_words(texts, ALPHANUMERIC)
    sizes = np.minimum(words.counts, window)
    fingerprints, passages = np.zeros((2, len(words.hashes)), np.int64)
    is_selected, is_window_start = np.zeros((2, len(words.hashes)), bool)
    for size in np.unique(sizes[sizes > 0]).tolist():
        text_starts = words.offsets[:-1][sizes == size]
        counts = words.counts[sizes == size]
        (positions, selected), starts = winnow(
            words.hashes, text_starts, counts, size
        ), ranges(text_starts, counts - size + 1)
        fingerprints[positions], is_selected[positions] = selected.view(np.int64), True
        passages[starts], is_window_start[starts] = (
            _hash_passages(words, starts, size),
            True,
        )

    def group_by_item(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        return list_array(values[mask], lengths_to_offsets(mask)[words.offsets])

    return (
        sizes,
        group_by_item(fingerprints, is_selected),
        group_by_item(passages, is_window_start),
    )


def expand_fingerprint_hits(
    words: Words, sizes: Sequence[int], find_hits: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the starts, ends and passage hashes of the windows around each ``find_hits`` match, sorted by start."""
    windows_by_size = [np.zeros((3, 0), np.int64)]
    for size in sizes:
        positions, fingerprints = winnow(
            words.hashes, words.offsets[:-1], words.counts, size
        )
        hits = positions[find_hits(fingerprints.view(np.int64))]
        rows = np.searchsorted(words.offsets, hits, "right") - 1
        min_starts = np.maximum(hits - size // 2, words.offsets[rows])
        starts = np.unique(
            ranges(
                min_starts,
                np.minimum(hits, words.offsets[rows + 1] - size) - min_starts + 1,
            )
        )
        windows_by_size.append(
            np.stack([starts, starts + size, _hash_passages(words, starts, size)])
        )
    windows = np.hstack(windows_by_size)
    return windows[:, np.argsort(windows[0], kind="stable")]


def group_spans_by_text(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Convert a block's word ranges, which must be sorted by start, to a list of ``SPAN_FIELDS`` structs per text."""
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    first_word = words.offsets[rows]
    first_byte = words.byte_offsets[rows]
    word_bounds = [starts - first_word, ends - first_word]
    byte_bounds = [words.starts[starts] - first_byte, words.ends[ends - 1] - first_byte]
    spans = pa.StructArray.from_arrays([*word_bounds, *byte_bounds], SPAN_FIELDS)
    return list_array(spans, np.searchsorted(starts, words.offsets))


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark's window sizes, sorted distinct fingerprints and passages, and the items containing each passage.

    Passages that occur in the same items, such as those of a shared template, have the same set id in ``item_sets``.
    The ``members`` of those sets are indices into the sorted ``ids``.
    """

    sizes: list[int]
    prints: np.ndarray
    passages: np.ndarray
    item_sets: np.ndarray
    members: np.ndarray
    member_offsets: np.ndarray
    ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "BenchmarkIndex":
        """Build an index from a table of ``item_id`` and ``text``."""
        blocks = [[np.zeros(0, np.int64)] * 4]
        for block in iter_text_blocks(items.to_batches()):
            sizes, fingerprints, passages = item_windows(window, block["text"])
            blocks.append(
                [
                    sizes,
                    *map(
                        np.asarray,
                        (
                            fingerprints.values,
                            passages.values,
                            passages.value_lengths(),
                        ),
                    ),
                ]
            )
        sizes, fingerprints, passages, counts = map(np.concatenate, zip(*blocks))
        ids = pc.unique(items["item_id"]).drop_null().sort()
        id_indices = np.repeat(
            pc.index_in(items["item_id"], ids).fill_null(_NO_ID).to_numpy(), counts
        )

        order = np.lexsort((id_indices, passages))
        order = order[run_offsets(passages[order], id_indices[order])[:-1]]
        id_indices = id_indices[order]
        runs = run_offsets(passages[order])
        _, representatives, item_sets = distinct(
            reduce_rows(np.add, hash_columns([id_indices]), runs)
        )
        set_sizes = np.diff(runs)[representatives]
        return cls(
            np.unique(sizes[sizes > 0]).tolist(),
            np.unique(fingerprints),
            passages[order[runs[:-1]]],
            item_sets.astype(np.int32),
            id_indices[ranges(runs[representatives], set_sizes)],
            lengths_to_offsets(set_sizes),
            ids,
        )

    def match(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's word count, maximal spans of matched words, and sorted ids of the matched items."""
        words = split_words(texts, ALPHANUMERIC)
        starts, ends, passages = expand_fingerprint_hits(
            words,
            self.sizes,
            lambda fingerprints: find_sorted(self.prints, fingerprints)[0],
        )
        (matched, passage_indices), word_rows = find_sorted(
            self.passages, passages
        ), offsets_to_row_indices(words.offsets)
        start_counts, end_counts = (
            np.bincount(bounds[matched], minlength=len(word_rows) + 1)
            for bounds in (starts, ends)
        )
        is_hit = np.cumsum(start_counts - end_counts)[:-1] > 0
        runs = run_offsets(word_rows, is_hit)
        spans = group_spans_by_text(
            words, *(bounds[is_hit[runs[:-1]]] for bounds in (runs[:-1], runs[1:]))
        )
        return (
            words.counts,
            spans,
            self._item_ids(
                word_rows[starts[matched]], self.item_sets[passage_indices], len(texts)
            ),
        )

    def _item_ids(
        self, rows: np.ndarray, item_sets: np.ndarray, row_count: int
    ) -> pa.Array:
        """Union each row's item sets. Each (row, set) or (row, item) pair is packed into one 64-bit integer."""
        rows, item_sets = np.divmod(np.unique(rows << 32 | item_sets), 1 << 32)
        set_starts = self.member_offsets[item_sets]
        pairs = np.zeros(0, np.int64)
        set_sizes = self.member_offsets[item_sets + 1] - set_starts
        for batch in slice_by_size(set_sizes, _IDS_PER_BATCH):
            id_indices = self.members[ranges(set_starts[batch], set_sizes[batch])]
            pairs = np.union1d(
                pairs,
                (np.repeat(rows[batch], set_sizes[batch]) << 32 | id_indices)[
                    id_indices != _NO_ID
                ],
            )
        rows, id_indices = np.divmod(pairs, 1 << 32)
        return list_array(
            self.ids.take(id_indices), np.searchsorted(rows, np.arange(row_count + 1))
        )


def _hash_passages(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    state = np.full(len(starts), GOLDEN_GAMMA)
    for shift in range(size):
        state = mix64(state + words.hashes[starts + shift])
    return state.view(np.int64)
