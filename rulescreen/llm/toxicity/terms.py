"""Feature extraction for the classifier chain: words and their stems, encoded as 64-bit keys.

Abusive words are often inflected or compounded, so many forms are too rare to learn individually. A stem is simply a
word prefix, which requires no language-specific rules. The chain treats each stem as an additional word.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulescreen.llm.arrays import (
    count_values_per_row,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
)
from rulescreen.llm.texts import (
    ALPHANUMERIC,
    flatten_to_bytes,
    sliding_uint64_view,
    split_words,
)

_STEM_BYTES = (4, 5, 6, 7, 8)
_STEM_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in _STEM_BYTES], np.uint64
)


def extract_distinct_terms(
    texts: pa.Array, passage_words: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's distinct case-insensitive term keys, their offsets, and each text's passage offsets.

    Each text is split evenly into the fewest passages of at most ``passage_words`` words. By default it is not split.
    """
    normalized = _normalize_text(texts)
    words = split_words(normalized, ALPHANUMERIC)
    passage_counts = (
        np.maximum(-(-words.counts // passage_words), 1)
        if passage_words
        else np.ones(len(texts), np.int64)
    )
    text_indices = offsets_to_row_indices(lengths_to_offsets(passage_counts))
    passage_starts = (
        words.offsets[text_indices]
        + ranges(0, passage_counts)
        * words.counts[text_indices]
        // passage_counts[text_indices]
    )
    stems = (
        sliding_uint64_view(flatten_to_bytes(normalized)[0])[words.starts, None]
        & _STEM_MASKS
    )
    is_long_enough = (words.ends - words.starts)[:, None] >= (1, *_STEM_BYTES)
    keys = np.column_stack([words.hashes, stems])[is_long_enough].view(np.int64)
    distinct_keys, _, offsets = count_values_per_row(
        keys,
        lengths_to_offsets(is_long_enough.sum(axis=1))[np.append(passage_starts, -1)],
    )
    return distinct_keys, offsets, lengths_to_offsets(passage_counts)


def hash_whole_words(words: Iterable[str]) -> list[int]:
    """Return the term keys of the given words, excluding their stems."""
    return (
        split_words(_normalize_text(pa.array([" ".join(words)])), ALPHANUMERIC)
        .hashes.view(np.int64)
        .tolist()
    )


def _normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII symbols, whitespace and punctuation (such as curly quotes) with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
