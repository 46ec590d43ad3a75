"""Features that distinguish prose from menus, markup, all-caps text and repetition in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from rulescreen.llm.arrays import (
    count_values_per_row,
    hash_columns,
    lengths_to_offsets,
    ranges,
    reduce_rows,
)
from rulescreen.llm.texts import (
    NON_NEWLINE,
    NON_SPACE,
    Words,
    flatten_to_bytes,
    split_words,
)

# Order matters: each byte is assigned to the first class that contains it.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "period": b".",
    "exclamation": b"!?",
    "pause": b",;:-",
    "bracket": b"()[]{}<>\"'",
    "symbol": string.punctuation.encode(),
    "control": bytes(range(128)),
}
_BYTE_CLASS_IDS = {name: class_id for class_id, name in enumerate(_BYTE_CLASSES)}
_BYTE_CLASS_LOOKUP = bytes(
    [byte in members for members in _BYTE_CLASSES.values()].index(True)
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_BYTES = 30
_PHRASE_WORDS = 3


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named statistics over the full text of each document.

    Ratios with a zero denominator are 0, so every statistic is 0 for null or empty text.
    """
    data, offsets = flatten_to_bytes(texts)
    class_ids = np.frombuffer(data.translate(_BYTE_CLASS_LOOKUP), np.uint8)
    return {
        **_byte_statistics(class_ids, np.diff(offsets)),
        **_word_statistics(class_ids, split_words(texts, NON_SPACE)),
        **_line_statistics(class_ids, split_words(texts, NON_NEWLINE)),
    }


def _byte_statistics(
    class_ids: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    histogram_indices = (
        np.repeat(np.arange(len(lengths)) * len(_BYTE_CLASS_IDS), lengths) + class_ids
    )
    counts = np.bincount(
        histogram_indices, minlength=len(lengths) * len(_BYTE_CLASS_IDS)
    ).reshape(len(lengths), len(_BYTE_CLASS_IDS))
    return {
        f"{name}_bytes": counts[:, class_id] / np.maximum(lengths, 1)
        for name, class_id in _BYTE_CLASS_IDS.items()
    }


def _word_statistics(class_ids: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    first_class = class_ids[words.starts]
    last_class = class_ids[words.ends - 1]
    _, frequencies, distinct_offsets = count_values_per_row(words.hashes, words.offsets)
    ngram_counts = np.maximum(words.counts - _PHRASE_WORDS + 1, 0)
    ngram_starts = ranges(words.offsets[:-1], ngram_counts)
    ngram_hashes = hash_columns(
        words.hashes[ngram_starts + shift] for shift in range(_PHRASE_WORDS)
    )
    return {
        "words": words.counts,
        "mean_word_size": _mean_per_row(lengths, words.offsets),
        "longest_word": reduce_rows(np.maximum, lengths, words.offsets),
        "short_words": _mean_per_row(lengths <= _SHORT_WORD_BYTES, words.offsets),
        "long_words": _mean_per_row(lengths > _LONG_WORD_BYTES, words.offsets),
        "capitalized_words": _mean_per_row(
            first_class == _BYTE_CLASS_IDS["upper"], words.offsets
        ),
        "words_opened_by_a_sign": _mean_per_row(
            first_class > _BYTE_CLASS_IDS["digit"], words.offsets
        ),
        "words_closed_by_a_sign": _mean_per_row(
            last_class > _BYTE_CLASS_IDS["digit"], words.offsets
        ),
        "distinct_words": np.diff(distinct_offsets) / np.maximum(words.counts, 1),
        "commonest_word": reduce_rows(np.maximum, frequencies, distinct_offsets)
        / np.maximum(words.counts, 1),
        "repeated_phrases": _duplicate_fraction(
            ngram_hashes, lengths_to_offsets(ngram_counts)
        ),
    }


def _line_statistics(class_ids: np.ndarray, lines: Words) -> dict[str, np.ndarray]:
    lengths = lines.ends - lines.starts
    return {
        "lines": lines.counts,
        "mean_line_size": _mean_per_row(lengths, lines.offsets),
        "short_lines": _mean_per_row(lengths <= _SHORT_LINE_BYTES, lines.offsets),
        "lines_closed_by_a_period": _mean_per_row(
            class_ids[lines.ends - 1] == _BYTE_CLASS_IDS["period"], lines.offsets
        ),
        "repeated_lines": _duplicate_fraction(lines.hashes, lines.offsets),
    }


def _mean_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_rows(np.add, values, offsets) / np.maximum(np.diff(offsets), 1)


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    _, _, distinct_offsets = count_values_per_row(hashes, offsets)
    return np.diff(offsets - distinct_offsets) / np.maximum(np.diff(offsets), 1)
