"""Vectorized pre-tokenization: split a batch of texts into the words that byte-level BPE encodes independently.

A word is a special token, an English contraction, or a run of letters, digits, other symbols or whitespace.
The last whitespace character before other text is split off; if it is a plain space, it starts the next word.
"""

import functools
import re
import sys
from collections.abc import Collection, Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from rulescreen.llm.arrays import ranges

# One example of each character class; its index is the class id.
_CLASS_EXAMPLES = "a1!\t"
_WHITE_SPACE = _CLASS_EXAMPLES.index("\t")
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_SURROGATES = range(0xD800, 0xE000)
_PROBE_CHARACTERS = 0x800


@functools.cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point, as defined by the ``tokenizers`` library.

    Python's own tables use a different Unicode version and would split recently added characters differently.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    runs = [(code_point, code_point + 1) for code_point in range(_PROBE_CHARACTERS)]
    for block_start in range(_PROBE_CHARACTERS, len(classes), _PROBE_CHARACTERS):
        if block_start not in _SURROGATES:
            words = pre_tokenize(
                "".join(map(chr, range(block_start, block_start + _PROBE_CHARACTERS)))
            )
            runs += [
                (block_start + start, block_start + end) for _, (start, end) in words
            ]
    for start, end in runs:
        classes[start:end] = [
            len(pre_tokenize(example + chr(start))) for example in _CLASS_EXAMPLES
        ].index(1)
    return classes


def word_offsets(
    data: bytes,
    offsets: np.ndarray,
    classes: np.ndarray,
    special_tokens: Collection[bytes],
) -> np.ndarray:
    """Return the byte offsets of all words in ``data``, a buffer of UTF-8 texts delimited by ``offsets``."""
    special_starts, special_ends = _find_special_token_spans(
        data, offsets, special_tokens
    )
    hard_boundaries = np.unique(np.concatenate([offsets, special_starts, special_ends]))
    is_boundary = _find_class_boundaries(data, hard_boundaries, classes)

    starts, ends = _matches_to_spans(_CONTRACTION.finditer(data))
    is_contraction = is_boundary[starts] & (
        hard_boundaries[np.searchsorted(hard_boundaries, starts, "right")] >= ends
    )
    is_boundary[starts[is_contraction] + 1] = False
    is_boundary[ends[is_contraction]] = True

    is_boundary[ranges(special_starts + 1, special_ends - special_starts - 1)] = False
    return np.flatnonzero(is_boundary)


def _find_class_boundaries(
    data: bytes, hard_boundaries: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the byte positions where the character classes or a hard boundary require a split."""
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    class_ids = classes[code_points]
    split_before = np.zeros(len(char_offsets), bool)
    split_before[np.searchsorted(char_offsets, hard_boundaries)] = True
    is_last_space = (
        (class_ids[:-1] == _WHITE_SPACE)
        & (class_ids[1:] != _WHITE_SPACE)
        & ~split_before[1:-1]
    )
    split_before[1:-1] |= (class_ids[1:] != class_ids[:-1]) & ~(
        is_last_space & (code_points[:-1] == ord(" "))
    )
    split_before[:-2] |= is_last_space
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[char_offsets[split_before]] = True
    return is_boundary


def _find_special_token_spans(
    data: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in special_tokens if token in data), key=len, reverse=True
    )
    if not present_tokens:
        return _matches_to_spans([])
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    return _matches_to_spans(
        match
        for start, end in pairwise(offsets.tolist())
        for match in pattern.finditer(data, start, end)
    )


def _matches_to_spans(matches: Iterable[re.Match]) -> np.ndarray:
    return np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
