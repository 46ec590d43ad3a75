"""Tokenize texts by splitting on ASCII whitespace, lowercasing A-Z and appending an end token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rulescreen.llm.arrays import lengths_to_offsets, ranges
from rulescreen.llm.ngrams.tables import VOCABULARY_TABLE, TableStore
from rulescreen.llm.ngrams.tallies import narrowed
from rulescreen.llm.texts import NON_SPACE, block_slices, split_words

# Id 0 is reserved for out-of-vocabulary words.
START_ID, FIRST_TOKEN_ID = 1, 2
_END_TOKEN_HASH = 0


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and each text's offsets. A null or empty text yields only the end token."""
    blocks = (split_words(texts[rows], NON_SPACE) for rows in block_slices(texts))
    terminated_blocks = (
        (np.insert(words.hashes, words.offsets[1:], _END_TOKEN_HASH), words.counts + 1)
        for words in blocks
    )
    hashes, counts = map(np.concatenate, zip(*terminated_blocks))
    return hashes, lengths_to_offsets(counts)


@dataclass(frozen=True)
class Tokens:
    """Token ids with each text left-padded with start tokens, plus each token's position and training count."""

    padded_ids: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, tables: TableStore, num_start_tokens: int) -> "Tokens":
        """Tokenize a block of texts and look up the tokens in the vocabulary."""
        hashes, offsets = hash_tokens(texts)
        counts, ids = map(narrowed, tables.lookup(VOCABULARY_TABLE, [hashes]))
        positions = ranges(
            offsets[:-1] + num_start_tokens * np.arange(1, len(offsets)),
            np.diff(offsets),
        )
        padded_ids = np.full(
            len(ids) + num_start_tokens * len(texts), START_ID, ids.dtype
        )
        padded_ids[positions] = ids
        return cls(padded_ids, positions, counts, offsets)

    def ngrams(self, end_positions: np.ndarray, size: int) -> list[np.ndarray]:
        """Return the token id columns of the n-grams ending at ``end_positions``."""
        return [
            self.padded_ids.take(end_positions - lag) for lag in reversed(range(size))
        ]
