"""Decode token ids to text with a vocabulary lookup table. No shuffle is required."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rulescreen.llm.arrays import lengths_to_offsets
from rulescreen.llm.pieces.model import SPACE_MARKER, PieceModel
from rulescreen.llm.tasks import with_computed_columns
from rulescreen.llm.texts import flatten_to_bytes


def decode_pieces(
    encoded_df: DataFrame, model: PieceModel, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column that matches SentencePiece's ``decode`` for token id lists of any length.

    BOS and EOS ids produce no output, and each invalid UTF-8 byte becomes U+FFFD. A null list decodes to an empty
    string. Null and out-of-vocabulary ids are skipped. Duplicate rows get identical results, empty input yields empty
    output, and an existing ``decoded`` column is overwritten.
    """
    return with_computed_columns(
        encoded_df, [F.col(ids_column)], Decoder.of(model), "decoded string"
    )


@dataclass
class Decoder:
    """Vectorized decoder that falls back to SentencePiece for the few texts that token concatenation cannot produce.

    ``spellings`` holds the bytes of every token in non-initial position, followed by those in text-initial position.
    """

    model: PieceModel
    spellings: pa.Array
    is_control: np.ndarray
    is_byte: np.ndarray
    rewrites_texts: bool

    @classmethod
    def of(cls, model: PieceModel) -> "Decoder":
        """Build a decoder from the model's vocabulary."""
        processor = model.processor()
        ids = list(range(processor.vocab_size()))
        is_control = np.array(processor.is_control(ids))
        is_byte = np.array(processor.is_byte(ids))
        regular_ids = np.flatnonzero(
            ~(is_control | is_byte | processor.is_unknown(ids))
        ).tolist()
        initial_bytes = [
            text.encode()
            for text in processor.decode(
                [[token_id] for token_id in ids], num_threads=1
            )
        ]
        for token_id in np.flatnonzero(is_byte).tolist():
            initial_bytes[token_id] = bytes(
                [int(processor.id_to_piece(token_id).strip("<>"), 16)]
            )
        inner_bytes = initial_bytes.copy()
        for token_id, piece in zip(regular_ids, processor.id_to_piece(regular_ids)):
            inner_bytes[token_id] = piece.replace(SPACE_MARKER, " ").encode()
        expected = b"".join(
            [
                initial_bytes[regular_ids[0]],
                *(inner_bytes[token_id] for token_id in regular_ids[1:]),
            ]
        )
        rewrites_texts = (
            not model.splits_at_markers()
            or processor.decode(regular_ids).encode() != expected
        )
        return cls(
            model,
            pa.array(inner_bytes + initial_bytes, pa.large_binary()),
            is_control,
            is_byte,
            rewrites_texts,
        )

    def __call__(self, id_lists: pa.Array) -> tuple[list[str]]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids, offsets = _delete_positions(
            ids, offsets, np.flatnonzero((ids < 0) | (ids >= len(self.is_control)))
        )
        texts = (
            [None] * len(id_lists) if self.rewrites_texts else self._spell(ids, offsets)
        )
        for row in (row for row, text in enumerate(texts) if text is None):
            texts[row] = self._processor.decode(
                [ids[offsets[row] : offsets[row + 1]].tolist()], num_threads=1
            )[0]
        return (texts,)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return self.model.processor()

    def _spell(self, ids: np.ndarray, offsets: np.ndarray) -> list[str | None]:
        """Decode each row by table lookup, returning None for rows that need the SentencePiece fallback.

        Those rows start with a lone space marker, contain invalid UTF-8, or have a byte sequence split by a control id.
        """
        control_indices = np.flatnonzero(self.is_control[ids])
        lookup_ids, row_offsets = _delete_positions(
            ids.astype(np.int32), offsets, control_indices
        )
        nonempty = np.flatnonzero(np.diff(row_offsets))
        lookup_ids[row_offsets[nonempty]] += len(self.is_control)
        data, byte_offsets = flatten_to_bytes(self.spellings.take(lookup_ids))
        texts = [
            _try_decode_utf8(data[start:end])
            for start, end in pairwise(byte_offsets[row_offsets].tolist())
        ]
        next_indices = control_indices[control_indices + 1 < len(ids)] + 1
        split_rows = (
            np.searchsorted(
                offsets,
                np.setdiff1d(next_indices[self.is_byte[ids[next_indices]]], offsets),
            )
            - 1
        )
        for row in (
            *split_rows,
            *nonempty[
                byte_offsets[row_offsets[nonempty]]
                == byte_offsets[row_offsets[nonempty] + 1]
            ],
        ):
            texts[row] = None
        return texts


def _delete_positions(
    ids: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(ids, positions), offsets - np.searchsorted(positions, offsets)


def _try_decode_utf8(data: bytes) -> str | None:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None
