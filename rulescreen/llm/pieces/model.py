"""SentencePiece model wrapper, with a check for whether words can be segmented independently.

See Kudo and Richardson, "SentencePiece: A Simple and Language Independent Subword Tokenizer and Detokenizer for Neural
Text Processing" (2018). Normalization turns every space into a marker, which most models allow only at a piece's start.
"""

from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Protobuf merges concatenated messages. Appending this one overrides the model's normalizer spec (field 3): it clears
# the character map (2) and disables the dummy prefix (3) and extra whitespace removal (4).
_NO_NORMALIZATION_PROTO = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model, as stored in a ``.model`` file."""

    content: bytes

    def processor(self) -> SentencePieceProcessor:
        """Create a processor for the unmodified model."""
        return SentencePieceProcessor(model_proto=self.content)

    def segmenter(self) -> SentencePieceProcessor:
        """Create a processor with normalization disabled, for text that is already normalized."""
        return SentencePieceProcessor(
            model_proto=self.content + _NO_NORMALIZATION_PROTO
        )

    def splits_at_markers(self) -> bool:
        """Return True if no piece or run of unknown characters can extend from a word across the next space marker."""
        processor = self.processor()
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        return SPACE_MARKER in pieces and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )


def load_piece_model(path: str) -> PieceModel:
    """Load a model file from the driver's local file system."""
    return PieceModel(Path(path).read_bytes())
