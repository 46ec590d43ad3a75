"""SentencePiece encoding and decoding with a given model, using a lookup table of the corpus's distinct words."""

from rulescreen.llm.pieces.decoding import decode_pieces
from rulescreen.llm.pieces.encoding import encode_pieces
from rulescreen.llm.pieces.model import PieceModel, load_piece_model

__all__ = ["PieceModel", "decode_pieces", "encode_pieces", "load_piece_model"]
