"""Byte-level byte-pair encoding and decoding with a given vocabulary."""

from rulescreen.llm.bpe.codec import decode, encode, round_trip
from rulescreen.llm.bpe.vocabulary import Vocabulary, load_vocabulary

__all__ = ["Vocabulary", "decode", "encode", "load_vocabulary", "round_trip"]
