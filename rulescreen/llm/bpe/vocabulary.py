"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from pathlib import Path

NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules. All lists except ``byte_tokens`` are indexed by token id.

    ``joins[right][left]`` is the token that two adjacent tokens merge into. ``ranks`` holds each token's merge rank
    and ``right_parts`` the right token of that merge, or ``NO_TOKEN`` for a single byte.
    """

    tokens: list[bytes]
    byte_tokens: list[int]
    joins: list[dict[int, int]]
    ranks: list[int]
    right_parts: list[int]
    special_tokens: dict[bytes, int]

    @classmethod
    def from_merges(
        cls,
        token_to_id: Mapping[bytes, int],
        merges: Iterable[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ) -> "Vocabulary":
        """Index merges in training order. Each must create a new token from bytes or previously merged tokens."""
        id_to_token = {
            token_id: token
            for token, token_id in [*token_to_id.items(), *special_tokens.items()]
        }
        size = max(id_to_token) + 1
        byte_tokens = [token_to_id[bytes([byte])] for byte in range(256)]
        joins = [{} for _ in range(size)]
        ranks = [0] * size
        right_parts = [NO_TOKEN] * size
        known_ids = set(byte_tokens)
        for rank, (first, second) in enumerate(merges, 1):
            left = token_to_id[first]
            right = token_to_id[second]
            merged = token_to_id[first + second]
            if merged in known_ids or left not in known_ids or right not in known_ids:
                raise ValueError(
                    f"Merge {rank} repeats a token or uses one that no earlier merge makes."
                )
            known_ids.add(merged)
            joins[right][left], ranks[merged], right_parts[merged] = merged, rank, right
        tokens = [id_to_token.get(token_id, b"") for token_id in range(size)]
        return cls(tokens, byte_tokens, joins, ranks, right_parts, dict(special_tokens))


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file, raising ``ValueError`` if it uses settings that this encoder does not support.

    Truncation, padding and the post-processor are ignored: texts are encoded in full, and no tokens are added.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    alphabet = _byte_alphabet()

    def to_bytes(token: str) -> bytes:
        return token.translate(alphabet).encode("latin-1")

    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_to_id = {
        to_bytes(token): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = ((to_bytes(left), to_bytes(right)) for left, right in pairs)
    return Vocabulary.from_merges(
        token_to_id,
        merges,
        {token.encode(): token_id for token, token_id in special_tokens.items()},
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 to the whitespace and unprintable bytes they encode. Other bytes use Latin-1."""
    escaped_bytes = [
        byte
        for byte in range(256)
        if chr(byte).isspace() or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 0x100))
