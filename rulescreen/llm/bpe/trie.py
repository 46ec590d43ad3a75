"""BPE-encode a batch of words by traversing their trie.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix. The last token of every prefix
therefore determines all encodings, so each trie node needs only one state, shared by all words with that prefix.
"""

import math
from collections.abc import Iterable, Iterator

from rulescreen.llm.bpe.vocabulary import NO_TOKEN, Vocabulary


def build_trie(words: Iterable[bytes]) -> list[tuple[int, bytes]]:
    """Build a trie of distinct words as ``(shared prefix length, word)`` branches in depth-first order.

    Words are inserted in sorted order, so each one branches off the path of the previous word. Its bytes after the
    shared prefix are the new nodes.
    """
    branches, prev_word = [], b""
    for word in sorted(words):
        prefix_length = 0
        for prev_byte, byte in zip(prev_word, word):
            if prev_byte != byte:
                break
            prefix_length += 1
        branches.append((prefix_length, word))
        prev_word = word
    return branches


def encode_words(
    words: Iterable[bytes], vocabulary: Vocabulary
) -> Iterator[tuple[bytes, list[int]]]:
    """Yield each distinct word with its token ids. The state of a shared prefix is computed once."""
    last_tokens = [NO_TOKEN]
    for prefix_length, word in build_trie(words):
        del last_tokens[prefix_length + 1 :]
        for byte in word[prefix_length:]:
            last_tokens.append(next_last_token(last_tokens, byte, vocabulary))
        token_ids, depth = [], len(word)
        while depth:
            token_ids.append(last_tokens[depth])
            depth -= len(vocabulary.tokens[token_ids[-1]])
        yield word, token_ids[::-1]


def next_last_token(last_tokens: list[int], byte: int, vocabulary: Vocabulary) -> int:
    """Return the last token after appending ``byte``, given the last token at every depth of the current path.

    The new token can only merge to the left. As merges are applied, the preceding prefix ends in progressively longer
    tokens, so the candidate neighbors are its final last token, that token's right part, and so on. The new token
    merges with the earliest candidate that another merge does not consume first, and the process repeats.
    """
    tokens = vocabulary.tokens
    joins = vocabulary.joins
    ranks = vocabulary.ranks
    right_parts = vocabulary.right_parts
    token = NO_TOKEN
    merged = vocabulary.byte_tokens[byte]
    while merged != token:
        token = merged
        merges_by_left = joins[token]
        neighbor = last_tokens[-len(tokens[token])]
        consumed_rank = math.inf
        while neighbor != NO_TOKEN:
            if (
                neighbor in merges_by_left
                and ranks[merges_by_left[neighbor]] < consumed_rank
            ):
                merged = merges_by_left[neighbor]
            neighbor, consumed_rank = right_parts[neighbor], ranks[neighbor]
    return token
