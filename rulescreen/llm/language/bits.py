"""Hashed byte n-gram features and the binary naive Bayes classifiers that predict one code bit each."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulescreen.llm.arrays import GOLDEN_GAMMA, reduce_rows
from rulescreen.llm.texts import flatten_to_bytes, sliding_uint64_view

_BUCKET_BITS = 17
NUM_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_ORDERS = (2, 3, 4)
# 0xFF never occurs in valid UTF-8, so it is safe padding to stop n-grams from crossing text boundaries.
_PADDING = b"\xff" * (max(_NGRAM_ORDERS) - 1)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)
# Probability mass spread uniformly over each language's profile to cover n-grams unseen in training.
_SMOOTHING = 0.02
# Pseudo-count of uninformative n-grams added to each text, which shrinks the scores of short texts toward zero.
_SHRINKAGE_NGRAMS = 30


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all n-grams, one row per n-gram order, and each text's column offsets.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
    """
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.binary())
    data, _ = flatten_to_bytes(
        pc.binary_join_element_wise(b"", lowercased, _PADDING, b" ")
    )
    letters = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8)
    is_space = letters == ord(" ")
    letters = letters[~(is_space & np.roll(is_space, 1))]
    is_padding = letters == _PADDING[0]
    windows = sliding_uint64_view(letters.tobytes())[~is_padding]
    buckets = np.empty((len(_NGRAM_ORDERS), len(windows)), np.uint64)
    for order_buckets, order in zip(buckets, _NGRAM_ORDERS):
        np.bitwise_and(windows, (1 << 8 * order) - 1, out=order_buckets)
        order_buckets *= GOLDEN_GAMMA
        order_buckets >>= 64 - _BUCKET_BITS
    end_offsets = np.flatnonzero(is_padding)[:: len(_PADDING)] - len(
        _PADDING
    ) * np.arange(len(texts))
    return buckets.view(np.int64), np.append(0, end_offsets)


def fit_bit_classifiers(
    languages: np.ndarray,
    buckets: np.ndarray,
    counts: np.ndarray,
    codewords: np.ndarray,
) -> np.ndarray:
    """Fit one weight per bit and bucket from the sparse ``counts`` of (language, n-gram bucket) pairs.

    Each weight is the log ratio of the n-gram's frequency in the bit's positive and negative classes, with languages
    weighted equally. It is then shifted and scaled so that the language closest to the boundary on each side averages
    1 or -1.
    """
    frequencies = counts / np.bincount(languages, counts)[languages]

    def compute_profile(language_mask: np.ndarray) -> np.ndarray:
        mean = (
            np.bincount(buckets, frequencies * language_mask[languages], NUM_BUCKETS)
            / language_mask.sum()
        )
        return (1 - _SMOOTHING) * mean + _SMOOTHING / NUM_BUCKETS

    weights = np.zeros((codewords.shape[1], NUM_BUCKETS), np.float32)
    for bit, is_set in enumerate(codewords.T > 0):
        log_ratios = np.log(compute_profile(is_set) / compute_profile(~is_set))
        language_means = np.bincount(languages, frequencies * log_ratios[buckets])
        min_positive = language_means[is_set].min()
        max_negative = language_means[~is_set].max()
        if min_positive - max_negative < _SMOOTHING:
            min_positive, max_negative = 1, -1
        weights[bit] = (2 * log_ratios - min_positive - max_negative) / (
            min_positive - max_negative
        )
    return weights


def predict_bit_scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Score each full text with every bit classifier, from -1 to 1."""
    buckets, offsets = ngram_buckets(texts)
    margins = np.zeros((len(texts), len(weights)))
    for bit, bit_weights in enumerate(weights):
        for order_buckets in buckets:
            margins[:, bit] += reduce_rows(
                np.add, bit_weights.take(order_buckets), offsets
            )
    return np.tanh(
        margins / (len(buckets) * np.diff(offsets)[:, None] + _SHRINKAGE_NGRAMS)
    )
