"""Error-correcting output codes and their loss-weighted decoding.

See Dietterich and Bakiri, "Solving Multiclass Learning Problems via Error-Correcting Output Codes" (1995), and
Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes" (2010).
"""

import math

import numpy as np

_BITS_PER_DOUBLING = 10
_NUM_RANDOM_CODE_TRIALS = 200


def build_codewords(num_classes: int) -> np.ndarray:
    """Build one codeword of -1 and 1 per class, where each bit splits the classes in two. A single class has no bits.

    Small class counts use the exhaustive code. Larger ones use the balanced random candidate with the largest minimum
    Hamming distance.
    """
    if num_classes < 2:
        return np.zeros((num_classes, 0))
    num_bits = math.ceil(_BITS_PER_DOUBLING * math.log2(num_classes))
    if 2 ** (num_classes - 1) - 1 <= num_bits:
        return (
            2.0
            * (
                np.arange(1, 2 ** (num_classes - 1)) >> np.arange(num_classes)[:, None]
                & 1
            )
            - 1
        )
    rng = np.random.default_rng(num_classes)
    balanced_code = np.tile(2.0 * (np.arange(num_classes)[:, None] % 2) - 1, num_bits)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_NUM_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max(),
    )


def decoding_weights(accuracy: np.ndarray) -> np.ndarray:
    """Normalize each class's per-bit accuracies into decoding weights that sum to 1."""
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def weighted_losses(
    bit_scores: np.ndarray, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted exponential loss of each row of bit scores (-1 to 1) against every codeword."""
    return np.column_stack(
        [
            (np.exp(-bit_scores * codeword) * bit_weights).sum(axis=1)
            for codeword, bit_weights in zip(codewords, weights)
        ]
    )
