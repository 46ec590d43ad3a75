"""A classifier chain in which each link uses a text's words and all previous links' probabilities as features.

See Read, Pfahringer, Holmes and Frank, "Classifier Chains for Multi-label Classification" (2011). Each link is trained
on out-of-fold probabilities from the previous links, so its weights reflect how well they generalize to unseen texts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from rulescreen.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    offsets_to_row_indices,
    sigmoid,
)

NO_FOLD = -1
_WORKING_SET_INCREMENT = 16
_PAIRS_PER_BATCH = 1 << 19
_MAX_SWEEPS = 40
_TOLERANCE = 0.02
_MAX_STEP = 1.0
_RIDGE = 0.01


@dataclass(frozen=True)
class Occurrences:
    """A sparse binary document-term matrix for ``size`` texts, as (row, vocabulary index) pairs sorted by word."""

    size: int
    rows: np.ndarray
    words: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
    ) -> "Occurrences":
        """Build the matrix by looking up each text's distinct word hashes in the sorted vocabulary."""
        match_positions, word_indices = find_sorted(vocabulary, hashes)
        order = np.argsort(word_indices, kind="stable")
        return cls(
            len(offsets) - 1,
            offsets_to_row_indices(offsets)[match_positions[order]],
            word_indices[order],
        )

    @classmethod
    def of_places(
        cls,
        size: int,
        vocabulary_size: int,
        get_word_indices: Callable[[int], np.ndarray],
    ) -> "Occurrences":
        """Build the matrix from each text's distinct vocabulary indices, using a counting sort to avoid extra memory."""
        counts = np.zeros(vocabulary_size, np.int64)
        for row in range(size):
            counts[get_word_indices(row)] += 1
        rows = np.empty(counts.sum(), np.min_scalar_type(size))
        write_offsets = lengths_to_offsets(counts)
        for row in range(size):
            word_indices = get_word_indices(row)
            rows[write_offsets[word_indices]] = row
            write_offsets[word_indices] += 1
        return cls(
            size, rows, np.repeat(np.arange(vocabulary_size, dtype=np.int32), counts)
        )

    def rows_with(self, word_index: int) -> np.ndarray:
        """Return the row indices of the texts that contain the given word."""
        return self.rows[
            slice(
                *np.searchsorted(
                    self.words, np.array([word_index, word_index + 1], self.words.dtype)
                )
            )
        ]


@dataclass(frozen=True)
class Link:
    """A logistic regression model for one category, with a weight per previous category and per vocabulary word."""

    intercept: float
    category_weights: np.ndarray
    word_weights: np.ndarray

    def probabilities(
        self, occurrences: Occurrences, previous_probs: np.ndarray
    ) -> np.ndarray:
        """Predict the category's probability for each text, given one column of probabilities per previous category."""
        word_scores = _scatter_add(
            self.word_weights, occurrences.words, occurrences.rows, occurrences.size
        )
        return sigmoid(
            self.intercept
            + (previous_probs * self.category_weights).sum(axis=1)
            + word_scores
        )


@dataclass(frozen=True)
class Chain:
    """A fitted classifier chain: a sorted vocabulary of word hashes, and links keyed by category in prediction order."""

    vocabulary: np.ndarray
    links: dict[str, Link]

    def probabilities(self, occurrences: Occurrences) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        probs = np.zeros((occurrences.size, 0))
        for link in self.links.values():
            probs = np.column_stack([probs, link.probabilities(occurrences, probs)])
        return probs


def fit_links(
    occurrences: Occurrences,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    candidates: Mapping[tuple[int, int], Sequence[int]],
    vocabulary_size: int,
    l1_penalty: float,
) -> list[Link]:
    """Fit one link per column of ``labels``.

    ``candidates[category, fold]`` lists the words available as features when that fold is held out (``NO_FOLD`` holds
    out nothing). ``l1_penalty`` alone controls how many of them get a nonzero weight.
    """

    def fit(category: int, holdout_fold: int, previous_probs: np.ndarray) -> Link:
        words = np.array(candidates.get((category, holdout_fold), ()), np.int64)
        return _fit_link(
            occurrences,
            previous_probs,
            labels[:, category],
            fold_ids != holdout_fold,
            words,
            vocabulary_size,
            l1_penalty,
        )

    links, oof_probs = [], np.zeros(labels.shape)
    for category in range(labels.shape[1]):
        previous_probs = oof_probs[:, :category]
        for fold in np.unique(fold_ids).tolist():
            is_holdout = fold_ids == fold
            oof_probs[is_holdout, category] = fit(
                category, fold, previous_probs
            ).probabilities(occurrences, previous_probs)[is_holdout]
        links.append(fit(category, NO_FOLD, previous_probs))
    return links


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Sum ``values[sources]`` by target index into an array of length ``size``, in batches to bound memory use."""
    batches = (
        slice(start, start + _PAIRS_PER_BATCH)
        for start in range(0, len(sources), _PAIRS_PER_BATCH)
    )
    return sum(
        (
            np.bincount(targets[batch], values.take(sources[batch]), size)
            for batch in batches
        ),
        np.zeros(size),
    )


def _fit_link(
    occurrences: Occurrences,
    previous_probs: np.ndarray,
    labels: np.ndarray,
    is_train: np.ndarray,
    candidates: np.ndarray,
    vocabulary_size: int,
    l1_penalty: float,
) -> Link:
    """Fit a link on a working set of words, adding the largest-gradient candidates until none would gain a weight.

    Weights are constrained to be non-negative, so padding abusive text with harmless words cannot lower its score.
    """
    train_rows = np.flatnonzero(is_train)
    working_set = np.zeros(0, np.int64)
    num_categories = previous_probs.shape[1]
    intercept = float(
        np.log((labels[train_rows].sum() + 0.5) / ((1 - labels[train_rows]).sum() + 1))
    )
    columns = [(train_rows, column[train_rows]) for column in previous_probs.T]
    weights = np.zeros(num_categories)
    while True:
        intercept, weights = _run_coordinate_descent(
            columns, labels, train_rows, l1_penalty, intercept, weights
        )
        link = Link(
            intercept,
            weights[:num_categories],
            np.bincount(working_set, weights[num_categories:], vocabulary_size),
        )
        residuals = (
            labels - link.probabilities(occurrences, previous_probs)
        ) * is_train
        gradients = _scatter_add(
            residuals, occurrences.rows, occurrences.words, vocabulary_size
        )
        eligible = np.setdiff1d(
            candidates[gradients[candidates] > l1_penalty], working_set
        )
        if not len(eligible):
            return link
        new_words = eligible[
            np.argsort(-gradients[eligible], kind="stable")[
                : _WORKING_SET_INCREMENT + len(working_set) // 2
            ]
        ]
        rows_per_word = (
            rows[is_train[rows]] for rows in map(occurrences.rows_with, new_words)
        )
        columns += [(rows, np.ones(len(rows))) for rows in rows_per_word]
        working_set = np.append(working_set, new_words)
        weights = np.append(weights, np.zeros(len(new_words)))


def _run_coordinate_descent(
    columns: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    train_rows: np.ndarray,
    l1_penalty: float,
    intercept: float,
    weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Run warm-started coordinate descent on sparse feature columns given as (row indices, values) pairs."""
    weights, margins = weights.copy(), np.full(len(labels), intercept)
    for weight, (rows, values) in zip(weights, columns):
        margins[rows] += weight * values

    def compute_newton_step(
        rows: np.ndarray, values: np.ndarray, penalty_gradient: float
    ) -> float:
        probs = sigmoid(margins[rows])
        gradient = (labels[rows] - probs) @ values - penalty_gradient
        return min(
            max(gradient / ((probs * (1 - probs)) @ values**2 + _RIDGE), -_MAX_STEP),
            _MAX_STEP,
        )

    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        for i, (rows, values) in enumerate(columns):
            step = max(
                compute_newton_step(rows, values, l1_penalty + _RIDGE * weights[i]),
                -weights[i],
            )
            weights[i] += step
            margins[rows] += step * values
        step = compute_newton_step(train_rows, np.ones(len(train_rows)), 0.0)
        intercept += step
        margins += step
        if np.abs(weights - previous_weights).max(initial=0) < _TOLERANCE:
            break
    return intercept, weights
