"""Ridge regression from sufficient statistics (sums of cross-products).

A single aggregation reduces any number of examples to a small moment matrix. These matrices are additive, so models
for many overlapping training sets and penalties can be fitted without another pass over the data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def moments(features: Sequence[str], label: str) -> Column:
    """Sum the cross-products of the constant 1, the features and the label into a symmetric nested array."""
    terms = ["1D", *features, label]
    indices = range(len(terms))
    rows = [
        ", ".join(f"sum(({terms[min(i, j)]}) * ({terms[max(i, j)]}))" for j in indices)
        for i in indices
    ]
    return F.expr(
        "array(" + ", ".join(f"array({row})" for row in rows) + ") AS moments"
    )


def fit(moment_matrix: np.ndarray, penalty: float) -> np.ndarray:
    """Return the intercept and weights that minimize mean squared error plus ``penalty`` times the squared weights."""
    means = moment_matrix / moment_matrix[0, 0]
    penalty_matrix = np.diag([0.0] + [penalty] * (len(means) - 2))
    return np.linalg.solve(means[:-1, :-1] + penalty_matrix, means[:-1, -1])


def mean_squared_error(coefficients: np.ndarray, moment_matrix: np.ndarray) -> float:
    """Return the model's mean squared error on the examples summarized by ``moment_matrix``."""
    residual_weights = np.append(-coefficients, 1.0)
    return float(
        residual_weights @ moment_matrix @ residual_weights / moment_matrix[0, 0]
    )
