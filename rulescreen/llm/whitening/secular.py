"""Rank-one updates of a symmetric eigendecomposition, without forming the matrix.

In the old eigenbasis the new matrix is ``diag(d) + z z'``. Its eigenvalues are the roots of the secular equation
``1 + sum(z**2 / (d - x)) = 0``, one above each pole ``d``. See Bunch, Nielsen and Sorensen, "Rank-One Modification of
the Symmetric Eigenproblem" (1978), and Gu and Eisenstat, "A Stable and Efficient Algorithm for the Rank-One
Modification of the Symmetric Eigenproblem" (1994).
"""

import numpy as np

from rulescreen.llm.arrays import run_offsets

_TOLERANCE = 8 * np.finfo(float).eps
# Interpolation converges in about six iterations. This limit lets bisection alone find any root left after deflation.
_MAX_STEPS = 200


def add_rank_one(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and eigenvector columns after adding the outer product of ``update`` with itself."""
    weights = update @ eigenvectors
    scale = max(eigenvalues[-1], weights @ weights)
    if scale == 0:
        return eigenvalues, eigenvectors
    poles = eigenvalues / scale
    eigenvalues = eigenvalues.copy()
    weights, eigenvectors = deflate(poles, weights / np.sqrt(scale), eigenvectors)
    if len(active := np.flatnonzero(weights)):
        distances = solve_secular_equation(poles[active], weights[active] ** 2)
        eigenvalues[active] -= scale * distances.diagonal()
        eigenvectors[:, active] = eigenvectors[:, active] @ _compute_rotation(
            poles[active], weights[active], distances
        )
    order = np.argsort(eigenvalues, kind="stable")
    return eigenvalues[order], eigenvectors[:, order]


def deflate(
    poles: np.ndarray, weights: np.ndarray, eigenvectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return equivalent weights and eigenvectors in which every eigenpair unaffected by the update has weight 0.

    Negligible weights are zeroed. Any basis is valid for equal poles, so a Householder reflection moves their combined
    weight onto the last one. The poles left with a nonzero weight are distinct. All inputs must be scaled to at most 1.
    """
    weights = np.where(np.abs(weights) > _TOLERANCE, weights, 0.0)
    eigenvectors = eigenvectors.copy()
    active = np.flatnonzero(weights)
    offsets = run_offsets(
        np.cumsum(np.diff(poles[active], prepend=-np.inf) > _TOLERANCE)
    )
    for run in np.flatnonzero(np.diff(offsets) > 1):
        tied_indices = active[offsets[run] : offsets[run + 1]]
        normal = weights[tied_indices]
        combined_weight = -np.copysign(np.linalg.norm(normal), normal[-1])
        normal[-1] -= combined_weight
        eigenvectors[:, tied_indices] -= np.outer(
            eigenvectors[:, tied_indices] @ normal, 2 * normal / (normal @ normal)
        )
        weights[tied_indices[:-1]], weights[tied_indices[-1]] = 0, combined_weight
    return weights, eigenvectors


def solve_secular_equation(
    poles: np.ndarray, squared_weights: np.ndarray
) -> np.ndarray:
    """Solve for all roots at once and return the matrix of pole-minus-root differences, with one row per root.

    Each root is stored as a shift from its nearest pole to keep full precision for tiny distances. Each iteration fits
    a model with only the two enclosing poles to the function's value and slope, and falls back to bisection if the
    model's root is outside the bracket.
    """
    indices = np.arange(len(poles))
    # The last root has no upper pole. Add a virtual zero-weight pole so the root lies in the lower half of its interval.
    gaps = np.append(np.diff(poles), 4 * squared_weights.sum())
    midpoint_values = 1 + (
        squared_weights / (poles - poles[:, None] - gaps[:, None] / 2)
    ).sum(axis=1)
    in_lower_half = midpoint_values >= 0
    shifted_poles = poles - poles[np.where(in_lower_half, indices, indices + 1), None]
    far_pole = np.where(in_lower_half, gaps, -gaps)
    is_near_side = (indices <= indices[:, None]) == in_lower_half[:, None]
    shift = far_pole / 2
    low = np.minimum(shift, 0)
    high = np.maximum(shift, 0)
    for _ in range(_MAX_STEPS):
        distances = shifted_poles - shift[:, None]
        terms = squared_weights / distances
        residual = 1 + terms.sum(axis=1)
        low = np.where(residual < 0, shift, low)
        high = np.where(residual < 0, high, shift)
        is_unconverged = np.abs(residual) > _TOLERANCE * (1 + np.abs(terms).sum(axis=1))
        is_unconverged &= high - low > _TOLERANCE * np.abs(shift)
        if not is_unconverged.any():
            return distances
        slopes = terms / distances
        near_slope = (slopes * is_near_side).sum(axis=1)
        far_slope = (slopes * ~is_near_side).sum(axis=1)
        guess = _solve_two_pole_root(shift, far_pole, residual, near_slope, far_slope)
        shift = np.where(
            is_unconverged,
            np.where((low < guess) & (guess < high), guess, (low + high) / 2),
            shift,
        )
    raise ArithmeticError("The secular equation did not converge.")


def _solve_two_pole_root(
    shift: np.ndarray,
    far_pole: np.ndarray,
    residual: np.ndarray,
    near_slope: np.ndarray,
    far_slope: np.ndarray,
) -> np.ndarray:
    """Return the root between the poles of ``constant - near_weight / x + far_weight / (far_pole - x)``, fitted at ``x = shift``."""
    near_weight = near_slope * shift**2
    far_weight = far_slope * (far_pole - shift) ** 2
    constant = residual + near_slope * shift - far_slope * (far_pole - shift)
    linear = constant * far_pole + near_weight + far_weight
    radical = np.sqrt(np.abs(linear**2 - 4 * constant * near_weight * far_pole))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            linear > 0,
            2 * near_weight * far_pole / (linear + radical),
            (linear - radical) / (2 * constant),
        )


def _compute_rotation(
    poles: np.ndarray, weights: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Compute the updated eigenvectors in the old eigenbasis.

    They are built from the weights for which the computed roots are exact, which keeps them orthogonal.
    """
    pole_differences = poles - poles[:, None]
    np.fill_diagonal(pole_differences, -1)
    exact_weights = np.copysign(
        np.sqrt((distances / pole_differences).prod(axis=0)), weights
    )
    eigenvectors = (exact_weights / distances).T
    return eigenvectors / np.linalg.norm(eigenvectors, axis=0)
