"""Conversions between Arrow list arrays and NumPy matrices, for use on executors."""

import numpy as np
import pyarrow as pa


def list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def matrix_to_nullable_list_array(
    matrix: np.ndarray, missing: np.ndarray | None = None
) -> pa.Array:
    """Convert matrix rows to a list array, with null elements where the ``missing`` mask is true."""
    num_rows, num_cols = matrix.shape
    values = pa.array(matrix.ravel(), mask=None if missing is None else missing.ravel())
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, values
    )
