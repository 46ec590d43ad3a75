"""Apply a fitted whitening transform to vectors and measure how close their covariance is to the identity."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescreen.llm.arrays import lengths_to_offsets
from rulescreen.llm.tasks import with_computed_columns

# Keeping elements below this bound prevents sums of squares from overflowing.
_MAX_ABS_VALUE = 1e100


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` vectors with the given ``mean``.

    The columns of ``components`` are unit vectors, ordered by descending ``variances``. These are population
    variances (divided by ``count``). ``total_variance`` is the trace of the full covariance matrix.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to mean-centered vectors."""
        return self.components / np.sqrt(self.variances)


def usable_vectors(
    df: DataFrame, vector_column: str = "embedding"
) -> tuple[DataFrame, int]:
    """Return the rows with a valid vector and the vector dimension, which is 0 if no rows are valid.

    A valid vector has only finite elements below 1e100 in magnitude, and the most common length among such vectors.
    Ties go to the greater length. Null and empty vectors are invalid.
    """
    size = F.size(vector_column)
    finite_df = df.where(_is_finite(vector_column) & (size > 0))
    most_common = (
        finite_df.groupBy(size.alias("size"))
        .count()
        .orderBy(F.desc("count"), F.desc("size"))
        .first()
    )
    dimension = most_common.size if most_common else 0
    return finite_df.where(size == dimension), dimension


def whiten(
    df: DataFrame, whitening: Whitening, vector_column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``, the centered vector's projection onto each component in standard deviations, without a shuffle.

    The result is null if the vector is null, does not match the fitted dimension, or has a null or non-finite element.
    Duplicate rows get identical results, empty input stays empty, and an existing ``whitened`` column is replaced.
    """
    is_valid = _is_finite(vector_column) & (
        F.size(vector_column) == len(whitening.mean)
    )
    vector = F.when(is_valid, F.col(vector_column).cast("array<double>"))
    project = partial(_whiten_block, whitening.mean, whitening.matrix)
    return with_computed_columns(df, [vector], project, "whitened array<double>")


def identity_error(
    df: DataFrame, whitening: Whitening, vector_column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance matrix and the identity.

    On the training data this checks numerical accuracy; on other data it measures drift. The result is 0 if there
    are no rows or no components.
    """
    num_components = len(whitening.variances)
    if not num_components:
        return 0.0
    whitened_df = whiten(df.select(vector_column), whitening, vector_column).where(
        "whitened IS NOT NULL"
    )
    moments = Moments.of(
        whitened_df.select("whitened"), np.zeros(num_components), np.eye(num_components)
    )
    return (
        float(np.abs(moments.covariance - np.eye(num_components)).max())
        if moments
        else 0.0
    )


@dataclass(frozen=True)
class Moments:
    """The mean and total variance of a set of vectors, and their covariance after projection onto a basis."""

    mean: np.ndarray
    total_variance: float
    covariance: np.ndarray

    @classmethod
    def of(
        cls, vectors: DataFrame, centre: np.ndarray, basis: np.ndarray
    ) -> "Moments | None":
        """Compute the moments of a single column of valid vectors in one pass, or return None if it is empty.

        Sums are accumulated relative to ``centre``, which should be close to the mean.
        """
        partial_sums = vectors.mapInArrow(
            partial(_sum_moments, centre, basis), "place long, value double"
        )
        sums = (
            partial_sums.groupBy("place")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("place")
        )
        if not sums.num_rows:
            return None
        (count, sum_squares), offset_sums, product_sums = np.split(
            sums["value"].to_numpy(), [2, 2 + len(centre)]
        )
        offset = offset_sums / count
        covariance = product_sums.reshape(basis.shape[1], -1) / count - np.outer(
            offset @ basis, offset @ basis
        )
        return cls(
            centre + offset, float(sum_squares / count - offset @ offset), covariance
        )


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null list, each of length ``dimension``."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimension)
    )


def _is_finite(vector_column: str) -> Column:
    return F.forall(vector_column, lambda x: F.abs(x.cast("double")) < _MAX_ABS_VALUE)


def _whiten_block(
    mean: np.ndarray, matrix: np.ndarray, vectors: pa.Array
) -> tuple[pa.Array]:
    whitened = (as_matrix(vectors, len(mean)) - mean) @ matrix
    offsets = lengths_to_offsets(
        vectors.is_valid().to_numpy(zero_copy_only=False) * matrix.shape[1]
    )
    return (
        pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), whitened.ravel(), mask=vectors.is_null()
        ),
    )


def _sum_moments(
    centre: np.ndarray, basis: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(2 + len(centre) + basis.shape[1] ** 2)
    for batch in batches:
        centered = as_matrix(batch[0], len(centre)) - centre
        projected = centered @ basis
        products = (projected.T @ projected).ravel()
        sums += np.concatenate(
            [
                [len(centered), np.vdot(centered, centered)],
                centered.sum(axis=0),
                products,
            ]
        )
    if sums[0]:
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})
