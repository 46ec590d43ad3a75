"""Fit a whitening transform to all vectors using per-partition spectra, a tree reduction and a Rayleigh-Ritz pass."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.llm.whitening.spectrum import SPECTRUM_SCHEMA, Spectrum
from rulescreen.llm.whitening.transform import (
    Moments,
    Whitening,
    as_matrix,
    usable_vectors,
)
from rulescreen.session import as_table, repartition_by_keys

_BLOCK_ENTRIES = 1 << 21
_SPECTRA_PER_MERGE = 8
# Refine with a few extra eigenvectors, since rounding errors leak into them when eigenvalues are close.
_OVERSAMPLING_COMPONENTS = 8
# Relative threshold for rounding noise: variance versus the largest variance, or standard deviation versus the mean.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def fit_whitening(
    df: DataFrame, components: int | None = None, vector_column: str = "embedding"
) -> Whitening:
    """Fit a whitening transform from the top principal components of all ``usable_vectors`` (default: one per dimension).

    Vectors are not deduplicated. Zero-variance directions cannot be whitened and are dropped, so few or identical
    vectors yield fewer components, and empty input yields none. Each component's largest-magnitude entry is positive.
    For tied variances, any orthogonal components may be chosen. Each task holds a few dimension x dimension matrices.
    """
    if components is not None and components < 1:
        raise ValueError("components must be at least 1.")
    valid_df, dimension = usable_vectors(df, vector_column)
    if not dimension:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    vectors = valid_df.select(
        F.col(vector_column).cast("array<double>").alias("vector")
    )
    return _refine_whitening(
        vectors, compute_spectrum(vectors, dimension), components or dimension
    )


def compute_spectrum(vectors: DataFrame, dimension: int) -> Spectrum:
    """Compute the spectrum of a single column of valid vectors. Only the final merged result is collected to the driver."""
    partition_spectra = vectors.mapInArrow(
        partial(_compute_partition_spectrum, dimension), SPECTRUM_SCHEMA
    )
    spectra = as_table(
        partition_spectra.withColumn("node", F.spark_partition_id().cast("long"))
    )
    (max_node_id,) = spectra.agg(F.max("node")).first()
    while max_node_id:
        children = repartition_by_keys(
            spectra.withColumn("parent", F.expr(f"node div {_SPECTRA_PER_MERGE}")),
            "parent",
        )
        spectra = children.groupBy("parent").applyInArrow(
            _merge_children, f"{SPECTRUM_SCHEMA}, node long"
        )
        max_node_id //= _SPECTRA_PER_MERGE
    return Spectrum.from_row(spectra.toArrow(), 0)


def _refine_whitening(
    vectors: DataFrame, spectrum: Spectrum, components: int
) -> Whitening:
    """Compute and diagonalize the covariance of all vectors in the subspace spanned by the leading eigenvectors.

    This removes the rounding errors that the incremental updates accumulated within that subspace.
    """
    basis, _ = np.linalg.qr(
        spectrum.vectors[:, ::-1][:, : components + _OVERSAMPLING_COMPONENTS]
    )
    moments = Moments.of(vectors, spectrum.mean, basis)
    variances, rotation = np.linalg.eigh(moments.covariance)
    noise_floor = max(
        _ZERO_VARIANCE_TOLERANCE * variances[-1],
        (_ZERO_VARIANCE_TOLERANCE * np.abs(moments.mean).max()) ** 2,
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
    axes = basis @ rotation[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return Whitening(
        spectrum.count,
        moments.mean,
        axes,
        variances[top_indices],
        moments.total_variance,
    )


def _compute_partition_spectrum(
    dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    spectrum = reduce(
        Spectrum.with_rows, _iter_blocks(batches, dimension), Spectrum.empty(dimension)
    )
    if spectrum.count:
        yield spectrum.as_row()


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[np.ndarray]:
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(as_matrix(batch[0], dimension))
        num_entries += buffer[-1].size
        if num_entries >= _BLOCK_ENTRIES:
            yield np.concatenate(buffer)
            buffer, num_entries = [], 0
    if num_entries:
        yield np.concatenate(buffer)


def _merge_children(children: pa.Table) -> pa.Table:
    ordered = children.sort_by("node")
    merged = reduce(
        Spectrum.merged, (Spectrum.from_row(ordered, i) for i in range(len(ordered)))
    )
    return pa.table(merged.as_row()).append_column("node", ordered["parent"][:1])
