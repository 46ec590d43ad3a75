"""Incremental eigendecomposition of a mean-centred scatter matrix, using only rank-one updates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rulescreen.llm.whitening.secular import add_rank_one

SPECTRUM_SCHEMA = (
    "count long, mean array<double>, values array<double>, vectors array<double>"
)


@dataclass(frozen=True)
class Spectrum:
    """The count and mean of a set of vectors, with their scatter matrix's ascending eigenvalues and eigenvector columns."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> "Spectrum":
        """Return the spectrum of an empty set of vectors."""
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    @classmethod
    def from_row(cls, table: pa.Table, row_index: int) -> "Spectrum":
        """Deserialize a spectrum from a row written by ``as_row``."""
        mean, eigenvalues, eigenvectors = (
            table[name][row_index].values.to_numpy()
            for name in ("mean", "values", "vectors")
        )
        return cls(
            table["count"][row_index].as_py(),
            mean,
            eigenvalues,
            eigenvectors.reshape(len(mean), -1),
        )

    def as_row(self) -> pa.RecordBatch:
        """Serialize the spectrum to a single-row batch matching ``SPECTRUM_SCHEMA``."""
        arrays = {
            "mean": self.mean,
            "values": self.values,
            "vectors": self.vectors.ravel(),
        }
        return pa.record_batch(
            {"count": [self.count], **{name: [array] for name, array in arrays.items()}}
        )

    def with_rows(self, rows: np.ndarray) -> "Spectrum":
        """Add a block of vectors, applying one rank-one update per centred row.

        If there are more rows than dimensions, a QR decomposition first reduces them to one row per dimension. This
        orthogonal transformation preserves the sum of their outer products without squaring the data.
        """
        mean = rows.mean(axis=0)
        updates = (
            np.linalg.qr(rows - mean, mode="r")
            if len(rows) > len(mean)
            else rows - mean
        )
        return self._with_group(len(rows), mean, updates)

    def merged(self, other: "Spectrum") -> "Spectrum":
        """Return the combined spectrum of both sets of vectors, applying one rank-one update per eigenpair of ``other``."""
        has_variance = other.values > 0
        return self._with_group(
            other.count,
            other.mean,
            (other.vectors[:, has_variance] * np.sqrt(other.values[has_variance])).T,
        )

    def _with_group(
        self, count: int, mean: np.ndarray, updates: np.ndarray
    ) -> "Spectrum":
        """Add a group's scatter around its own mean, plus one update for the difference between the two means."""
        total_count = self.count + count
        mean_delta = mean - self.mean
        eigenvalues = self.values
        eigenvectors = self.vectors
        for update in (
            *updates,
            mean_delta * np.sqrt(self.count * count / total_count),
        ):
            eigenvalues, eigenvectors = add_rank_one(eigenvalues, eigenvectors, update)
        return Spectrum(
            total_count,
            self.mean + mean_delta * (count / total_count),
            eigenvalues,
            eigenvectors,
        )
