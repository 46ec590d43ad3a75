"""Top-level index: rows are partitioned into norm ranges, and a kd-tree splits each range's points into cells.

A row whose norm is much smaller than the scaling norm appears far from every query, so the chi-square test can prune
little around it. Each range is therefore scaled by its own maximum norm. See Yan, Li, Dai, Chen and Cheng,
"Norm-Ranging LSH for Maximum Inner Product Search" (2018).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from rulescreen.llm.arrays import lengths_to_offsets
from rulescreen.llm.neighbors.kdtree import KdTree
from rulescreen.llm.neighbors.projection import Projection
from rulescreen.llm.texts import list_array, matrix_to_list_array, to_padded_matrix

# Floating-point tolerance that keeps a range's maximum-norm row in that range regardless of summation order.
_NORM_TOLERANCE = 1e-12


def build_norm_ranges(
    histogram: Sequence[tuple[float, int]], max_shortfall: float, max_ranges: int
) -> dict[float, int]:
    """Merge (maximum norm, row count) histogram bins into ranges and return row counts by ascending maximum norm.

    A row's *shortfall* is 1 - norm / its range's maximum norm. Bins are merged in descending order, and a range ends
    before its total shortfall exceeds ``max_shortfall``. That limit is doubled until the result fits ``max_ranges``.
    """
    range_counts, max_norm, shortfall = {}, None, 0.0
    for norm, row_count in sorted(histogram, reverse=True):
        if (
            max_norm is None
            or (shortfall := shortfall + row_count * (1 - norm / max_norm))
            > max_shortfall
        ):
            max_norm, shortfall = norm, 0.0
        range_counts[max_norm] = range_counts.get(max_norm, 0) + row_count
    if len(range_counts) > max(max_ranges, 1):
        return build_norm_ranges(histogram, 2 * max_shortfall, max_ranges)
    return dict(reversed(range_counts.items()))


def project_rows(
    projections: Sequence[Projection], vector_array: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm range index and its point under that range's projection."""
    vectors = to_padded_matrix(vector_array, projections[0].width)
    upper_bounds = [
        projection.longest * (1 + _NORM_TOLERANCE) for projection in projections[:-1]
    ]
    range_ids = np.searchsorted(upper_bounds, np.linalg.norm(vectors, axis=1))
    points = np.zeros((len(vectors), projections[0].directions.shape[1]))
    for range_id, range_projection in enumerate(projections):
        points[range_ids == range_id] = range_projection.of_rows(
            vectors[range_ids == range_id]
        )
    return range_ids, points


@dataclass(frozen=True)
class CellIndex:
    """One projection and kd-tree per norm range, in ascending order. Leaves are numbered consecutively across trees.

    The projections differ only in their maximum norm (``longest``), so a query maps to the same point in every range.
    """

    projections: list[Projection]
    trees: list[KdTree]

    def projection_of(self, cell: int) -> Projection:
        """Return the projection for the cell's norm range."""
        return self.projections[np.searchsorted(self._first_cells, cell, "right") - 1]

    def of_rows(self, vector_array: pa.Array) -> tuple[np.ndarray]:
        """Assign each indexed vector to a cell."""
        range_ids, points = project_rows(self.projections, vector_array)
        cells = self._first_cells[range_ids]
        for range_id, tree in enumerate(self.trees):
            cells[range_ids == range_id] += tree.leaves_of(
                points[range_ids == range_id]
            )
        return (cells,)

    def homes(self, query_array: pa.Array) -> tuple[pa.Array]:
        """Return each query's home cells: the cell containing its projected point in every norm range."""
        return (matrix_to_list_array(self._homes_of(self._as_queries(query_array)[1])),)

    def others_in_reach(
        self, query_array: pa.Array, min_scores: pa.Array
    ) -> tuple[pa.Array]:
        """Return each query's non-home cells that the chi-square test cannot prune, given its minimum score."""
        (queries, points), thresholds = (
            self._as_queries(query_array),
            min_scores.flatten().to_numpy(),
        )
        squared_radii = (
            projection.reach(thresholds, projection.best_scores(queries))
            for projection in self.projections
        )
        probe_mask = np.hstack(
            [
                tree.leaf_distances(points) <= squared_radius[:, None]
                for tree, squared_radius in zip(self.trees, squared_radii)
            ]
        )
        np.put_along_axis(probe_mask, self._homes_of(points), False, axis=1)
        return (
            list_array(
                np.nonzero(probe_mask)[1], lengths_to_offsets(probe_mask.sum(axis=1))
            ),
        )

    @cached_property
    def _first_cells(self) -> np.ndarray:
        return lengths_to_offsets([tree.leaves for tree in self.trees])[:-1]

    def _as_queries(self, query_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        queries = to_padded_matrix(query_array, self.projections[0].width)
        return queries, self.projections[0].of_queries(queries)

    def _homes_of(self, points: np.ndarray) -> np.ndarray:
        return self._first_cells + np.column_stack(
            [tree.leaves_of(points) for tree in self.trees]
        )
