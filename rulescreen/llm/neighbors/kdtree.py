"""A fixed-depth kd-tree stored in two arrays, with vectorized construction and search."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """Node i has children 2i + 1 and 2i + 2. A point goes right if it exceeds the split value on the node's axis."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> "KdTree":
        """Split points at the median of their highest-variance axis until there are at least ``min_leaves`` leaves."""
        num_internal_nodes = (1 << max(min_leaves - 1, 0).bit_length()) - 1
        axes = np.zeros(num_internal_nodes, np.int64)
        split_values = np.zeros(num_internal_nodes)
        points_by_node = {0: points}
        for node in range(num_internal_nodes):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                split_values[node] = np.median(node_points[:, axes[node]])
            goes_right = node_points[:, axes[node]] > split_values[node]
            points_by_node[2 * node + 1], points_by_node[2 * node + 2] = (
                node_points[~goes_right],
                node_points[goes_right],
            )
        return cls(axes, split_values)

    @property
    def leaves(self) -> int:
        """The number of leaves."""
        return len(self.cuts) + 1

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.cuts).bit_length()):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.cuts)

    def leaf_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's region."""
        lower_bounds = np.full((2 * self.leaves - 1, points.shape[1]), -np.inf)
        upper_bounds = -lower_bounds
        for node, (axis, split_value) in enumerate(zip(self.axes, self.cuts)):
            left, right = 2 * node + 1, 2 * node + 2
            lower_bounds[left : right + 1], upper_bounds[left : right + 1] = (
                lower_bounds[node],
                upper_bounds[node],
            )
            upper_bounds[left, axis], lower_bounds[right, axis] = min(
                split_value, upper_bounds[node, axis]
            ), max(split_value, lower_bounds[node, axis])
        distances = np.zeros((len(points), self.leaves))
        for values, low, high in zip(
            points.T[:, :, None],
            lower_bounds[-self.leaves :].T,
            upper_bounds[-self.leaves :].T,
        ):
            distances += (values - np.clip(values, low, high)) ** 2
        return distances
