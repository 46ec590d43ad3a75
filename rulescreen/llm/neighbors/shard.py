"""Incremental search within one index shard, vectorized over a block of queries."""

import math
from dataclasses import dataclass

import numpy as np

from rulescreen.llm.arrays import ranges, run_offsets
from rulescreen.llm.neighbors.kdtree import KdTree
from rulescreen.llm.neighbors.projection import Projection

_LEAF_ROWS = 64
# Matrix multiplication may round identical pairs differently, so it is only a prefilter, with this relative tolerance.
_SCORE_TOLERANCE = 1e-12

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Shard:
    """A kd-tree over projected points, with the rows sorted by leaf and the offset of each leaf."""

    projection: Projection
    tree: KdTree
    offsets: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    points: np.ndarray

    @classmethod
    def of(
        cls, projection: Projection, ids: np.ndarray, vectors: np.ndarray, k: int
    ) -> "Shard":
        """Build an index over the rows for top-``k`` searches."""
        candidates = _prune_duplicate_vectors(ids, vectors, k)
        points = projection.of_rows(vectors[candidates])
        tree = KdTree.fit(points, math.ceil(len(points) / _LEAF_ROWS))
        leaves = tree.leaves_of(points)
        order = np.argsort(leaves, kind="stable")
        offsets = np.searchsorted(leaves[order], np.arange(tree.leaves + 1))
        return cls(
            projection,
            tree,
            offsets,
            ids[candidates[order]],
            vectors[candidates[order]],
            points[order],
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Hits:
        """Return each query's top ``k`` hits that meet its minimum score, as query indices, row ids and scores.

        Each query visits leaves in order of projected distance, twice as many at each step, and verifies the points
        within its search radius. Its k-th best score then becomes its minimum score, which shrinks the radius. It stops
        once the next leaf is outside the radius.
        """
        points = self.projection.of_queries(queries)
        max_scores = self.projection.best_scores(queries)
        distances = self.tree.leaf_distances(points)
        leaf_order = np.argsort(distances, axis=1, kind="stable")
        min_scores = min_scores.copy()
        hits = np.zeros(0, np.int64), self.ids[:0], np.zeros(0)
        for step in range(self.tree.leaves.bit_length()):
            sq_radii = self.projection.reach(min_scores, max_scores)
            leaves = leaf_order[:, 2**step - 1 : 2 * 2**step - 1]
            active_queries, positions = np.nonzero(
                np.take_along_axis(distances, leaves, axis=1) <= sq_radii[:, None]
            )
            hit_batches = [hits]
            probed_leaves = leaves[active_queries, positions]
            for leaf in np.unique(probed_leaves):
                selected = active_queries[probed_leaves == leaf]
                thresholds = (
                    min_scores[selected] - _SCORE_TOLERANCE * max_scores[selected]
                )
                indices, ids, scores = self._verify(
                    leaf,
                    queries[selected],
                    points[selected],
                    sq_radii[selected],
                    thresholds,
                )
                not_self = ids != query_ids[selected[indices]]
                hit_batches.append(
                    (selected[indices[not_self]], ids[not_self], scores[not_self])
                )
            hits, ranks = _select_top_k_hits(hit_batches, k)
            np.maximum.at(min_scores, hits[0][ranks == k], hits[2][ranks == k])
        return hits

    def _verify(
        self,
        leaf: int,
        queries: np.ndarray,
        points: np.ndarray,
        sq_radii: np.ndarray,
        thresholds: np.ndarray,
    ) -> Hits:
        """Return the leaf's hits within each query's projected radius whose original inner product meets its threshold."""
        rows = np.arange(self.offsets[leaf], self.offsets[leaf + 1])
        leaf_points = self.points[rows]
        in_radius = (leaf_points**2).sum(axis=1) - 2 * points @ leaf_points.T <= (
            sq_radii - (points**2).sum(axis=1)
        )[:, None]
        active_queries = np.flatnonzero(in_radius.any(axis=1))
        is_candidate = in_radius.any(axis=0)
        meets_threshold = (
            queries[active_queries] @ self.vectors[rows[is_candidate]].T
            >= thresholds[active_queries, None]
        )
        query_indices, positions = np.nonzero(
            meets_threshold & in_radius[active_queries][:, is_candidate]
        )
        query_indices = active_queries[query_indices]
        rows = rows[is_candidate][positions]
        return (
            query_indices,
            self.ids[rows],
            (queries[query_indices] * self.vectors[rows]).sum(axis=1),
        )


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return row indices for each vector's k + 1 smallest ids. Duplicates always tie, and one may be the query itself."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    order = order[run_offsets(group_ids[order], ids[order])[:-1]]
    return order[ranges(0, np.diff(run_offsets(group_ids[order]))) <= k]


def _select_top_k_hits(hit_batches: list[Hits], k: int) -> tuple[Hits, np.ndarray]:
    query_indices, ids, scores = map(np.concatenate, zip(*hit_batches))
    order = np.lexsort((ids, -scores, query_indices))
    ranks = ranges(1, np.diff(run_offsets(query_indices[order])))
    top_k = order[ranks <= k]
    return (query_indices[top_k], ids[top_k], scores[top_k]), ranks[ranks <= k]
