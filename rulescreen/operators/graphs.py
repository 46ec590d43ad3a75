"""Root finding and connected components for graphs of any depth, in a logarithmic number of joins."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rulescreen.functions.sql import aliased_exprs
from rulescreen.session import as_table

EDGES_PER_TASK = 250_000
_JUMPS_PER_PASS = 3


def find_roots(pointers: DataFrame) -> DataFrame:
    """Follow each ``node``'s ``target`` until a node points at itself; return that ``root`` and the ``hops``.

    Every target must be a node, and self-loops are the only cycles allowed. Uses pointer jumping: each jump follows a
    full path from the previous iteration, so the distance covered grows exponentially. Resolved paths are not extended.
    """
    paths = as_table(
        pointers.select(
            "node",
            "target",
            *aliased_exprs(hops="int(node <> target)", done="node = target"),
        )
    )
    while not (unresolved := paths.where("NOT done")).isEmpty():
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_done")
        jump_cols = aliased_exprs(
            target="next_target", hops="hops + next_hops", done="next_done"
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = unresolved.join(next_paths, "target").select(
                "node", *jump_cols
            )
        paths = as_table(paths.where("done").unionByName(unresolved))
    return paths.select("node", *aliased_exprs(root="target"), "hops")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges (``node``, ``other``) with the smallest node of its ``component``.

    Each iteration links every node to its smallest neighbor and contracts the resulting trees. Once at most
    ``edges_per_task`` edges remain, a single task finishes the computation in memory, with the same result.
    """
    edges = as_table(edges.where("node <> other").select("node", "other"))
    if edges.count() <= edges_per_task:
        return as_table(
            edges.coalesce(1).mapInArrow(
                _label_in_memory, edges.toDF("node", "component").schema
            )
        )
    endpoints = edges.select(
        *aliased_exprs(end="explode(array(node, other))", smaller="least(node, other)")
    )
    parent_pointers = endpoints.groupBy(*aliased_exprs(node="end")).agg(
        *aliased_exprs(target="min(smaller)")
    )
    trees = find_roots(parent_pointers).select("node", *aliased_exprs(component="root"))
    contracted_edges = relabel(edges, trees, "node", "other").distinct()
    return as_table(
        relabel(
            trees, connected_components(contracted_edges, edges_per_task), "component"
        )
    )


def relabel(df: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their ``component``, leaving unmatched nodes unchanged."""
    for column in columns:
        projection = {
            name: f"coalesce(new_label, {name})" if name == column else name
            for name in df.columns
        }
        df = df.join(components.toDF(column, "new_label"), column, "left").select(
            *aliased_exprs(**projection)
        )
    return df


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    endpoints = pa.concat_arrays(pa.concat_batches(non_empty_batches).columns)
    nodes = pc.unique(endpoints).sort()
    endpoint_indices = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    labels = np.arange(len(nodes))
    while np.not_equal(*(endpoint_labels := labels[endpoint_indices])).any():
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    yield pa.record_batch({"node": nodes, "component": nodes.take(labels)})
