"""Distributed nearest neighbor search. Queries are routed to the ``cells`` in their radius, which tasks index locally."""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rulescreen.functions.sql import evaluate_once, aliased_exprs
from rulescreen.llm.neighbors.cells import CellIndex, build_norm_ranges, project_rows
from rulescreen.llm.neighbors.kdtree import KdTree
from rulescreen.llm.neighbors.projection import Projection
from rulescreen.llm.neighbors.shard import Shard
from rulescreen.llm.sampling import bounded_sample
from rulescreen.llm.tasks import with_computed_columns
from rulescreen.llm.texts import matrix_to_list_array, to_padded_matrix
from rulescreen.session import as_table, repartition_by_keys

_QUERY_BATCH_SIZE = 4096
# Ratio between consecutive bins of the norm histogram. Fewer than 150,000 bins cover the full range of doubles.
_NORM_BIN_RATIO = 1.01
# Each extra norm range adds a cell to every query. It pays off once a cell's worth of rows is this far below its range's max.
_MAX_NORM_SHORTFALL = 0.05
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "neighbor_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Search:
    """Search configuration. Each true neighbor is found with a probability of at least ``confidence``.

    Rows are partitioned into at most ``max_ranges`` norm ranges, and then into up to about ``max_cells`` cells. The
    splits are fitted on at most ``max_sample_rows`` rows; every row is indexed. Each task handles up to about
    ``shard_rows`` rows and ``block_queries`` queries, regardless of cell skew.
    """

    dimensions: int = 10
    confidence: float = 0.99
    seed: int = 0
    shard_rows: int = 8192
    block_queries: int = 16_384
    max_cells: int = 4096
    max_sample_rows: int = 100_000
    max_ranges: int = 16


def nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    search: Search = Search(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` corpus rows by inner product for each query, excluding the query's own id.

    The result has ``query_id``, a 1-based ``rank``, ``neighbor_id`` and the exact ``score`` in double precision. Ties go
    to the smaller id. Ids are integers, and duplicate rows count once. A row is ignored if its id is null, or if its
    vector is null, zero or has a null or non-finite component. Shorter vectors are zero-padded.

    Each query first searches its home cell in every norm range. Its k-th score there determines which others to search.
    """
    queries_df, corpus_df = (
        as_table(_filter_valid_vectors(df, id_column, vector_column))
        for df in (queries, corpus)
    )
    (width,) = (
        corpus_df.unionByName(queries_df)
        .agg(F.expr("coalesce(max(size(vector)), 1)"))
        .first()
    )
    cells = _fit_cell_index(corpus_df, width, search)
    indexed_df = with_computed_columns(
        corpus_df.drop("norm"), [F.col("vector")], cells.of_rows, "cell long"
    )
    shard_counts_df = as_table(
        indexed_df.groupBy("cell").agg(
            *aliased_exprs(shards=f"ceil(count(*) / {search.shard_rows})")
        )
    )
    search_cells = partial(
        _search_cells, indexed_df, shard_counts_df, cells, k, search.block_queries
    )

    unique_queries_df = queries_df.groupBy("id").agg(
        *aliased_exprs(vector="max(vector)")
    )
    home_cells_df = with_computed_columns(
        unique_queries_df, [F.col("vector")], cells.homes, "cells array<long>"
    )
    initial_hits_df = as_table(
        _rank_top_k(
            search_cells(home_cells_df.withColumn("floor", F.lit(-math.inf))), k
        )
    )
    min_scores_df = initial_hits_df.where(F.col("rank") == k).select(
        *aliased_exprs(id="query_id", floor="score")
    )
    bounded_df = unique_queries_df.join(min_scores_df, "id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(-math.inf))
    )
    other_cells_df = with_computed_columns(
        bounded_df,
        [F.col("vector"), F.array("floor")],
        cells.others_in_reach,
        "cells array<long>",
    )
    return _rank_top_k(
        initial_hits_df.drop("rank").unionByName(search_cells(other_cells_df)), k
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    norm = evaluate_once(
        norm="sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    )
    return vectors_df.select("*", norm).where(
        "id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )


def _fit_cell_index(df: DataFrame, width: int, search: Search) -> CellIndex:
    histogram_df = df.groupBy(
        *aliased_exprs(step=f"floor(log({_NORM_BIN_RATIO}, norm))")
    ).agg(F.max("norm"), F.count("*"))
    norm_bins = histogram_df.drop("step").collect() or [(1.0, 0)]
    rows_per_cell = max(
        search.shard_rows, sum(count for _, count in norm_bins) / search.max_cells
    )
    norm_ranges = build_norm_ranges(
        norm_bins, _MAX_NORM_SHORTFALL * rows_per_cell, search.max_ranges
    )
    unit_projection = Projection.draw(
        width, 1.0, search.dimensions, search.confidence, search.seed
    )
    projections = [
        replace(unit_projection, longest=max_norm) for max_norm in norm_ranges
    ]

    sample_df = df.join(bounded_sample(df.select("id"), search.max_sample_rows), "id")
    projected_df = with_computed_columns(
        sample_df,
        [F.col("vector")],
        partial(_placed, projections),
        "number long, point array<double>",
    )
    deduplicated_df = projected_df.groupBy("id").agg(
        *aliased_exprs(own="max(struct(number, point))")
    )
    sample = deduplicated_df.select("id", "own.*").toArrow().sort_by("id")
    range_ids = sample["number"].to_numpy()
    points = to_padded_matrix(sample["point"], search.dimensions)
    leaf_counts = (math.ceil(count / rows_per_cell) for count in norm_ranges.values())
    return CellIndex(
        projections,
        [
            KdTree.fit(points[range_ids == i], num_leaves)
            for i, num_leaves in enumerate(leaf_counts)
        ],
    )


def _search_cells(
    indexed: DataFrame,
    sizes: DataFrame,
    cells: CellIndex,
    k: int,
    block_queries: int,
    routed: DataFrame,
) -> DataFrame:
    """Search each cell by cogrouping every block of its routed queries with every shard of its rows."""
    probes_df = as_table(routed).select(
        "id", "vector", "floor", *aliased_exprs(cell="explode(cells)")
    )
    block_counts_df = probes_df.groupBy("cell").agg(
        *aliased_exprs(blocks=f"ceil(count(*) / {block_queries})")
    )
    # Small enough to broadcast: one row per cell, and fewer than 2 * (max_cells + max_ranges) cells.
    tiling_df = F.broadcast(as_table(block_counts_df.join(sizes, "cell")))
    row_tiles = aliased_exprs(
        shard="pmod(xxhash64(id), shards)", block="explode(sequence(0L, blocks - 1))"
    )
    query_tiles = aliased_exprs(
        shard="explode(sequence(0L, shards - 1))", block="pmod(xxhash64(id), blocks)"
    )
    tile_keys = ["cell", "shard", "block"]
    corpus_df = repartition_by_keys(
        indexed.join(tiling_df, "cell").select("cell", *row_tiles, "id", "vector"),
        *tile_keys,
    )
    queries_df = repartition_by_keys(
        probes_df.join(tiling_df, "cell").select(
            "cell", *query_tiles, "id", "vector", "floor"
        ),
        *tile_keys,
    )

    def search_tile(tile_rows: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return _search_tile(cells, k, tile_rows, tile_queries)

    return (
        corpus_df.groupBy(*tile_keys)
        .cogroup(queries_df.groupBy(*tile_keys))
        .applyInArrow(search_tile, from_arrow_schema(_HITS_SCHEMA))
    )


def _search_tile(
    cells: CellIndex, k: int, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    if not rows.num_rows:
        return _HITS_SCHEMA.empty_table()
    projection = cells.projection_of(rows["cell"][0].as_py())
    shard = Shard.of(
        projection,
        rows["id"].to_numpy(),
        to_padded_matrix(rows["vector"], projection.width),
        k,
    )
    hit_batches = []
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["id"].to_numpy()
        vectors = to_padded_matrix(batch["vector"], projection.width)
        query_indices, neighbor_ids, scores = shard.search(
            query_ids, vectors, batch["floor"].to_numpy(), k
        )
        hit_batches.append(
            pa.record_batch(
                [query_ids[query_indices], neighbor_ids, scores], schema=_HITS_SCHEMA
            )
        )
    return pa.Table.from_batches(hit_batches, _HITS_SCHEMA)


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = aliased_exprs(
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, neighbor_id)"
    )
    return hits_df.select("query_id", *rank, "neighbor_id", "score").where(
        F.col("rank") <= k
    )


def _placed(
    projections: list[Projection], vectors: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    range_ids, points = project_rows(projections, vectors)
    return range_ids, matrix_to_list_array(points)
