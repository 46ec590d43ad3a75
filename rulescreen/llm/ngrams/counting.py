"""Build the model's count tables from a corpus, with one shuffle for the vocabulary and one per n-gram order.

Nothing is pruned or sampled. Tasks pre-aggregate n-gram counts before each shuffle, and the shard key is the whole
n-gram, so neither frequent words nor frequent phrases cause skew.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.llm.arrays import run_offsets
from rulescreen.llm.ngrams.model import (
    MAX_DISTRIBUTED_BYTES,
    NUM_NGRAM_VALUES,
    NgramModel,
    estimate_discounts,
    distribute_tables,
    ngram_table,
    resolve_table_store,
)
from rulescreen.llm.ngrams.tables import (
    MAX_FILES,
    VOCABULARY_TABLE,
    ShardWriter,
    TableStore,
)
from rulescreen.llm.ngrams.tallies import (
    RUN_SCHEMA,
    Tally,
    merge_runs,
    merge_tallies,
    narrowed,
)
from rulescreen.llm.ngrams.tokens import FIRST_TOKEN_ID, START_ID, Tokens, hash_tokens
from rulescreen.llm.tasks import sanitize_utf8
from rulescreen.llm.texts import iter_text_blocks
from rulescreen.session import new_scratch_dir
from rulescreen.sources.folders import exists

_BLOCK_BYTES = 8 << 20
_WORD_TOTALS_SCHEMA = "tokens long, distinct long"
_COUNT_BUCKETS = ("ones", "twos", "threes", "fours", "others")


def train_ngram_model(
    documents: DataFrame,
    folder: str | None = None,
    order: int = 3,
    text_bytes_per_shard: int = 10 << 20,
    max_shipped_bytes: int = MAX_DISTRIBUTED_BYTES,
    text_column: str = "text",
) -> NgramModel:
    """Train a model on the full texts and save it to ``folder``, which must be new and accessible to executors.

    The default is a scratch folder. Null texts are treated as empty, and duplicate rows are counted each time. Empty
    input gives a model with no vocabulary that assigns every text probability 1. The tables use eight bytes per distinct
    n-gram. Task memory scales with ``text_bytes_per_shard``, not with corpus size. See ``distribute_tables`` for the
    limit set by ``max_shipped_bytes``.
    """
    spark = documents.sparkSession
    folder = folder or new_scratch_dir(spark, "ngram-model")
    if order < 1 or exists(spark, folder):
        raise ValueError(
            "A model needs an order of at least 1 and a folder that does not exist yet."
        )
    texts_df = documents.select(sanitize_utf8(text_column).alias("text"))
    (text_bytes,) = documents.agg(
        F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))
    ).first()
    shards = max(
        math.ceil(text_bytes / text_bytes_per_shard),
        spark.sparkContext.defaultParallelism,
    )
    tables = resolve_table_store(
        spark,
        f"{folder}/{uuid.uuid4().hex}",
        shards,
        ((shards - 1) // MAX_FILES).bit_length(),
    )

    word_runs_df = texts_df.mapInArrow(partial(_count_tokens, shards), RUN_SCHEMA)
    word_totals_df = _write_sharded_table(
        word_runs_df,
        tables,
        VOCABULARY_TABLE,
        partial(_write_vocabulary, shards),
        _WORD_TOTALS_SCHEMA,
    )
    train_tokens, distinct_tokens = word_totals_df.groupBy().sum().first()
    distribute_tables(spark, folder, tables, [VOCABULARY_TABLE], max_shipped_bytes)

    runs_df = texts_df.mapInArrow(partial(_count_ngrams, tables, order), RUN_SCHEMA)
    for size in range(order, 0, -1):
        write_shard = partial(_write_ngram_shard, shards, size, size == order)
        runs_df = _write_sharded_table(
            runs_df, tables, ngram_table(size), write_shard, RUN_SCHEMA
        )
    runs_df.write.format("noop").mode("append").save()
    distribute_tables(
        spark,
        folder,
        tables,
        [*map(ngram_table, range(1, order + 1))],
        max_shipped_bytes,
    )

    schema = ", ".join(f"{name} long" for name in ("size", "total", *_COUNT_BUCKETS))
    counts_of_counts_df = spark.range(shards).mapInArrow(
        partial(_compute_counts_of_counts, tables, order), schema
    )
    stats_by_order = sorted(
        counts_of_counts_df.groupBy("size").sum("total", *_COUNT_BUCKETS).collect()
    )
    _, total, n1, n2, *higher_buckets = stats_by_order[0]
    discounts = [
        estimate_discounts(counts_of_counts)
        for _, _, *counts_of_counts, _ in stats_by_order
    ]
    model = NgramModel(
        tables,
        train_tokens,
        distinct_tokens,
        discounts,
        [total, n1, n2, sum(higher_buckets)],
    )
    model.save_summary(spark, folder)
    return model


def _write_sharded_table(
    runs: DataFrame,
    tables: TableStore,
    table_name: str,
    write_shard: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Write a table with one task per file, streaming the runs through ``write_shard`` one shard at a time.

    An empty run is added for every shard so that shards without data are written too.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_shard = groupby(
            _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        )
        for file_index, shard_groups in groupby(
            by_shard, lambda group: group[0] >> tables.shard_bits
        ):
            with tables.writing(table_name, file_index) as store:
                for shard, shard_runs in shard_groups:
                    yield from write_shard(store, shard, shard_runs)

    empty_runs_df = runs.sparkSession.range(tables.shards, numPartitions=1).selectExpr(
        "id AS shard", "0L AS size"
    )
    partition_id = F.shiftright("shard", tables.shard_bits).cast("int")
    partitioned_df = runs.unionByName(
        empty_runs_df, allowMissingColumns=True
    ).repartitionById(tables.files, partition_id)
    return partitioned_df.sortWithinPartitions("shard").mapInArrow(write_files, schema)


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in pairwise(run_offsets(batch["shard"].to_numpy()))
        )


def _count_tokens(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = iter_text_blocks(batches, _BLOCK_BYTES)
    block_counts = (
        np.unique(hash_tokens(block["text"])[0], return_counts=True) for block in blocks
    )
    yield merge_tallies(
        (Tally([hashes], [narrowed(counts)]) for hashes, counts in block_counts), 1, 1
    ).runs(shards)


def _write_vocabulary(
    shards: int, store: ShardWriter, shard: int, runs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a vocabulary shard. Ids are interleaved across shards, most frequent token first, as small ids compress well."""
    tokens = merge_runs(runs, shards, 1, 1)
    tokens = tokens[np.argsort(tokens.counts[0], kind="stable")[::-1]]
    ids = narrowed(FIRST_TOKEN_ID + shard + shards * np.arange(len(tokens)))
    store(tokens.keys, [*tokens.counts, ids])
    yield pa.record_batch(
        {"tokens": [int(tokens.counts[0].sum())], "distinct": [len(tokens)]}
    )


def _count_ngrams(
    tables: TableStore, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        tokens = Tokens.of(block["text"], tables, order - 1)
        occurrences = Tally(
            tokens.ngrams(tokens.places, order), [np.ones(len(tokens.places), np.uint8)]
        )
        yield occurrences.summed().runs(tables.shards)


def _write_ngram_shard(
    shards: int,
    size: int,
    is_highest: bool,
    store: ShardWriter,
    _shard: int,
    runs: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one shard of an n-gram table, and emit suffix and context counts for the next lower order.

    An n-gram with multiple start tokens is only padding: it is not stored, and its full count propagates to its suffix.
    """
    ngrams = merge_runs(runs, shards, size, 1 if is_highest else NUM_NGRAM_VALUES)
    stored_ngrams = (
        ngrams[np.flatnonzero(ngrams.keys[1] != START_ID)] if size > 1 else ngrams
    )
    store(stored_ngrams.keys, stored_ngrams.counts)
    if size > 1:
        yield merge_tallies(
            [_to_suffix_counts(ngrams), _to_context_counts(stored_ngrams)],
            size - 1,
            NUM_NGRAM_VALUES,
        ).runs(shards)


def _to_suffix_counts(ngrams: Tally) -> Tally:
    counts = np.where(ngrams.keys[1] == START_ID, ngrams.counts[0], 1)
    return Tally(
        ngrams.keys[1:],
        [counts, *[np.zeros(len(counts), np.uint8)] * (NUM_NGRAM_VALUES - 1)],
    )


def _to_context_counts(ngrams: Tally) -> Tally:
    counts = ngrams.counts[0]
    bucket_flags = [
        mask.view(np.uint8) for mask in (counts == 1, counts == 2, counts > 2)
    ]
    return Tally(
        ngrams.keys[:-1], [np.zeros(len(counts), np.uint8), counts, *bucket_flags]
    )


def _compute_counts_of_counts(
    tables: TableStore, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        for size in range(1, order + 1):
            counts = tables.first_values(ngram_table(size), shard).astype(np.int64)
            histogram = np.bincount(
                np.minimum(counts, len(_COUNT_BUCKETS)),
                minlength=len(_COUNT_BUCKETS) + 1,
            )
            row = {
                "size": size,
                "total": int(counts.sum()),
                **dict(zip(_COUNT_BUCKETS, histogram[1:].tolist())),
            }
            yield pa.RecordBatch.from_pylist([row])
