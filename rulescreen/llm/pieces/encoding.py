"""Encode text to token ids, segmenting each distinct word in the corpus only once.

The table of distinct chunks is hash-partitioned into shards, and the corpus is joined to it in three stages:

1. A task converts each block of texts into a *layout*, which maps every position to a chunk, and sends each shard one
   *request* with the block's distinct chunks for that shard. A frequent word is thus sent only once per block.
2. Each shard segments the chunks it has not cached yet and returns the token ids for each request as a *response*.
3. A block's responses are joined to its layout, and the token ids are assembled by position.
"""

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulescreen.functions.sql import aliased_exprs
from rulescreen.llm.arrays import slice_by_size, lengths_to_offsets, run_offsets
from rulescreen.llm.pieces import packing
from rulescreen.llm.pieces.chunks import ID_LIST_TYPE, Chunked, ChunkCache
from rulescreen.llm.pieces.decoding import Decoder
from rulescreen.llm.pieces.model import PieceModel
from rulescreen.llm.tasks import sanitize_utf8, temp_column_name
from rulescreen.llm.texts import (
    flatten_to_bytes,
    hash_spans,
    list_array,
    iter_text_blocks,
)
from rulescreen.session import get_parallelism, repartition_by_keys

BLOCK_BYTES = 16 << 20
# A message is routed to a shard's address, or back to the negative ``home`` address of its source partition.
_MESSAGE_SCHEMA = (
    "address long, home long, block binary, shard long, content array<binary>"
)
_LAYOUT_SHARD = -1
_MAX_MODEL_BYTES = 64 << 20
_PARTS_PER_BLOCK = 16
_ATTEMPTS_PER_PARTITION_KEY = 16
_REQUEST_BATCH_BYTES = 4 << 20
_POSITIONS_PER_BATCH = 1 << 16

Item = TypeVar("Item")


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    add_bos: bool = False,
    add_eos: bool = False,
    with_decoded: bool = False,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the text column with ``token_ids`` and ``n_tokens``, matching SentencePiece with sampling disabled.

    Null or empty text yields only the requested BOS and EOS ids, and invalid UTF-8 is treated as U+FFFD. Texts and
    words are never truncated. Duplicate rows are preserved, empty input yields empty output, and existing columns with
    the output names are overwritten. All other columns go through one shuffle, so select only those you need.
    ``with_decoded`` adds the same column as ``decode_pieces`` without sending the ids to a second Python worker.

    If the model's pieces can span a space marker, whole texts are used as chunks instead of words. The chunk table has
    one shard per shuffle partition of the session; allow one per two million distinct words.
    """
    processor = model.processor()
    bos_ids = [processor.bos_id()] * add_bos
    eos_ids = [processor.eos_id()] * add_eos
    if min(bos_ids + eos_ids, default=0) < 0:
        raise ValueError("The model lacks the start or end id that was asked for.")
    if len(model.content) > _MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(model.content)} bytes is too large to broadcast."
        )
    spark = documents.sparkSession
    broadcast = spark.sparkContext.broadcast(
        cloudpickle.dumps((model, Decoder.of(model) if with_decoded else None))
    )
    stages = _EncodingStages(
        broadcast,
        model.splits_at_markers(),
        *_find_partition_keys(spark),
        block_bytes,
        bos_ids,
        eos_ids,
    )

    def join_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() < 0:
            yield from stages.join(batches)

    added_schema = StructType.fromDDL(
        "token_ids array<int>, n_tokens long" + ", decoded string" * with_decoded
    )
    # A struct needs at least one field, so add a placeholder in case the text is the only column.
    placeholder_column = temp_column_name()
    other_columns = documents.drop(text_column, *added_schema.names).columns
    passthrough = F.struct(
        F.lit(True).alias(placeholder_column),
        *(f"`{name.replace('`', '``')}`" for name in other_columns),
    )
    texts = documents.select(
        passthrough.alias("kept"),
        F.coalesce(sanitize_utf8(text_column), F.lit("")).alias("text"),
    )
    # Both later stages reuse this shuffle, and the responses are co-partitioned, so layouts are shuffled only once.
    messages = repartition_by_keys(
        texts.mapInArrow(stages.cut, _MESSAGE_SCHEMA), "address"
    )
    # A filter would be pushed below the shuffle and prevent its reuse, so each branch nulls out unneeded content.
    requests = messages.withColumn("content", F.expr("if(address >= 0, content, NULL)"))
    layouts = messages.withColumn("content", F.expr("if(address < 0, content, NULL)"))
    responses = repartition_by_keys(
        requests.mapInArrow(stages.answer, _MESSAGE_SCHEMA), "address"
    )
    output_schema = StructType([texts.schema["kept"], *added_schema])
    joined = (
        layouts.unionByName(responses)
        .groupBy("address", "block")
        .applyInArrow(join_block, output_schema)
    )
    return joined.select("kept.*", *added_schema.names).drop(placeholder_column)


@dataclass(frozen=True)
class _EncodingStages:
    model_and_decoder: Broadcast
    at_markers: bool
    shards: np.ndarray
    homes: np.ndarray
    block_bytes: int
    opening: list[int]
    closing: list[int]

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reply_address = int(
            self.homes[TaskContext.get().partitionId() % len(self.homes)]
        )
        for block_index, parts in enumerate(
            _batch_by_size(self._chunked_parts(batches), self.block_bytes)
        ):
            yield from self._block_parcels(reply_address, block_index, parts)

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(self._model.segmenter())
        incoming = (
            message
            for batch in batches
            for message in batch.to_pylist()
            if message["address"] >= 0
        )
        for requests in _batch_by_size(
            ((req, sum(map(len, req["content"]))) for req in incoming),
            _REQUEST_BATCH_BYTES,
        ):
            chunk_arrays = [packing.unpack_texts(*req["content"]) for req in requests]
            ids, bounds = cache.ids_of(pa.concat_arrays(chunk_arrays)), pairwise(
                lengths_to_offsets([len(arr) for arr in chunk_arrays])
            )
            yield _build_message_batch(
                (
                    req["home"],
                    req["home"],
                    req["block"],
                    req["shard"],
                    packing.pack_lists(ids[start:end]),
                )
                for req, (start, end) in zip(requests, bounds)
            )

    def join(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = {
            message["shard"]: message["content"]
            for batch in batches
            for message in batch.to_pylist()
        }
        packed_rows, positions, *packed_chunks = payloads.pop(_LAYOUT_SHARD)
        rows = packing.unpack_table(packed_rows)
        positions = packing.unpack_integers(positions)
        ids_by_chunk = self._ids_of(packing.unpack_texts(*packed_chunks), payloads)
        offsets, (_, decoder) = lengths_to_offsets(
            rows["positions"].to_numpy()
        ), pickle.loads(self.model_and_decoder.value)
        for row_slice in slice_by_size(np.diff(offsets) + 1, _POSITIONS_PER_BATCH):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            id_lists = ids_by_chunk.take(positions[bounds[0] : bounds[-1]])
            token_ids = self._framed(
                id_lists.flatten().to_numpy(),
                id_lists.offsets.to_numpy()[bounds - bounds[0]],
            )
            columns = {
                "token_ids": token_ids,
                "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            }
            if decoder:
                (columns["decoded"],) = decoder(token_ids)
            yield pa.record_batch(
                {"kept": rows["kept"][row_slice].combine_chunks(), **columns}
            )

    @property
    def _model(self) -> PieceModel:
        return pickle.loads(self.model_and_decoder.value)[0]

    def _chunked_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[tuple[pa.Array, Chunked], int]]:
        """Chunk texts in small batches, as chunking uses 10x their size in memory. Retain only copies of the rows."""
        processor = self._model.processor()
        for rows in iter_text_blocks(batches, self.block_bytes // _PARTS_PER_BLOCK):
            normalized = pa.array(
                processor.normalize(rows["text"].cast(pa.binary()).to_pylist()),
                pa.large_binary(),
            )
            yield (
                pa.concat_arrays([rows["kept"]]),
                Chunked.of(normalized, self.at_markers),
            ), rows.nbytes

    def _block_parcels(
        self,
        reply_address: int,
        block_index: int,
        parts: list[tuple[pa.Array, Chunked]],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the layout and request messages for a block.

        The block id is a digest of its chunks, so it never receives responses meant for a different block.
        """
        passthrough = pa.concat_arrays([rows for rows, _ in parts])
        chunked = Chunked.united([part for _, part in parts])
        _release_memory(parts)
        packed_chunks = packing.pack_texts(chunked.chunks)
        shards = self._shards_of(chunked.chunks)
        block_id = hashlib.sha256(
            b"".join([block_index.to_bytes(8), *packed_chunks])
        ).digest()
        row_table = pa.table(
            {"kept": passthrough, "positions": np.diff(chunked.offsets)}
        )
        layout = [
            packing.pack_table(row_table),
            packing.pack_integers(chunked.positions),
            *packed_chunks,
        ]
        yield _build_message_batch(
            [(reply_address, reply_address, block_id, _LAYOUT_SHARD, layout)]
        )

        order = np.argsort(shards, kind="stable")
        sorted_chunks = chunked.chunks.take(order)
        offsets = run_offsets(shards[order])
        requests = zip(
            shards[order[offsets[:-1]]].tolist(),
            (sorted_chunks[start:end] for start, end in pairwise(offsets)),
        )
        yield _build_message_batch(
            (shard, reply_address, block_id, shard, packing.pack_texts(chunks))
            for shard, chunks in requests
        )

    def _shards_of(self, chunks: pa.Array) -> np.ndarray:
        data, offsets = flatten_to_bytes(chunks)
        return self.shards[
            hash_spans(data, offsets[:-1], np.diff(offsets))
            % np.uint64(len(self.shards))
        ]

    def _ids_of(self, chunks: pa.Array, responses: dict[int, list[bytes]]) -> pa.Array:
        """Return the token ids for a block's chunks from its per-shard responses.

        A task recomputed after a failure may receive its rows in a different order and produce blocks that have no
        responses. Those blocks are segmented locally as a fallback.
        """
        id_lists = [
            packing.unpack_lists(*responses[shard]) for shard in sorted(responses)
        ]
        if sum(map(len, id_lists)) != len(chunks):
            return ChunkCache(self._model.segmenter()).ids_of(chunks)
        inverse_order = np.empty(len(chunks), np.int64)
        inverse_order[np.argsort(self._shards_of(chunks), kind="stable")] = np.arange(
            len(chunks)
        )
        return pa.concat_arrays([pa.array([], ID_LIST_TYPE), *id_lists]).take(
            inverse_order
        )

    def _framed(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Add the requested BOS and EOS ids around each text's token ids."""
        special_ids = np.array(self.opening + self.closing, np.int32)
        bounds = np.column_stack([offsets[:-1], offsets[1:]]).repeat(
            [len(self.opening), len(self.closing)], axis=1
        )
        all_ids = np.insert(ids, bounds.ravel(), np.tile(special_ids, len(bounds)))
        return list_array(all_ids, offsets + len(special_ids) * np.arange(len(offsets)))


def _find_partition_keys(spark: SparkSession) -> tuple[np.ndarray, np.ndarray]:
    """Find a non-negative and a negative key that Spark hashes to each partition. Arbitrary keys would collide."""
    num_partitions = get_parallelism(spark)
    candidates = spark.range(
        -_ATTEMPTS_PER_PARTITION_KEY * num_partitions,
        _ATTEMPTS_PER_PARTITION_KEY * num_partitions,
    )
    key_exprs = aliased_exprs(
        shard="min(id) FILTER (WHERE id >= 0)", home="max(id) FILTER (WHERE id < 0)"
    )
    keys = (
        candidates.groupBy(F.pmod(F.hash("id"), num_partitions))
        .agg(*key_exprs)
        .toArrow()
    )
    return np.sort(keys["shard"].drop_null()), np.sort(keys["home"].drop_null())


def _batch_by_size(
    sized_items: Iterable[tuple[Item, int]], min_bytes: int
) -> Iterator[list[Item]]:
    """Batch consecutive items until they reach ``min_bytes``.

    The last batch may be smaller. Each yielded list is cleared after use.
    """
    batch, batch_bytes = [], 0
    for item, item_bytes in sized_items:
        batch.append(item)
        batch_bytes += item_bytes
        if batch_bytes >= min_bytes:
            yield batch
            batch_bytes = 0
            _release_memory(batch)
    if batch:
        yield batch
        _release_memory(batch)


def _release_memory(items: list) -> None:
    """Clear the list and release unused memory from Arrow's pool, where it would be unavailable to NumPy."""
    items.clear()
    pa.default_memory_pool().release_unused()


def _build_message_batch(
    rows: Iterable[tuple[int, int, bytes, int, list[bytes]]],
) -> pa.RecordBatch:
    int64, binary = pa.int64(), pa.binary()
    fields = {
        "address": int64,
        "home": int64,
        "block": binary,
        "shard": int64,
        "content": pa.list_(binary),
    }
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(fields)))
