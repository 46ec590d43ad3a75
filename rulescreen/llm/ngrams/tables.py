"""Count tables stored as a few sorted hash arrays, which tasks memory-map instead of loading."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles

from rulescreen.llm.arrays import distinct, hash_columns, run_offsets
from rulescreen.llm.ngrams.tallies import assign_shards

VOCABULARY_TABLE = "words"
MAX_FILES = 128
_TRAILER_BYTES = 8

ShardWriter = Callable[[list[np.ndarray], list[np.ndarray]], None]


class MappedFile(NamedTuple):
    """The entries and value columns of consecutive shards, with each shard's start offsets and pointer mask."""

    entries: np.ndarray
    first_entries: np.ndarray
    first_columns: np.ndarray
    pointer_masks: np.ndarray
    matrix: np.ndarray


@dataclass
class TableStore:
    """Tables stored in folders prefixed with ``uri``. Each file holds sorted 64-bit entries and a matrix of value columns.

    The number of ``shards`` grows with the corpus, since a task aggregates one at a time in memory. The file count is
    bounded: each file holds ``2 ** shard_bits`` shards, and the top ``shard_bits`` bits of an entry identify its shard.
    Shards written in sequence therefore form one sorted array, and a lookup searches at most ``MAX_FILES`` arrays.

    In the vocabulary, an entry's remaining bits are its hash and the matrix is aligned with the entries. N-grams have few
    distinct values, so these are dictionary-encoded per shard and an entry's low bits index the matrix: eight bytes
    encode an n-gram and all its counts.

    ``is_shipped`` means that Spark copies the folders to each executor, because they cannot be memory-mapped in place.
    """

    uri: str
    shards: int
    shard_bits: int
    is_shipped: bool
    mapped: dict[tuple[str, int], MappedFile] = field(default_factory=dict, repr=False)

    @property
    def files(self) -> int:
        """The number of files per table."""
        return (self.shards - 1 >> self.shard_bits) + 1

    @contextmanager
    def writing(self, table_name: str, file_index: int) -> Iterator[ShardWriter]:
        """Yield a writer to call with the keys and values of each of the file's shards, in order.

        The write is atomic and idempotent: a retried task produces the same bytes.
        """
        shard_metadata, matrices = [], []

        def add_shard(keys: list[np.ndarray], values: list[np.ndarray]) -> None:
            hashes = self._placed(hash_columns(keys), np.uint64(len(shard_metadata)))
            mask = np.uint64(0)
            if table_name == VOCABULARY_TABLE:
                value_indices = np.argsort(hashes)
                entries = hashes[value_indices]
            else:
                _, value_indices, pointers = distinct(hash_columns(values))
                mask = np.uint64((1 << max(len(value_indices) - 1, 0).bit_length()) - 1)
                entries = np.sort(hashes & ~mask | pointers.astype(np.uint64))
            first_column = (
                shard_metadata[-1][1] + matrices[-1].shape[1] if matrices else 0
            )
            shard_metadata.append(
                (file.tell() // entries.itemsize, first_column, int(mask))
            )
            matrices.append(np.array([column[value_indices] for column in values]))
            file.write(entries.tobytes())

        file_system, folder = FileSystem.from_uri(
            self.folder(table_name).replace("s3a://", "s3://", 1)
        )
        file_system.create_dir(folder)
        temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            yield add_shard
            trailer = file.tell().to_bytes(_TRAILER_BYTES)
            for array in (
                np.array(shard_metadata, np.int64).T.copy(),
                np.hstack(matrices),
            ):
                pa.ipc.write_tensor(pa.Tensor.from_numpy(array), file)
            file.write(trailer)
        file_system.move(temp_path, f"{folder}/{file_index}.arrays")

    def folder(self, table_name: str) -> str:
        """Return a table's folder URI. Its basename is unique across models, as ``SparkContext.addFile`` requires."""
        return f"{self.uri}-{table_name}"

    def arrays(self, table_name: str, file_index: int) -> MappedFile:
        """Memory-map and cache one of a table's files. Workers on the same machine share the mapped pages."""
        if (table_name, file_index) not in self.mapped:
            uri = self.folder(table_name)
            folder = (
                SparkFiles.get(uri.rpartition("/")[2])
                if self.is_shipped
                else FileSystem.from_uri(uri)[1]
            )
            with pa.memory_map(f"{folder}/{file_index}.arrays") as file:
                entry_bytes = int.from_bytes(
                    file.read_at(_TRAILER_BYTES, file.size() - _TRAILER_BYTES)
                )
                entries = np.frombuffer(file.read_buffer(entry_bytes), np.uint64)
                shard_metadata = pa.ipc.read_tensor(file).to_numpy()
                matrix = pa.ipc.read_tensor(file).to_numpy()
            self.mapped[table_name, file_index] = MappedFile(
                entries, *shard_metadata, matrix
            )
        return self.mapped[table_name, file_index]

    def first_values(self, table_name: str, shard: int) -> np.ndarray:
        """Return the first value (the adjusted count) of every n-gram in a shard."""
        file_index, local_shard = divmod(shard, 1 << self.shard_bits)
        file = self.arrays(table_name, file_index)
        start, end = np.append(file.first_entries, len(file.entries))[
            local_shard : local_shard + 2
        ]
        pointers = (
            file.entries[start:end].view(np.int64) & file.pointer_masks[local_shard]
        )
        return file.matrix[0, file.first_columns[local_shard] + pointers]

    def lookup(self, table_name: str, keys: list[np.ndarray]) -> np.ndarray:
        """Return a column of values for each row of keys, with zeros for missing keys. Each file is searched once."""
        unique_hashes, unique_indices, inverse = distinct(hash_columns(keys))
        shard_ids = assign_shards(
            [key.take(unique_indices) for key in keys], self.shards
        )
        shard_order = np.argsort(shard_ids, kind="stable")
        positions = np.empty(len(unique_hashes), np.int64)
        positions[shard_order] = np.arange(len(unique_hashes))
        file_groups = np.split(
            shard_order,
            run_offsets(shard_ids.take(shard_order) >> self.shard_bits)[1:-1],
        )
        values = np.hstack(
            [
                self._search(
                    table_name, shard_ids.take(group), unique_hashes.take(group)
                )
                for group in file_groups
            ]
        )
        return values.take(positions.take(inverse), axis=1)

    def _search(
        self, table_name: str, shard_ids: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Look up hashes whose shards are all in the same file."""
        file = self.arrays(table_name, int(shard_ids[0]) >> self.shard_bits)
        if not len(file.entries):
            return np.zeros((len(file.matrix), len(hashes)), np.uint8)
        local_shards = shard_ids & np.int64((1 << self.shard_bits) - 1)
        hashes = self._placed(hashes, local_shards.view(np.uint64))
        masks = file.pointer_masks.take(local_shards).view(np.uint64)
        positions = np.searchsorted(file.entries, hashes & ~masks)
        candidates = file.entries.take(positions, mode="clip")
        pointers = (
            positions
            if table_name == VOCABULARY_TABLE
            else file.first_columns.take(local_shards)
            + (candidates & masks).view(np.int64)
        )
        return file.matrix.take(pointers, axis=1, mode="clip") * (
            candidates ^ hashes <= masks
        )

    def _placed(
        self, hashes: np.ndarray, local_shards: np.ndarray | np.uint64
    ) -> np.ndarray:
        return (
            hashes >> self.shard_bits | local_shards << 64 - self.shard_bits
            if self.shard_bits
            else hashes
        )
