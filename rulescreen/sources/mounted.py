"""Direct I/O for many small files on a mounted file system that every task can access.

On such file systems, the Hadoop client may spawn a process to set permissions on each new file and directory, and the
job commit then moves them sequentially on the driver. With one file per ticker or rule, that overhead far exceeds the
cost of writing the data.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rulescreen.session import as_table, get_parallelism
from rulescreen.sources import folders

# The staging subdirectory that tasks write to directly.
BY_TASKS = "by_tasks"

_MIN_TASK_FILES, _MAX_TASK_FILES = 16, 1_000
_SLOT_BITS = 32


def get_local_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local path, or ``None`` if it is only accessible through Hadoop. The path need not exist."""
    file_system, hadoop_path = folders.get_fs_and_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def read_in_tasks(
    spark: SparkSession,
    names: Sequence[str],
    read_rows: Callable[[str], Iterable],
    schema: str,
) -> DataFrame:
    """Run ``read_rows`` for each name on the executors. Names are assigned round-robin to limit skew from large files.

    Using an RDD stops Spark from estimating the result size from the names, which would cause it to broadcast the rows.
    """
    num_tasks = max(
        1,
        min(len(names) // _MIN_TASK_FILES, get_parallelism(spark)),
        math.ceil(len(names) / _MAX_TASK_FILES),
    )
    name_groups_rdd = spark.sparkContext.parallelize(
        [names[i::num_tasks] for i in range(num_tasks)], num_tasks
    )
    rows_rdd = name_groups_rdd.flatMap(
        lambda group: (row for name in group for row in read_rows(name))
    )
    return spark.createDataFrame(rows_rdd, schema, verifySchema=False)


def get_slot_file_name(slot: int) -> str:
    """Return the file path for a slot (a staged file's ID), relative to the staging directory."""
    return f"{BY_TASKS}/{slot >> _SLOT_BITS}/{slot}"


def create_staging_dir(staging_dir: Path) -> None:
    """Create a staging directory. Only the driver does this, so a zombie task from a failed job cannot recreate it."""
    (staging_dir / BY_TASKS).mkdir(parents=True)


def allocate_task_slots(staging_dir: Path) -> Iterator[int]:
    """Yield slot numbers for staged files, unique to the current task attempt."""
    first_slot = TaskContext.get().taskAttemptId() << _SLOT_BITS
    (staging_dir / get_slot_file_name(first_slot)).parent.mkdir()
    yield from count(first_slot)


def stage_files(files_df: DataFrame, staging_dir: Path) -> DataFrame:
    """Stage each binary ``content`` as it is computed, and return the rows with ``slot`` in place of ``content``."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_slots = allocate_task_slots(staging_dir)
        for batch in batches:
            slots = [next(free_slots) for _ in range(batch.num_rows)]
            for slot, content in zip(slots, batch["content"]):
                (staging_dir / get_slot_file_name(slot)).write_bytes(
                    content.as_buffer()
                )
            yield batch.append_column("slot", pa.array(slots, pa.int64())).drop_columns(
                "content"
            )

    create_staging_dir(staging_dir)
    return as_table(
        files_df.mapInArrow(
            write_batches,
            StructType([*files_df.drop("content").schema]).add("slot", "long"),
        )
    )


def commit_staged_files(
    staged_df: DataFrame, staging_dir: Path, commit_file: Callable[[Path, str], object]
) -> None:
    """Run ``commit_file`` in tasks for each staged file and its ``file_name``, skipping files already committed."""

    def commit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slot, name in zip(
                batch["slot"].to_pylist(), batch["file_name"].to_pylist()
            ):
                if (staged_path := staging_dir / get_slot_file_name(slot)).exists():
                    commit_file(staged_path, name)
                elif not staged_path.parent.exists():
                    raise FileNotFoundError(
                        f"{staged_path.parent} is gone, or not shared by all executors."
                    )
            yield pa.record_batch({"files": [batch.num_rows]})

    staged_df.select("slot", "file_name").mapInArrow(
        commit_batches, "files bigint"
    ).collect()
