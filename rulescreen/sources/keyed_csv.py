"""Read and write directories with one CSV file per key (e.g. ticker), laid out as ``<key>=<name>/part-*.csv``."""

import os
import re
from collections.abc import Iterator, Mapping
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.functions.text import decode_partition_value, encode_partition_value
from rulescreen.session import as_table
from rulescreen.sources import disposal, mounted
from rulescreen.sources.mounted import allocate_task_slots, get_slot_file_name

# Spark's partition name for empty or null values, and the characters it escapes in all other partition values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = re.compile(r"""["#%'*/:=?\\{\[\]^]""")


def read_csv_per_key(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Return one row per file with its partition ``key`` and ``csv_text``."""
    local_path = mounted.get_local_path(spark, folder)
    prefix = f"{key}="

    def read_partition(partition: str) -> Iterator[tuple[bytes, str | None]]:
        value = unquote(partition.removeprefix(prefix))
        for name in filter(_is_data_file, os.listdir(local_path / partition)):
            yield (local_path / partition / name).read_bytes(), (
                None if value == _HIVE_DEFAULT_PARTITION else value
            )

    if local_path:
        partitions = sorted(
            name for name in os.listdir(local_path) if name.startswith(prefix)
        )
        files_df = mounted.read_in_tasks(
            spark, partitions, read_partition, f"value binary, {key} string"
        )
    else:
        files_df = spark.read.schema(f"value string, {key} string").text(
            folder, wholetext=True, pathGlobFilter="*.csv"
        )
    return files_df.select(
        *aliased_exprs(**{key: decode_partition_value(key)}, csv_text="string(value)")
    )


def write_csv_per_key(
    df: DataFrame, folder: str, key: str, columns: Mapping[str, str]
) -> None:
    """Overwrite the file for each key in ``df`` with the given ``columns``, sorted by ascending ``trade_date``.

    All rows for a key must be in one partition. Each file is written atomically, and other keys' files are untouched.
    """
    sorted_df = df.withColumn(
        key, F.expr(encode_partition_value(key))
    ).sortWithinPartitions(key, "trade_date")
    (
        sorted_df.selectExpr(
            key, *[f"{expr} AS `{name}`" for name, expr in columns.items()]
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .csv(folder, header=True)
    )


def write_unquoted_csv_per_key(
    df: DataFrame, folder: str, key: str, columns: Mapping[str, str]
) -> None:
    """Like ``write_csv_per_key``, for values that need no quoting. In a ``mounted`` directory, tasks do the file I/O.

    All files are staged before any is replaced. Other contents of a key's partition are archived (see ``disposal``).
    """
    spark = df.sparkSession
    if not (local_path := mounted.get_local_path(spark, folder)):
        write_csv_per_key(df, folder, key, columns)
        return
    write_id = disposal.new_write_id()
    header = f"{','.join(columns)}\n".encode()
    staging_dir = local_path / f"_{write_id}"
    archive_dir = local_path / disposal.ARCHIVE_DIR / write_id
    archived_suffix = disposal.ARCHIVED_SUFFIX

    def commit_file(staged_path: Path, value: str) -> None:
        partition_dir = (
            local_path
            / f"{key}={_ESCAPED_CHARS_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value or _HIVE_DEFAULT_PARTITION)}"
        )
        partition_dir.mkdir(exist_ok=True)
        existing_names = os.listdir(partition_dir)
        new_name = f"part-{write_id}.csv"
        old_name = min(filter(_is_data_file, existing_names), default=new_name)
        for name in set(existing_names) - {old_name}:
            (archive_dir / partition_dir.name).mkdir(parents=True, exist_ok=True)
            (partition_dir / name).rename(
                archive_dir / partition_dir.name / f"{name}{archived_suffix}"
            )
        # Overwrite the old file before renaming it, so the partition always holds exactly one complete file.
        staged_path.replace(partition_dir / old_name).replace(partition_dir / new_name)

    fields_sql = ", ".join(f"coalesce(string({expr}), '')" for expr in columns.values())
    line_exprs = aliased_exprs(
        name=f"coalesce({key}, '')", line=rf"concat(concat_ws(',', {fields_sql}), '\n')"
    )
    lines_df = df.sortWithinPartitions(key, "trade_date").select(*line_exprs)
    try:
        mounted.create_staging_dir(staging_dir)
        staged_df = lines_df.mapInArrow(
            lambda batches: _stage_lines(batches, staging_dir, header),
            "name string, slot bigint",
        )
        mounted.commit_staged_files(
            as_table(
                staged_df.select(
                    "slot", *aliased_exprs(file_name=encode_partition_value("name"))
                )
            ),
            staging_dir,
            commit_file,
        )
    finally:
        disposal.dispose(spark, folder, staging_dir.name, write_id)


def _stage_lines(
    batches: Iterator[pa.RecordBatch], staging_dir: Path, header: bytes
) -> Iterator[pa.RecordBatch]:
    """Write one staged file per ``name``. The lines for a name may span multiple batches."""
    free_slots = allocate_task_slots(staging_dir)
    slots_by_name = {}
    for batch in batches:
        runs = pc.run_end_encode(batch["name"])
        chunks = pc.binary_join(
            pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["line"]), ""
        )
        for name, chunk in zip(runs.values.to_pylist(), chunks):
            if is_new := name not in slots_by_name:
                slots_by_name[name] = next(free_slots)
            with open(
                staging_dir / get_slot_file_name(slots_by_name[name]), "ab"
            ) as file:
                file.writelines([header if is_new else b"", chunk.as_buffer()])
    if slots_by_name:
        yield pa.record_batch(
            {"name": list(slots_by_name), "slot": list(slots_by_name.values())}
        )


def _is_data_file(name: str) -> bool:
    return name.endswith(".csv") and not name.startswith(("_", "."))
