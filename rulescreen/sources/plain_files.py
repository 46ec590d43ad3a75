"""Read and write explicitly named files in a flat directory, the layout that non-Spark tools expect.

Spark's writer generates its own file names, so tasks stage each file in a separate hidden partition and the files are
then renamed into place. This uses Spark's Hadoop file system, with its mounts and credentials. When tasks have direct
access to the directory (see ``mounted``), they write, rename and read the files without Hadoop.
"""

import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rulescreen.functions.sql import aliased_exprs
from rulescreen.session import (
    as_table,
    materialize,
    new_scratch_dir,
    repartition_by_keys,
)
from rulescreen.sources import disposal, folders, mounted
from rulescreen.sources.journal import CommitLog, WriteConflict

_MAX_FILE_NAME_BYTES = 200
# Up to this many files, renaming on the driver is faster than launching a Spark job.
_FILE_COUNT_THRESHOLD = 32
_RECORDS_PER_BATCH = 10_000
_MANIFEST_SCHEMA = "file_name string, mark string, slot bigint, is_dropped boolean"
# Prevent Hadoop from writing a hidden checksum file next to every file on a mounted file system.
_NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def is_valid_file_name(name_expr: str) -> str:
    """Build a SQL predicate: the name is non-empty, not too long, and has no slashes, colons or control characters."""
    return rf"(octet_length({name_expr}) BETWEEN 1 AND {_MAX_FILE_NAME_BYTES} AND NOT {name_expr} RLIKE r'[/:\p{{Cc}}]')"


def write_files(files: DataFrame, folder: str, ending: str = "\n") -> DataFrame:
    """Create or overwrite each distinct ``file_name`` with its ``content``, and return the rows without ``content``.

    Each file is written atomically, and other files are untouched. Each ``content`` must end with ``ending``, because
    Spark's text writer always appends a line separator.
    """
    spark = files.sparkSession
    write_id = disposal.new_write_id()
    try:
        staged_df = _stage_files(files, f"{folder}/_{write_id}", ending)
        _commit_staged_files(staged_df, f"{folder}/_{write_id}", folder)
    finally:
        disposal.dispose(spark, folder, f"_{write_id}", write_id)
    return staged_df.drop("slot")


@dataclass(frozen=True)
class FileSet:
    """A set of files that a job commits together to a directory, which may also contain unrelated files.

    Each write is fully staged, then committed with a single commit log entry. A failure before the commit changes
    nothing; after it, the next use of the set completes the write. Files are only removed if the set wrote them or is
    explicitly asked to drop them. Metadata and the archive are stored in the sibling directory ``_<name>.records``.
    """

    spark: SparkSession
    folder: str
    ending: str = "\n"

    def replace(
        self, files: DataFrame, also_dropped: DataFrame | None = None
    ) -> DataFrame:
        """Like ``write_files``, but also drop the set's other files and any other ``file_name`` in ``also_dropped``."""
        existing_df = self._members().select("file_name")
        return self.update(
            files,
            (
                existing_df
                if also_dropped is None
                else existing_df.union(also_dropped.select("file_name"))
            ),
        )

    def update(self, files: DataFrame, dropped: DataFrame) -> DataFrame:
        """Create or overwrite ``files``, drop any other ``file_name`` in ``dropped``, and keep the rest."""
        version = self._journal.size()
        write_id = disposal.new_write_id()
        self.finish()
        try:
            staged_df = _stage_files(
                files, f"{self._records}/{write_id}/files", self.ending
            )
            self._next_roster(staged_df, dropped, write_id).write.parquet(
                f"{self._records}/{write_id}/roster"
            )
        except BaseException:
            disposal.dispose(self.spark, self._records, write_id, write_id)
            raise
        try:
            self._journal.publish(version, {"mark": write_id})
        except FileExistsError as exc:
            disposal.dispose(self.spark, self._records, write_id, write_id)
            raise WriteConflict(
                f"Another job has published to {self.folder} meanwhile."
            ) from exc
        self.finish()
        return staged_df.drop("slot")

    def finish(self) -> None:
        """Finish applying the latest commit if it is incomplete. Every step is idempotent."""
        write_id = self._latest_mark()
        commit_dir = f"{self._records}/{write_id}"
        if write_id is None or folders.exists(self.spark, f"{commit_dir}/done"):
            return
        manifest_df = self._roster(write_id)
        archive_dir = f"{self._records}/{disposal.ARCHIVE_DIR}/{write_id}"
        _commit_staged_files(
            manifest_df.where("slot IS NOT NULL"), f"{commit_dir}/files", self.folder
        )
        dropped_rows = (
            manifest_df.where("is_dropped")
            .select("file_name", "mark")
            .toLocalIterator(prefetchPartitions=True)
        )
        folders.for_each_concurrently(
            lambda row: disposal.dispose(self.spark, self.folder, *row, archive_dir),
            dropped_rows,
        )
        folders.ensure_dir(self.spark, f"{commit_dir}/done")
        disposal.dispose(self.spark, commit_dir, "files", write_id, archive_dir)

    @cached_property
    def _records(self) -> str:
        """The metadata directory: a sibling if one can be created, else a hidden subdirectory (e.g. at a mount root)."""
        parent, separator, name = self.folder.rstrip("/").rpartition("/")
        sibling_dir = f"{parent}{separator}_{name}.records"
        nested_dir = f"{self.folder}/_records"
        with suppress(Py4JJavaError):
            if name not in (".", "..") and not folders.exists(self.spark, nested_dir):
                folders.ensure_dir(self.spark, sibling_dir)
                if folders.exists(self.spark, sibling_dir):
                    return sibling_dir
        return nested_dir

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self._records}/journal")

    def _latest_mark(self) -> str | None:
        return (
            self._journal.read(num_commits - 1)["mark"]
            if (num_commits := self._journal.size())
            else None
        )

    def _roster(self, write_id: str) -> DataFrame:
        return folders.read_table(
            self.spark, f"{self._records}/{write_id}/roster", _MANIFEST_SCHEMA
        )

    def _members(self) -> DataFrame:
        """Return each current ``file_name`` with the ID of the write that produced it (``mark``)."""
        manifest_df = (
            self._roster(write_id)
            if (write_id := self._latest_mark())
            else folders.empty_table(self.spark, _MANIFEST_SCHEMA)
        )
        return manifest_df.where("NOT is_dropped").select("file_name", "mark")

    def _next_roster(
        self, staged_df: DataFrame, dropped: DataFrame, write_id: str
    ) -> DataFrame:
        entries_df = self._members().unionByName(
            staged_df.select("file_name", "slot"), allowMissingColumns=True
        )
        entries_df = entries_df.unionByName(
            dropped.selectExpr("file_name", "true AS goes"), allowMissingColumns=True
        )
        agg_exprs = aliased_exprs(
            mark=f"if(count(slot) > 0, '{write_id}', max(mark))",
            slot="max(slot)",
            is_dropped="count(slot) = 0 AND count(goes) > 0",
        )
        return entries_df.groupBy("file_name").agg(*agg_exprs)


def read_files(
    spark: SparkSession, folder: str, suffix: str, with_hidden: bool = False
) -> DataFrame:
    """Return the ``file_name`` and binary ``content`` of each non-empty file whose name ends with ``suffix``.

    Spark skips names that start with a dot or underscore, such as index tickers. ``with_hidden`` reads those few files
    from copies in the shared scratch directory. If ``folder`` is flat and ``mounted``, it instead has tasks read all
    files directly.
    """

    def read_with_spark(path: str, prefix: str = "") -> DataFrame:
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", f"*{suffix}")
            .load(path)
            .where("length > 0")
        )
        return files_df.select(
            *aliased_exprs(
                file_name=f"substr(substring_index(path, '/', -1), {len(prefix) + 1})"
            ),
            "content",
        )

    def read_local_file(name: str) -> list[tuple[str, bytes]]:
        return (
            [(name, content)] if (content := (local_path / name).read_bytes()) else []
        )

    if (
        with_hidden
        and (local_path := mounted.get_local_path(spark, folder))
        and local_path.is_dir()
    ):
        entries = list(os.scandir(local_path))
        if all(
            entry.is_file() or entry.name.startswith(("_", ".")) for entry in entries
        ):
            matching_names = sorted(
                entry.name
                for entry in entries
                if entry.is_file() and entry.name.endswith(suffix)
            )
            return mounted.read_in_tasks(
                spark,
                matching_names,
                read_local_file,
                "file_name string, content binary",
            )
    visible_df = read_with_spark(folder)
    if not with_hidden or not (
        hidden_names := folders.glob_relative_paths(spark, folder, f"[._]*{suffix}")
    ):
        return visible_df
    scratch_dir = new_scratch_dir(spark, "hidden-files")
    prefix = "copy"
    folders.for_each_concurrently(
        lambda name: folders.copy(
            spark, f"{folder}/{name}", f"{scratch_dir}/{prefix}{name}"
        ),
        hidden_names,
    )
    return visible_df.unionByName(read_with_spark(scratch_dir, prefix))


def summarize_files(
    files: DataFrame, folder: str, summarize: Callable[[bytes], list[dict]], schema: str
) -> DataFrame:
    """Apply ``summarize`` to each row's CSV ``file_name``, emitting the input row plus each record of ``schema``."""
    result_schema = StructType([*files.schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(result_schema)
    local_path = mounted.get_local_path(files.sparkSession, folder)

    def iter_contents(batch: pa.RecordBatch) -> Iterator[tuple[dict, bytes]]:
        if not local_path:
            return zip(
                batch.drop_columns("content").to_pylist(),
                (content.as_py() for content in batch["content"]),
            )
        rows_with_paths = (
            (row, local_path / row["file_name"]) for row in batch.to_pylist()
        )
        return (
            (row, content)
            for row, file in rows_with_paths
            if file.is_file() and (content := file.read_bytes())
        )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            row | summary
            for batch in batches
            for row, content in iter_contents(batch)
            for summary in summarize(content)
        )
        for chunk in batched(records, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    if local_path:
        return repartition_by_keys(files, "file_name").mapInArrow(
            summarize_batches, result_schema
        )
    contents_df = read_files(files.sparkSession, folder, ".csv", with_hidden=True)
    return contents_df.join(files, "file_name").mapInArrow(
        summarize_batches, result_schema
    )


def _stage_files(files: DataFrame, staging_dir: str, ending: str) -> DataFrame:
    """Stage each ``content`` as a numbered file, and return the rows with that ``slot`` in place of ``content``."""
    content_expr = "binary(content)"
    ending_literal = f"X'{ending.encode().hex()}'"

    def with_validation(expr: str) -> str:
        return f"""CASE WHEN file_name IS NULL OR file_name RLIKE '[/:]|^[.]*$'
            THEN raise_error('A file name is unusable.')
            WHEN endswith({content_expr}, {ending_literal}) THEN {expr}
            ELSE raise_error(concat(file_name, ' lacks the expected ending.')) END"""

    if local_path := mounted.get_local_path(files.sparkSession, staging_dir):
        return mounted.stage_files(
            files.withColumn("content", F.expr(with_validation(content_expr))),
            local_path,
        )
    numbered_df = materialize(files.withColumn("slot", F.monotonically_increasing_id()))
    body_expr = with_validation(
        f"substr({content_expr}, 1, length({content_expr}) - length({ending_literal}))"
    )
    writer = numbered_df.select(
        "slot", *aliased_exprs(value=f"string({body_expr})")
    ).write.partitionBy("slot")
    writer.options(**_NO_CHECKSUM_CONF).text(
        staging_dir, compression="none", lineSep=ending
    )
    return as_table(numbered_df.drop("content"))


def _commit_staged_files(staged_df: DataFrame, staging_dir: str, folder: str) -> None:
    """Rename any remaining staged files into place. The driver fetches at most their names, one batch at a time."""
    spark = staged_df.sparkSession
    names_df = staged_df.select("slot", "file_name")
    folders.ensure_dir(spark, folder)
    staged_directly = folders.exists(spark, f"{staging_dir}/{mounted.BY_TASKS}")
    staging_dir, folder = folders.resolve_path(
        spark, staging_dir
    ), folders.resolve_path(spark, folder)
    if (
        staged_directly
        and len(first_rows := names_df.take(_FILE_COUNT_THRESHOLD + 1))
        > _FILE_COUNT_THRESHOLD
    ):
        target_dir = mounted.get_local_path(spark, folder)
        mounted.commit_staged_files(
            names_df,
            mounted.get_local_path(spark, staging_dir),
            lambda staged_path, name: staged_path.replace(target_dir / name),
        )
        return
    file_system, _ = folders.get_fs_and_path(spark, folder, _NO_CHECKSUM_CONF)
    path_cls = folders.get_hadoop_class(spark, "fs.Path")
    part_file_filter = folders.get_hadoop_class(spark, "fs.GlobFilter")("part-*")

    def commit_file(row: Row) -> None:
        if staged_directly:
            staged_paths = filter(
                file_system.exists,
                [path_cls(f"{staging_dir}/{mounted.get_slot_file_name(row.slot)}")],
            )
        else:
            staged_paths = (
                status.getPath()
                for status in file_system.listStatus(
                    path_cls(f"{staging_dir}/slot={row.slot}"), part_file_filter
                )
            )
        for staged_path in staged_paths:
            folders.move_over(
                spark, file_system, staged_path, path_cls(f"{folder}/{row.file_name}")
            )

    folders.for_each_concurrently(
        commit_file,
        (
            first_rows
            if staged_directly
            else names_df.toLocalIterator(prefetchPartitions=True)
        ),
    )
