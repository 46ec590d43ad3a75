"""File and directory utilities built on the Hadoop FileSystem API."""

import os
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from datetime import timedelta
from itertools import batched
from typing import NamedTuple, TypeVar

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that round-trip any string. A non-empty null marker lets the reader
# distinguish a quoted empty string from a null.
LOSSLESS_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LOSSLESS_CSV_READ_OPTIONS = {
    **LOSSLESS_CSV_WRITE_OPTIONS,
    "multiLine": True,
    "nullValue": "\0",
}
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_CONCURRENT_CALLS, _CALLS_PER_BATCH = 16, 1024

Item = TypeVar("Item")


class DiskUsage(NamedTuple):
    """The file count and total size under a path."""

    files: int
    bytes: int


def is_parquet_table(path: str) -> bool:
    """Return whether the path refers to a Parquet table rather than an input in its native format."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.from_json(F.lit("{}"), schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way in every process."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path to its physical location, following any mount points."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.resolvePath(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a directory's immediate children, or nothing if it does not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Like ``list_child_names``, but exclude the hidden entries that Spark readers skip."""
    return (
        name
        for name in list_child_names(spark, folder)
        if not name.startswith(("_", "."))
    )


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to ``folder``."""
    escaped_dir = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in folder
    )
    file_system, hadoop_path = get_fs_and_path(spark, f"{escaped_dir}/{pattern}")
    paths = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def list_files_recursive(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield file paths relative to ``folder``, or nothing if it is missing or not a directory."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    for status in (
        file_system.listStatus(hadoop_path)
        if file_system.isDirectory(hadoop_path)
        else ()
    ):
        name = status.getPath().getName()
        if status.isDirectory():
            yield from (
                f"{name}/{relative_path}"
                for relative_path in list_files_recursive(spark, f"{folder}/{name}")
            )
        else:
            yield name


def list_names_older_than(
    spark: SparkSession, folder: str, age: timedelta
) -> list[str]:
    """Return the names of immediate children last modified at least ``age`` ago."""
    (file_system, hadoop_path), cutoff_ms = get_fs_and_path(spark, folder), 1000 * (
        time.time() - age.total_seconds()
    )
    children = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [
        status.getPath().getName()
        for status in children
        if not age or status.getModificationTime() <= cutoff_ms
    ]


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the file count and total size at or under a path, or zeros if it does not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    try:
        summary = file_system.getContentSummary(hadoop_path)
    except Py4JJavaError:
        if file_system.exists(hadoop_path):
            raise
        return DiskUsage(0, 0)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def count_input_files(rows: DataFrame) -> int:
    """Return the length of ``rows.inputFiles()`` without fetching each name from the JVM."""
    return len(rows._jdf.inputFiles())


def list_partition_numbers(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the integer values of the ``column=N`` partitions in ascending order."""
    prefix = f"{column}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in list_child_names(spark, folder)
        if name.startswith(prefix)
    )


def get_next_partition_path(spark: SparkSession, folder: str, column: str) -> str:
    """Return the path of the next ``column=N`` partition, where N is the highest existing value plus one."""
    return f"{folder}/{column}={max(list_partition_numbers(spark, folder, column), default=0) + 1}"


def is_partitioned_by(spark: SparkSession, folder: str, column: str) -> bool:
    """Return whether the first visible entry is a ``column=value`` partition, or True if there are none."""
    return next(list_visible_names(spark, folder), f"{column}=").startswith(
        f"{column}="
    )


def require_only_partitions(spark: SparkSession, folder: str, column: str) -> None:
    """Raise ``ValueError`` if the output directory has visible entries other than ``column=value`` partitions."""
    for name in list_visible_names(spark, folder):
        if not name.startswith(f"{column}="):
            raise ValueError(
                f"{folder} is not a store that can be written: it holds {name}."
            )


def ensure_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(
    spark: SparkSession, source: str, target: str, missing_ok: bool = False
) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (file_system, source_path), (_, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    try:
        if file_system.exists(target_path) or not file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"Could not move {source} to {target}.")
    except (OSError, Py4JJavaError):
        if not missing_ok or file_system.exists(source_path):
            raise


def move_over(
    spark: SparkSession, file_system: JavaObject, source: JavaObject, target: JavaObject
) -> None:
    """Move a file, overwriting ``target`` if it exists. Takes the Hadoop objects returned by ``get_fs_and_path``."""
    with suppress(Py4JJavaError):
        if file_system.rename(source, target):
            return
    option_type = get_hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(option_type, 1)
    options[0] = option_type.OVERWRITE
    get_hadoop_class(spark, "fs.FileUtil").rename(file_system, source, target, options)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path, which may be on another file system."""
    (source_fs, source_path), (target_fs, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    get_hadoop_class(spark, "fs.FileUtil").copy(
        source_fs, source_path, target_fs, target_path, False, source_fs.getConf()
    )


def for_each_concurrently(func: Callable[[Item], None], items: Iterable[Item]) -> None:
    """Run a file system operation on each item in a thread pool, batching the items to limit memory use."""
    with ThreadPoolExecutor(_CONCURRENT_CALLS) as pool:
        for batch in batched(items, _CALLS_PER_BATCH):
            list(pool.map(func, batch))


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it exists, even if it was created concurrently.

    This relies on rename failing when the target exists, as it does in HDFS. On a mounted file system, rename would
    overwrite the target, so a hard link is used instead.
    """
    (file_system, hadoop_path), (_, temp_path) = get_fs_and_path(
        spark, path
    ), get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    try:
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        resolved_uri = file_system.resolvePath(temp_path).toUri()
        if resolved_uri.getScheme() == "file":
            os.link(
                resolved_uri.getPath(),
                os.path.join(
                    os.path.dirname(resolved_uri.getPath()), hadoop_path.getName()
                ),
            )
        elif not file_system.rename(temp_path, hadoop_path):
            raise (
                FileExistsError(path)
                if file_system.exists(hadoop_path)
                else OSError(f"Could not create {path}.")
            )
    finally:
        file_system.delete(temp_path, False)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a text file on the driver without launching a Spark job."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def get_fs_and_path(
    spark: SparkSession, path: str, settings: Mapping[str, str] | None = None
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session config plus any overrides."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for key, value in (settings or {}).items():
        hadoop_conf.set(key, value)
    hadoop_path = get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    """Return a Py4J reference to the Java class ``org.apache.hadoop.<name>``."""
    return JavaClass(
        f"org.apache.hadoop.{name}", spark.sparkContext._gateway._gateway_client
    )
