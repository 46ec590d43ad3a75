"""Cleanup of obsolete files in a store or published directory.

Only files written by the current run are deleted. Files from earlier runs are kept indefinitely in an archive that
Parquet and CSV readers skip, so anything removed because of a wrong file list or path can be restored.
"""

import uuid

from pyspark.sql import SparkSession

from rulescreen.sources import folders

ARCHIVE_DIR = "_archive"
# Hides archived files even from readers that recursively glob for ``*.parquet``.
ARCHIVED_SUFFIX = ".archived"

_own_marks: set[str] = set()


def new_write_id() -> str:
    """Generate a unique write ID and register it as belonging to the current run."""
    _own_marks.add(write_id := uuid.uuid4().hex)
    return write_id


def dispose(
    spark: SparkSession,
    folder: str,
    name: str,
    mark: str | None,
    archive: str | None = None,
) -> None:
    """Delete ``folder/name`` if ``mark`` is a write ID from the current run; otherwise archive it.

    A missing path is ignored. ``archive`` defaults to ``ARCHIVE_DIR`` under ``folder``.
    """
    if {"", ".", ".."} & set(name.split("/")):
        raise ValueError(f"{name!r} does not lie inside {folder}.")
    path = f"{folder}/{name}"
    file_system, hadoop_path = folders.get_fs_and_path(spark, path)
    if mark in _own_marks:
        file_system.delete(hadoop_path, True)
    elif file_system.exists(hadoop_path):
        archive = archive or f"{folder}/{ARCHIVE_DIR}"
        target = f"{archive}/{name}{ARCHIVED_SUFFIX}"
        if folders.exists(spark, target):
            target = f"{archive}/{uuid.uuid4().hex}/{name}{ARCHIVED_SUFFIX}"
        folders.ensure_dir(spark, target.rpartition("/")[0])
        folders.move(spark, path, target, missing_ok=True)
        nested_files = [
            f"{target}/{relative_path}"
            for relative_path in folders.list_files_recursive(spark, target)
        ]
        folders.for_each_concurrently(
            lambda file: folders.move(
                spark, file, file + ARCHIVED_SUFFIX, missing_ok=True
            ),
            nested_files,
        )
