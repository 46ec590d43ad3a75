"""A commit log of numbered JSON entries in a directory, used to order commits from independent writers."""

import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rulescreen.sources import folders


class WriteConflict(RuntimeError):
    """A write was not committed because a concurrent writer changed the state it depended on."""


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of immutable entries, numbered consecutively from 0."""

    spark: SparkSession
    folder: str

    def size(self) -> int:
        """Return the number of entries, using exponential search to avoid listing the directory."""
        upper_bound = 1
        while self._has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda version: not self._has(version),
        )

    def read(self, version: int) -> dict:
        """Read the entry for the given version."""
        return json.loads(folders.read_small_file(self.spark, self._path(version)))

    def publish(self, version: int, entry: dict) -> None:
        """Append the next entry. If writers race for the same version, all but one get a ``FileExistsError``."""
        folders.create_file_atomically(
            self.spark, self._path(version), json.dumps(entry)
        )

    def _has(self, version: int) -> bool:
        return folders.exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
