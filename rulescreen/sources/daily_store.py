"""The daily store: Parquet partitioned by year and month, and clustered by branch.

Each write goes to a staging directory, which is moved to ``commit=<write_id>`` when it is committed to the manifest
(see ``manifests``). Writes are therefore atomic and data files are immutable. The manifest records each file's branch
range, so reads by branch can skip files without partitioning by branch, which would produce tiny 21-row files.
"""

import logging
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, partial
from pathlib import Path

import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from rulescreen import schemas
from rulescreen.functions.dates import is_in_date_range
from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators.keyed import lookup
from rulescreen.session import as_table, with_session_conf
from rulescreen.sources import disposal, folders, mounted
from rulescreen.sources.journal import CommitLog, WriteConflict
from rulescreen.sources.manifests import (
    BranchRanges,
    Change,
    DataFile,
    Manifest,
    ManifestLog,
)

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 50_000_000
MAX_OVERLAP = 4
ABANDONED_WRITE_TIMEOUT = timedelta(hours=24)

_PARTITION_COLUMNS = ("year", "month")
_FILE_KEY_COLUMNS = ("commit", *_PARTITION_COLUMNS, "file_name")
_FILE_PATH_EXPR = (
    "concat('commit=', commit, '/year=', year, '/month=', month, '/', file_name)"
)
_YEAR_MONTH_EXPR = "year * 100 + month"
_MAX_YEAR_MONTH = "999912"
_LOG, _STAGED = "_log", "_staged"
_COMMIT_DIR_PATTERN = re.compile("commit=([0-9a-f]{32})")
_MONTH_PARTITION_PATTERN = re.compile("/year=([0-9]+)/month=([0-9]+)/")
_FILE_STATS_SCHEMA = "name string, month int, first_branch string, last_branch string, first_run_id long, last_run_id long"
_SECONDS_PER_DAY = 24 * 60 * 60
# Letting each task keep a writer open per month avoids Spark's sort before the write.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "1200"}


def read_branch_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read a pandas-written store partitioned by ``year=/month=/branch=``, assigning run ID 1.

    The unit of each ``date`` timestamp is inferred from its partition's month. The read fails if no unit matches.
    """
    schema = "date bigint, condition_met bigint, trade_returns_day double, year int, month int, branch string"
    candidate_days = ", ".join(
        f"floor((date div {10**precision}) / {_SECONDS_PER_DAY})"
        for precision in (0, 3, 6, 9)
    )
    month_start = "make_date(year, month, 1)"
    matching_day = f"get(filter(array({candidate_days}), day -> day BETWEEN unix_date({month_start}) AND unix_date(last_day({month_start}))), 0)"
    error_expr = "raise_error(concat_ws(' ', 'The timestamp', date, 'of', branch, 'is not in its month', year, month))"
    columns = aliased_exprs(
        trade_date=f"date_from_unix_date(int(coalesce({matching_day}, {error_expr})))",
        run_id="1L",
        condition_met="int(condition_met)",
    )
    return folders.read_table(spark, path, schema).select(
        "branch", *columns, "trade_returns_day"
    )


class _WriteCancelled(WriteConflict):
    """Raised when ``expire`` has cancelled a write as abandoned, so its files must be staged again."""


@dataclass(frozen=True)
class _StagedFiles:
    """Files that have been written but not yet committed."""

    folder: str
    files: list[DataFile]


@dataclass
class _SupersededRows:
    """The existing rows that a write replaces. Evaluated lazily, so nothing is computed for an empty store."""

    find_keys: Callable[[], DataFrame]

    @cached_property
    def keys(self) -> DataFrame:
        """Distinct branch or branch-month keys. ``since`` is the first date to replace; null means all dates."""
        return as_table(self.find_keys())

    def files_in(self, manifest: Manifest) -> set[str]:
        return self._ranges.files_in(manifest) if manifest.files else set()

    def mark(self, stored: DataFrame) -> DataFrame:
        joined_df = lookup(
            stored,
            self.keys.selectExpr("*", "true AS has_key"),
            self.keys.drop("since").columns,
            "left",
        )
        condition = "has_key IS NOT NULL AND (since IS NULL OR trade_date >= since)"
        return joined_df.select(*stored.columns, *aliased_exprs(is_outdated=condition))

    @cached_property
    def _ranges(self) -> BranchRanges:
        last_month = (
            _YEAR_MONTH_EXPR if "month" in self.keys.columns else _MAX_YEAR_MONTH
        )
        month_bounds = aliased_exprs(
            first_month="coalesce(year(since) * 100 + month(since), 0)",
            last_month=last_month,
        )
        return BranchRanges.covering(self.keys.select("branch", *month_bounds))


@dataclass(frozen=True)
class DailyStore:
    """A store at ``path`` with rows per branch, day and run.

    Writers use optimistic concurrency control. A write is retried if another writer changes the files it depends on,
    and raises ``WriteConflict`` once ``attempts`` is exhausted. Input that already has ``year`` and ``month`` columns
    is assumed to be clustered and is not shuffled or sorted again. Plain tables and directories that contain only
    ``year=/month=`` partitions are read-only.
    """

    spark: SparkSession
    path: str
    schema: str = schemas.DAILY_RETURNS_SCHEMA
    attempts: int = 10
    rows_per_file: int = MAX_ROWS_PER_FILE

    def read(
        self,
        span: tuple[date, date] | None = None,
        branches: DataFrame | None = None,
        run_id: int | None = None,
    ) -> DataFrame:
        """Read the store, optionally filtered by inclusive date range, a DataFrame of ``branch`` values and run ID.

        Files that cannot contain matching rows are skipped.
        """
        if branches is not None:
            branches = as_table(branches.select("branch").distinct())
        if folders.is_parquet_table(self.path):
            df = folders.read_table(self.spark, self.path, self.schema)
        else:
            month_bounds = [
                day.year * 100 + day.month for day in span or (date.min, date.max)
            ]
            df = self._open(*month_bounds, branches, run_id).drop(*_FILE_KEY_COLUMNS)
        if span:
            df = df.where(is_in_date_range("trade_date", *span))
        if run_id is not None:
            df = df.where(df.run_id == run_id)
        return df if branches is None else lookup(df, branches, ["branch"], "left_semi")

    def read_as_plain_parquet(self) -> DataFrame:
        """Read the directory as plain Parquet, ignoring the manifest. After ``expire``, the result matches ``read``."""
        return folders.read_table(self.spark, self.path, self.schema).drop(
            *_FILE_KEY_COLUMNS
        )

    def manifest(self) -> Manifest:
        """Return the latest manifest."""
        return self._log.latest()

    def is_new(self) -> bool:
        """Return True if no write has been committed yet."""
        return not self.manifest().is_written

    def next_run_id(self) -> int:
        """Allocate a run ID that is unique across writers and greater than all stored IDs."""
        self._require_writable()
        return self._log.update(
            lambda manifest: Change(last_run_id=manifest.last_run_id + 1)
        ).last_run_id

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire store with ``rows``."""
        self.rewrite(lambda: rows)

    def rewrite(self, compute_rows: Callable[[], DataFrame]) -> None:
        """Like ``replace``, but recompute the rows after a write conflict, as they may derive from the store itself."""

        def attempt() -> None:
            snapshot = self.manifest()
            with self._reading(set(snapshot.files)), self._staged(
                compute_rows()
            ) as staged:
                self._commit(
                    [staged],
                    snapshot.files,
                    still_holds=lambda latest: latest.files == snapshot.files,
                )

        self._retried(attempt, WriteConflict)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the store. Appends never conflict with other writes."""
        self._add(
            rows,
            lambda fresh: self._commit([fresh], (), still_holds=lambda latest: True),
        )

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``, replacing whole branch-months. Only files containing those branch-months are rewritten."""

        def get_merge_keys(fresh: _StagedFiles) -> DataFrame:
            branch_months_df = (
                self._scan_staged(fresh.folder)
                .select("branch", *_PARTITION_COLUMNS)
                .distinct()
            )
            return branch_months_df.select(
                "*", *aliased_exprs(since="make_date(year, month, 1)")
            )

        self._add(
            rows,
            lambda fresh: self._commit_over(
                _SupersededRows(lambda: get_merge_keys(fresh)), fresh
            ),
        )

    def replace_branches(self, branches: DataFrame, rows: DataFrame) -> None:
        """Overwrite each distinct ``branch`` in ``branches`` with ``rows``, which may have no rows for that branch.

        If ``branches`` has a ``changed_from`` column, rows before that date are preserved and files for earlier
        months are skipped. A null ``changed_from`` replaces the branch's full history.
        """
        since_expr = (
            "changed_from" if "changed_from" in branches.columns else "date(NULL)"
        )
        superseded = _SupersededRows(
            lambda: branches.select("branch", *aliased_exprs(since=since_expr))
        )
        self._add(rows, lambda fresh: self._commit_over(superseded, fresh))

    def recluster(self, max_overlap: int = MAX_OVERLAP) -> None:
        """Recluster months in which more than ``max_overlap`` files can contain one branch. The data is unchanged.

        Every append or merge adds files with overlapping branch ranges, which degrades data skipping over time.
        """

        def attempt() -> None:
            snapshot = self.manifest()
            if files_to_rewrite := set(snapshot.crowded_files(max_overlap)):
                with self._reading(files_to_rewrite), self._staged(
                    self._scan_live(snapshot, files_to_rewrite).drop(*_FILE_KEY_COLUMNS)
                ) as reclustered:
                    self._commit(
                        [reclustered],
                        files_to_rewrite,
                        still_holds=lambda latest: files_to_rewrite
                        <= latest.files.keys(),
                    )

        self._retried(attempt, WriteConflict)

    def expire(self, abandoned_after: timedelta = ABANDONED_WRITE_TIMEOUT) -> None:
        """Delete or archive the store's replaced and abandoned files (see ``disposal``), leaving all others untouched.

        A staged write is considered abandoned once it has been idle for ``abandoned_after``. Concurrent writers are
        safe: a write cancelled by mistake is retried. In-flight reads that depend on a replaced file will fail.
        """
        self._require_writable()
        visible_names = set(folders.list_visible_names(self.spark, self.path))
        stale_names = folders.list_names_older_than(
            self.spark, f"{self.path}/{_STAGED}", abandoned_after
        )
        stale_staging_dirs = set(filter(_COMMIT_DIR_PATTERN.fullmatch, stale_names))
        manifest = self._log.update(
            lambda latest: self._abandoned(visible_names, stale_staging_dirs, latest)
        )
        for commit_dir in stale_staging_dirs & manifest.cancelled:
            self._dispose(f"{_STAGED}/{commit_dir}")
        if not manifest.retired:
            return
        folders.for_each_concurrently(self._dispose, manifest.retired)
        for commit_dir in _get_commit_dirs(manifest.retired) - _get_commit_dirs(
            manifest.files
        ):
            if not folders.get_disk_usage(
                self.spark, f"{self.path}/{commit_dir}"
            ).files:
                self._dispose(commit_dir)
        self._log.update(lambda latest: Change(expired=sorted(manifest.retired)))

    @property
    def _log(self) -> ManifestLog:
        return ManifestLog(CommitLog(self.spark, f"{self.path}/{_LOG}"))

    def _open(
        self,
        first_month: int,
        last_month: int,
        branches: DataFrame | None,
        run_id: int | None,
    ) -> DataFrame:
        manifest = self.manifest()
        if not manifest.is_written:
            if any(
                name.startswith(("commit=", _LOG, _STAGED))
                for name in folders.list_child_names(self.spark, self.path)
            ):
                raise ValueError(f"No write to {self.path} has completed.")
            return self._scan(self.path, [""]).where(
                f"{_YEAR_MONTH_EXPR} BETWEEN {first_month} AND {last_month}"
            )
        files_in_range = (
            file
            for file in manifest.files.values()
            if first_month <= file.month <= last_month
        )
        names = {
            file.name
            for file in files_in_range
            if run_id is None or file.first_run_id <= run_id <= file.last_run_id
        }
        if branches is None:
            return self._scan_live(manifest, names)
        ranges = BranchRanges.covering(
            branches.select(
                "branch", *aliased_exprs(first_month="0", last_month=_MAX_YEAR_MONTH)
            )
        )
        return self._scan_live(manifest, names & ranges.files_in(manifest)).where(
            ranges.condition()
        )

    def _scan_live(self, manifest: Manifest, names: Collection[str]) -> DataFrame:
        """Scan live files by directory for faster listing, falling back to explicit paths on a file count mismatch."""
        df = self._scan(self.path, manifest.fewest_paths(names))
        return (
            df
            if folders.count_input_files(df) == len(names)
            else self._scan(self.path, sorted(names))
        )

    def _scan_staged(self, commit_dir: str) -> DataFrame:
        return self._scan(f"{self.path}/{_STAGED}", [commit_dir])

    def _scan(self, root: str, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, commit string, year int, month int"
        if not paths:
            return folders.empty_table(self.spark, f"{schema}, file_name string")
        df = (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*(f"{root}/{path}" for path in paths))
        )
        return df.select("*", "_metadata.file_name")

    def _require_writable(self) -> None:
        if folders.is_parquet_table(self.path):
            raise ValueError(f"{self.path} is a plain table and can only be read.")
        for name in folders.list_visible_names(self.spark, self.path):
            if not _COMMIT_DIR_PATTERN.fullmatch(name) and self.is_new():
                raise ValueError(
                    f"{self.path} is not a store that can be written: it holds {name}."
                )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[_StagedFiles]:
        """Write ``rows`` to a staging directory hidden from readers. Uncommitted files are deleted on exit."""
        self._require_writable()
        commit_dir = f"commit={disposal.new_write_id()}"
        try:
            writer = (
                _range_partition(rows)
                .write.partitionBy(*_PARTITION_COLUMNS)
                .option("maxRecordsPerFile", self.rows_per_file)
            )
            writer.options(
                compression="zstd", **folders.NO_SUCCESS_FILE_OPTIONS
            ).parquet(f"{self.path}/{_STAGED}/{commit_dir}")
            yield _StagedFiles(commit_dir, self._index(commit_dir))
        except (PySparkException, Py4JJavaError, OSError) as error:
            if commit_dir not in self.manifest().cancelled:
                raise
            raise _WriteCancelled(
                f"An expiry of {self.path} has taken this write's files."
            ) from error
        finally:
            self._dispose(f"{_STAGED}/{commit_dir}")

    def _index(self, commit_dir: str) -> list[DataFile]:
        """Collect statistics for staged files from their Parquet footers, falling back to a data scan."""
        staged_df = self._scan_staged(commit_dir)
        if root := mounted.get_local_path(self.spark, f"{self.path}/{_STAGED}"):
            names = [path[path.rindex(commit_dir) :] for path in staged_df.inputFiles()]
            file_stats = mounted.read_in_tasks(
                self.spark, names, partial(_read_footer_stats, root), _FILE_STATS_SCHEMA
            ).collect()
            if len(file_stats) == len(names):
                return [DataFile(*row) for row in file_stats]
        return [DataFile(*row) for row in _file_lines(staged_df).collect()]

    def _add(self, rows: DataFrame, commit: Callable[[_StagedFiles], None]) -> None:
        def attempt() -> None:
            with self._staged(rows) as staged:
                commit(staged)

        self._retried(attempt, _WriteCancelled)

    def _commit_over(self, superseded: _SupersededRows, fresh: _StagedFiles) -> None:
        """Replace superseded rows with staged files (copy-on-write). On conflict, only retained rows are restaged."""

        def attempt() -> None:
            snapshot = self.manifest()
            candidates = superseded.files_in(snapshot)
            with self._reading(candidates), ExitStack() as stack:
                retired = self._files_hit(superseded, snapshot, candidates)
                rewritten = []
                if retired:
                    retained_df = superseded.mark(
                        self._scan_live(snapshot, retired)
                    ).where("NOT is_outdated")
                    rewritten.append(
                        stack.enter_context(
                            self._staged(
                                retained_df.drop(*_FILE_KEY_COLUMNS, "is_outdated")
                            )
                        )
                    )
                self._commit(
                    [fresh, *rewritten],
                    retired,
                    still_holds=lambda latest: superseded.files_in(latest)
                    == candidates,
                )

        self._retried(attempt, WriteConflict, unless=_WriteCancelled)

    @contextmanager
    def _reading(self, names: set[str]) -> Iterator[None]:
        """Convert a Spark failure to ``WriteConflict`` if another writer has retired any of the input files."""
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            if names <= self.manifest().files.keys():
                raise
            raise WriteConflict(
                f"Files of {self.path} expired while this write was reading them."
            ) from error

    def _files_hit(
        self, superseded: _SupersededRows, manifest: Manifest, candidates: set[str]
    ) -> list[str]:
        """Return the candidate files that contain superseded rows, based on each branch's latest date per file."""
        if not candidates:
            return []
        by_branch = self._scan_live(manifest, candidates).groupBy(
            *_FILE_KEY_COLUMNS, "branch"
        )
        matched_df = superseded.mark(
            by_branch.agg(*aliased_exprs(trade_date="max(trade_date)"))
        ).where("is_outdated")
        return [
            row.name
            for row in matched_df.select(*_FILE_KEY_COLUMNS)
            .distinct()
            .select(*aliased_exprs(name=_FILE_PATH_EXPR))
            .collect()
        ]

    def _commit(
        self,
        parts: list[_StagedFiles],
        retired: Collection[str],
        still_holds: Callable[[Manifest], bool],
    ) -> None:
        """Move staged directories into the store and update the manifest if the ``still_holds`` precondition is met."""
        added_files = [file for part in parts for file in part.files]
        last_run_id = max((file.last_run_id for file in added_files), default=0)
        change = Change(
            added_files, sorted(retired), last_run_id=last_run_id, is_write=True
        )
        non_empty_dirs = [part.folder for part in parts if part.files]
        moves = [
            (f"{self.path}/{_STAGED}/{commit_dir}", f"{self.path}/{commit_dir}")
            for commit_dir in non_empty_dirs
        ]
        while True:
            latest = self.manifest()
            if latest.cancelled.intersection(non_empty_dirs):
                raise _WriteCancelled(
                    f"An expiry of {self.path} has cancelled this write."
                )
            if not still_holds(latest):
                raise WriteConflict(
                    f"Another writer has changed the files of {self.path} that this write replaces."
                )
            for staging_path, final_path in moves:
                folders.move(self.spark, staging_path, final_path)
            try:
                self._log.publish(latest, change)
                return
            except FileExistsError:
                for staging_path, final_path in moves:
                    folders.move(self.spark, final_path, staging_path, missing_ok=True)

    def _retried(
        self,
        attempt: Callable[[], None],
        retry_on: type[Exception],
        unless: type | tuple = (),
    ) -> None:
        for attempt_number in range(1, self.attempts):
            try:
                return attempt()
            except unless:
                raise
            except retry_on as conflict:
                log.warning(
                    "%s Attempt %d of %d has failed.",
                    conflict,
                    attempt_number,
                    self.attempts,
                )
        return attempt()

    def _abandoned(
        self, visible_names: set[str], stale_staging_dirs: set[str], manifest: Manifest
    ) -> Change | None:
        """Build a change that cancels uncommitted writes and retires any files they already moved into the store."""
        tracked_dirs = _get_commit_dirs(manifest.retired.union(manifest.files))
        patterns = (
            f"{commit_dir}/year=*/month=*/part-*.parquet"
            for commit_dir in filter(
                _COMMIT_DIR_PATTERN.fullmatch, visible_names - tracked_dirs
            )
        )
        orphan_files = [
            name
            for pattern in patterns
            for name in folders.glob_relative_paths(self.spark, self.path, pattern)
        ]
        cancelled = _get_commit_dirs(orphan_files) | (
            stale_staging_dirs - tracked_dirs - manifest.cancelled
        )
        return (
            Change(retired=orphan_files, cancelled=sorted(cancelled))
            if cancelled
            else None
        )

    def _dispose(self, name: str) -> None:
        disposal.dispose(
            self.spark, self.path, name, mark=_COMMIT_DIR_PATTERN.search(name)[1]
        )


def _range_partition(rows: DataFrame) -> DataFrame:
    """Range-partition and sort by month and branch, unless already clustered. The extra keys split skewed branches."""
    if "year" in rows.columns:
        return with_session_conf(rows, _CONCURRENT_WRITERS_CONF)
    sort_keys = (*_PARTITION_COLUMNS, "branch", "trade_date", "run_id")
    df = rows.select(
        "*", *aliased_exprs(year="year(trade_date)", month="month(trade_date)")
    )
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _read_footer_stats(root: Path, name: str) -> list[tuple]:
    """Read ``DataFile`` fields from a Parquet footer.

    Return an empty list if min/max statistics are missing, as happens with nulls and very long IDs.
    """
    footer, bounds = pq.read_metadata(root / name), []
    for column_index in map(footer.schema.names.index, ("branch", "run_id")):
        row_group_stats = [
            footer.row_group(i).column(column_index).statistics
            for i in range(footer.num_row_groups)
        ]
        if not row_group_stats or not all(
            stats is not None and stats.has_min_max for stats in row_group_stats
        ):
            return []
        bounds += [
            min(stats.min for stats in row_group_stats),
            max(stats.max for stats in row_group_stats),
        ]
    return [
        (name, int(year) * 100 + int(month), *bounds)
        for year, month in _MONTH_PARTITION_PATTERN.findall(name)
    ]


def _file_lines(rows: DataFrame) -> DataFrame:
    """Aggregate ``rows`` into one row of ``DataFile`` statistics per source file."""
    # Min/max on strings requires a sort-based aggregate, so pre-aggregate by branch to shrink the sort.
    branch_stats_df = rows.groupBy(*_FILE_KEY_COLUMNS, "branch").agg(
        *aliased_exprs(first_run_id="min(run_id)", last_run_id="max(run_id)")
    )
    min_max_exprs = {
        "first_branch": "min(branch)",
        "last_branch": "max(branch)",
        "first_run_id": "coalesce(min(first_run_id), 0)",
        "last_run_id": "coalesce(max(last_run_id), 0)",
    }
    name_expr = f"if(year IS NULL OR first_branch IS NULL, raise_error('A row needs a branch and a date.'), {_FILE_PATH_EXPR})"
    return (
        branch_stats_df.groupBy(*_FILE_KEY_COLUMNS)
        .agg(*aliased_exprs(**min_max_exprs))
        .select(*aliased_exprs(name=name_expr, month=_YEAR_MONTH_EXPR), *min_max_exprs)
    )


def _get_commit_dirs(names: Collection[str]) -> set[str]:
    return {name.partition("/")[0] for name in names}
