"""Jobs that maintain the daily and monthly stores and export from them."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescreen.functions.dates import month_end
from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators import branches, daily, monthly, walk_studies
from rulescreen.operators.fact_sheets import fact_sheets
from rulescreen.session import materialize, meanwhile
from rulescreen.settings import GEOMETRIC_WALK, WalkForwardConfig
from rulescreen.sources.daily_store import (
    MAX_OVERLAP,
    DailyStore,
    read_branch_partitions,
)
from rulescreen.sources.folders import LOSSLESS_CSV_WRITE_OPTIONS
from rulescreen.sources.lists import read_branch_list
from rulescreen.sources.monthly_store import monthly_store, read_cells, sharded
from rulescreen.sources.plain_csv import read_rule_files, write_rule_files
from rulescreen.sources.reports import write_findings
from rulescreen.sources.wide_shards import (
    gross_shards,
    read_wide_shards,
    replace_shards,
)


def import_daily_store(spark: SparkSession, returns: str, store: str) -> None:
    """Overwrite a partitioned daily store with the rows of a table, including duplicates."""
    _replace_store(spark, store, DailyStore(spark, returns).read)


def import_branch_folders(spark: SparkSession, returns: str, store: str) -> None:
    """Overwrite a partitioned daily store from a pandas-written store partitioned by month and branch."""
    _replace_store(spark, store, lambda: read_branch_partitions(spark, returns))


def compact_daily_store(spark: SparkSession, returns: str, store: str) -> DataFrame:
    """Deduplicate ``returns`` to the latest valid factor per branch and day, and overwrite ``store`` with the result."""
    _replace_store(
        spark, store, lambda: daily.compact_for_store(DailyStore(spark, returns).read())
    )
    return (
        DailyStore(spark, store).read().withColumnRenamed("trade_returns_day", "factor")
    )


def recluster_daily_store(
    spark: SparkSession, store: str, max_overlap: int = MAX_OVERLAP
) -> None:
    """Recluster only the months of a daily store where repeated writes have left overlapping files."""
    daily_store = DailyStore(spark, store)
    daily_store.recluster(max_overlap)
    daily_store.expire()


def expire_daily_store(
    spark: SparkSession, store: str, abandoned_after_hours: float = 24.0
) -> None:
    """Remove superseded and orphaned files from a daily store so that any Parquet reader can open it."""
    DailyStore(spark, store).expire(timedelta(hours=abandoned_after_hours))


def rebuild_monthly_store(
    spark: SparkSession, returns: str, store: str, before_run: int | None = None
) -> None:
    """Rebuild the monthly store from the daily store, optionally using only runs earlier than ``before_run``."""
    daily_returns = DailyStore(spark, returns).read()
    if before_run is not None:
        daily_returns = daily_returns.where(F.col("run_id") < before_run)
    table = monthly_store(spark, store)
    table.replace(_monthly_cells(daily_returns))
    table.expire()


def merge_run_into_monthly_store(
    spark: SparkSession, returns: str, store: str, run_id: int
) -> DataFrame:
    """Recompute and upsert only the branch-months in which a run has rows, and return those branch-months.

    The daily store's index prunes the scan to this run's files, then to other runs' files that may contain the same rules.
    """
    daily_store = DailyStore(spark, returns)
    affected_keys = materialize(
        daily.distinct_branch_months(daily_store.read(run_id=run_id))
    )
    first_month, last_month = affected_keys.selectExpr(
        "min(month_start)", "max(month_start)"
    ).first()
    if first_month is not None:
        rows = daily.filter_by_branch_months(
            daily_store.read(
                (first_month, month_end(last_month)), branches=affected_keys
            ),
            affected_keys,
        )
        monthly_store(spark, store).upsert(_monthly_cells(rows))
    return affected_keys


def compact_monthly_store(spark: SparkSession, store: str) -> None:
    """Compact a monthly store's upserts into a single snapshot that any Parquet reader can open."""
    monthly_store(spark, store).expire()


def write_fact_sheets(
    spark: SparkSession, returns: str, branch_list: str, output: str
) -> DataFrame:
    """Look up the listed rules in a daily store, and write summary metrics for each rule's full history as CSV.

    Only files that may contain a listed rule are scanned. Ids missing from the store are reported in ``output``.
    """
    listed_ids = branches.listed_ids(read_branch_list(spark, branch_list)).select(
        "branch"
    )
    sheets = materialize(
        fact_sheets(daily.compact(DailyStore(spark, returns).read(branches=listed_ids)))
    )
    missing_ids = listed_ids.join(sheets, "branch", "left_anti")
    with meanwhile(
        spark,
        write_findings,
        missing_ids,
        f"{output}/missing_branches",
        "Listed rules that the store lacks",
    ):
        sheets.orderBy("branch").write.mode("overwrite").csv(
            f"{output}/fact_sheets", **LOSSLESS_CSV_WRITE_OPTIONS
        )
    return sheets


def export_winner_histories(
    spark: SparkSession,
    returns: str,
    output: str,
    walk: WalkForwardConfig = GEOMETRIC_WALK,
) -> DataFrame:
    """Write the full history of each of the latest walk-forward winners to ``<id>.csv``, and return the exported rows.

    The files replace the previous export in ``output/histories`` as a single set (see ``FileSet``).
    """
    store = DailyStore(spark, returns)
    winners = walk_studies.latest_winners(
        daily.rule_months(store.read(walk.span)), walk
    )
    files = write_rule_files(
        daily.compact_for_store(store.read(branches=winners)), f"{output}/histories"
    )
    return read_rule_files(files, f"{output}/histories")


def export_wide_shards(
    spark: SparkSession,
    shards: str,
    output: str,
    shard_size: int = monthly.BRANCHES_PER_SHARD,
) -> DataFrame:
    """Write monthly gross returns as wide month-by-branch files, and verify the round trip with a checksum.

    The files replace the shards in ``output/shards``, and ``output/index`` maps each branch to its shard.
    """
    cells = read_cells(spark, shards, gross_suffices=True)
    with meanwhile(spark, _checksum, cells) as checksum_future:
        shard_branches, matrices = monthly.pivot_shards(cells, shard_size)
        matrices = materialize(matrices)
        replace_shards(gross_shards(shard_branches, matrices), f"{output}/shards")
        shard_branches.selectExpr("shard", "explode(branches) AS branch").write.mode(
            "overwrite"
        ).parquet(f"{output}/index")
    exported = read_wide_shards(spark, f"{output}/shards").select(
        "*", *aliased_exprs(gross_return="cell[0]")
    )
    if (
        _checksum(exported.where("gross_return IS NOT NULL"))
        != checksum_future.result()
    ):
        raise RuntimeError(
            f"The wide shards in {output} do not read back as the cells they were made from."
        )
    return matrices


def _replace_store(
    spark: SparkSession, store: str, compute_rows: Callable[[], DataFrame]
) -> None:
    daily_store = DailyStore(spark, store)
    daily_store.rewrite(compute_rows)
    daily_store.expire()


def _monthly_cells(daily_returns: DataFrame) -> DataFrame:
    return sharded(
        daily.monthly_metrics(daily.rule_months(daily_returns)).drop("trading_days")
    )


def _checksum(cells: DataFrame) -> tuple[int, int | None]:
    return tuple(
        cells.selectExpr(
            "count(*)", "bit_xor(xxhash64(branch, month_year, gross_return))"
        ).first()
    )
