"""Jobs that sync the daily store and the notebook shards with an edited branch list."""

from pyspark.sql import DataFrame, SparkSession

from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators import branches, daily, monthly
from rulescreen.operators.evaluation import RuleSet, evaluate_rsi
from rulescreen.operators.ranking import with_position
from rulescreen.plans import evaluation
from rulescreen.session import as_table, meanwhile
from rulescreen.sources import wide_shards
from rulescreen.sources.daily_store import DailyStore
from rulescreen.sources.lists import read_branch_list


def apply_list_edits(
    spark: SparkSession,
    branch_list: str,
    prices: str,
    returns: str,
    shard_folder: str,
    output: str,
    shard_size: int = monthly.BRANCHES_PER_SHARD,
) -> DataFrame:
    """Evaluate listed rules missing from the daily store ``returns``, delete unlisted rules, and update the shards.

    Returns each ``branch`` with its ``status``: ``kept``, ``dropped``, ``added``, or ``failed`` for a new rule that
    cannot be evaluated. Failures are reported with their reasons in ``output``. Existing rules are not re-evaluated.
    The store is updated in one commit and the shards are then synced to it, so a rerun completes an interrupted edit.
    """
    store = DailyStore(spark, returns)
    listed_ids = branches.listed_ids(read_branch_list(spark, branch_list))
    stored_ids = (
        (listed_ids.limit(0) if store.is_new() else store.read())
        .select("branch")
        .distinct()
    )
    joined_ids = stored_ids.selectExpr("branch", "true AS is_stored").join(
        listed_ids, "branch", "full"
    )
    status_expr = "CASE WHEN times_listed IS NULL THEN 'dropped' WHEN is_stored THEN 'kept' ELSE 'added' END"
    edits = as_table(joined_ids.select("branch", *aliased_exprs(status=status_expr)))

    new_rules = branches.decode(edits.where("status = 'added'"))
    with meanwhile(
        spark, RuleSet.of_rules, new_rules.where(branches.IS_RSI_RULE)
    ) as rule_set_future:
        closes = evaluation.read_closes_of(new_rules, prices)
        failed_rules = as_table(branches.find_invalid_branches(new_rules, closes))
    evaluation.record_failures(failed_rules, output)
    statuses = edits.join(failed_rules, "branch", "left").select(
        "branch", *aliased_exprs(status="nvl2(reason, 'failed', status)")
    )

    changed_branches = as_table(statuses.where("status IN ('added', 'dropped')"))
    if store.is_new() or not changed_branches.isEmpty():
        evaluated = evaluate_rsi(rule_set_future.result(), closes)
        rows = evaluation.run_rows(
            evaluated, store.next_run_id(), trade_returns_day="trade_returns_day"
        )
        store.replace_branches(changed_branches, rows)
    store.expire()
    _align_shards(
        store, statuses.where("status IN ('kept', 'added')"), shard_folder, shard_size
    )
    return statuses


def sync_shards(
    spark: SparkSession,
    returns: str,
    shard_folder: str,
    shard_size: int = monthly.BRANCHES_PER_SHARD,
) -> None:
    """Sync the wide shards to contain exactly the daily store's rules, with one column of monthly cells per rule.

    Existing columns of those rules are left unchanged. Only shards that gain or lose a rule are written.
    """
    store = DailyStore(spark, returns)
    stored_branches = as_table(
        store.read().selectExpr("branch", "'kept' AS status").distinct()
    )
    _align_shards(store, stored_branches, shard_folder, shard_size)


def _align_shards(
    store: DailyStore, target_branches: DataFrame, shard_folder: str, shard_size: int
) -> None:
    """Update the shards to match ``target_branches``.

    A retained branch stays in the same file, so it is never missing while the files are replaced one by one.
    """
    if shard_size < 1:
        raise ValueError("shard_size must be at least 1.")
    shards = wide_shards.shard_set(store.spark, shard_folder)
    shards.finish()
    files = wide_shards.shard_files(store.spark, shard_folder)
    is_unique = "count(*) OVER (PARTITION BY branch) = 1"
    is_retained = f"status <=> 'kept' AND has_all_metrics AND column_no < {shard_size} AND {is_unique}"
    shard_columns = as_table(
        wide_shards.columns_of(files)
        .join(target_branches, "branch", "left")
        .select("*", *aliased_exprs(stays=is_retained))
    )
    retained = shard_columns.where("stays").select("file_name", "column_no", "branch")
    additions = as_table(
        _placed(
            target_branches.join(retained, "branch", "left_anti"),
            shard_columns,
            shard_size,
        )
    )
    changed_files = as_table(
        shard_columns.where("NOT stays")
        .select("file_name")
        .union(additions.select("file_name"))
        .distinct()
    )
    if changed_files.isEmpty():
        return
    existing_cells = wide_shards.cells_of(
        files.join(changed_files, "file_name", "left_semi")
    ).where("cell IS NOT NULL")
    new_cells = monthly.with_cell(
        daily.monthly_metrics(daily.rule_months(store.read(branches=additions)))
    )
    cells = existing_cells.join(retained, "branch").unionByName(
        new_cells.join(additions, "branch"), allowMissingColumns=True
    )
    shards.update(wide_shards.cell_shards(cells), dropped=changed_files)


def _placed(
    new_branches: DataFrame, shard_columns: DataFrame, shard_size: int
) -> DataFrame:
    """Assign each new branch a ``file_name`` and ``column_no``, filling existing shards before creating new ones."""
    shards = shard_columns.groupBy("shard_no", "file_name").agg(
        *aliased_exprs(free=f"{shard_size} - count_if(stays)")
    )
    num_free_slots, max_shard_no = shards.selectExpr(
        "coalesce(sum(free), 0)", "coalesce(max(shard_no), -1)"
    ).first()
    numbered_branches = with_position(new_branches.select("branch"), ["branch"]).drop(
        "total"
    )
    file_name_expr = wide_shards.shard_file_name(
        f"{max_shard_no + 1}L + (position - {num_free_slots + 1}L) div {shard_size}"
    )
    assignments = numbered_branches.where(f"position > {num_free_slots}").select(
        "*", *aliased_exprs(file_name=file_name_expr)
    )
    if num_free_slots:
        free_slots = shards.where("free > 0").select(
            "*", *aliased_exprs(seat="explode(sequence(1L, free))")
        )
        numbered_slots = with_position(
            free_slots, ["shard_no", "file_name", "seat"]
        ).select("position", "file_name")
        assignments = assignments.unionByName(
            numbered_branches.join(numbered_slots, "position")
        )
    return assignments.select(
        "file_name", *aliased_exprs(column_no=f"{shard_size} + position"), "branch"
    )
