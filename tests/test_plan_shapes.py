"""Tests for the physical plan properties that determine whether jobs scale."""

import pytest

from rulescreen.cli import discover_queries
from rulescreen.operators.neighbors import neighbor_robustness
from rulescreen.operators.walk import walk_forward
from rulescreen.plans.walk_forward import read_rule_months
from rulescreen.queries.tables import Tables
from rulescreen.settings import GEOMETRIC_WALK


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_walk_forward_uses_one_scan_three_shuffles_and_no_joins(
    spark, data_dir, plan_of
):
    rule_months_df = read_rule_months(
        spark, Tables(spark, data_dir).path("daily_returns"), GEOMETRIC_WALK
    )
    plan = plan_of(walk_forward(rule_months_df, GEOMETRIC_WALK))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        3,
        0,
    )
    assert plan.count("WindowGroupLimit") == 2
    assert "condition_met" not in plan
    assert "GreaterThanOrEqual(trade_date,1999-10-01)" in plan_of(
        rule_months_df, "formatted"
    )


def test_split_metrics_pushes_down_month_filter(spark, data_dir, plan_of):
    assert "GreaterThanOrEqual(month_year,2010-02)" in plan_of(
        Tables(spark, data_dir).split_metrics(), "formatted"
    )


@pytest.fixture
def write_plan(spark):
    """Return a function that finds the executed plan of the only recent write to a directory."""

    def find_write_plan(output_dir):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 30, 0), 30
        )
        plans = (
            executions.apply(index).physicalPlanDescription()
            for index in range(executions.size())
        )
        (plan,) = (
            plan
            for plan in plans
            if f"InsertIntoHadoopFsRelationCommand file:{output_dir}" in plan
        )
        return plan.split("== Initial Plan ==")[0]

    return find_write_plan


def test_partial_sketch_aggregation_precedes_first_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(discover_queries()["approx_active_branches"](spark, odd_dir))
    assert "partial_theta_sketch_agg" in plan.rpartition("Exchange")[2]


def test_neighbor_windows_partition_skewed_cell_by_slice(spark, plan_of):
    branch_expr = "concat('rsi-2-A-<-20.', lpad(string(id), 4, '0'), '-1-B') AS branch"
    robustness_df = neighbor_robustness(
        spark.range(2000).selectExpr(branch_expr, "double(id) AS back_cagr")
    )
    window_nodes = [
        line
        for line in plan_of(robustness_df).splitlines()
        if "Window" in line and "row_id" in line
    ]
    assert window_nodes
    assert all("slice_no" in line for line in window_nodes)
    assert sorted(robustness_df.collect())[0][1:] == (0, 1999, 1000, 1)


@pytest.mark.parametrize(
    "name",
    [
        "generate_branches",
        "clean_monthly_metrics",
        "neighbor_robustness",
        "winner_correlation",
        "walk_window_coverage",
    ],
)
def test_grid_and_neighbor_queries_avoid_cartesian_and_nested_loop_joins(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, odd_dir))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
