"""Tests for scratch directories, repartitioning and concurrent steps."""

from types import SimpleNamespace

import pytest

from rulescreen.session import (
    SHARED_DIR_CONF_KEY,
    as_table,
    meanwhile,
    noting_steps,
    force_repartition,
    new_scratch_dir,
    get_shared_dir,
)
from rulescreen.sources.folders import exists


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = new_scratch_dir(spark, "job")
    second_dir = new_scratch_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get(SHARED_DIR_CONF_KEY))


def test_shared_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_force_repartition_preserves_parallelism_after_aggregation(spark):
    distinct_df = spark.range(200).selectExpr("id * 3 AS key").distinct()
    partition_ids = {
        row[0]
        for row in force_repartition(distinct_df, "key")
        .selectExpr("spark_partition_id()")
        .collect()
    }
    assert len(partition_ids) >= 8


def test_concurrent_step_returns_result(spark):
    with meanwhile(spark, spark.range(5).count) as future:
        pass
    assert future.result() == 5


def test_concurrent_step_propagates_exception(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, divmod, 1, 0):
        pass


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    untracked_df = as_table(spark.range(1))
    with noting_steps(spark) as steps:
        with meanwhile(spark, as_table, untracked_df) as future:
            pass
        latest_df = as_table(future.result())
    steps.free(keep_latest=True)
    assert [
        exists(spark, df.inputFiles()[0])
        for df in (untracked_df, future.result(), latest_df)
    ] == [1, 0, 1]
