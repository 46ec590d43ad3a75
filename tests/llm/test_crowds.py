"""Tests for the salted join against a regular join."""

import pytest
from pyspark.sql import functions as F

from rulescreen.llm import crowds
from rulescreen.session import clone_session

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
}


def make_skewed_tables(spark):
    """Return a table with a third of its rows on key 0, a lookup with missing and duplicate keys, and the key counts."""
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 1000, 7)) AS key"
    )
    lookup_df = spark.range(902).selectExpr("id % 900 AS key", "id AS value")
    return (
        skewed_df,
        lookup_df,
        skewed_df.groupBy("key").agg(F.count("*").alias("size")),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_regardless_of_key_counts(spark, how):
    skewed_df, lookup_df, key_counts_df = make_skewed_tables(spark)
    expected = sorted(skewed_df.join(lookup_df, "key", how).collect(), key=repr)
    for estimates_df in (
        key_counts_df,
        key_counts_df.limit(0),
        key_counts_df.withColumn("size", F.lit(1200)),
    ):
        assert (
            sorted(
                crowds.salted_join(
                    skewed_df, lookup_df, "key", estimates_df, how
                ).collect(),
                key=repr,
            )
            == expected
        )


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(spark, monkeypatch):
    monkeypatch.setattr(crowds, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(crowds, "MAX_CROWDS", 200)
    skewed_df, lookup_df, key_counts_df = make_skewed_tables(
        clone_session(spark, NO_AQE_OR_BROADCAST_CONF)
    )
    joined_df = crowds.salted_join(skewed_df, lookup_df, "key", key_counts_df)
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)
