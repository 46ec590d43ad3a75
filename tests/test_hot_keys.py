"""Tests that joins split a hot key holding a third of the rows, even when neither side can be broadcast."""

import pytest

from rulescreen.operators import bars, branches, daily, similarity, store_audits
from rulescreen.operators.keyed import with_salt
from rulescreen.session import materialize, new_scratch_dir
from rulescreen.sources.daily_store import DailyStore
from tests.builders import day


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows skewed on ticker and branch, in a session with AQE thresholds scaled down to kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    key_expr = "if(pmod(hash(id), 3) = 0, 'HOT', string(id))"
    skewed_df = session.range(0, 60_000, numPartitions=8).selectExpr(
        *[
            f"{key_expr} AS {name}"
            for name in ("branch", "ticker", "indicator_ticker", "trading_ticker")
        ],
        "xxhash64(id) AS run_id",
        "DATE'2024-01-02' AS trade_date",
        "1 AS condition_met",
        "double(hash(id)) AS trade_returns_day",
    )
    # Materialize so that the optimizer cannot fold the constant columns out of the join keys.
    return materialize(skewed_df)


def bundles(rows):
    return with_salt(rows, ["ticker"], "run_id").groupBy("ticker", "bundle").count()


def lines_of_named_tickers(rows):
    return bars.filter_lines_by_ticker(
        rows.select("ticker", "run_id"), branches.referenced_tickers(rows)
    )


def rows_of_listed_branches(rows):
    rows.write.parquet(
        table_path := f"{new_scratch_dir(rows.sparkSession, 'returns')}.parquet"
    )
    return DailyStore(rows.sparkSession, table_path).read(
        (day(0), day(2)), branches.listed_ids(rows)
    )


def rows_of_touched_months(rows):
    return daily.filter_by_branch_months(
        rows.select("branch", "trade_date", "run_id"),
        daily.distinct_branch_months(rows),
    )


def groups_of_duplicates(rows):
    compacted_columns = (
        "string(run_id) AS branch",
        "trade_date",
        "condition_met",
        "double(hash(ticker)) AS factor",
    )
    return similarity.find_duplicate_groups(rows.selectExpr(*compacted_columns))


@pytest.mark.parametrize(
    "operator",
    [
        bundles,
        lines_of_named_tickers,
        rows_of_listed_branches,
        rows_of_touched_months,
        groups_of_duplicates,
        store_audits.audit_runs,
    ],
)
def test_hot_key_triggers_skew_join_optimization(rows, capsys, operator):
    result_df = operator(rows)
    result_df.toArrow()
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out
