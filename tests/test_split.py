"""Tests for the back/forward reports and analyses of their top-ranked branches."""

from pathlib import Path

import numpy as np
import pytest

from rulescreen import schemas
from rulescreen.operators.correlation import diversified_selection
from rulescreen.plans.screening import (
    back_forward_gross,
    back_forward_report,
    report_path,
)
from rulescreen.settings import SplitConfig
from tests.builders import make_df, read_lines, write_table

SPLIT = SplitConfig(
    "2020-01",
    "2020-02",
    "2020-02",
    "2020-04",
    top_n=3,
    min_cagr=1,
    min_days_in_market=0.03,
)
RETURNS = {
    "tie b": [1.1, 1.0, 1.0, 1.2],
    "tie a": [1.0, 1.1, None, 1.0],
    "best": [0.5, 4.0, 0.5, 0.5],
    "fourth": [1.01, 1.0, 1.0, 1.0],
    "incomplete": [None, 9.0, 1.0, None],
}


@pytest.fixture
def shards(tmp_path):
    rows = [
        (
            branch,
            f"2020-0{month}",
            1,
            None if gross_return is None else [0.0, 0.5, 0.0, gross_return],
        )
        for branch, returns in RETURNS.items()
        for month, gross_return in enumerate(returns, start=1)
    ]
    return write_table(tmp_path / "shards.parquet", rows, schemas.MONTHLY_SHARDS_SCHEMA)


def test_report_breaks_ties_by_id_and_keeps_winners_with_missing_forward_months(
    spark, shards, tmp_path, caplog
):
    report = {
        row.branch: row
        for row in back_forward_report(spark, shards, str(tmp_path), SPLIT).collect()
    }
    assert report["best"][1:] == pytest.approx((1, 600, 0.5, 12, 100, 0, 0.5, 0, 0))
    assert report["tie a"].forward_cagr is None
    assert report["avg"].forward_cagr == pytest.approx(40)

    report_dir = Path(report_path(str(tmp_path), SPLIT))
    assert (
        report_dir.name
        == "report_2020-01_2020-02_2020-02_2020-04_top_3_min_cagr_1_min_dim_0.03"
    )
    assert [line.split(",")[0] for line in read_lines(report_dir)] == [
        "branch",
        "best",
        "tie a",
        "tie b",
        "avg",
    ]
    assert "overlap" in caplog.text


def test_gross_report_skips_gaps_but_requires_last_month(spark, shards, tmp_path):
    report = {
        row.branch: row[2:]
        for row in back_forward_gross(spark, shards, str(tmp_path), SPLIT).collect()
    }
    assert (report["incomplete"], report["tie a"]) == ((9, None), (1.1, 1.1))
    assert report["portion_of_year"] == (31 / 365, 60 / 365)
    assert report["cagr"][1] == pytest.approx(5 / (60 / 365))
    labels = [line.split(",")[0] for line in read_lines(tmp_path, "gross_*/*.csv")]
    assert labels == [
        "branch",
        "incomplete",
        "best",
        "tie a",
        "avg",
        "portion_of_year",
        "cagr",
    ]


def test_diversified_selection_across_candidate_batches_matches_reference(spark):
    rng = np.random.default_rng(3)
    returns = (
        1
        + np.repeat(rng.normal(0, 0.05, (5, 24)), 300, axis=0)
        + rng.normal(0, 0.018, (1500, 24))
    )
    returns[[700, 1400]] = 1.01
    selected_indices = []
    for index, series in enumerate(returns):
        comparable_indices = [
            other
            for other in selected_indices
            if np.ptp(returns[other]) and np.ptp(series)
        ]
        if all(
            np.corrcoef(series, returns[other])[0, 1] < 0.7
            for other in comparable_indices
        ):
            selected_indices.append(index)

    rows = [
        (f"b{index}", 5000.0 - index, 1.0, series.tolist())
        for index, series in enumerate(returns)
    ]
    schema = "branch string, back_cagr double, back_days_in_market double, back_returns array<double>"
    metrics_df = make_df(spark, rows, schema)
    selection = sorted(diversified_selection(metrics_df, SplitConfig()).collect())
    assert [row.branch for row in selection] == [
        f"b{index}" for index in selected_indices
    ]
