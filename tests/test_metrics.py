"""Tests for return aggregates and metric profiles against known values."""

import random

import pytest

from rulescreen.functions.compounding import merge_tallies, tally
from rulescreen.functions.metrics import (
    IN_MARKET_PROFILE,
    MONTHLY_PROFILE,
    PROFILES,
    ROLLUP_PROFILE,
)
from rulescreen.functions.numeric import ratio
from rulescreen.functions.sql import aliased_exprs
from tests.builders import INF, make_df

FACTORS = [0.9, 1.2, 0.95, 1.1]


def compute_metrics(spark, profile, factors):
    dates_expr = (
        "sequence(DATE'2024-01-01', date_add(DATE'2024-01-01', size(factors) - 1))"
    )
    tally_df = make_df(spark, [(factors,)], "factors array<double>").select(
        *aliased_exprs(t=tally("factors", profile.fields, dates_expr))
    )
    return tuple(
        tally_df.select(*aliased_exprs(**profile.metrics("t", window_days="4"))).first()
    )


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (MONTHLY_PROFILE, (204084.5578, 1, 4081691.1555, 1.1286)),
        (IN_MARKET_PROFILE, (100,)),
        (ROLLUP_PROFILE, (38.58, 3.858, 12.86)),
        (PROFILES["geometric"], (12.86, 204084.5578, 5, 323974.1918)),
        (PROFILES["geometric_rows"], (12.86, 204084.5578, 5, 323974.1918)),
        (PROFILES["linear"], (12.86, 810.18, 90, 14.288889)),
        (PROFILES["calendar"], (0.1286, 2493161.5372, -0.05, 2.572)),
    ],
)
def test_profiles_exclude_initial_loss_from_drawdown(spark, profile, expected):
    assert compute_metrics(spark, profile, FACTORS) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("factors", "expected"),
    [
        ([1.0, 1.0], (0, 0, INF, 1)),
        ([None], (0, 1, None, 1)),
        ([0.0, 2.0], (-100, 1, None, 0)),
        ([1.0, 0.0], (-100, 0.5, -100, 0)),
    ],
    ids=["idle", "only a first row", "ruined at once", "ruined later"],
)
def test_monthly_profile_edge_cases(spark, factors, expected):
    assert compute_metrics(spark, MONTHLY_PROFILE, factors) == expected


def test_division_by_zero_preserves_numerator_sign(spark):
    pairs = [(2.0, 0.0), (-2.0, 0.0), (2.0, -0.0), (0.0, 0.0), (None, 0.0), (INF, INF)]
    pairs_df = make_df(spark, pairs, "a double, b double")
    assert [row[0] for row in pairs_df.selectExpr(ratio("a", "b")).collect()] == [
        INF,
        -INF,
        INF,
        None,
        None,
        None,
    ]


def test_merged_partial_aggregates_match_full_aggregate(spark):
    rng = random.Random(1)

    def make_random_factors():
        choices = [None, 0.0, 1.0, 1.0, *(rng.uniform(0.5, 1.6) for _ in range(8))]
        return rng.choices(choices, k=rng.randrange(6))

    rows = [
        (make_random_factors(), make_random_factors(), make_random_factors())
        for _ in range(3000)
    ]
    segments_df = make_df(
        spark, rows, "x array<double>, y array<double>, z array<double>"
    )
    partials_expr = f"array({tally('x', MONTHLY_PROFILE.fields)}, NULL, {tally('y', MONTHLY_PROFILE.fields)}, {tally('z', MONTHLY_PROFILE.fields)})"
    comparison_df = segments_df.selectExpr(
        merge_tallies(partials_expr, MONTHLY_PROFILE.fields),
        tally("concat(x, y, z)", MONTHLY_PROFILE.fields),
    )
    for merged, expected in comparison_df.collect():
        assert merged.asDict() == pytest.approx(expected.asDict(), abs=1e-12)
        assert (merged.drawdown == 0) == (expected.drawdown == 0)
