"""Parse the IDs in a branch list into rules and identify rules that cannot be evaluated."""

from pyspark.sql import DataFrame

from rulescreen.functions.branch_ids import (
    BRANCH_FIELDS,
    split_branch_id,
    is_valid_branch_id,
    cast_branch_fields,
)
from rulescreen.functions.sql import aliased_exprs
from rulescreen.functions.text import strip
from rulescreen.operators.calendars import PAIR_KEYS, common_months, trading_months
from rulescreen.operators.keyed import lookup
from rulescreen.session import materialize
from rulescreen.settings import RSI_PERIODS

IS_RSI_RULE = (
    f"(indicator = 'rsi' AND period BETWEEN {RSI_PERIODS[0]} AND {RSI_PERIODS[-1]})"
)


def listed_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct non-blank IDs in a branch list with their occurrence counts."""
    ids = lines.select(*aliased_exprs(branch=strip("branch"))).where("branch <> ''")
    return ids.groupBy("branch").agg(*aliased_exprs(times_listed="count(*)"))


def decode(df: DataFrame) -> DataFrame:
    """Parse ``branch`` into its seven fields and add a ``well_formed`` flag. All seven are null for a malformed ID."""
    split_df = df.select("*", *aliased_exprs(parts=split_branch_id("branch")))
    return split_df.select(
        *df.columns,
        *aliased_exprs(well_formed="parts IS NOT NULL", **cast_branch_fields("parts")),
    )


def well_formed(df: DataFrame) -> DataFrame:
    """Keep the rows with a well-formed ``branch`` and add its seven parsed fields."""
    return decode(df.where(is_valid_branch_id("branch"))).drop("well_formed")


def listed_rules(lines: DataFrame) -> DataFrame:
    """Return the distinct well-formed rules in a branch list."""
    return well_formed(listed_ids(lines)).select("branch", *BRANCH_FIELDS)


def referenced_tickers(rules: DataFrame) -> DataFrame:
    """Return the distinct signal and traded tickers used by the rules."""
    return rules.select(
        *aliased_exprs(ticker=f"explode(array({', '.join(PAIR_KEYS)}))")
    ).distinct()


def with_failure_reason(rules: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``reason``, the first validation check a rule fails, or null if it can be evaluated on ``bars``.

    Only the rule's tickers, indicator and period are checked. Null fields indicate a malformed ID.
    """
    calendars = materialize(trading_months(bars))
    tickers = (
        calendars.select("ticker")
        .distinct()
        .select("ticker", *aliased_exprs(found="true"))
    )
    pairs = rules.select(*PAIR_KEYS).distinct()
    overlapping_pairs = (
        common_months(pairs, calendars)
        .select(*PAIR_KEYS, *aliased_exprs(overlaps="true"))
        .distinct()
    )
    reason_expr = f"""CASE WHEN indicator IS NULL THEN 'malformed'
        WHEN has_signal IS NULL THEN 'no_signal_data'
        WHEN has_traded IS NULL THEN 'no_traded_data'
        WHEN NOT {IS_RSI_RULE} THEN 'unknown_indicator'
        WHEN `overlaps` IS NULL THEN 'no_common_dates' END"""
    joined_df = lookup(
        rules,
        tickers.toDF("indicator_ticker", "has_signal"),
        ["indicator_ticker"],
        "left",
    )
    joined_df = lookup(
        joined_df,
        tickers.toDF("trading_ticker", "has_traded"),
        ["trading_ticker"],
        "left",
    )
    return lookup(joined_df, overlapping_pairs, PAIR_KEYS, "left").select(
        *rules.columns, *aliased_exprs(reason=reason_expr)
    )


def find_invalid_branches(rules: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the ``branch`` and ``reason`` of every rule that cannot be evaluated."""
    return (
        with_failure_reason(rules, bars)
        .where("reason IS NOT NULL")
        .select("branch", "reason")
    )
