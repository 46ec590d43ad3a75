"""Streaming jobs for vendor payloads and bar lines.

None of these jobs uses Spark's state store. Each merges a micro-batch against a snapshot of its own tables from before
that batch, so replaying a batch after a restart is idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rulescreen import schemas
from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators import bars, branches, freshness, rsi, rule_studies
from rulescreen.operators.evaluation import evaluate_changes
from rulescreen.operators.keyed import SLOT_DATES, latest_per_day
from rulescreen.operators.payloads import (
    newest_usable,
    parse_payloads,
    payload_bars,
    rejected_payloads,
)
from rulescreen.plans.evaluation import read_rsi_rules
from rulescreen.session import as_table, materialize
from rulescreen.settings import RSI_PERIODS
from rulescreen.sources.versioned import VersionedTable
from rulescreen.streaming.feed import FeedConfig

_HISTORIES_SCHEMA = (
    "ticker string, payload_id bigint, fetched_at timestamp_ntz, "
    f"bars array<struct<trade_date date, {schemas.BAR_VALUES_SCHEMA}>>"
)
_REJECTED_SCHEMA = "payload_id bigint, ticker string, reason string"
_TICKER_MONTHS_SCHEMA = (
    "ticker string, month_start date, slots array<double>, versions array<bigint>"
)
_MONTH_KEY_COLUMNS = ("ticker", "month_start")
_LATEST_RSI_SCHEMA = (
    f"ticker string, trade_date date, rsi array<double>, {rsi.STATE_SCHEMA}"
)
_ALERTS_SCHEMA = "branch string, alerts array<struct<trade_date date, action string, close_price double>>"


def stream_price_refresh(
    spark: SparkSession, feed: FeedConfig, today: date, output: str
) -> DataFrame:
    """Replace each ticker's bars with its latest valid payload as payloads arrive, and return the bar table."""
    histories_table = VersionedTable(
        spark, f"{output}/bars", ("ticker",), _HISTORIES_SCHEMA
    )
    rejected_table = VersionedTable(
        spark, f"{output}/rejected_payloads", ("payload_id",), _REJECTED_SCHEMA
    )

    def process_batch(payloads_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_payloads(payloads_df, today))
        rejected_table.upsert(rejected_payloads(parsed_df), batch_id)
        stored_df = histories_table.read(before_batch=batch_id).select(
            "ticker", *aliased_exprs(stored="struct(fetched_at, payload_id)")
        )
        incoming_df = newest_usable(parsed_df).join(stored_df, "ticker", "left")
        updates_df = incoming_df.where(
            "stored IS NULL OR struct(fetched_at, payload_id) > stored"
        )
        histories_table.upsert(updates_df.drop("stored"), batch_id)

    feed.run(feed.read(spark, schemas.PAYLOADS_SCHEMA), process_batch, output)
    return payload_bars(histories_table.read()).select(
        "ticker", "trade_date", "payload_id", *schemas.BAR_FIELDS
    )


def stream_latest_rsi(spark: SparkSession, feed: FeedConfig, output: str) -> DataFrame:
    """Update each ticker's latest RSI for all periods as bar lines arrive, and return one row per ticker and period.

    New bars update the saved averages incrementally. Only a late or corrected bar causes a ticker's full history to be
    read again.
    """
    latest_rsi_table = VersionedTable(
        spark, f"{output}/latest_rsi", ("ticker",), _LATEST_RSI_SCHEMA
    )
    close_store = _ClosePriceStore(spark, output)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        state_df = latest_rsi_table.read(before_batch=batch_id).drop("rsi")
        incoming_df = materialize(
            bars.collect_histories(close_store.add(lines_df, batch_id)).join(
                state_df, "ticker", "left"
            )
        )
        rsi_input_df = incoming_df.where(
            "trade_date IS NULL OR bars[0].trade_date > trade_date"
        ).drop("trade_date")
        if not (
            late_df := incoming_df.where("bars[0].trade_date <= trade_date")
        ).isEmpty():
            rsi_input_df = rsi_input_df.unionByName(
                bars.collect_histories(close_store.of(late_df)),
                allowMissingColumns=True,
            )
        rsi_df = rsi.with_rsi(
            rsi.with_periods(rsi_input_df, RSI_PERIODS), latest_only=True
        )
        latest_exprs = aliased_exprs(
            trade_date="array_max(bars.trade_date)", rsi="rsi[0]"
        )
        latest_rsi_table.upsert(
            rsi_df.select("ticker", *latest_exprs, *rsi.STATE_FIELDS), batch_id
        )

    feed.run(feed.read(spark, schemas.BAR_LINES_SCHEMA), process_batch, output)
    by_period_df = rsi.with_periods(latest_rsi_table.read(), RSI_PERIODS).selectExpr(
        "ticker",
        "trade_date",
        "bars_seen AS bars",
        "inline(arrays_zip(periods, rsi)) AS (period, rsi)",
    )
    return by_period_df.select("ticker", "period", "trade_date", "bars", "rsi")


def stream_signal_changes(
    spark: SparkSession, feed: FeedConfig, branch_list: str, output: str
) -> DataFrame:
    """Update the listed rules' entry and exit alerts as bar lines arrive, and return all alerts.

    A bar can affect every later RSI value but no earlier one, so each rule is re-evaluated from its earliest changed
    close and upserted only if its alerts change.
    """
    alerts_table = VersionedTable(
        spark, f"{output}/alerts", ("branch",), _ALERTS_SCHEMA
    )
    close_store = _ClosePriceStore(spark, output)
    all_rules_df = as_table(read_rsi_rules(spark, branch_list))

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        affected_df = freshness.affected_rules(
            all_rules_df, close_store.add(lines_df, batch_id)
        )
        rules_df = materialize(
            affected_df.withColumnRenamed("recompute_from", "changed_from")
        )
        if rules_df.isEmpty():
            return
        evaluation = evaluate_changes(
            rules_df, materialize(close_store.of(branches.referenced_tickers(rules_df)))
        )
        recomputed_df = rule_studies.signal_changes(evaluation)
        alerts_table.upsert(
            _get_changed_alerts(
                rules_df, alerts_table.read(before_batch=batch_id), recomputed_df
            ),
            batch_id,
        )

    feed.run(feed.read(spark, schemas.BAR_LINES_SCHEMA), process_batch, output)
    return alerts_table.read().selectExpr("branch", "inline(alerts)")


def _get_changed_alerts(
    rules_df: DataFrame, stored_df: DataFrame, recomputed_df: DataFrame
) -> DataFrame:
    """Append recomputed alerts to stored alerts dated before ``changed_from``, returning only the rules that changed."""
    joined_df = rules_df.join(
        stored_df.toDF("branch", "stored"), "branch", "left"
    ).join(recomputed_df, "branch", "left")
    retained_expr = "filter(stored, alert -> alert.trade_date < changed_from)"
    merged_df = joined_df.select(
        "branch",
        "stored",
        *aliased_exprs(
            alerts=f"flatten(array_compact(array({retained_expr}, alerts)))"
        ),
    )
    return merged_df.where("NOT alerts <=> stored").drop("stored")


class _ClosePriceStore:
    """Current close prices and their source line numbers, stored as arrays in one row per ticker and month."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._table = VersionedTable(
            spark, f"{output}/closes", _MONTH_KEY_COLUMNS, _TICKER_MONTHS_SCHEMA
        )

    def add(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the valid line with the highest ``line_no`` per ticker and day, and return new or changed closes."""
        monthly_df = latest_per_day(
            bars.filter_valid_lines(lines_df),
            "ticker",
            "close_price",
            "line_no",
            with_versions=True,
        )
        incoming_df = materialize(monthly_df)
        months = [
            row.month_start
            for row in incoming_df.select("month_start").distinct().collect()
        ]
        stored_df = self._table.read(before_batch=batch_id).toDF(
            *_MONTH_KEY_COLUMNS, "old_slots", "old_versions"
        )
        joined_df = incoming_df.join(
            stored_df.where(stored_df.month_start.isin(months)),
            list(_MONTH_KEY_COLUMNS),
            "left",
        )
        latest_close_expr = (
            "if(slot IS NULL OR versions[i] <= old_versions[i], old_slots[i], slot)"
        )
        merge_exprs = aliased_exprs(
            slots=f"transform(slots, (slot, i) -> {latest_close_expr})",
            versions="transform(versions, (version, i) -> greatest(version, old_versions[i]))",
            changes=f"transform(slots, (slot, i) -> if({latest_close_expr} <=> old_slots[i], NULL, slot))",
        )
        merged_df = materialize(joined_df.select(*_MONTH_KEY_COLUMNS, *merge_exprs))
        self._table.upsert(merged_df.drop("changes"), batch_id)
        return _explode_months(
            merged_df.select(*_MONTH_KEY_COLUMNS, *aliased_exprs(slots="changes"))
        )

    def of(self, tickers_df: DataFrame) -> DataFrame:
        """Return the validated, deduplicated close prices for the given tickers."""
        return _explode_months(
            self._table.read().join(
                tickers_df.select("ticker").distinct(), "ticker", "left_semi"
            )
        )


def _explode_months(monthly_df: DataFrame) -> DataFrame:
    explode_expr = f"inline(arrays_zip({SLOT_DATES}, array_compact(slots))) AS (trade_date, close_price)"
    return monthly_df.selectExpr("ticker", explode_expr)
