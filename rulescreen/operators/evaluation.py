"""Evaluate rules against prices to produce daily signals and return factors.

Rules that differ only in threshold and direction share a *series*: one indicator, aligned with one traded
ticker on their common days. "Above t on each of the last d days" is equivalent to "the minimum over the
last d days is above t". All shuffles, sorts and windows therefore run per series, and the thresholds are only
joined in afterwards. For the standard grid this reduces the row count by a factor of 108.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.branch_ids import encode_branch_id
from rulescreen.functions.dates import truncate_to_month
from rulescreen.functions.returns import (
    is_rule_triggered,
    gross_factor,
    replace_infinite_factor,
)
from rulescreen.functions.sql import (
    evaluate_once,
    aliased_exprs,
    collect_sorted_structs,
    struct_of,
)
from rulescreen.operators.balancing import repartition_by_weighted_range
from rulescreen.operators.bars import collect_histories
from rulescreen.operators.branches import with_failure_reason
from rulescreen.operators.calendars import PAIR_KEYS, common_months, trading_months
from rulescreen.operators.grid import RULES_PER_SERIES, grid_members
from rulescreen.operators.keyed import lookup, with_salt
from rulescreen.operators.rsi import with_rsi
from rulescreen.operators.streaks import EXTREMES, PREVIOUS_EXTREMES, with_lookback
from rulescreen.session import materialize, force_repartition, repartition_by_keys
from rulescreen.settings import GRID_DAYS, GRID_DIRECTIONS, GRID_THRESHOLDS

SERIES_FIELDS = ("indicator", "period", "indicator_ticker", "days", "trading_ticker")
_REQUEST_FIELDS = ("series_id", "period", "days", "trading_ticker", "since")


@dataclass(frozen=True)
class RuleSet:
    """Rules grouped by the series they share.

    Each row of ``series`` has a ``series_id``, the ``SERIES_FIELDS`` and ``members``: a bounded array of
    ``branch``, ``direction`` and ``threshold``. Days before ``since``, which is usually null, are excluded.
    ``longest_streak`` is an upper bound on ``days``. If ``is_grid`` is true, a series' members can be derived from
    its fields.
    """

    series: DataFrame
    longest_streak: int
    is_grid: bool = False

    @classmethod
    def of_rules(cls, rules: DataFrame, *extra_keys: str) -> "RuleSet":
        """Group rules by their series fields. A series with many rules is salted and computed once per bucket.

        ``extra_keys`` are additional non-null grouping columns, which are retained on the series.
        """
        keys = (*SERIES_FIELDS, *extra_keys)
        series = materialize(
            with_salt(rules, keys, "branch")
            .groupBy(*keys, "bundle")
            .agg(
                *aliased_exprs(
                    members=collect_sorted_structs("branch", "direction", "threshold")
                )
            )
            .select(
                *aliased_exprs(
                    series_id="monotonically_increasing_id()", since="date(NULL)"
                ),
                *keys,
                "members",
            )
        )
        return cls(series, longest_streak=series.agg(F.max("days")).first()[0] or 1)

    @classmethod
    def of_grid(cls, grid_series: DataFrame, since: str = "date(NULL)") -> "RuleSet":
        """Build a rule set with every grid threshold and direction for each row of ``Grid.series``."""
        series_with_ids = grid_series.select(
            *aliased_exprs(series_id="monotonically_increasing_id()", since=since),
            *SERIES_FIELDS,
        )
        series = repartition_by_keys(materialize(series_with_ids), "series_id").select(
            "*", *aliased_exprs(members=grid_members())
        )
        return cls(series, longest_streak=GRID_DAYS, is_grid=True)


@dataclass(frozen=True)
class Evaluation:
    """A rule set with the date-aligned daily rows of its series.

    Each row of ``series_days`` has the series' ``period`` and ``days``, the ``indicator_value``, the traded
    ``close_price``, and the columns added by ``streaks.with_lookback``.
    """

    rule_set: RuleSet
    series_days: DataFrame
    is_materialized: bool = False

    def where(self, condition: str) -> "Evaluation":
        """Filter the daily rows. Signals and price changes are still computed from the unfiltered history."""
        return replace(self, series_days=self.series_days.where(condition))

    def materialized(self) -> "Evaluation":
        """Return this evaluation with its daily rows materialized for reuse."""
        if self.is_materialized:
            return self
        return replace(
            self,
            series_days=repartition_by_keys(materialize(self.series_days), "series_id"),
            is_materialized=True,
        )

    def for_each_rule(self, per_series: DataFrame) -> DataFrame:
        """Explode rows partitioned by ``series_id`` into one row per rule of the series, without a shuffle."""
        return self._with_members(per_series).select(
            *per_series.columns, F.inline("members")
        )

    def daily(self) -> DataFrame:
        """Return one row per rule and day with ``condition_met``, ``position`` and ``trade_returns_day``.

        The position is the previous row's signal, which avoids look-ahead bias.
        """
        return _with_returns(self.for_each_rule(self.series_days))

    def daily_by_month(self, with_close: bool = True) -> DataFrame:
        """Return the rows of ``daily`` with ``year`` and ``month``, partitioned and sorted for the daily store.

        Each series month is weighted by its output row count (days times members) and range-partitioned by month and
        branch into evenly sized tasks. Rows are sorted before being exploded per rule. A write therefore produces
        about one file per month plus one per task, and a large month is split by branch.
        Grid rule ids are several times larger than a month's daily data, so they are generated last.
        Spark cannot prune the nested daily fields, so pass ``with_close=False`` if ``close_price`` is not needed.
        """
        fields = (
            "row_no",
            *(["close_price"] if with_close else []),
            "change",
            *EXTREMES,
            *PREVIOUS_EXTREMES,
        )
        months = _packed(
            self.series_days, fields, month_start=truncate_to_month("trade_date")
        )
        if self.rule_set.is_grid:
            series_cols = SERIES_FIELDS
            members = grid_members()
            member_count = RULES_PER_SERIES
            first_branch = encode_branch_id(
                f"'{GRID_DIRECTIONS[0]}'", f"double({GRID_THRESHOLDS[0]})"
            )
        else:
            series_cols = ("members",)
            members = "members"
            member_count = "size(members)"
            first_branch = "members[0].branch"
        partitioning_cols = aliased_exprs(
            place=f"concat(month_start, {first_branch})",
            weight=f"size(month_days) * {member_count}",
        )
        weighted_months = materialize(
            self._with_series(months, *series_cols)
            .select("*", *partitioning_cols)
            .drop("series_id")
        )
        sorted_months = repartition_by_weighted_range(
            weighted_months, "place", "weight"
        ).sortWithinPartitions("place")
        sorted_months = sorted_months.select(
            "month_start", "month_days", *aliased_exprs(members=members)
        )
        year_month_cols = aliased_exprs(
            year="year(month_start)", month="month(month_start)"
        )
        by_rule = sorted_months.select("*", *year_month_cols).select(
            "year", "month", "month_days", F.inline("members")
        )
        by_day = by_rule.select(
            "year", "month", "branch", "direction", "threshold", F.inline("month_days")
        )
        return _with_returns(by_day)

    def evaluated_series(self) -> DataFrame:
        """Return the series in the rule set that have at least one daily row."""
        return self.rule_set.series.join(
            self.series_days.select("series_id").distinct(), "series_id", "left_semi"
        )

    def outcomes(self, keep_infinite: bool = False) -> DataFrame:
        """Return each series' daily ``held`` and ``in_cash`` factors and the lagged min/max that select between them."""
        held_factor = gross_factor("1", "change")
        factors = aliased_exprs(
            held=held_factor if keep_infinite else replace_infinite_factor(held_factor),
            in_cash=gross_factor("0", "change"),
        )
        return self.series_days.select(
            "series_id", "trade_date", *factors, *PREVIOUS_EXTREMES
        )

    def rule_months(self, keep_infinite: bool = False) -> DataFrame:
        """Return the factors as rule months (see ``operators.daily``). Infinite factors become 1 unless ``keep_infinite``."""
        fields = ("held", "in_cash", *PREVIOUS_EXTREMES)
        months = _packed(
            self.outcomes(keep_infinite),
            fields,
            month_start=truncate_to_month("trade_date"),
        )
        is_held = is_rule_triggered("d.previous_lowest", "d.previous_highest")
        array_cols = aliased_exprs(
            dates="month_days.trade_date",
            factors=f"transform(month_days, d -> if({is_held}, d.held, d.in_cash))",
        )
        return _group_members_by_position(self._with_members(months)).select(
            "series_id", "month_start", "branches", *array_cols
        )

    def _with_members(self, per_series: DataFrame) -> DataFrame:
        return self._with_series(per_series, "members")

    def _with_series(self, per_series: DataFrame, *columns: str) -> DataFrame:
        return per_series.join(
            self.rule_set.series.select("series_id", *columns).hint("merge"),
            "series_id",
        )


def evaluate_rsi(rule_set: RuleSet, closes: DataFrame) -> Evaluation:
    """Evaluate RSI rules on cleaned close prices, computing only the periods that the rules use."""
    return Evaluation(
        rule_set,
        _align_with_closes(
            _rsi_readings(rule_set.series, closes), closes, rule_set.longest_streak
        ),
    )


def evaluate_changes(rules: DataFrame, closes: DataFrame) -> Evaluation:
    """Evaluate each RSI rule incrementally from its ``changed_from`` date, or in full if that is null.

    RSI is still computed over each signal ticker's full history, but a series is aligned and shuffled starting only
    ``days`` common months before that date. This covers the lookback, as each such month has at least one common day.
    """
    rules_with_start = rules.withColumn(
        "changed_from", F.expr(f"coalesce(changed_from, DATE'{date.min}')")
    )
    rule_set = RuleSet.of_rules(rules_with_start, "changed_from")
    shared_months = common_months(
        rule_set.series.select(*PAIR_KEYS).distinct(), trading_months(closes)
    )
    calendars = shared_months.groupBy(*PAIR_KEYS).agg(
        *aliased_exprs(months="sort_array(collect_list(month_start))")
    )
    lookback_start = F.expr(
        f"try_element_at(filter(months, m -> m < {truncate_to_month('changed_from')}), -days)"
    )
    series = materialize(
        lookup(rule_set.series, calendars, PAIR_KEYS)
        .withColumn("since", lookback_start)
        .drop("months")
    )
    evaluation = evaluate_rsi(replace(rule_set, series=series), closes)
    series_days = evaluation.series_days.join(
        series.select("series_id", "changed_from").hint("merge"), "series_id"
    )
    return replace(
        evaluation,
        series_days=series_days.where("trade_date >= changed_from").drop(
            "changed_from"
        ),
    )


def evaluate_indicators(
    rule_set: RuleSet, indicators: DataFrame, closes: DataFrame
) -> Evaluation:
    """Evaluate rules on a long-format table of ``ticker``, ``indicator``, ``period``, date and ``indicator_value``."""
    return Evaluation(
        rule_set,
        _align_with_closes(
            _external_readings(rule_set.series, indicators),
            closes,
            rule_set.longest_streak,
        ),
    )


def evaluate_any(
    rule_set: RuleSet, indicators: DataFrame, closes: DataFrame
) -> Evaluation:
    """Evaluate each rule on RSI computed from ``closes``, falling back to ``indicators`` if that would yield no rows."""
    validated_series = materialize(
        with_failure_reason(rule_set.series.drop("members"), closes)
    )
    rsi_values = _rsi_readings(validated_series.where("reason IS NULL"), closes)
    external_values = _external_readings(
        validated_series.where("reason IS NOT NULL"), indicators
    )
    return Evaluation(
        rule_set,
        _align_with_closes(
            rsi_values.unionByName(external_values), closes, rule_set.longest_streak
        ),
    )


def _rsi_readings(series: DataFrame, closes: DataFrame) -> DataFrame:
    signal_histories = collect_histories(closes).withColumnRenamed(
        "ticker", "indicator_ticker"
    )
    requests = _join_series_to_sources(
        series, signal_histories, ["indicator_ticker"]
    ).select("wanted", "bars", *aliased_exprs(periods="array_distinct(wanted.period)"))
    is_month_start = f"NOT {truncate_to_month('dates[i]')} <=> {truncate_to_month('get(dates, i - 1)')}"
    month_bounds = evaluate_once(
        bounds=f"array_append(filter(sequence(0, size(dates) - 1), i -> {is_month_start}), size(dates))"
    )
    month_struct = struct_of(
        {
            name: f"slice({name}, start + 1, bounds[i + 1] - start)"
            for name in ("dates", "rsi")
        }
    )
    months = F.expr(
        f"inline(transform(slice(bounds, 1, size(bounds) - 1), (start, i) -> {month_struct}))"
    )
    values_expr = (
        "transform(rsi, bar -> element_at(bar, int(array_position(periods, period))))"
    )
    return (
        with_rsi(requests)
        .select("wanted", "periods", "rsi", evaluate_once(dates="bars.trade_date"))
        .select("*", month_bounds)
        .select("wanted", "periods", months)
        .select("dates", "periods", "rsi", F.inline("wanted"))
        .select(
            *_REQUEST_FIELDS,
            "dates",
            *aliased_exprs(
                month_start=truncate_to_month("dates[0]"), readings=values_expr
            ),
        )
    )


def _external_readings(series: DataFrame, indicators: DataFrame) -> DataFrame:
    join_keys = ["indicator_ticker", "indicator", "period"]
    monthly_indicators = (
        indicators.withColumnRenamed("ticker", "indicator_ticker")
        .groupBy(
            *join_keys, *aliased_exprs(month_start=truncate_to_month("trade_date"))
        )
        .agg(*aliased_exprs(given="collect_list(struct(trade_date, indicator_value))"))
        .select(
            *join_keys,
            "month_start",
            *aliased_exprs(dates="given.trade_date", readings="given.indicator_value"),
        )
    )
    return _join_series_to_sources(series, monthly_indicators, join_keys).select(
        "month_start", "dates", "readings", F.inline("wanted")
    )


def _join_series_to_sources(
    series: DataFrame, sources: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each source to the series that read it, collected as ``wanted``. Salting spreads hot keys across tasks."""
    salted_requests = (
        with_salt(series, join_keys, "series_id")
        .groupBy(*join_keys, "bundle")
        .agg(
            *aliased_exprs(wanted=f"collect_list(struct({', '.join(_REQUEST_FIELDS)}))")
        )
    )
    return force_repartition(
        salted_requests.join(sources, join_keys), *join_keys, "bundle"
    )


def _align_with_closes(
    readings: DataFrame, closes: DataFrame, longest_streak: int
) -> DataFrame:
    """Join indicator values to the traded ticker's close prices, dropping dates without a close.

    Both sides are shuffled as one row per ``month_start``; ``dates`` and ``readings`` are exploded after the last shuffle.
    """
    monthly_closes = (
        repartition_by_keys(
            closes.select("ticker", "trade_date", "close_price"), "ticker"
        )
        .groupBy(
            *aliased_exprs(
                trading_ticker="ticker", month_start=truncate_to_month("trade_date")
            )
        )
        .agg(*aliased_exprs(bars="collect_list(struct(trade_date, close_price))"))
        .select(
            "trading_ticker",
            "month_start",
            *aliased_exprs(traded_dates="bars.trade_date", closes="bars.close_price"),
        )
    )
    # Spark estimates exploded data at the size of its source; without the hint it would broadcast the readings.
    filtered_readings = readings.where(
        f"since IS NULL OR month_start >= {truncate_to_month('since')}"
    ).hint("merge")
    months = repartition_by_keys(
        lookup(filtered_readings, monthly_closes, ["month_start", "trading_ticker"]),
        "series_id",
    )
    value_cols = aliased_exprs(
        indicator_value="readings[day_no]", close_price="closes[bar_no]"
    )
    aligned_days = (
        months.sortWithinPartitions("series_id", "month_start")
        .selectExpr("*", "posexplode_outer(dates) AS (day_no, trade_date)")
        .select(
            "*",
            *aliased_exprs(bar_no="int(array_position(traded_dates, trade_date)) - 1"),
        )
        .where("bar_no >= 0 AND (since IS NULL OR trade_date >= since)")
        .select("series_id", "period", "days", "trade_date", *value_cols)
    )
    return with_lookback(aligned_days, longest_streak)


def _packed(series_days: DataFrame, fields: Sequence[str], **period: str) -> DataFrame:
    by_month = series_days.groupBy("series_id", *aliased_exprs(**period))
    return by_month.agg(
        *aliased_exprs(month_days=collect_sorted_structs("trade_date", *fields))
    )


def _group_members_by_position(months: DataFrame) -> DataFrame:
    """Group each month's members into ``branches`` with identical daily positions, which most thresholds share.

    Each group has the ``direction`` and ``threshold`` of one representative member.
    """
    # For a given direction, the number of held days uniquely identifies the set of held days.
    position_keys = """transform(members, m -> if(m.direction = '>',
        size(filter(lows, x -> x > m.threshold)), -size(filter(highs, x -> x < m.threshold))))"""
    groups = "transform(array_distinct(patterns), p -> filter(members, (m, i) -> patterns[i] = p))"
    group_cols = evaluate_once(
        branches="alike.branch",
        direction="alike[0].direction",
        threshold="alike[0].threshold",
    )
    return (
        months.select(
            "*",
            evaluate_once(
                lows="month_days.previous_lowest", highs="month_days.previous_highest"
            ),
        )
        .select("*", evaluate_once(patterns=position_keys))
        .select(
            "series_id",
            "month_start",
            "month_days",
            *aliased_exprs(alike=f"explode({groups})"),
        )
        .select("*", group_cols)
    )


def _with_returns(rule_days: DataFrame) -> DataFrame:
    signals = aliased_exprs(
        condition_met=f"int({is_rule_triggered(*EXTREMES)})",
        position=f"if(row_no = 1, NULL, int({is_rule_triggered(*PREVIOUS_EXTREMES)}))",
    )
    return rule_days.select("*", *signals).select(
        "*", *aliased_exprs(trade_returns_day=gross_factor("position", "change"))
    )
