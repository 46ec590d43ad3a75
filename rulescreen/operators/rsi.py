"""The Relative Strength Index (Wilder, *New Concepts in Technical Trading Systems*, 1978).

For period p, the smoothed gain U and loss V are 0 on a ticker's first bar and are then updated as exponential
moving averages with smoothing factor 1/p. RSI is 100 if V is 0, else 100 - 100 / (1 + U / V), rounded to one
decimal place. It is null on the first p - 1 bars.

No window frame expresses this recurrence, so it runs in NumPy, one ticker at a time and vectorized over periods.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulescreen.functions.matrices import matrix_to_nullable_list_array
from rulescreen.functions.numeric import price_change
from rulescreen.functions.sql import evaluate_once, typed_literal, aliased_exprs
from rulescreen.operators.bars import collect_histories
from rulescreen.schemas import BAR_FIELDS

# State needed to update a ticker's RSI incrementally without rereading earlier bars.
STATE_SCHEMA = (
    "bars_seen bigint, last_close double, gains array<double>, losses array<double>"
)
STATE_FIELDS = ("bars_seen", "last_close", "gains", "losses")

# String form of every possible RSI value, indexed by RSI * 10. The last entry represents a missing value.
_RSI_STRING_LOOKUP = [*(str(tenths / 10) for tenths in range(1001)), ""]


def with_periods(histories_df: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Add the same ``periods`` array to every ticker's row."""
    return histories_df.select(
        "*", *aliased_exprs(periods=typed_literal(list(periods), "array<int>"))
    )


def with_rsi(
    histories_df: DataFrame, latest_only: bool = False, as_text: bool = False
) -> DataFrame:
    """Add ``rsi``, indexed by bar and then period, and the state after the last bar.

    Each row must have a non-empty ``bars`` history and its ``periods``. Rows with non-null state columns resume
    from that state. With ``latest_only``, ``rsi`` covers only the last bar. With ``as_text``, it holds one CSV
    string per bar, with empty fields for missing values.
    """
    passthrough_fields = [
        field for field in histories_df.schema if field.name not in STATE_FIELDS
    ]
    rsi_schema = StructType.fromDDL(
        f"rsi array<{'string' if as_text else 'array<double>'}>, {STATE_SCHEMA}"
    )
    add_rsi = partial(_add_rsi, latest_only=latest_only, as_text=as_text)
    return histories_df.mapInArrow(
        add_rsi, StructType([*passthrough_fields, *rsi_schema])
    )


def explode_rsi_by_bar(rsi_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``with_rsi`` output to one row per bar, with ``passthrough_cols``, the bar's fields and its ``rsi`` array."""
    return rsi_df.select(
        *passthrough_cols, F.expr("inline(arrays_zip(bars, rsi))")
    ).select(*passthrough_cols, "bars.*", "rsi")


def explode_rsi_by_period(rsi_df: DataFrame) -> DataFrame:
    """Explode ``with_rsi`` output to one row per ticker, period and day."""
    by_bar_df = explode_rsi_by_bar(rsi_df, "ticker", "periods")
    by_period_df = by_bar_df.select(
        "ticker", "trade_date", F.expr("inline(arrays_zip(periods, rsi))")
    )
    return by_period_df.select(
        "ticker", *aliased_exprs(period="periods"), "trade_date", "rsi"
    )


def rsi_table(closes_df: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Compute RSI for every ticker, period and day."""
    return explode_rsi_by_period(
        with_rsi(with_periods(collect_histories(closes_df), periods))
    )


def indicator_histories(
    bars_df: DataFrame, periods: Sequence[int], as_text: bool = False
) -> DataFrame:
    """Return one row per ticker with the parallel arrays ``bars``, ``pct_change`` and ``rsi`` (for all periods)."""
    change_expr = price_change("bar.close_price", "get(bars, i - 1).close_price")
    # A plain column expression would recompute the whole array for every bar that indexes into it.
    pct_change_col = evaluate_once(
        pct_change=f"transform(bars, (bar, i) -> {change_expr})"
    )
    return with_rsi(
        with_periods(collect_histories(bars_df), periods), as_text=as_text
    ).select("ticker", "bars", pct_change_col, "rsi")


def explode_indicator_histories(histories_df: DataFrame) -> DataFrame:
    """Explode ``indicator_histories`` output to one row per bar. A ticker's rows stay contiguous in their partition."""
    by_bar_df = histories_df.select(
        "ticker", F.expr("inline(arrays_zip(bars, pct_change, rsi))")
    )
    bar_fields = [f"bars.{name}" for name in ("trade_date", *BAR_FIELDS)]
    return by_bar_df.select("ticker", *bar_fields, "pct_change", "rsi")


def _smooth(
    closes: np.ndarray,
    previous_close: float,
    periods: np.ndarray,
    previous_avg: np.ndarray,
) -> np.ndarray:
    """Return the smoothed gains and losses after each close, indexed by bar, gain or loss, and period."""
    deltas = np.diff(closes, prepend=previous_close)
    averages = (
        np.maximum(np.stack([deltas, -deltas], axis=1), 0.0)[:, :, None] / periods
    )
    decay = 1 - 1 / periods
    for current_avg in averages:
        current_avg += decay * previous_avg
        previous_avg = current_avg
    return averages


def _rsi_lists(averages: np.ndarray, bars_seen: int, periods: np.ndarray) -> pa.Array:
    """Return a list of RSI values per bar, given smoothed averages ending at the ticker's bar number ``bars_seen``."""
    gains, losses = averages[:, 0], averages[:, 1]
    with np.errstate(all="ignore"):
        rsi = np.where(losses == 0, 100.0, 100 - 100 / (1 + gains / losses)).round(1)
    bar_numbers = np.arange(bars_seen - len(averages), bars_seen) + 1
    return matrix_to_nullable_list_array(
        rsi, missing=(bar_numbers[:, None] < periods) | np.isnan(rsi)
    )


def _format_as_text(rsi_values: pa.Array, string_lookup: pa.Array) -> pa.Array:
    """Convert each bar's RSI values to CSV using a lookup table, which is much faster than formatting each value."""
    lookup_indices = np.nan_to_num(
        np.rint(rsi_values.values.to_numpy(zero_copy_only=False) * 10),
        nan=len(string_lookup) - 1,
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            rsi_values.offsets, string_lookup.take(lookup_indices.astype(np.int16))
        ),
        ",",
    )


def _as_single_row(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.array([0, len(values)], dtype=np.int32), values)


def _add_rsi(
    batches: Iterator[pa.RecordBatch], latest_only: bool, as_text: bool
) -> Iterator[pa.RecordBatch]:
    """Add RSI and state columns, yielding one batch per ticker because the output can be 200 times the input size."""
    string_lookup = pa.array(_RSI_STRING_LOOKUP)
    for batch in batches:
        passthrough_batch = batch.select(
            [name for name in batch.schema.names if name not in STATE_FIELDS]
        )
        for row_index in range(batch.num_rows):
            closes = batch["bars"][row_index].values.field("close_price").to_numpy()
            periods = batch["periods"][row_index].values.to_numpy()
            if (
                "bars_seen" in batch.schema.names
                and batch["bars_seen"][row_index].is_valid
            ):
                bars_seen, last_close, *previous_avg = (
                    batch[name][row_index].as_py() for name in STATE_FIELDS
                )
            else:
                bars_seen = 0
                last_close = closes[0]
                previous_avg = 0.0
            averages = _smooth(closes, last_close, periods, np.asarray(previous_avg))
            bars_seen += len(closes)
            rsi_values = _rsi_lists(
                averages[-1:] if latest_only else averages, bars_seen, periods
            )
            new_cols = {
                "rsi": _as_single_row(
                    _format_as_text(rsi_values, string_lookup)
                    if as_text
                    else rsi_values
                ),
                "bars_seen": pa.array([bars_seen], pa.int64()),
                "last_close": pa.array(closes[-1:]),
                "gains": _as_single_row(averages[-1, 0]),
                "losses": _as_single_row(averages[-1, 1]),
            }
            yield pa.record_batch(
                [*passthrough_batch.slice(row_index, 1).columns, *new_cols.values()],
                names=[*passthrough_batch.schema.names, *new_cols],
            )
