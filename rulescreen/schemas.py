"""Explicit schemas for the inputs and stores. Readers never use schema inference."""

TICKER_LINES_SCHEMA = "line_no bigint, ticker string"
BRANCH_LINES_SCHEMA = "line_no bigint, branch string"
INDICATOR_SPEC_SCHEMA = (
    "line_no bigint, indicator_name string, period_begin int, period_end int"
)
LEDGER_SCHEMA = "symbol string, updated string"
# File name of the refresh ledger, which may be stored alongside the per-ticker files.
LEDGER_FILE = "last_updated.csv"
PAYLOADS_SCHEMA = (
    "payload_id bigint, symbol string, fetched_at timestamp_ntz, body string"
)
INDICATOR_FILES_SCHEMA = "file_name string, csv_text string"

BAR_VALUES_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume bigint"
BAR_FIELDS = ("open_price", "high_price", "low_price", "close_price", "volume")
BAR_LINES_SCHEMA = (
    f"line_no bigint, ticker string, date_text string, {BAR_VALUES_SCHEMA}"
)

DAILY_RETURNS_SCHEMA = "branch string, trade_date date, run_id bigint, condition_met int, trade_returns_day double"
NET_RETURNS_SCHEMA = (
    "branch string, trade_date date, run_id bigint, condition_met int, position int, "
    "close_price double, net_return double"
)

# Order of the four metrics in the monthly ``cell`` array.
METRIC_FIELDS = ("cagr", "days_in_market", "calmar", "gross_return")
METRIC_VALUES_SCHEMA = ", ".join(f"{field} double" for field in METRIC_FIELDS)
MONTHLY_SHARDS_SCHEMA = (
    "branch string, month_year string, shard_no bigint, cell array<double>"
)
MONTHLY_METRICS_SCHEMA = f"branch string, month_year string, {METRIC_VALUES_SCHEMA}"
MONTHLY_GROSS_SCHEMA = "branch string, month_year string, gross_return double"
