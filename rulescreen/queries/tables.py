"""Input tables and the as-of timestamp used by the predefined queries."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rulescreen import schemas
from rulescreen.operators import bars, monthly, split
from rulescreen.plans.grid import GridPaths
from rulescreen.plans.prices import PricePaths
from rulescreen.settings import CAGR_SPLIT
from rulescreen.sources.folders import read_table

AS_OF = datetime(2024, 6, 28, 18, 0)

TABLE_SCHEMAS = {
    "signal_tickers": schemas.TICKER_LINES_SCHEMA,
    "traded_tickers": schemas.TICKER_LINES_SCHEMA,
    "indicator_spec": schemas.INDICATOR_SPEC_SCHEMA,
    "refresh_ledger": schemas.LEDGER_SCHEMA,
    "price_payloads": schemas.PAYLOADS_SCHEMA,
    "price_bars": schemas.BAR_LINES_SCHEMA,
    "indicator_files": schemas.INDICATOR_FILES_SCHEMA,
    "branch_list": schemas.BRANCH_LINES_SCHEMA,
    "daily_returns": schemas.DAILY_RETURNS_SCHEMA,
    "monthly_shards": schemas.MONTHLY_SHARDS_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Reader for a directory that stores each table in ``TABLE_SCHEMAS`` as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def grid_paths(self) -> GridPaths:
        """Return the paths of the tables that define the rule grid."""
        return GridPaths(
            *map(self.path, ("signal_tickers", "traded_tickers", "indicator_spec"))
        )

    def price_paths(self) -> PricePaths:
        """Return the paths of the input tables for a price refresh."""
        table_names = (
            "signal_tickers",
            "traded_tickers",
            "price_payloads",
            "price_bars",
            "refresh_ledger",
        )
        return PricePaths(*map(self.path, table_names))

    def closes(self) -> DataFrame:
        """Return one valid closing price per ticker and day."""
        return bars.clean_closes(self.read("price_bars"))

    def cells(self) -> DataFrame:
        """Return the latest valid metrics for each branch and month."""
        return monthly.latest_valid_cells(self.read("monthly_shards"))

    def split_metrics(self) -> DataFrame:
        """Compute the default split's metrics for all branches with a complete lookback window."""
        return split.split_metrics(self.cells(), CAGR_SPLIT)
