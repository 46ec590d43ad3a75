"""Queries over the rule grid and the branch list."""

from pyspark.sql import DataFrame, SparkSession

from rulescreen.operators import bars, branches, calendars
from rulescreen.plans import grid
from rulescreen.queries.tables import Tables
from rulescreen.session import new_scratch_dir
from rulescreen.sources.lists import read_branch_list

TRIAL_BRANCHES = 1000


def generate_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the full grid of rules with available data from exported list files, and write it as a branch list."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_dir(spark, "grid")
    list_paths = grid.export_lists(spark, tables.grid_paths(), output_dir)
    return grid.generate_branches(
        spark, list_paths, tables.path("price_bars"), output_dir
    )


def sink_branch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the generated branch list and read it back as an evaluation would, exposing IDs that a hyphen makes unparseable."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_dir(spark, "grid")
    grid.generate_branches(
        spark, tables.grid_paths(), tables.path("price_bars"), output_dir
    )
    return branches.decode(
        read_branch_list(spark, f"{output_dir}/branches").select("branch")
    )


def first_n_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``TRIAL_BRANCHES`` rules of the grid in generation order, for a trial run."""
    tables = Tables(spark, data_dir)
    return grid.read_grid(
        spark, tables.grid_paths(), tables.read("price_bars")
    ).first_branches(TRIAL_BRANCHES)


def decode_branch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct ID in the branch list into its seven typed fields."""
    return branches.decode(
        branches.listed_ids(Tables(spark, data_dir).read("branch_list"))
    )


def branch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed branches that cannot be evaluated, each with its first failed validation check."""
    valid_lines = bars.filter_valid_lines(Tables(spark, data_dir).read("price_bars"))
    return branches.find_invalid_branches(
        decode_branch_ids(spark, data_dir), valid_lines
    )


def align_pair_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each listed signal/traded ticker pair on common dates, with the traded ticker's price change between them."""
    tables = Tables(spark, data_dir)
    ticker_pairs = (
        branches.listed_rules(tables.read("branch_list"))
        .select(*calendars.PAIR_KEYS)
        .distinct()
    )
    return calendars.align_closes(ticker_pairs, tables.closes())
