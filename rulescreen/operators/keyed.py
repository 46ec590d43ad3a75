"""Skew-resistant deduplication, salting and join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rulescreen.functions.dates import truncate_to_month
from rulescreen.functions.sql import evaluate_once, aliased_exprs
from rulescreen.session import get_parallelism, repartition_by_keys

ROWS_PER_SALT_BUCKET = 256
_TILES_PER_TASK = 8
_MONTH_DAYS = range(1, 32)

# Dates with a non-null value in the output of `latest_per_day`, aligned with `array_compact(slots)`.
SLOT_DATES = "array_compact(transform(slots, (slot, i) -> if(slot IS NULL, NULL, date_add(month_start, i))))"


def latest_per_key(df: DataFrame, keys: Sequence[str], version_expr: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_expr``. Tied rows must be identical.

    Uses an aggregate instead of a window so that partial aggregation removes duplicates before the shuffle.
    """
    latest_exprs = {
        name: f"max_by(`{name}`, {version_expr})"
        for name in df.columns
        if name not in keys
    }
    return df.groupBy(*keys).agg(*aliased_exprs(**latest_exprs))


def latest_per_day(
    df: DataFrame,
    key: str,
    value_expr: str,
    version_expr: str,
    with_versions: bool = False,
) -> DataFrame:
    """Collect each day's latest value into a ``slots`` array per key and ``month_start``.

    ``value_expr`` should be non-null, as a null slot marks a day with no row. A single fixed-width aggregate
    deduplicates, sorts by date and groups by month, shuffling one row per month instead of one per day.
    ``with_versions`` adds the parallel array ``versions``.
    """

    def build_daily_array_expr(agg_expr: str) -> str:
        return (
            "array("
            + ", ".join(
                f"{agg_expr} FILTER (WHERE day_no = {day})" for day in _MONTH_DAYS
            )
            + ")"
        )

    input_cols = aliased_exprs(
        month_start=truncate_to_month("trade_date"),
        day_no="day(trade_date)",
        value=value_expr,
        version=version_expr,
    )
    agg_cols = aliased_exprs(slots=build_daily_array_expr("max_by(value, version)"))
    if with_versions:
        agg_cols += aliased_exprs(versions=build_daily_array_expr("max(version)"))
    return df.select(key, *input_cols).groupBy(key, "month_start").agg(*agg_cols)


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup_df``, which has one row per join key.

    Adaptive Query Execution (AQE) only splits a skewed join when both sides come directly from a shuffle. A table
    already grouped by the join keys would skip its shuffle, so the keys are wrapped in a generator to force one.
    """
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    return df.join(
        lookup_df.select(evaluate_once(**{key: key for key in join_keys}), *value_cols),
        list(join_keys),
        how,
    )


def with_salt(df: DataFrame, keys: Sequence[str], id_expr: str) -> DataFrame:
    """Add the salt column ``bundle`` and repartition by the keys and salt.

    Only large keys are split, each into just enough buckets of about ``ROWS_PER_SALT_BUCKET`` rows.
    ``id_expr`` identifies a row within its key.
    """
    salt_cols = aliased_exprs(bundle=f"pmod(xxhash64({id_expr}), bundles)")
    return repartition_by_keys(
        _with_salt_bucket_count(df, df, keys).select(*df.columns, *salt_cols),
        *keys,
        "bundle",
    )


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, join_keys: Sequence[str], id_expr: str
) -> DataFrame:
    """Perform a many-to-many inner join, distributing each hot key's output across tasks.

    AQE only detects skew in a join's input. To balance the output, ``skewed_df`` is salted and the matching
    rows of ``other_df`` are replicated once per salt bucket.
    """
    salt_cols = aliased_exprs(bundle="explode(sequence(0L, bundles - 1))")
    replicated_df = _with_salt_bucket_count(other_df, skewed_df, join_keys).select(
        *other_df.columns, *salt_cols
    )
    return replicated_df.join(
        with_salt(skewed_df, join_keys, id_expr).hint("merge"), [*join_keys, "bundle"]
    ).drop("bundle")


def tiled_cross_join(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join two DataFrames, distributing the output evenly across the cluster.

    ``large_df`` is hashed into tiles and ``small_df`` is replicated to each tile through the shuffle, so neither
    side has to fit in memory.
    """
    num_tiles = _TILES_PER_TASK * get_parallelism(large_df.sparkSession)
    tiled_df = repartition_by_keys(
        large_df.select("*", *aliased_exprs(tile=f"pmod(hash(*), {num_tiles})")), "tile"
    )
    replicated_df = small_df.select(
        "*", *aliased_exprs(tile=f"explode(sequence(0, {num_tiles - 1}))")
    )
    return tiled_df.join(replicated_df.hint("merge"), "tile").drop("tile")


def _with_salt_bucket_count(
    df: DataFrame, skewed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return lookup(
        df,
        skewed_df.groupBy(*keys).agg(
            *aliased_exprs(bundles=f"ceil(count(*) / {ROWS_PER_SALT_BUCKET})")
        ),
        keys,
    )
