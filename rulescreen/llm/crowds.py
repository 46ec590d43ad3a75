"""Salted join for skewed data, where one key, such as a group of duplicates, holds a large share of all rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs

MIN_SLICE_ROWS = 500
MAX_CROWDS = 200_000


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a ``lookup_df`` with few rows per ``key``, salting the hot keys.

    A key is hot if its row count (``size`` in ``key_counts``) exceeds the bucket size. Its rows are hashed into salt
    buckets by ``id``, and its lookup rows are replicated to each bucket. The bucket size grows with the input so that
    fewer than ``MAX_CROWDS`` keys are hot, which bounds the broadcast. Wrong or missing counts affect skew, not results.
    """
    total_rows, max_key_rows = key_counts.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    bucket_size = max(MIN_SLICE_ROWS, math.ceil(total_rows / MAX_CROWDS))
    if max_key_rows <= bucket_size:
        return rows.join(lookup_df, key, how)
    hot_keys = F.broadcast(
        key_counts.where(f"size > {bucket_size}").select(
            key, *aliased_exprs(slices=f"ceil(size / {bucket_size})")
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, key, "left")
            .fillna({"slices": 1})
            .select(*df.columns, *aliased_exprs(salt=salt_expr))
        )

    salted = add_salt(rows, "pmod(xxhash64(id), slices)")
    replicated = add_salt(lookup_df, "explode(sequence(0L, slices - 1))")
    return salted.join(replicated, [key, "salt"], how).drop("salt")
