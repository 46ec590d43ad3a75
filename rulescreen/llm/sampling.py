"""Deterministic, size-bounded training samples that depend only on row ids, not on partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.llm.tasks import broadcast_if_small, sanitize_utf8
from rulescreen.session import as_table

_HASH_RANGE = 1 << 52
# Oversample slightly so that sampling variance and approximate group counts do not leave too few rows.
_SURPLUS_SHARE, _SURPLUS_ROWS = 1.25, 100


def bounded_sample(keys: DataFrame, max_rows: int, per: str | None = None) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows from a narrow table with an ``id``, overall or for each ``per`` group.

    Each group is downsampled to roughly that size by id hash before ranking. The result is ready to be joined back to
    the wide table.
    """
    hashed = keys.withColumn(
        "ticket", F.expr(f"pmod(xxhash64(id), {_HASH_RANGE}) / {_HASH_RANGE}")
    )
    group_size = F.approx_count_distinct("id").alias("group_rows")
    target_rows = _SURPLUS_SHARE * max_rows + _SURPLUS_ROWS
    if per:
        with_group_size = hashed.join(
            broadcast_if_small(as_table(keys.groupBy(per).agg(group_size))), per
        )
        candidates = with_group_size.where(
            F.col("ticket") * F.col("group_rows") < target_rows
        ).distinct()
        rank = F.row_number().over(Window.partitionBy(per).orderBy("ticket", "id"))
        sample = candidates.withColumn("place", rank).where(F.col("place") <= max_rows)
    else:
        candidates = hashed.where(
            F.col("ticket") * keys.agg(group_size).first().group_rows < target_rows
        ).distinct()
        sample = candidates.orderBy("ticket", "id").limit(max_rows)
    return broadcast_if_small(as_table(sample.select(*keys.columns)))


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``id``, ``text`` and ``labels`` (one 0 or 1 per label column).

    Labels greater than 0 map to 1. Label rows with a null or no matching document are dropped. Duplicate ids are
    resolved by taking the maximum of each label and of the text.
    """
    binary_labels = [
        (F.col(name).cast("double") > 0).cast("int") for name in label_columns
    ]
    valid_labels = labels.dropna(subset=[id_column, *label_columns])
    labels_by_id = valid_labels.groupBy(F.col(id_column).alias("id")).agg(
        F.array(*map(F.max, binary_labels)).alias("labels")
    )
    texts = documents.select(
        F.col(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    )
    sample = bounded_sample(
        as_table(labels_by_id.join(texts.select("id"), "id", "left_semi")), max_rows
    )
    return (
        texts.join(sample, "id")
        .groupBy("id", "labels")
        .agg(*aliased_exprs(text="max(text)"))
    )
