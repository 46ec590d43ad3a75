"""Writers for reports and rejected rows."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from rulescreen.session import repartition_by_keys
from rulescreen.sources.folders import list_child_names

log = logging.getLogger(__name__)


def to_single_sorted_partition(report: DataFrame, *order: str | Column) -> DataFrame:
    """Sort a small report (bounded by a top-N limit or date range) into one partition so it is written as one file."""
    return report.repartition(1).sortWithinPartitions(*order)


def write_csv_report(report: DataFrame, folder: str, *order: str | Column) -> None:
    """Overwrite a report of bounded size with a single sorted CSV file that has a header."""
    to_single_sorted_partition(report, *order).write.mode("overwrite").csv(
        folder, header=True, escape='"'
    )


def write_per_anchor(rows: DataFrame, anchors: Sequence[date], folder: str) -> None:
    """Overwrite the Parquet partitions for ``anchors``, leaving all other partitions untouched.

    An existing partition whose anchor no longer has any rows is overwritten with an empty file.
    """
    existing_names = set(list_child_names(rows.sparkSession, folder))
    writer = repartition_by_keys(rows, "anchor").write.partitionBy("anchor")
    if not existing_names:
        writer.mode("append").parquet(folder)
        return
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)
    written_anchors = {row.anchor for row in rows.select("anchor").distinct().collect()}
    for partition in existing_names.intersection(
        f"anchor={anchor}" for anchor in anchors if anchor not in written_anchors
    ):
        rows.drop("anchor").limit(0).write.mode("overwrite").parquet(
            f"{folder}/{partition}"
        )


def write_findings(rows: DataFrame, folder: str, what: str) -> None:
    """Overwrite a Parquet table of issues, and log a warning if it is not empty."""
    rows.write.mode("overwrite").parquet(folder)
    row_count = rows.sparkSession.read.schema(rows.schema).parquet(folder).count()
    if row_count:
        log.warning("%s: %d, listed in %s", what, row_count, folder)
