"""Read a landing directory as a streaming source."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rulescreen.session import clone_session

_REPLAY_ROWS_PER_TASK = 10_000_000


@dataclass(frozen=True)
class FeedConfig:
    """The landing directory and ingestion settings for a stream of Parquet files.

    Without ``every_seconds``, a job returns once it has processed all available files. ``shuffle_partitions`` sets the
    parallelism of the stages that ingest a micro-batch, and defaults to the session's setting.
    """

    landing: str
    files_per_batch: int = 1000
    every_seconds: int | None = None
    shuffle_partitions: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the landing directory."""
        if self.shuffle_partitions:
            spark = clone_session(
                spark, {"spark.sql.shuffle.partitions": str(self.shuffle_partitions)}
            )
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.landing)
        )

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output: str,
    ) -> None:
        """Call ``process_batch`` on each micro-batch, resuming from ``output/checkpoint``."""
        trigger = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        writer.option(
            "checkpointLocation", f"{output}/checkpoint"
        ).start().awaitTermination()


def replay_as_feed(df: DataFrame, landing_dir: str, num_batches: int) -> FeedConfig:
    """Copy a table to ``landing_dir`` and return a feed sized to backfill it in about ``num_batches`` micro-batches."""
    spark, row_count = df.sparkSession, df.count()
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _REPLAY_ROWS_PER_TASK),
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(row_count / (num_batches * num_tasks))
    ).parquet(landing_dir)
    num_files = len(spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    return FeedConfig(
        landing_dir,
        files_per_batch=max(1, math.ceil(num_files / num_batches)),
        shuffle_partitions=num_tasks,
    )
