"""N-gram model metadata: the totals and discounts stored alongside the count tables.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

The table of order n holds five values per n-gram. The first is its adjusted count: the raw count if n is the highest
order or the n-gram starts a text, and otherwise the number of distinct preceding tokens. The rest are its context
statistics: the sum of the adjusted counts of its continuations, and how many of those counts are 1, 2 and 3 or more.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rulescreen.llm.ngrams.tables import VOCABULARY_TABLE, TableStore
from rulescreen.sources.folders import qualify_path, get_disk_usage

NUM_NGRAM_VALUES = 5
MAX_DISTRIBUTED_BYTES = 64 << 30
# Discounts for adjusted counts of 0, 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]
_SUMMARY = "summary"


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``discounts`` has one row per order from 1; ``empty_context`` holds the unigrams' context statistics."""

    tables: TableStore
    train_tokens: int
    distinct_tokens: int
    discounts: list[list[float]]
    empty_context: list[int]

    @property
    def order(self) -> int:
        """The length of the longest n-grams."""
        return len(self.discounts)

    def save_summary(self, spark: SparkSession, folder: str) -> None:
        """Write the model metadata to ``folder`` as JSON, completing the saved model."""
        spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        ).write.text(f"{folder}/{_SUMMARY}")


def load_ngram_model(
    spark: SparkSession, folder: str, max_shipped_bytes: int = MAX_DISTRIBUTED_BYTES
) -> NgramModel:
    """Load a trained model from ``folder``. See ``distribute_tables`` for the size limit."""
    summary = json.loads(spark.read.text(f"{folder}/{_SUMMARY}").first().value)
    saved_tables = TableStore(**summary.pop("tables"))
    tables = resolve_table_store(
        spark,
        f"{folder}/{saved_tables.uri.rpartition('/')[2]}",
        saved_tables.shards,
        saved_tables.shard_bits,
    )
    model = NgramModel(tables, **summary)
    distribute_tables(
        spark,
        folder,
        tables,
        [VOCABULARY_TABLE, *map(ngram_table, range(1, model.order + 1))],
        max_shipped_bytes,
    )
    return model


def resolve_table_store(
    spark: SparkSession, path: str, num_shards: int, shard_bits: int
) -> TableStore:
    """Return the table store for ``path``.

    Tables on a mounted file system are memory-mapped in place. Those in HDFS or an object store must be copied to executors.
    """
    uri = qualify_path(spark, path)
    return TableStore(
        uri, num_shards, shard_bits, is_shipped=not uri.startswith("file:")
    )


def distribute_tables(
    spark: SparkSession,
    folder: str,
    tables: TableStore,
    table_names: Sequence[str],
    max_bytes: int,
) -> None:
    """Distribute completed tables to all current and future executors, if needed.

    Raises ``ValueError`` if ``folder`` exceeds ``max_bytes``, to avoid filling executor disks. On a mounted file
    system nothing is copied, so the limit does not apply.
    """
    if not tables.is_shipped:
        return
    if (size := get_disk_usage(spark, folder).bytes) > max_bytes:
        raise ValueError(
            f"{folder} has {size} bytes, too many to copy to every executor. Mount it on them instead."
        )
    for table_name in table_names:
        spark.sparkContext.addFile(tables.folder(table_name), recursive=True)


def ngram_table(size: int) -> str:
    """Return the table name for n-grams of order ``size``."""
    return f"{size}grams"


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate one order's discounts from the number of n-grams with adjusted counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        count
        - (count + 1) * scale * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return [0.0, *discounts] if min(discounts) > 0 else FALLBACK_DISCOUNTS
