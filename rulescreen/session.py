"""SparkSession setup and helpers for parallelism and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescreen.sources import disposal

Result = TypeVar("Result")

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
_MIN_REBALANCE_PARTITIONS = 64

# Performance and resource tuning only; every job is also correct under Spark's defaults.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
SQL_DEFAULTS = {
    # Jobs have dozens of stages, and Spark regenerates the plan description after each one.
    "spark.sql.ui.explainMode": "simple",
    # The first ICU `upper` call stalls each JVM for seconds to build lookup tables. Java's case mappings avoid this.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Returns data compresses very well, so even a small file has enough rows for several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The small first-level hash map only slows down aggregation by branch, a long, high-cardinality key.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Fit up to 80 years of history in the in-memory window buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "20000",
    # Apply the per-anchor rank limit before the shuffle for every top N used by the presets.
    "spark.sql.optimizer.windowGroupLimitThreshold": "25000",
}


@dataclass(frozen=True)
class IntermediateTables:
    """The intermediate tables written by a job, tracked by write ID, oldest first."""

    spark: SparkSession
    marks: list[str] = field(default_factory=list)

    def free(self, keep_latest: bool = False) -> None:
        """Delete the tables, optionally keeping the latest. This invalidates DataFrames derived from deleted tables."""
        while len(self.marks) > keep_latest:
            write_id = self.marks.pop(0)
            disposal.dispose(
                self.spark, get_shared_dir(self.spark), f"step-{write_id}", write_id
            )


_tracked_tables: ContextVar[IntermediateTables | None] = ContextVar(
    "noted_steps", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned SparkSession. Cluster config overrides ``SQL_DEFAULTS``, and ``settings`` override everything."""
    builder = SparkSession.builder.appName("rulescreen")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONF, **(settings or {})}).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, leaving the caller's other jobs unaffected."""
    cloned_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        # Non-Spark keys are Hadoop config, such as mounts and credentials.
        if not key.startswith("spark.") or spark.conf.isModifiable(key):
            cloned_session.conf.set(key, value)
    return cloned_session


def with_session_conf(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``rows`` to a cloned session with the given config overrides (see ``clone_session``)."""
    spark = rows.sparkSession
    view_name = f"handed_over_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return clone_session(spark, settings).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONF_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="rulescreen-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so they are computed once and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back so that Spark has accurate size statistics.

    Prefer this to ``materialize`` in iterative jobs. A checkpoint inherits its plan's size estimate, and repeated
    joins multiply the estimates into numbers so large that query planning stalls.
    """
    spark = rows.sparkSession
    write_id = disposal.new_write_id()
    table_path = f"{get_shared_dir(spark)}/step-{write_id}"
    rows.write.parquet(table_path)
    if tables := _tracked_tables.get():
        tables.marks.append(write_id)
    return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def noting_steps(spark: SparkSession) -> Iterator[IntermediateTables]:
    """Track the intermediate tables that ``as_table`` writes within the block so the job can clean them up."""
    token = _tracked_tables.set(tables := IntermediateTables(spark))
    try:
        yield tables
    finally:
        _tracked_tables.reset(token)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-heavy stage.

    Adaptive query execution (AQE) does not change this count. Set ``spark.sql.shuffle.partitions`` so that a task
    gets at most about five million series-days (indicator series * traded tickers * trading days).
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition by ``keys`` across the whole cluster.

    AQE coalesces partitions by input size, which leaves too few tasks for a stage with high fan-out.
    An explicit partition count prevents this.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def force_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_by_keys``, but force the shuffle Spark would skip after a groupBy or join on the same keys."""
    return repartition_by_keys(rows, F.xxhash64(*keys))


def rebalance(rows: DataFrame, *keys: str) -> DataFrame:
    """Rebalance by ``keys`` for an evenly sized write, coalescing small partitions and splitting skewed ones."""
    return rows.hint(
        "rebalance",
        max(get_parallelism(rows.sparkSession), _MIN_REBALANCE_PARTITIONS),
        *keys,
    )


@contextmanager
def meanwhile(
    spark: SparkSession, step: Callable[..., Result], *arguments: object
) -> Iterator[Future[Result]]:
    """Run ``step`` as a background Spark job. On exit, wait for it to finish and propagate any exception.

    This lets a small report use idle capacity between the main job's stages instead of blocking it.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(step), *arguments
        )
        yield future
        future.result()
