"""Helpers for running NumPy code in Spark tasks and for size-checked broadcasts."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rulescreen.llm.texts import BLOCK_BYTES, block_slices

MAX_BROADCAST_BYTES = 256 << 20
MAX_BROADCAST_ROWS = 1_000_000


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def temp_column_name() -> str:
    """Generate a unique temporary column name that cannot collide with the caller's columns."""
    return f"helper_{uuid.uuid4().int}"


def with_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    compute_fn: Callable[..., Sequence[np.ndarray | pa.Array | list]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to blocks of the text or list columns in ``inputs``.

    ``compute_fn`` is broadcast along with any model bound to it, and each task deserializes its own copy. It must
    return one array per output column. Existing columns with the same names are replaced; all others stay in the JVM.
    """
    payload = cloudpickle.dumps(compute_fn)
    if len(payload) > MAX_BROADCAST_BYTES:
        raise ValueError(f"A model of {len(payload)} bytes is too large to broadcast.")
    broadcast_payload = rows.sparkSession.sparkContext.broadcast(payload)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_fn = pickle.loads(broadcast_payload.value)
        for batch in batches:
            columns = batch.flatten()
            for block in block_slices(*columns, block_bytes=block_bytes):
                results = zip(
                    local_fn(*(column[block] for column in columns)),
                    fields,
                    strict=True,
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(values, field.type) for values, field in results],
                    fields=fields,
                )

    # Mark the UDF as nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    compute_udf = F.arrow_udf(evaluate, result_type).asNondeterministic()
    result_column = temp_column_name()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    output_columns = {field.name: F.col(result_column)[field.name] for field in fields}
    return (
        rows.withColumn(result_column, compute_udf(input_struct))
        .withColumns(output_columns)
        .drop(result_column)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table of IDs is within the broadcast row limit."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of IDs if it is within the broadcast row limit.

    Broadcasting avoids shuffling the texts on the other side of the join. Larger tables use a shuffle join.
    """
    return F.broadcast(df) if is_broadcastable(df) else df
