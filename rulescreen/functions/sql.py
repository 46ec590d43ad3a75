"""Helpers for building Spark SQL expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword name."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def evaluate_once(**expressions: str) -> Column:
    """Like ``aliased_exprs``, but prevent expensive expressions from being re-evaluated.

    The optimizer inlines a regular column's expression into every downstream filter and lambda that references it.
    It cannot inline the output of a generator.
    """
    return F.expr(f"inline(array({struct_of(expressions)}))")


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def collect_sorted_structs(*fields: str, where: str | None = None) -> str:
    """Aggregate a group of bounded size into an array of structs, ordered by ``fields``."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"sort_array(collect_list(struct({', '.join(fields)})){filter_clause})"


def to_dense_array(
    entries: str, index_field: str, value_field: str, first_index: str
) -> str:
    """Extract ``value_field`` from an array of structs sorted by ``index_field``, filling index gaps with null."""
    previous_index = f"coalesce(get({entries}, i - 1).{index_field}, {first_index} - 1)"
    padded = f"concat(array_repeat(NULL, e.{index_field} - {previous_index} - 1), array(e.{value_field}))"
    return f"flatten(transform({entries}, (e, i) -> {padded}))"


def string_literal(text: str) -> str:
    """Quote text as a SQL string literal. Dollar signs are also escaped to prevent Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def typed_literal(value: list | dict | None, data_type: str) -> str:
    """Convert a nested Python value (lists, dicts, numbers, dates, strings) to an expression Spark constant-folds."""
    json_text = json.dumps(value, default=str, separators=(",", ":"))
    return f"from_json({string_literal(json_text)}, '{data_type}')"


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from literal rows, such as job parameters or fitted values."""
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline({typed_literal(rows, f'array<struct<{schema}>>')})"
    )
