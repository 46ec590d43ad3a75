"""Helpers for comparing Spark results with DuckDB results and with each other."""

from collections.abc import Iterable

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rulescreen.queries.definitions import build_definition_sql
from rulescreen.queries.tables import TABLE_SCHEMAS

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(conn.sql(sql))


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL definition in DuckDB."""
    return run_sql(build_definition_sql(name), data_dir)


def back_returns(data_dir: str) -> pd.DataFrame:
    """Return gross returns by branch and month for branches with a complete lookback window in the standard split."""
    monthly_pdf = (
        run_reference_query("scan_monthly_shards", data_dir)
        .to_pandas()
        .query("'2010-02' <= month_year <= '2015-12'")
    )
    return monthly_pdf.pivot(
        index="branch", columns="month_year", values="gross_return"
    ).dropna()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles may differ by TOLERANCE; null is not NaN."""
    actual, expected = (
        _sort_rows(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        mismatches = np.flatnonzero(
            ~_compare_columns(
                actual[name].combine_chunks(), expected[name].combine_chunks()
            )
        )
        samples = [
            table.take(mismatches[:2]).to_pylist() for table in (actual, expected)
        ]
        assert not len(
            mismatches
        ), f"{name} differs in {len(mismatches)} rows, such as {samples[0]} instead of {samples[1]}"


def assert_rows_match_tuples(actual: pa.Table, expected: Iterable[tuple]) -> None:
    """Like ``assert_same_rows``, with the expected rows given as tuples in the table's column order."""
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema))


def _get_schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (field.name, field.type.id, getattr(field.type, "value_type", None))
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_columns(left: pa.Array, right: pa.Array) -> np.ndarray:
    nulls_match = _to_numpy(left.is_null()) == _to_numpy(right.is_null())
    if pa.types.is_list(left.type):
        is_equal = nulls_match & _compare_columns(
            left.value_lengths(), right.value_lengths()
        )
        if is_equal.all():
            is_equal[
                _to_numpy(left.value_parent_indices())[
                    ~_compare_columns(left.flatten(), right.flatten())
                ]
            ] = False
        return is_equal
    if pa.types.is_floating(left.type):
        return nulls_match & np.isclose(
            _to_numpy(left),
            _to_numpy(right),
            rtol=TOLERANCE,
            atol=TOLERANCE,
            equal_nan=True,
        )
    return nulls_match & _to_numpy(pc.equal(left, right).fill_null(True))


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
