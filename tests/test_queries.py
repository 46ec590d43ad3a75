"""Compare built-in queries with their reference SQL and, on hand-built tables, with Python reference implementations."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from rulescreen.cli import discover_queries
from rulescreen.queries.definitions import list_definition_names
from tests.builders import NAN
from tests.compare import (
    assert_rows_match_tuples,
    assert_same_rows,
    run_reference_query,
)
from tests.odd_tables import write_empty_tables
from tests.plain_loops import REFERENCE_IMPLEMENTATIONS

QUERIES = discover_queries()
SQL_DEFINED_QUERIES = sorted(set(QUERIES) & set(list_definition_names()))
QUERIES_BY_DATASET = {
    "generated": SQL_DEFINED_QUERIES,
    "odd": sorted({*SQL_DEFINED_QUERIES, *REFERENCE_IMPLEMENTATIONS}),
    "empty": sorted(QUERIES),
}
CASES = [
    (dataset, name) for dataset, names in QUERIES_BY_DATASET.items() for name in names
]


@pytest.fixture(scope="module")
def outcomes(
    request, spark, data_dir, odd_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case. Cases run concurrently because planning dominates runtime on small tables."""
    dataset_dirs = {
        "generated": data_dir,
        "odd": odd_dir,
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }

    def check_query(tables: str, name: str) -> None:
        result = QUERIES[name](spark, dataset_dirs[tables]).toArrow()
        if name in SQL_DEFINED_QUERIES:
            assert_same_rows(result, run_reference_query(name, dataset_dirs[tables]))
        if name in REFERENCE_IMPLEMENTATIONS and tables != "generated":
            assert_rows_match_tuples(
                result, REFERENCE_IMPLEMENTATIONS[name](dataset_dirs[tables])
            )
        elif name not in SQL_DEFINED_QUERIES:
            assert result.num_rows == 0

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_result"
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "c"], "value": [1.0, None], "values": [[1.0], [2.0, None]]},
        {"key": ["a", "b"], "value": [1.000001, None], "values": [[1.0], [2.0, None]]},
        {"key": ["a", "b"], "value": [1.0, NAN], "values": [[1.0], [2.0, None]]},
        {"key": ["a", "b"], "value": [1, None], "values": [[1.0], [2.0, None]]},
        {"key": ["a", "b"], "value": [1.0, None], "values": [[1.0], [2.0, 0.0]]},
        {"key": ["a", "b"], "value": [1.0, None], "values": [[1.0, 2.0], [None]]},
        {"key": ["a"], "value": [1.0], "values": [[1.0]]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    table = pa.table(
        {"key": ["a", "b"], "value": [1.0, None], "values": [[1.0], [2.0, None]]}
    )
    assert_same_rows(table, table.take([1, 0]))
    with pytest.raises(AssertionError):
        assert_same_rows(table, pa.table(other))
