"""Compare each query with its reference SQL statement, where one is defined."""

import inspect

import pytest

from drivegauge.queries.catalog import discover_queries
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    pytest.param(query, statement, id=name)
    for name, query in discover_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, folder, query, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))
