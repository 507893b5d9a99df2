"""Every analysis with a plain SQL statement of its result matches DuckDB on stored tables."""

import pytest

from compare import duckdb_rows, same_rows
from tessera.plans import queries
from tessera.plans.expected_sql import EXPECTED


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_matches_sql(spark, small, name):
    expected = duckdb_rows(small, EXPECTED[name])
    actual = getattr(queries, name)(spark, small).toPandas()
    assert same_rows(actual, expected) is None
