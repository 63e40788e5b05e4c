"""Each query with a SQL statement of its result matches DuckDB running that SQL."""

import pytest

from fleetpulse.equivalent_sql import all_equivalent_sql
from fleetpulse.plans.catalog import JOBS
from tests.frames import assert_same_rows, duckdb_result

NAMES = sorted(all_equivalent_sql())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, name, dataset):
    tables_dir = f"{data_root}/{dataset}"
    expected = duckdb_result(tables_dir, all_equivalent_sql()[name])
    assert_same_rows(JOBS[name](spark, tables_dir), expected)
