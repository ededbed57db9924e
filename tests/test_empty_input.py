"""Tests that every query handles empty input tables."""

import pytest

from codeloom.queries.catalog import all_queries
from codeloom.sources.tables import TABLE_SCHEMAS
from tests.support.tables import collect_rows, save_rows

FIXED_ROW_COUNTS = {
    "verify_stores": 1,
    "repo_totals": 1,
    "revision_summary": 11,
    "idempotent_redelivery": 6,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        save_rows(input_dir, table_name, [])
    return str(input_dir)


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables(spark, empty_dir, name):
    rows = collect_rows(all_queries()[name](spark, empty_dir))
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert all(None not in row.values() for row in rows)
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    ), "nothing may be left on the executors"
