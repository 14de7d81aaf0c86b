"""Tests that queries with exact results match their DuckDB reference SQL."""

import pytest

from jobatlas import catalog
from tests.helpers import assert_matches_sql
from tests.odd_tables import write_empty_tables

QUERIES = catalog.queries()
STATEMENTS = catalog.load_sql_statements()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(spark, folder, name):
    write_empty_tables(folder, keep_settings=True)
    result_df = QUERIES[name](spark, folder)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], folder)
    else:
        assert result_df.collect() == []
