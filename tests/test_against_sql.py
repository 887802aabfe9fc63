"""Check that each query matches its reference SQL statement, where one exists."""

import pytest

from fieldlake.plans.registry import QUERIES
from fieldlake.plans.statements import load_query_sql
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_query_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, load_query_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if sql := load_query_sql(QUERIES[name]):
        assert_matches_sql(result_df, empty_dir, sql, may_be_empty=True)
    else:
        assert result_df.count() == {
            "form_catalog_refresh": 3,
            "analyst_sql_session": 8,
        }.get(name, 0)
