"""Test that queries match their SQL definitions, if any, in rows, column names and types."""

import pytest

from logtimeline.queries.catalog import all_queries
from logtimeline.queries.definitions import list_defined_queries, load_query_sql
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_sql_definition(spark, archive, name):
    assert (
        assert_matches_sql(
            all_queries()[name](spark, archive), archive, load_query_sql(name)
        )
        > 0
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables(spark, empty_archive, name):
    result_df = all_queries()[name](spark, empty_archive)
    if name in list_defined_queries():
        assert_matches_sql(result_df, empty_archive, load_query_sql(name))
    else:
        assert result_df.collect() == []
