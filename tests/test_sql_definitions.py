"""Test that every job with a SQL definition returns the same result as that query."""

import pytest

from gradeloom import definitions
from gradeloom.catalog import all_jobs
from tests.support import assert_same_rows, run_sql


def assert_matches_sql(spark, data_dir, name):
    columns, expected = run_sql(data_dir, definitions.sql(name))
    actual_df = all_jobs()[name](spark, data_dir)
    assert expected
    assert actual_df.columns == columns
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("name", definitions.names())
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize("name", definitions.names())
def test_matches_sql_on_medium_dataset(spark, medium_dir, name):
    assert_matches_sql(spark, medium_dir, name)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", ["word_tfidf"])
def test_matches_sql_with_broadcast_disabled(spark, odd_dir, name):
    assert_matches_sql(spark, odd_dir, name)
