"""Test that every query with a reference SQL definition returns the same rows as that definition."""

import pytest

from subtide.catalog import QUERIES
from subtide.definitions import load_definition, has_definition
from tests.support import assert_matches_sql, run_sql

pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if has_definition(name)]
)


def test_matches_sql_on_sample_tables(spark, samples, name):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(QUERIES[name](spark, data_dir), load_definition(name), data_dir)


@pytest.mark.usefixtures("no_broadcast")
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    _, expected = run_sql(load_definition(name), odd_dir)
    assert expected, "the odd tables must give every query something to find"
    assert_matches_sql(QUERIES[name](spark, odd_dir), load_definition(name), odd_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), load_definition(name), empty_dir
    )
