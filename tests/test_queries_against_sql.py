"""Test that every query with a reference SQL definition returns the same result as that SQL."""

import importlib

import pytest

from ledgerlens.queries.catalog import all_queries
from tests.support import assert_same_rows

QUERIES = all_queries()


def definition(name):
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


QUERIES_WITH_SQL = [
    pytest.param(name, marks=pytest.mark.query(name))
    for name in QUERIES
    if definition(name)
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, db, name):
    expected = db.sql(definition(name))
    assert result.columns == expected.columns
    assert_same_rows(result, expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_empty_tables(result, db, name):
    assert_same_rows(result, db.sql(definition(name)))


def test_queries_leave_no_persisted_rdds(spark, finished_runs):
    assert not spark.sparkContext._jsc.getPersistentRDDs()
