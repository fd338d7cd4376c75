"""Test helpers for building small DataFrames and comparing results."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.schema import LEDGER
from ledgerlens.sources.tables import TABLE_SCHEMAS, table_path


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def to_arrow_table(records, schema):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def write_tables(data_dir, **tables):
    """Write all input tables to Parquet from lists of dicts. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def make_ledger_df(spark, columns, rows, **constants):
    """Build a ledger DataFrame from ``rows`` and the space-separated names in ``columns``.

    By default, ``txn_id`` counts from 1, ``type`` is TRANSFER and other columns are null.
    """
    records = (
        {
            "txn_id": txn_id,
            "type": "TRANSFER",
            **constants,
            **dict(zip(columns.split(), row)),
        }
        for txn_id, row in enumerate(rows, 1)
    )
    return spark.createDataFrame(to_arrow_table(records, LEDGER), LEDGER)


def collect_rows(result):
    """Collect a Spark DataFrame or DuckDB relation as a list of tuples."""
    table = (
        result.toArrow()
        if hasattr(type(result), "toArrow")
        else result.to_arrow_table()
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    """Sort by non-float values first so that rounding error cannot reorder keyed rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.4f}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(
            result if isinstance(result, list) else collect_rows(result), key=_sort_key
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_approx_quantile(values, estimate, probability, error):
    """Assert that ``estimate`` is in ``values`` and approximates the ``probability`` quantile.

    The allowed rank error is ``error * len(values) + 2``.
    """
    assert estimate in values
    min_rank = sum(value < estimate for value in values) + 1
    max_rank = sum(value <= estimate for value in values)
    tolerance = error * len(values) + 2
    assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
