"""Tests for ingestion, type casting and deduplication. The malformed inputs are synthetic."""

import math

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType

from ledgerlens.functions.parsing import parse_column
from ledgerlens.operators import cleaning
from ledgerlens.plans import layers
from ledgerlens.queries.layers_sql import EXPORTED_ROWS
from ledgerlens.queries.typing_sql import COLUMN_LIST
from ledgerlens.schema import BRONZE, EXPORT_HEADER
from ledgerlens.scratch import create_literal_df
from ledgerlens.session import temporary_settings
from ledgerlens.sources.tables import read_table, table_path
from tests.support import assert_same_rows, collect_rows

EXPORT_TEXT = f"""{EXPORT_HEADER}
1,TRANSFER,100.0,C1,100.0,0.0,D1,0.0,100.0,1,0
1, TRANSFER ,100.00, C1,1.0E2,0,D1 ,-0.0,100,1,0
2,PAYMENT,,C2,50.0,50.0,D2,0.0,0.0,0,0
2,PAYMENT,abc,C2,50.0,50.0,D2,0.0,0.0,0,0
3,transfer,5.0,C3,5.0,0.0,D1,100.0,105.0,0,0
"""

CAST_CASES = [
    (IntegerType(), {"+007": 7, "\t-3 ": -3, "2147483647": 2**31 - 1, "\v4\f": 4}),
    (
        IntegerType(),
        dict.fromkeys(["12.0", "2147483648", "１", "", "+", "\x017", "7\u2028", None]),
    ),
    (DoubleType(), {"1.0E2": 100.0, " .5": 0.5, "5.\n": 5.0, "-Infinity": -math.inf}),
    (
        DoubleType(),
        dict.fromkeys(["n/a", "1,204.50", "1e", ".", " ", "1\xa0", "1_0", None]),
    ),
    (StringType(), {" a b ": "a b", "\ta\xa0": "\ta\xa0", "  ": "", None: None}),
]


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT_TEXT)
    return str(path)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(("data_type", "expected"), CAST_CASES)
def test_parsing_does_not_depend_on_ansi_mode(spark, ansi, data_type, expected):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_literal_df(spark, [(text,) for text in expected], "text string")
        assert (
            dict(collect_rows(df.select("text", parse_column("text", data_type))))
            == expected
        )


def test_clean_is_idempotent(spark, awkward_dir):
    silver = cleaning.clean(read_table(spark, awkward_dir, "ledger_bronze"))
    assert_same_rows(cleaning.clean(silver), silver)


def test_deduplicate_keeps_lowest_id(spark, awkward_dir, awkward_db):
    deduped_df = cleaning.deduplicate(
        read_table(spark, awkward_dir, "ledger"), lowest=["txn_id"]
    )
    assert_same_rows(
        deduped_df,
        awkward_db.sql(f"SELECT min(txn_id), {COLUMN_LIST} FROM ledger GROUP BY ALL"),
    )


@pytest.mark.query("ingest_bronze")
def test_bronze_preserves_raw_rows_with_single_ingest_time(result, db):
    bronze = result
    assert bronze.schema == BRONZE
    assert_same_rows(
        bronze.drop("ingest_time"),
        db.sql(f"SELECT {COLUMN_LIST} FROM ({EXPORTED_ROWS})"),
    )
    [(ingest_time,)] = collect_rows(bronze.select("ingest_time").distinct())
    assert ingest_time is not None


def test_reload_overwrites_bronze(spark, export, tmp_path):
    for _ in range(2):
        assert layers.build_bronze(spark, export, str(tmp_path / "bronze")).count() == 5


def test_bronze_rows_are_split_between_silver_and_quarantine(
    spark, awkward_dir, tmp_path
):
    bronze_path = table_path(awkward_dir, "ledger_bronze")
    silver_path = str(tmp_path / "silver")
    quarantined_df = layers.build_silver_with_quarantine(
        spark, bronze_path, silver_path, str(tmp_path / "bad")
    )
    valid_df = spark.read.parquet(bronze_path).exceptAll(
        quarantined_df.drop("bad_columns")
    )
    assert not quarantined_df.isEmpty()
    assert_same_rows(spark.read.parquet(silver_path), cleaning.clean(valid_df))
