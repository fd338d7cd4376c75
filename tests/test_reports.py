"""Tests for approximate report statistics, report row ordering, and the profiling job."""

import csv
import json
import math
import re

import pytest
from pyspark.sql.functions import col, corr, lit, pmod, when, xxhash64

from ledgerlens.operators import correlation, outliers, profiling
from ledgerlens.operators.quantiles import column_quantiles
from ledgerlens.plans.profiling import LABEL_CORRELATIONS, REPORTS, write_profile
from ledgerlens.queries import reports, reports_sql
from ledgerlens.queries.features_sql import RISKY_TYPE_FILTER, TRANSACTION_FEATURES
from ledgerlens.scratch import create_literal_df
from ledgerlens.sources.tables import table_path
from tests.support import (
    assert_approx_quantile,
    assert_same_rows,
    make_ledger_df,
    collect_rows,
)


def fetch_column_values(db, column, where="true", parameters=None):
    sql = f"SELECT {column} FROM ledger WHERE {column} IS NOT NULL AND {where}"
    return [value for (value,) in db.execute(sql, parameters).fetchall()]


def is_outlier(value, q1, q3):
    return value is not None and not q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (
        q3 - q1
    )


@pytest.mark.query("value_behavior_stats")
def test_approx_quartiles_per_class(result, db):
    quartile_cols = ", ".join(profiling.QUARTILES)
    exact_sql = f"SELECT * EXCLUDE ({quartile_cols}) FROM ({reports_sql.EXACT_VALUE_BEHAVIOR_STATS})"
    assert_same_rows(result.drop(*profiling.QUARTILES), db.sql(exact_sql))
    for row in result.collect():
        amounts = fetch_column_values(
            db, "amount", "isFraud IS NOT DISTINCT FROM ?", [row.isFraud]
        )
        for name, probability in profiling.QUARTILES.items():
            assert_approx_quantile(amounts, row[name], probability, error=0.0001)


@pytest.mark.query("outlier_analysis")
def test_outlier_counts_are_consistent_with_quartiles(result, db):
    rows = result.collect()
    assert [row.column for row in rows] == [
        *reports_sql.MEASURE_COLUMNS,
        "isFlaggedFraud",
    ]
    for row in rows:
        values = fetch_column_values(db, row.column)
        assert_approx_quantile(values, row.q1, 0.25, error=0.0001)
        assert_approx_quantile(values, row.q3, 0.75, error=0.0001)
        assert row.outlier_count == sum(
            is_outlier(value, row.q1, row.q3) for value in values
        )
        assert row.percentage == pytest.approx(
            100 * row.outlier_count / len(db.table("ledger"))
        )


@pytest.mark.parametrize("exact", [False, True])
def test_value_on_iqr_bound_is_not_an_outlier(spark, exact):
    values = [(value, None) for value in (1, 2, 3, 4, 5, 6, 12, 100, None, None)]
    result = outliers.iqr_outliers(
        create_literal_df(spark, values, "x long, empty double"), exact=exact
    )
    assert collect_rows(result) == [
        ("x", 2, 6, 4, -4, 12, 1, 10),
        ("empty", 0, 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.query("flag_amount_outliers")
def test_amount_outlier_flags_use_global_iqr_bounds(result, db):
    [(q1, q3)] = collect_rows(result.select("q1", "q3").distinct())
    assert_approx_quantile(fetch_column_values(db, "amount"), q1, 0.25, error=0.0001)
    assert_approx_quantile(fetch_column_values(db, "amount"), q3, 0.75, error=0.0001)
    txns = collect_rows(db.sql("SELECT txn_id, amount FROM ledger"))
    assert_same_rows(
        result, [(*row, q1, q3, int(is_outlier(row[1], q1, q3))) for row in txns]
    )


@pytest.mark.query("approx_rolling_amount_fences")
def test_rolling_iqr_bounds_use_previous_seven_days(result, db):
    rows = result.collect()
    assert sum(row.row_count for row in rows) == len(
        fetch_column_values(db, "amount", "step IS NOT NULL")
    )
    predicate = "type IS NOT DISTINCT FROM ? AND trunc(step / 24) BETWEEN ? AND ?"
    for row in rows:
        day_amounts = fetch_column_values(
            db, "amount", predicate, [row.type, row.day, row.day]
        )
        history = fetch_column_values(
            db, "amount", predicate, [row.type, row.day - 7, row.day - 1]
        )
        assert (row.row_count, row.history_rows) == (len(day_amounts), len(history))
        if history:
            assert_approx_quantile(history, row.q1, 0.25, error=0.003)
            assert_approx_quantile(history, row.q3, 0.75, error=0.003)
            assert row.outlier_count == sum(
                is_outlier(value, row.q1, row.q3) for value in day_amounts
            )
        else:
            assert (row.q1, row.q3, row.outlier_count) == (None, None, None)


def test_exact_deciles_are_unaffected_by_floating_point_error(spark, as_if_large):
    probabilities = [decile / 10 for decile in range(1, 10)]
    actual = column_quantiles(spark.range(1, 101), ["id"], probabilities, exact=True)
    assert actual == {"id": list(range(10, 100, 10))}


@pytest.mark.query("approx_column_profile")
def test_approx_column_profile_of_feature_layer(result, sample_db):
    features = (
        sample_db.sql(TRANSACTION_FEATURES).to_arrow_table().drop_columns("txn_id")
    )
    rows = result.collect()
    assert [row.column_name for row in rows] == features.column_names
    for row in rows:
        values = features[row.column_name].to_pylist()
        is_string = row.column_name in ("type", "nameOrig", "nameDest")
        assert row.approx_distinct == pytest.approx(len(set(values) - {None}), rel=0.08)
        assert row.null_count == values.count(None)
        assert row.zero_count == (None if is_string else values.count(0))


@pytest.mark.query("approx_active_accounts")
def test_active_accounts_per_day_and_week(result, db):
    rows = result.collect()
    assert sum(row.txn_count for row in rows) == len(fetch_column_values(db, "step"))
    for row in rows:
        for role, column in (("senders", "nameOrig"), ("receivers", "nameDest")):
            for name, lookback_days in ((role, 0), (f"{role}_7d", 6)):
                predicate = "trunc(step / 24) BETWEEN ? AND ?"
                accounts = set(
                    fetch_column_values(
                        db, column, predicate, [row.day - lookback_days, row.day]
                    )
                )
                assert row[name] == pytest.approx(len(accounts), rel=0.04)


@pytest.mark.query("approx_receiver_fan_in")
def test_fan_in_per_receiver(result, db):
    exact_counts = db.sql(
        "SELECT nameDest, count(*), count(*) FILTER (isFraud = 1), count(DISTINCT nameOrig) "
        f"FROM ledger WHERE {RISKY_TYPE_FILTER} AND nameDest IS NOT NULL GROUP BY nameDest"
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.08))
        for row in sorted(collect_rows(exact_counts))
    ]
    assert sorted(collect_rows(result)) == expected


def test_correlation_with_constant_column_is_nan(spark):
    df = spark.range(0, 70, 1, 7).withColumns({"flat": lit(0.1), "falling": -col("id")})
    matrix = {
        row[:2]: row[2] for row in collect_rows(correlation.correlation_matrix(df))
    }
    assert matrix["id", "falling"] == pytest.approx(-1)
    assert matrix["flat", "flat"] == 1 and math.isnan(matrix["flat", "id"])


@pytest.mark.query("target_correlations")
def test_correlations_are_sorted_by_signed_value(result):
    correlations = [row.correlation for row in result.collect()]
    assert correlations == sorted(correlations, reverse=True) and correlations[-1] < 0


def test_avg_fraud_amount_rounds_half_up(spark):
    fraud_df = make_ledger_df(spark, "amount", [(0.01,), (0.06,)], step=1, isFraud=1)
    assert (0.01 + 0.06) / 2 < 0.035
    assert profiling.fraud_by_hour(fraud_df).first().avg_fraud_amount == 0.04


def test_profiling_job_overwrites_with_sorted_consistent_reports(
    spark, sample_dir, sample_db, tmp_path
):
    for _ in range(2):
        write_profile(spark, table_path(sample_dir, "ledger"), str(tmp_path))

    def read_column(report, name):
        [file] = (tmp_path / report).glob("*.csv")
        return [
            int(row[name] or -1)
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    [summary_file] = (tmp_path / "summary").glob("*.json")
    summary = json.loads(summary_file.read_text())
    row_count = len(sample_db.table("ledger"))
    output_dirs = {path.name for path in tmp_path.iterdir()}
    assert output_dirs == {*REPORTS, "summary", LABEL_CORRELATIONS}
    assert summary["dataset_shape"] == [row_count, 11]
    assert summary["data_types"] == {"int": 3, "string": 3, "double": 5}
    assert sum(read_column("type_stats", "total_count")) == row_count
    assert sum(read_column("value_behavior_stats", "count")) == row_count
    assert read_column("fraud_by_day", "day_of_week") == sorted(
        read_column("fraud_by_day", "day_of_week")
    )
    for report in ("type_stats", "fraud_by_hour"):
        assert read_column(report, "fraud_count") == sorted(
            read_column(report, "fraud_count"), reverse=True
        )
    [correlations_file] = (tmp_path / LABEL_CORRELATIONS).glob("*.json")
    expected = sample_db.sql(
        f"FROM ({reports_sql.TARGET_CORRELATIONS}) ORDER BY correlation DESC"
    )
    actual = [
        tuple(json.loads(line).values())
        for line in correlations_file.read_text().splitlines()
    ]
    assert actual == [
        (name, pytest.approx(value)) for name, value in collect_rows(expected)
    ]


def test_correlation_is_numerically_stable_with_outlier_in_first_row(spark):
    noise = pmod(xxhash64("id"), lit(1_000)) / 7
    noise_with_outlier = when(col("id") == 0, 1e12).otherwise(noise)
    df = spark.range(2_000_000).select(
        noise_with_outlier.alias("x"), (noise + 1e6).alias("isFraud")
    )
    actual = dict(collect_rows(correlation.target_correlations(df)))["x"]
    assert actual == pytest.approx(
        df.agg(corr("x", "isFraud")).first()[0], rel=1e-9, abs=0
    )


def test_profile_summary(spark, awkward_dir, awkward_db):
    [summary] = reports.profile_reports(spark, awkward_dir).collect()
    [(row_count, fraud_count)] = collect_rows(
        awkward_db.sql("SELECT count(*), sum(isFraud)::INT FROM ledger")
    )
    assert summary[:6] == (
        row_count,
        11,
        3,
        3,
        5,
        pytest.approx(100 * fraud_count / row_count),
    )
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", summary.execution_date)
    assert summary.processing_time_sec > 0
