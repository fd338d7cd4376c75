"""Tests for the feature layer: hand-computed values, data leakage and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from ledgerlens.operators import activity, features
from ledgerlens.operators.skew import MIN_SLICE_ROWS_SETTING
from ledgerlens.session import temporary_settings
from ledgerlens.sources.tables import read_table
from tests.support import assert_same_rows, make_ledger_df, physical_plan, collect_rows

TIMELINE = [
    (1, "TRANSFER", 10.0, "C1", "D1", 0),
    (2, "CASH_OUT", 20.0, "C2", "D1", 1),
    (2, "TRANSFER", 30.0, "C1", "D1", 0),
    (3, "PAYMENT", 999.0, "C1", "D1", 0),
    (3, "CASH_OUT", 40.0, "C3", "D1", 0),
    (25, "TRANSFER", 50.0, "C1", "D1", 0),
    (26, "CASH_OUT", 60.0, "C2", "D1", 0),
    (168, "TRANSFER", 70.0, "C1", "D2", 1),
]

# The PAYMENT row is filtered out. Row 2 counts towards row 3's history but not its hourly windows.
# Step 1 falls inside the 24-hour window of row 6 but outside that of row 7.
EXPECTED = {
    "txn_id": [1, 2, 3, 5, 6, 7, 8],
    "hour_of_day": [1, 2, 2, 3, 1, 2, 0],
    "day_of_week": [0, 0, 0, 0, 1, 1, 0],
    "orig_prev_step": [0, 0, 1, 0, 2, 2, 25],
    "orig_delta_step": [-1, -1, 1, -1, 23, 24, 143],
    "dest_prev_step": [0, 1, 2, 2, 3, 25, 0],
    "dest_delta_step": [-1, 1, 0, 1, 22, 1, -1],
    "dest_count_past": [0, 1, 2, 3, 4, 5, 0],
    "dest_sum_amount_past": [0, 10, 30, 60, 100, 150, 0],
    "dest_hist_fraud": [0, 0, 1, 1, 1, 1, 0],
    "dest_tx_count_1h": [0, 1, 1, 2, 0, 1, 0],
    "dest_amount_sum_1h": [0, 10, 10, 50, 0, 50, 0],
    "dest_tx_count_24h": [0, 1, 1, 3, 4, 4, 0],
    "dest_amount_sum_24h": [0, 10, 10, 60, 100, 140, 0],
}


def test_features_match_hand_computed_values(spark):
    ledger = make_ledger_df(
        spark, "step type amount nameOrig nameDest isFraud", TIMELINE
    )
    result = (
        features.build_transaction_features(ledger).orderBy("txn_id").select(*EXPECTED)
    )
    assert result.toArrow().to_pydict() == EXPECTED


def test_null_step_rows_share_window_and_sort_first(spark):
    ledger = make_ledger_df(spark, "step amount", [(None, 1.0), (5, 2.0), (None, 4.0)])
    result = features.build_transaction_features(ledger).orderBy("txn_id")
    columns = (
        "step",
        "dest_delta_step",
        "dest_count_past",
        "dest_tx_count_1h",
        "dest_amount_sum_24h",
    )
    assert collect_rows(result.select(*columns)) == [
        (0, -1, 0, 2, 5),
        (5, -1, 2, 0, 0),
        (0, -1, 1, 2, 5),
    ]


def test_extreme_steps_do_not_overflow(spark):
    ledger = make_ledger_df(spark, "step", [(-(2**31),), (1 - 2**31,), (2**31 - 1,)])
    result = features.build_transaction_features(ledger).orderBy("txn_id")
    assert collect_rows(result.select("dest_tx_count_24h")) == [(0,), (1,), (0,)]


@pytest.mark.parametrize(("tolerance", "flagged"), [(0.0, 1), (0.005, 0)])
def test_balance_tolerance_ignores_floating_point_error(spark, tolerance, flagged):
    ledger = make_ledger_df(
        spark, "oldbalanceOrg amount newbalanceOrig", [(0.3, 0.1, 0.2)]
    )
    row = features.add_row_features(ledger, tolerance).first()
    assert (row.is_errorBalanceOrig, row.is_errorBalanceDest) == (flagged, 0)


def test_features_do_not_leak_future_data(spark, awkward_dir, as_if_large):
    ledger = read_table(spark, awkward_dir, "ledger").filter(isnotnull("step"))
    cutoff_filter = col("step") <= 40
    assert_same_rows(
        features.build_transaction_features(
            ledger.filter(cutoff_filter).repartition(5)
        ),
        features.build_transaction_features(ledger).filter(cutoff_filter),
    )


def test_handles_heavy_skew_on_single_account_and_hour(spark):
    is_skewed_row = col("id") % 3 == 0
    df = spark.range(90_000).select(
        col("id").alias("txn_id"),
        when(is_skewed_row, 7).otherwise(col("id") % 50).cast("int").alias("step"),
        when(is_skewed_row | (col("id") == 8), "hot")
        .otherwise(F.hex("id"))
        .alias("nameDest"),
        lit(2.0).alias("amount"),
        lit(0).alias("isFraud"),
    )
    spec = activity.AccountFeatureSpec(
        activity.RECEIVER, history=True, velocity_spans=[1]
    )
    hot_account_df = activity.add_account_features(df, [spec]).filter(
        "nameDest = 'hot'"
    )
    assert_same_rows(
        hot_account_df.select("txn_id", "dest_count_past", "dest_amount_sum_1h"),
        [(3 * past_count, past_count, 0.0) for past_count in range(30_000)]
        + [(8, 30_000, 60_000.0)],
    )
    assert re.search(
        r"Exchange hashpartitioning\(nameDest#\d+, _slice",
        physical_plan(hot_account_df),
    )


def test_one_shuffle_and_sort_per_side_without_hot_accounts(spark, sample_dir):
    with temporary_settings(spark, {MIN_SLICE_ROWS_SETTING: 10**9}):
        plan = physical_plan(
            features.build_transaction_features(read_table(spark, sample_dir, "ledger"))
        )
    assert (plan.count("Exchange "), plan.count("Sort "), plan.count("Join ")) == (
        2,
        2,
        0,
    )
    assert "PushedFilters: [In(type" in plan


def test_scans_transactions_four_times_when_both_sides_are_skewed(spark, awkward_dir):
    ledger = read_table(spark, awkward_dir, "ledger")
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    with temporary_settings(spark, {MIN_SLICE_ROWS_SETTING: 4}):
        collect_rows(
            features.build_transaction_features(
                ledger.mapInArrow(count_scans, ledger.schema)
            )
        )
    assert scan_count.value == 4


def test_hot_accounts_use_broadcast_join_to_avoid_extra_shuffle(spark, sample_dir):
    with temporary_settings(spark, {MIN_SLICE_ROWS_SETTING: 200}):
        plan = physical_plan(
            features.build_transaction_features(read_table(spark, sample_dir, "ledger"))
        )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
