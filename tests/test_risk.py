"""Tests for the risk rule, its data quality checks, and the risk mart."""

import logging
import os

from ledgerlens.operators import checks, risk
from ledgerlens.plans.risk_mart import GOLD_TABLE, STAGING_VIEW, build_risk_mart
from ledgerlens.schema import USER_FEATURES
from ledgerlens.scratch import create_literal_df
from ledgerlens.sources.tables import table_path
from tests.support import assert_same_rows, make_ledger_df, collect_rows

USERS = [
    ("U1", 21, None, 500.01, 0),
    ("U2", 20, None, 900.0, 1),
    ("U3", 21, None, 500.0, 0),
    ("U4", 21, None, None, None),
    (None, 30, None, 600.0, 2),
]


def test_mart_is_rebuilt_and_failed_check_only_warns(spark, tmp_path, caplog):
    create_literal_df(spark, USERS, USER_FEATURES.toDDL()).write.parquet(
        str(tmp_path / "users")
    )
    users_path = str(tmp_path / "users" / "*.parquet")
    mart_dir = str(tmp_path / "mart")
    build_risk_mart(spark, users_path, mart_dir, risk.RiskRule(0, 0))
    with caplog.at_level(logging.WARNING):
        mart = build_risk_mart(spark, users_path, mart_dir)

    assert spark.table(STAGING_VIEW).columns == USER_FEATURES.names
    assert_same_rows(
        spark.sql(f"SELECT user_id, rule_risk_flag, label FROM {GOLD_TABLE}"),
        [("U1", 1, 0), ("U2", 0, 1), ("U3", 0, 0), ("U4", 0, 0), (None, 1, 1)],
    )
    assert collect_rows(mart.checks) == [
        ("not_null", "user_id", 5, 1, False),
        ("accepted_values", "rule_risk_flag", 5, 0, True),
    ]
    assert "check not_null failed on user_id for 1 of 5 rows" in caplog.text


def test_relative_mart_path_is_not_resolved_against_warehouse_dir(
    spark, awkward_dir, tmp_path
):
    users_path = table_path(awkward_dir, "user_extract")
    build_risk_mart(spark, users_path, os.path.relpath(tmp_path), prefix="relative_")
    assert (tmp_path / "user_risk" / "_SUCCESS").exists()


def test_null_passes_accepted_values_check(spark):
    flags_df = create_literal_df(spark, [(0,), (1,), (None,), (7,), (7,)], "flag int")
    suite = [checks.AcceptedValues("flag", (0, 1)), checks.NotNull("flag")]
    assert collect_rows(
        checks.run_checks(flags_df, suite).select("violating_rows")
    ) == [(2,), (1,)]
    assert collect_rows(checks.violating_values(flags_df, suite[:1])) == [
        ("flag", "7", 2)
    ]


def test_risk_periods_track_flag_transitions(spark):
    txns = [
        (1, 900.0),
        (30, 900.0),
        (50, 900.0),
        (100, 0.0),
        (101, 0.0),
        (102, 0.0),
        (200, None),
    ]
    ledger_df = make_ledger_df(spark, "step amount", txns, nameOrig="U")
    periods_df = risk.compute_risk_periods(ledger_df, risk.RiskRule(min_txns=1))
    assert_same_rows(
        periods_df, [("U", 0, 1, 0, 1), ("U", 1, 4, 1, 2), ("U", 4, None, 0, 6)]
    )
