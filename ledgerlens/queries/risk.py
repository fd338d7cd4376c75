"""User feature and risk rule queries."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.ml.experiments import predict_user_risk
from ledgerlens.operators import checks, risk
from ledgerlens.plans.layers import build_user_features
from ledgerlens.plans.risk_mart import build_risk_mart
from ledgerlens.scratch import scratch_folder, scratch_prefix
from ledgerlens.sources.tables import read_table, table_path

# Sweep 0.5x, 1x and 2x the current thresholds.
SWEPT_MIN_TXNS = (10, 20, 40)
SWEPT_MIN_AVG = (250, 500, 1000)


def _build_gold_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.user_risk(read_table(spark, data_dir, "user_extract"))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-sender transaction counts, amounts and fraud counts as input to the risk mart."""
    return build_user_features(
        spark, table_path(data_dir, "ledger"), scratch_folder(spark, "users")
    )


def user_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate the gold user-risk table from the user extract."""
    users_path = table_path(data_dir, "user_extract")
    mart_path = scratch_folder(spark, "mart")
    return build_risk_mart(spark, users_path, mart_path, prefix=scratch_prefix()).gold


def user_risk_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold table's two data quality checks and return the results."""
    return checks.run_checks(
        _build_gold_from_extract(spark, data_dir), checks.USER_RISK_CHECKS
    )


def user_risk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows that fail a data quality check, for remediation."""
    return checks.violating_rows(
        _build_gold_from_extract(spark, data_dir), checks.USER_RISK_CHECKS
    )


def user_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each user was and was not flagged by the risk rule."""
    return risk.compute_risk_periods(read_table(spark, data_dir, "ledger"))


def risk_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the risk rule against the fraud label at the current and neighbouring thresholds."""
    rules = [
        risk.RiskRule(*pair)
        for pair in itertools.product(SWEPT_MIN_TXNS, SWEPT_MIN_AVG)
    ]
    return risk.evaluate_rules(read_table(spark, data_dir, "user_extract"), rules)


def user_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a risk model on the user extract and score ledger senders alongside the rule flag."""
    transactions = read_table(spark, data_dir, "ledger").filter("nameOrig IS NOT NULL")
    user_risk = risk.user_risk(risk.compute_user_features(transactions))
    return predict_user_risk(_build_gold_from_extract(spark, data_dir), user_risk).drop(
        "fraud_count"
    )
