"""Queries for the full feature layer and for individual feature groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import activity, features, patterns, verdicts
from ledgerlens.operators.activity import RECEIVER, SENDER, AccountSide
from ledgerlens.operators.cleaning import filter_types, new_transactions
from ledgerlens.plans.layers import build_features
from ledgerlens.schema import LABEL, TRANSACTION_COLUMNS
from ledgerlens.scratch import scratch_folder
from ledgerlens.sources.tables import read_table, table_path

_SUMMED = ("amount", LABEL)


def _read_side_transactions(
    spark: SparkSession, data_dir: str, side: AccountSide
) -> DataFrame:
    transactions = filter_types(read_table(spark, data_dir, "ledger"))
    return transactions.select("txn_id", side.account, "step", *_SUMMED)


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the ledger's balance, time, recency, history and velocity features."""
    return build_features(
        spark, table_path(data_dir, "ledger"), scratch_folder(spark, "features")
    )


def new_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for newly ingested transactions without rebuilding the ledger's features."""
    ledger, bronze = (
        read_table(spark, data_dir, name) for name in ("ledger", "ledger_bronze")
    )
    return features.build_incremental_features(
        ledger, new_transactions(bronze, ledger)
    ).drop("given")


def row_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals, flags and time features without history, shuffles or null imputation."""
    transactions = filter_types(read_table(spark, data_dir, "ledger"))
    return features.add_row_features(transactions).drop(*TRANSACTION_COLUMNS)


def sender_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency of the sender's previous transfer or cash-out; null if there is none."""
    return activity.recency(
        _read_side_transactions(spark, data_dir, SENDER), SENDER
    ).drop(*_SUMMED)


def receiver_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency of the receiver's previous transfer or cash-out; null if there is none."""
    return activity.recency(
        _read_side_transactions(spark, data_dir, RECEIVER), RECEIVER
    ).drop(*_SUMMED)


def sender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, amount and fraud count of the sender's prior transfers and cash-outs."""
    return activity.history(
        _read_side_transactions(spark, data_dir, SENDER), SENDER
    ).drop(*_SUMMED)


def receiver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, amount and fraud count of the receiver's prior transfers and cash-outs."""
    return activity.history(
        _read_side_transactions(spark, data_dir, RECEIVER), RECEIVER
    ).drop(*_SUMMED)


def sender_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sender's transaction count and total amount over the previous 24 hours."""
    return activity.velocity(
        _read_side_transactions(spark, data_dir, SENDER), SENDER, [24]
    ).drop(*_SUMMED)


def receiver_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the receiver's transaction count and total amount over the previous 1 and 24 hours."""
    return activity.velocity(
        _read_side_transactions(spark, data_dir, RECEIVER), RECEIVER
    ).drop(*_SUMMED)


def receiver_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receiver's analyst-confirmed frauds as of each transaction's time."""
    ledger = read_table(spark, data_dir, "ledger")
    return verdicts.compute_known_fraud_counts(
        ledger, read_table(spark, data_dir, "fraud_verdicts")
    )


def payee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transfers and cash-outs to new payees and total prior payments per sender and payee."""
    return patterns.compute_payee_history(read_table(spark, data_dir, "ledger"))
