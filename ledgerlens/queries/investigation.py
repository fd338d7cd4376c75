"""Fraud investigation queries: bursts, cash-outs, fraud rings and fund tracing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import network, patterns, verdicts
from ledgerlens.sources.tables import read_table


def receiver_peak_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour window with the most transactions for each receiver."""
    return patterns.find_peak_bursts(read_table(spark, data_dir, "ledger"))


def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transfers to cash-outs of the same amount by the receiver within 24 hours."""
    return patterns.match_transfers_to_cashouts(read_table(spark, data_dir, "ledger"))


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose total outflow roughly matches their total inflow on the same day."""
    return patterns.find_pass_through_accounts(read_table(spark, data_dir, "ledger"))


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraudulent and legitimate volume a known-fraud receiver blocklist would block."""
    ledger, verdicts_df = (
        read_table(spark, data_dir, name) for name in ("ledger", "fraud_verdicts")
    )
    return verdicts.backtest_blocklist(ledger, verdicts_df)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by fraudulent transfers."""
    return network.fraud_rings(read_table(spark, data_dir, "ledger"))


def trace_fraud_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds forward in time from fraudulent transfers to every reachable account."""
    return network.trace_funds(read_table(spark, data_dir, "ledger"))


def account_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate fraud labels over the transfer graph for ten iterations."""
    return network.propagate_risk(read_table(spark, data_dir, "ledger"))
