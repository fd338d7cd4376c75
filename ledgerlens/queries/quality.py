"""Data quality checks and audits for the raw files, bronze loads and ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import arrivals, audits, checks, verdicts
from ledgerlens.sources.tables import read_table


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each invalid transaction type and flag value in the ledger."""
    return checks.violating_values(
        read_table(spark, data_dir, "ledger"), checks.LEDGER_CHECKS
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's header and field counts, as ingestion silently pads or truncates rows."""
    return audits.audit_exports(read_table(spark, data_dir, "ledger_lines"))


def bronze_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load by counting its duplicate, previously seen, late and new rows."""
    bronze = read_table(spark, data_dir, "ledger_bronze")
    return audits.reconcile_loads(bronze, read_table(spark, data_dir, "ledger"))


def _read_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = "ledger", "ledger_bronze", "ledger_backlog"
    ledger, bronze, backlog = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return arrivals.first_arrivals(bronze.union(backlog), ledger)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new transactions by hours late, with the share each watermark would drop."""
    return arrivals.lateness_distribution(_read_first_arrivals(spark, data_dir))


def velocity_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's 24-hour receiver counts at ingestion time with their final values."""
    return arrivals.serving_skew(
        _read_first_arrivals(spark, data_dir), read_table(spark, data_dir, "ledger")
    )


def balance_residual_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate real balance mismatches from rounding errors that also set the residual flags."""
    return audits.audit_residuals(read_table(spark, data_dir, "ledger"))


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find opening balances that differ from the account's previous closing balance."""
    return audits.find_balance_discontinuities(read_table(spark, data_dir, "ledger"))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows that duplicate an earlier transaction in every column except ``txn_id``."""
    return audits.find_duplicate_transactions(read_table(spark, data_dir, "ledger"))


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay in days until analysts correct the original fraud labels."""
    ledger = read_table(spark, data_dir, "ledger")
    return verdicts.compute_label_maturity(
        ledger, read_table(spark, data_dir, "fraud_verdicts")
    )
