"""Profiling reports over the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlens.operators import correlation, outliers, profiling, sketches
from ledgerlens.operators.features import build_transaction_features
from ledgerlens.plans.profiling import write_profile
from ledgerlens.scratch import scratch_folder
from ledgerlens.sources.reports import write_report
from ledgerlens.sources.tables import read_table, table_path


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger").drop("txn_id")


def profile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight profiling reports and return the flattened run summary."""
    summary = write_profile(
        spark, table_path(data_dir, "ledger"), scratch_folder(spark, "reports")
    )
    shape = col("dataset_shape")
    type_counts = col("data_types")
    return summary.select(
        shape[0].alias("total_rows"),
        shape[1].alias("total_columns"),
        *(
            type_counts[name].alias(f"{name}_columns")
            for name in ("int", "string", "double")
        ),
        "fraud_percentage",
        "execution_date",
        "processing_time_sec",
    )


def general_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's row count, fraud rate and amount statistics."""
    return profiling.general_stats(_read_transactions(spark, data_dir))


def type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, fraud count and mean amount per transaction type."""
    return profiling.type_stats(_read_transactions(spark, data_dir))


def value_behavior_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount distribution per class, with approximate quartiles."""
    return profiling.value_distribution(_read_transactions(spark, data_dir))


def exact_value_behavior_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount distribution per class, with exact quartiles for audited reports."""
    return profiling.value_distribution(_read_transactions(spark, data_dir), exact=True)


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraudulent transactions by hour of day."""
    return profiling.fraud_by_hour(_read_transactions(spark, data_dir))


def fraud_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraudulent transactions by day of week."""
    return profiling.fraud_by_day(_read_transactions(spark, data_dir))


def fraud_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly time series of fraud counts and amounts as a report."""
    hourly_fraud = profiling.fraud_by_step(_read_transactions(spark, data_dir))
    return write_report(hourly_fraud, scratch_folder(spark, "fraud_by_step"))


def null_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return profiling.null_counts(_read_transactions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, exact distinct count and null count."""
    return profiling.column_profile(_read_transactions(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns."""
    return correlation.correlation_matrix(_read_transactions(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ledger's numeric columns by their correlation with the fraud label."""
    return correlation.target_correlations(_read_transactions(spark, data_dir))


def outlier_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR bounds and outlier counts for every numeric column."""
    return outliers.iqr_outliers(_read_transactions(spark, data_dir))


def flag_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose amount is outside the ledger's IQR bounds."""
    return outliers.flag_outliers(
        read_table(spark, data_dir, "ledger").select("txn_id", "amount")
    )


def approx_rolling_amount_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily amount outliers per type using IQR bounds from the preceding week."""
    return outliers.count_rolling_outliers(_read_transactions(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count, null count and zero count per feature layer column."""
    features = build_transaction_features(read_table(spark, data_dir, "ledger"))
    return sketches.approx_column_profile(features.drop("txn_id"))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders and receivers per day and over a trailing seven-day window."""
    return sketches.estimate_active_accounts(_read_transactions(spark, data_dir))


def approx_receiver_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per receiver; high fan-in is typical of funnel accounts."""
    return sketches.receiver_fan_in(_read_transactions(spark, data_dir))
