"""Silver profiling job: writes eight CSV reports, plus a JSON summary and label correlation ranking."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, date_format, lit

from ledgerlens.operators import correlation, outliers, profiling
from ledgerlens.schema import TRANSACTION_COLUMNS
from ledgerlens.scratch import checkpoint
from ledgerlens.session import run_concurrently
from ledgerlens.sources.layers import read_layer
from ledgerlens.sources.reports import write_report, write_summary

# Output folder -> report function, ordered slowest first.
_STANDALONE_REPORTS = {
    "outlier_analysis": outliers.iqr_outliers,
    "correlation_matrix": correlation.correlation_matrix,
    "value_behavior_stats": profiling.value_distribution,
    "type_stats": profiling.type_stats,
    "fraud_by_hour": profiling.fraud_by_hour,
    "fraud_by_day": profiling.fraud_by_day,
}
_OVERVIEW_REPORTS = ("general_stats", "null_metrics")

REPORTS = (*_STANDALONE_REPORTS, *_OVERVIEW_REPORTS)
SUMMARY = "summary"
LABEL_CORRELATIONS = "label_correlations"


def write_profile(spark: SparkSession, silver: str, reports: str) -> DataFrame:
    """Read the silver layer at ``silver`` and profile it with :func:`write_reports`."""
    return write_reports(read_layer(spark, silver, TRANSACTION_COLUMNS), reports)


def write_reports(silver: DataFrame, reports: str) -> DataFrame:
    """Overwrite all reports under ``reports`` and return the written summary.

    The reports run concurrently. Silver is not cached, since each report reads only the few
    Parquet columns it needs.
    """
    start_time = time.perf_counter()
    transactions = silver.select(*TRANSACTION_COLUMNS)

    def run_report(name: str) -> DataFrame:
        if name == SUMMARY:
            overview = checkpoint(
                profiling.compute_overview_reports(transactions)
            ).frame
            for section in _OVERVIEW_REPORTS:
                write_report(overview.select(f"{section}.*"), f"{reports}/{section}")
            return overview.select(f"{SUMMARY}.*")
        report = write_report(
            _STANDALONE_REPORTS[name](transactions), f"{reports}/{name}"
        )
        if name == "correlation_matrix":
            write_summary(
                correlation.rank_by_label_correlation(report),
                f"{reports}/{LABEL_CORRELATIONS}",
            )
        return report

    jobs = [*_STANDALONE_REPORTS, SUMMARY]
    *_, summary = run_concurrently(silver.sparkSession, run_report, jobs, len(jobs))
    run_metadata = {
        "execution_date": date_format(current_timestamp(), "yyyy-MM-dd HH:mm:ss"),
        "processing_time_sec": lit(time.perf_counter() - start_time),
    }
    return write_summary(summary.withColumns(run_metadata), f"{reports}/{SUMMARY}")
