"""Input tables, stored in a single directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schema

TABLE_SCHEMAS = {
    "ledger": schema.LEDGER,
    "ledger_lines": schema.EXPORT_LINES,
    "ledger_bronze": schema.BRONZE,
    "ledger_backlog": schema.BRONZE,
    "user_extract": schema.USER_FEATURES,
    "model_scores": schema.MODEL_SCORES,
    "fraud_verdicts": schema.VERDICTS,
    "metric_log": schema.METRIC_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
