"""Ingestion, cleaning and end-to-end pipeline queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import layers
from ledgerlens.plans.end_to_end import JOBS, Lake
from ledgerlens.scratch import scratch_folder, scratch_prefix
from ledgerlens.sources.exports import restore_exports
from ledgerlens.sources.tables import read_table, table_path


def _restore_exports(spark: SparkSession, data_dir: str) -> str:
    export_dir = scratch_folder(spark, "exports")
    restore_exports(read_table(spark, data_dir, "ledger_lines"), export_dir)
    return export_dir


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_folder(spark, "lake"), scratch_prefix())


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports into bronze as raw strings with a single ingestion timestamp."""
    export_dir = _restore_exports(spark, data_dir)
    return layers.build_bronze(spark, export_dir, scratch_folder(spark, "bronze"))


def clean_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, trim and deduplicate bronze rows to build the silver layer."""
    bronze_path = table_path(data_dir, "ledger_bronze")
    return layers.build_silver(spark, bronze_path, scratch_folder(spark, "silver"))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows with unparseable numbers, listing the bad columns; clean the rest."""
    return layers.build_silver_with_quarantine(
        spark,
        bronze=table_path(data_dir, "ledger_bronze"),
        silver=scratch_folder(spark, "silver"),
        quarantine=scratch_folder(spark, "quarantine"),
    )


def files_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the exports to silver, then resume it to build the feature layer."""
    export_dir = _restore_exports(spark, data_dir)
    lake = _create_scratch_lake(spark)
    lake.run(export_dir, ["bronze", "silver"])
    lake.run(export_dir, ["bronze", "silver", "features"], resume=True)
    return lake.layer("features")


def files_to_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the gold table of user risk flags and fraud labels from the exports."""
    lake = _create_scratch_lake(spark)
    lake.run(_restore_exports(spark, data_dir), ["bronze", "silver", "users", "gold"])
    return lake.layer("gold")


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job on the exports, resuming once before training, and return output counts."""
    export_dir = _restore_exports(spark, data_dir)
    lake = _create_scratch_lake(spark)
    lake.metric_log.append(read_table(spark, data_dir, "metric_log"))
    lake.run(export_dir, [job for job in JOBS if job != "model"])
    lake.run(export_dir, resume=True)
    return lake.inventory()
