"""Queries that initialize tables from the input data and then update them incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod

from ledgerlens.operators.cleaning import conform_to_schema
from ledgerlens.operators.joins import join_lookup_table
from ledgerlens.plans import incremental
from ledgerlens.plans.maintained import MaintainedLayers
from ledgerlens.plans.models import log_evaluations
from ledgerlens.plans.running_profile import (
    IncrementalProfile,
    load_id_expr,
    list_load_ids,
)
from ledgerlens.schema import LEDGER
from ledgerlens.scratch import scratch_folder
from ledgerlens.sources.daily_table import DailyTable
from ledgerlens.sources.metric_log import MetricLog
from ledgerlens.sources.tables import read_table

_DELIVERIES = 3


def _build_merged_silver(ledger: DataFrame, bronze: DataFrame) -> DailyTable:
    silver = incremental.init_silver_table(
        ledger, scratch_folder(ledger.sparkSession, "silver")
    )
    incremental.merge_loads(silver, bronze)
    return silver


def merge_bronze_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze loads into silver, then replay the latest load to simulate a restart."""
    ledger, bronze = (
        read_table(spark, data_dir, name) for name in ("ledger", "ledger_bronze")
    )
    silver = _build_merged_silver(ledger, bronze)
    latest_ingest_time = bronze.agg(F.max("ingest_time")).scalar()
    incremental.merge_loads(
        silver, bronze.filter(col("ingest_time") == latest_ingest_time)
    )
    return silver.read().select(*LEDGER.names, "first_ingest_time")


def apply_fraud_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update silver's labels from the latest analyst verdicts, preserving the original labels."""
    ledger = read_table(spark, data_dir, "ledger")
    silver = incremental.init_silver_table(ledger, scratch_folder(spark, "silver"))
    incremental.update_labels(silver, read_table(spark, data_dir, "fraud_verdicts"))
    return silver.read().select(*LEDGER.names, "booked_isFraud", "verdict_id")


def upsert_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ledger's month into the user features, then replay it to simulate a restart."""
    extract, ledger = (
        read_table(spark, data_dir, name) for name in ("user_extract", "ledger")
    )
    users = incremental.init_user_table(extract, scratch_folder(spark, "users"))
    incremental.upsert_user_period(users, ledger, period=1)
    incremental.upsert_user_period(users, ledger, period=1)
    return users.read()


def refresh_late_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute receiver velocity made stale by late-arriving data and return the updated rows."""
    ledger, bronze = (
        read_table(spark, data_dir, name) for name in ("ledger", "ledger_bronze")
    )
    velocity_table = incremental.init_velocity_table(
        ledger, scratch_folder(spark, "velocity")
    )
    incremental.refresh_velocity(
        velocity_table, _build_merged_silver(ledger, bronze), conform_to_schema(bronze)
    )
    return (
        velocity_table.read()
        .filter(isnotnull("old_count_24h"))
        .drop("nameDest", "step")
    )


def backfill_daily_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily transaction type report, overwriting only the days with new rows."""
    ledger, bronze = (
        read_table(spark, data_dir, name) for name in ("ledger", "ledger_bronze")
    )
    report = incremental.init_daily_report_table(
        ledger, scratch_folder(spark, "daily_report")
    )
    incremental.backfill_daily_report(
        report, _build_merged_silver(ledger, bronze), conform_to_schema(bronze)
    )
    return report.read()


def maintain_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply batches of loads and verdicts to silver, features and gold, then replay all loads."""
    table_names = "ledger", "ledger_bronze", "fraud_verdicts"
    ledger, bronze, verdicts = (
        read_table(spark, data_dir, name) for name in table_names
    )
    layers = MaintainedLayers(spark, scratch_folder(spark, "layers"))
    load_ids = list_load_ids(bronze)
    layers.start(ledger)
    for batch in range(_DELIVERIES):
        batch_load_ids = load_ids[
            batch
            * len(load_ids)
            // _DELIVERIES : (batch + 1)
            * len(load_ids)
            // _DELIVERIES
        ]
        layers.deliver(loads=bronze.filter(load_id_expr().isin(batch_load_ids)))
        layers.deliver(
            verdicts=verdicts.filter(pmod("verdict_id", lit(_DELIVERIES)) == batch)
        )
    layers.deliver(loads=bronze)
    senders = layers.gold.read().select(
        "user_id", "txn_count", "rule_risk_flag", "label"
    )
    senders = senders.toDF(
        "nameOrig", "sender_txn_count", "sender_risk_flag", "sender_label"
    )
    features = layers.features.read().drop("row_key")
    return join_lookup_table(
        features, senders, ["nameOrig"], keys_from=layers.silver.read()
    )


def profile_after_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the loads in order and return the numeric column profiles after each load."""
    profile = IncrementalProfile(spark, scratch_folder(spark, "profile"))
    profile.start(read_table(spark, data_dir, "ledger"))
    profile.add_loads(read_table(spark, data_dir, "ledger_bronze"))
    profile.write_reports()
    return profile.history.read()


def append_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each scored model's metrics to the existing metric log and return the full log."""
    log = MetricLog(spark, scratch_folder(spark, "metric_log"))
    log.append(read_table(spark, data_dir, "metric_log"))
    log_evaluations(read_table(spark, data_dir, "model_scores"), log)
    return log.read()
