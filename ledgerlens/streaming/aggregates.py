"""Streaming aggregate tables. Transactions may arrive out of order; late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.functions.clock import HOURS_PER_DAY, day_number, hour_number
from ledgerlens.functions.flags import is_fraud
from ledgerlens.functions.stats import total
from ledgerlens.operators import late_rows
from ledgerlens.operators.activity import RECEIVER, hourly_totals
from ledgerlens.operators.risk import (
    ACTIVE_RISK_RULE,
    RiskRule,
    compute_user_features,
    user_risk,
)
from ledgerlens.scratch import checkpoint
from ledgerlens.sources.keyed_table import KeyedTable
from ledgerlens.streaming.control import StreamConfig


def user_risk_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the gold user-risk table written by :func:`maintain_user_risk`."""
    schema = StructType.fromDDL(
        "user_id string, txn_count long, avg_amount double, fraud_count long, "
        "rule_risk_flag int, label int"
    )
    return KeyedTable(spark, path, schema, ["user_id"])


def maintain_user_risk(
    transactions: DataFrame,
    gold: KeyedTable,
    progress: StreamConfig,
    rule: RiskRule = ACTIVE_RISK_RULE,
) -> StreamingQuery:
    """Maintain per-sender totals in the state store and upsert the rows each batch changes."""
    user_risk_df = user_risk(compute_user_features(transactions), rule)
    return progress.for_each_batch(user_risk_df, gold.upsert, mode="update")


def fraud_monitor_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of volume, fraud and source-flag metrics by type and window ``end_step``."""
    schema = StructType.fromDDL(
        "end_step long, type string, total_count long, fraud_count long, flagged_count long, "
        "total_fraud_amount double"
    )
    return KeyedTable(spark, path, schema, ["end_step", "type"])


def maintain_fraud_monitor(
    transactions: DataFrame,
    report: KeyedTable,
    progress: StreamConfig,
    window_hours: int = HOURS_PER_DAY,
) -> StreamingQuery:
    """Maintain fraud metrics over a ``window_hours`` window that slides by one hour.

    The state has one row per hour and type, which is rolled up into windows. Applying a sliding
    window directly would duplicate each transaction into every window that contains it.
    """
    metrics = {
        "total_count": count("*"),
        "fraud_count": count_if(is_fraud()),
        "flagged_count": count_if(col("isFlaggedFraud") == 1),
        "total_fraud_amount": total(when(is_fraud(), col("amount"))),
    }
    hourly = transactions.filter(isnotnull("step")).groupBy("step", "type")
    hourly = hourly.agg(*(metric.alias(name) for name, metric in metrics.items()))

    def upsert_windows(hourly_df: DataFrame, batch_id: int) -> None:
        end_steps = explode(sequence(hour_number(), hour_number() + (window_hours - 1)))
        windows = hourly_df.withColumn("end_step", end_steps).groupBy(
            "end_step", "type"
        )
        report.upsert(
            windows.agg(*(F.sum(name).alias(name) for name in metrics)), batch_id
        )

    return progress.for_each_batch(hourly, upsert_windows, mode="complete")


def receiver_velocity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of hourly totals and trailing-window velocity features per receiver."""
    schema = StructType.fromDDL(
        "nameDest string, step int, tx_count long, amount_sum double, "
        "dest_tx_count_1h long, dest_amount_sum_1h double, "
        "dest_tx_count_24h long, dest_amount_sum_24h double"
    )
    return KeyedTable(spark, path, schema, late_rows.HOUR_KEYS, part=day_number())


def maintain_receiver_velocity(
    transactions: DataFrame, velocity: KeyedTable, progress: StreamConfig
) -> StreamingQuery:
    """Upsert the hours with new transactions and the later hours whose velocity they affect."""

    def upsert_velocity(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint(hourly_totals(batch_df, RECEIVER))
        affected_range = late_rows.Reach(batch_totals)
        existing_df = velocity.read(
            batch_id, affected_range.narrow, affected_range.days
        )
        velocity.upsert(
            late_rows.revised_hours(existing_df, batch_totals.frame), batch_id
        )

    inflows_df = late_rows.timed_inflows(transactions).select(
        "nameDest", "step", "amount"
    )
    return progress.for_each_batch(inflows_df, upsert_velocity)
