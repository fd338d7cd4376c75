"""Operators for analyst verdicts, which confirm or correct a transaction's label after booking."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ledgerlens.functions.clock import day_number, hour_number
from ledgerlens.functions.flags import flag, is_fraud
from ledgerlens.functions.stats import total
from ledgerlens.operators.cleaning import filter_types
from ledgerlens.operators.joins import join_lookup_table, prefilter
from ledgerlens.operators.skew import SkewAwareWindow
from ledgerlens.schema import LABEL
from ledgerlens.scratch import MaterializedFrame, checkpoint


def verdict_priority() -> Column:
    """Return a sort key whose maximum is the latest verdict, or null for an undecided verdict.

    Verdicts are ordered by ``decided_step`` (nulls lowest), with ties broken by ``verdict_id``.
    """
    return when(isnotnull(LABEL), struct("decided_step", "verdict_id", LABEL))


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return each transaction's latest decided verdict as ``won_step``, ``won_id``, ``won_label``."""
    decided_df = verdicts.filter(isnotnull(LABEL))
    latest_verdicts = decided_df.groupBy("txn_id").agg(
        F.max(verdict_priority()).alias("won")
    )
    return latest_verdicts.select("txn_id", "won.*").toDF(
        "txn_id", "won_step", "won_id", "won_label"
    )


def correct_labels(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Replace each row's label with that of its latest verdict, if it has one."""
    joined_df = join_lookup_table(
        df, get_latest_verdicts(verdicts).select("txn_id", "won_label"), ["txn_id"]
    )
    return joined_df.withColumn(LABEL, coalesce("won_label", LABEL)).drop("won_label")


def add_verdict_columns(ledger: DataFrame) -> DataFrame:
    """Add the label provenance columns used by :func:`apply_verdicts`."""
    return ledger.withColumns(
        {
            "booked_isFraud": col(LABEL),
            "verdict_id": lit(None).cast("long"),
            "decided_step": lit(None).cast("int"),
        }
    )


def apply_verdicts(
    silver: DataFrame, latest_verdicts: DataFrame | MaterializedFrame, how: str = "left"
) -> DataFrame:
    """Apply each verdict from :func:`get_latest_verdicts` that is newer than the row's stored one.

    Updated rows are flagged as ``changed``. Comparing priorities makes this idempotent and safe
    for out-of-order verdicts. If ``how`` is ``inner``, only rows with a matching verdict are kept.
    """
    is_newer = struct("won_step", "won_id") > struct("decided_step", "verdict_id")
    joined_df = join_lookup_table(silver, latest_verdicts, ["txn_id"], how).withColumn(
        "changed", is_newer
    )
    column_mapping = {
        LABEL: "won_label",
        "verdict_id": "won_id",
        "decided_step": "won_step",
    }
    updates = {
        target_col: when(col("changed"), col(source_col)).otherwise(col(target_col))
        for target_col, source_col in column_mapping.items()
    }
    return joined_df.withColumns(updates).drop(*column_mapping.values())


def compute_label_maturity(ledger: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count latest verdicts and label corrections by whole days since booking.

    ``corrections_so_far`` is the cumulative share of all corrections. A low value means that rows
    of that age are too recent to train on.
    """
    latest_verdicts = get_latest_verdicts(verdicts).filter(isnotnull("won_step"))
    booked_df = ledger.filter(isnotnull("step")).select("txn_id", "step", LABEL)
    delay_hours = greatest(hour_number("won_step") - hour_number(), lit(0))
    label_delta = col("won_label") - zeroifnull(LABEL)
    by_delay_df = (
        join_lookup_table(booked_df, latest_verdicts, ["txn_id"], "inner")
        .withColumn("waited", delay_hours)
        .groupBy(day_number("waited").alias("delay_days"))
        .agg(
            count("*").alias("verdicts"),
            count_if(label_delta > 0).alias("frauds_found"),
            count_if(label_delta < 0).alias("frauds_cleared"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per day of delay.
    corrections = F.sum(col("frauds_found") + col("frauds_cleared"))
    cumulative_window = Window.orderBy("delay_days")
    global_window = Window.partitionBy()
    cumulative_share = try_divide(
        corrections.over(cumulative_window), corrections.over(global_window)
    )
    return by_delay_df.withColumn("corrections_so_far", cumulative_share)


def compute_known_fraud_counts(ledger: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute the receiver's point-in-time fraud count for each transfer and cash-out.

    Unlike ``dest_hist_fraud``, ``dest_known_fraud`` uses only verdicts from earlier hours, so it
    avoids label leakage. Each label change becomes a delta of +1 or -1 on the receiver's timeline,
    and each row sums the preceding deltas.
    """
    transactions = filter_types(ledger).select("txn_id", "nameDest", "step")
    # Deltas sort after transactions in the same hour because they are not known until the next.
    timeline_df = transactions.withColumn("is_change", lit(False)).unionByName(
        _compute_known_fraud_deltas(transactions, verdicts).withColumn(
            "is_change", lit(True)
        ),
        allowMissingColumns=True,
    )
    return (
        SkewAwareWindow(timeline_df, ["nameDest"], ["step", "is_change", "txn_id"])
        .preceding({"known": col("change")})
        .filter(~col("is_change"))
        .select(*transactions.columns, zeroifnull("known").alias("dest_known_fraud"))
    )


def _compute_known_fraud_deltas(
    transactions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute the net ``change`` in the known fraud count per receiver and step."""
    hourly_labels = (
        verdicts.na.drop(subset=[LABEL, "decided_step"])
        .groupBy("txn_id", "decided_step")
        .agg(max_by(LABEL, "verdict_id").alias("standing"))
    )
    prev_label = lag("standing", 1, 0).over(
        Window.partitionBy("txn_id").orderBy("decided_step")
    )
    label_changes = hourly_labels.select(
        "txn_id", "decided_step", (col("standing") - prev_label).alias("change")
    )
    label_changes = checkpoint(label_changes.filter(col("change") != 0))
    candidates_df = prefilter(
        transactions.filter(isnotnull("step")), label_changes, ["txn_id"]
    )
    deltas_df = (
        candidates_df.join(label_changes.frame, "txn_id")
        .groupBy("nameDest", greatest("step", "decided_step").alias("step"))
        .agg(F.sum("change").alias("change"))
    )
    return checkpoint(deltas_df).frame


def backtest_blocklist(
    ledger: DataFrame,
    verdicts: DataFrame,
    thresholds: Collection[int] = (1, 2, 3, 5, 10),
) -> DataFrame:
    """Backtest blocking transfers and cash-outs to receivers at each known-fraud threshold.

    Blocking is based on :func:`compute_known_fraud_counts`, so it has no look-ahead bias and ends
    when a verdict is reversed. It is evaluated against the final label; unlabelled rows count as
    genuine. Thresholds that block nothing are omitted, and unnamed receivers are never blocked.
    """
    known_frauds = col("dest_known_fraud")
    fraud_flag = flag(is_fraud())
    amount = col("amount")
    flagged_df = (
        compute_known_fraud_counts(ledger, verdicts)
        .filter(known_frauds >= min(thresholds))
        .select("txn_id", known_frauds)
    )
    with_receiver_df = ledger.filter(col("nameDest") != "").select(
        "txn_id", "nameDest", "amount", LABEL
    )
    return (
        correct_labels(
            join_lookup_table(with_receiver_df, flagged_df, ["txn_id"], "inner"),
            verdicts,
        )
        .withColumn("min_known_frauds", explode(lit(sorted(set(thresholds)))))
        .filter(known_frauds >= col("min_known_frauds"))
        .groupBy("min_known_frauds")
        .agg(
            count_distinct("nameDest").alias("blocked_receivers"),
            F.sum(fraud_flag).alias("frauds_stopped"),
            total(amount * fraud_flag).alias("fraud_amount"),
            F.sum(1 - fraud_flag).alias("genuine_refused"),
            total(amount * (1 - fraud_flag)).alias("genuine_amount"),
        )
    )
