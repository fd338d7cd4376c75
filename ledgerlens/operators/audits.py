"""Audits that surface data quality issues that ingestion and cleaning would otherwise hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    row_number,
    sign,
    struct,
    when,
)

from ledgerlens.functions.parsing import field_count, is_blank
from ledgerlens.functions.reshape import explode_records
from ledgerlens.functions.stats import total
from ledgerlens.operators.cleaning import conform_to_schema, filter_types
from ledgerlens.operators.features import balance_residuals
from ledgerlens.operators.joins import join_lookup_table, prefilter
from ledgerlens.operators.skew import SkewAwareWindow
from ledgerlens.schema import EXPORT_HEADER, LABEL, TRANSACTION_COLUMNS

# Balances have cent precision, so a smaller difference is floating-point noise.
BALANCE_TOLERANCE = 0.005


def audit_exports(lines: DataFrame) -> DataFrame:
    """Validate each archived export's header and count its remaining lines by category."""
    text = col("line_text")
    is_first = col("line_no") == 1
    field_diff_sign = sign(field_count(text) - len(TRANSACTION_COLUMNS)).cast("int")
    category = (
        when(is_first, when(text == EXPORT_HEADER, "first"))
        .when(is_blank(text), "blank")
        .when(text == EXPORT_HEADER, "header")
        .otherwise(get(lit(["short", "good", "long"]), field_diff_sign + 1))
    )
    counts = (
        count_if(col("shape") == name).alias(f"{name}_lines")
        for name in ("blank", "header", "short", "long", "good")
    )
    header_ok = count_if(col("shape") == "first") > 0
    classified = lines.select("file_name", category.alias("shape"))
    return classified.groupBy("file_name").agg(header_ok.alias("header_ok"), *counts)


def reconcile_loads(bronze: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the duplicate, existing, late and fresh rows in each load.

    Each distinct row is counted in the first matching category: already in the ledger, seen in an
    earlier load, late for an hour that the ledger already covers, or fresh.
    """
    incoming = conform_to_schema(bronze, keep=["ingest_time"])
    existing = prefilter(
        ledger.select(*TRANSACTION_COLUMNS), incoming, TRANSACTION_COLUMNS
    )
    # Treat the ledger as a load with a null ingest time, so it sorts first. Duplicates are
    # aggregated up front, so a transaction's window partition has at most one row per load.
    combined = incoming.unionByName(existing, allowMissingColumns=True)
    counts_per_load = combined.groupBy(*TRANSACTION_COLUMNS, "ingest_time").count()
    by_arrival = Window.partitionBy(*TRANSACTION_COLUMNS).orderBy(
        asc_nulls_first("ingest_time")
    )
    ranked = counts_per_load.select(
        "ingest_time",
        "step",
        "count",
        isnull(first("ingest_time").over(by_arrival)).alias("booked"),
        row_number().over(by_arrival).alias("sighting"),
    ).filter(isnotnull("ingest_time"))
    outcome = (
        when(col("booked"), "in_ledger")
        .when(col("sighting") > 1, "in_earlier_load")
        .when(col("step") <= ledger.agg(F.max("step")).scalar(), "late_rows")
        .otherwise("fresh_rows")
    )
    counts = (
        count_if(col("outcome") == name).alias(name)
        for name in ("in_ledger", "in_earlier_load", "late_rows", "fresh_rows")
    )
    return (
        ranked.withColumn("outcome", outcome)
        .groupBy("ingest_time")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.sum(col("count") - 1).alias("repeated_in_load"),
            *counts,
        )
    )


def audit_residuals(
    ledger: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Count real balance mismatches and floating-point noise per type, label and side."""
    side_records = explode_records(
        [
            {"side": "sender", "size": F.abs("errorBalanceOrig")},
            {"side": "receiver", "size": F.abs("errorBalanceDest")},
        ]
    )
    abs_residual = col("size")
    return (
        balance_residuals(filter_types(ledger))
        .select("type", LABEL, side_records)
        .groupBy("type", LABEL, "side")
        .agg(
            count_if(abs_residual.isNull()).alias("unknown_rows"),
            count_if(abs_residual == 0).alias("exact_rows"),
            count_if((abs_residual > 0) & (abs_residual <= tolerance)).alias(
                "noise_rows"
            ),
            count_if(abs_residual > tolerance).alias("mismatch_rows"),
            total(when(abs_residual > tolerance, abs_residual)).alias(
                "mismatch_amount"
            ),
        )
    )


def find_balance_discontinuities(
    ledger: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Return the legs whose opening balance differs from the account's previous closing balance.

    Every transaction has a sender leg followed by a receiver leg. An account's legs from both
    sides are ordered in a single sequence.
    """
    leg_columns = ("account", "old_balance", "new_balance")
    source_columns = [
        ("nameOrig", "oldbalanceOrg", "newbalanceOrig"),
        ("nameDest", "oldbalanceDest", "newbalanceDest"),
    ]
    leg_records = explode_records(
        {"leg": leg} | dict(zip(leg_columns, map(col, names), strict=True))
        for leg, names in enumerate(source_columns)
    )
    legs = ledger.select("txn_id", "step", leg_records).na.drop(
        subset=["account", "step"]
    )
    closing_balance = struct(
        col("txn_id").alias("previous_txn_id"),
        col("new_balance").alias("previous_balance"),
    )
    side = when(col("leg") == 0, "sender").otherwise("receiver")
    return (
        SkewAwareWindow(legs, ["account"], ["step", "txn_id", "leg"])
        .preceding(latest={"before": closing_balance})
        .select("txn_id", side.alias("side"), "account", "old_balance", "before.*")
        .filter(F.abs(col("old_balance") - col("previous_balance")) > tolerance)
    )


def find_duplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Return the rows that duplicate a transaction with a lower id, which cleaning would drop.

    Each references ``first_txn_id``, so the output has one row per duplicate, not one per pair.
    """
    duplicate_groups = (
        ledger.groupBy(*TRANSACTION_COLUMNS)
        .agg(F.min("txn_id").alias("first_txn_id"), count("*").alias("bookings"))
        .filter(col("bookings") > 1)
    )
    duplicates = join_lookup_table(
        ledger, duplicate_groups, TRANSACTION_COLUMNS, "inner"
    )
    return duplicates.filter(col("txn_id") != col("first_txn_id"))
