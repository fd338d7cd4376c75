"""Metrics for late-arriving transactions and their effect on features computed at ingest time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from ledgerlens.functions.clock import HOURS_PER_DAY, hour_number
from ledgerlens.functions.flags import is_fraud
from ledgerlens.operators.activity import RECEIVER, account_hourly_window
from ledgerlens.operators.cleaning import conform_to_schema, exclude_existing
from ledgerlens.operators.days import collect_distinct_days, filter_by_days
from ledgerlens.operators.late_rows import Reach, timed_inflows
from ledgerlens.scratch import stash


def first_arrivals(loads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct transactions in raw ``loads`` that are not in the ledger.

    Each keeps its earliest ``ingest_time``. Rows with a null step are dropped.
    """
    incoming = stash(
        conform_to_schema(loads, keep=["ingest_time"]).filter(isnotnull("step"))
    ).frame
    return exclude_existing(
        incoming,
        filter_by_days(ledger, collect_distinct_days(incoming)),
        lowest=["ingest_time"],
    )


def lateness_distribution(arrivals: DataFrame) -> DataFrame:
    """Count rows and frauds by how many hours they lag the maximum step of all earlier loads.

    ``share_later`` is the fraction of all rows that a watermark of ``hours_late`` would drop.
    """
    fraud_count = count_if(is_fraud()).alias("frauds")
    hourly = arrivals.groupBy("ingest_time", "step").agg(
        count("*").alias("rows"), fraud_count
    )
    # These unpartitioned windows process only one row per load and hour, then one per hour of delay.
    by_load = Window.orderBy(unix_micros("ingest_time"))
    max_prior_step = F.max("step").over(
        by_load.rangeBetween(Window.unboundedPreceding, -1)
    )
    later_window = Window.orderBy(desc("hours_late")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    dropped_count, total_count = (
        F.sum("row_count").over(window)
        for window in (later_window, Window.partitionBy())
    )
    return (
        hourly.withColumn(
            "hours_late", greatest(max_prior_step - hour_number(), lit(0))
        )
        .groupBy("hours_late")
        .agg(F.sum("rows").alias("row_count"), F.sum("frauds").alias("fraud_count"))
        .withColumn("share_later", zeroifnull(dropped_count) / total_count)
    )


def serving_skew(
    arrivals: DataFrame, ledger: DataFrame, hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Compare the receiver velocity of each load's inflows at ingest time with its final value.

    A model is trained on the final counts but served the ingest-time ones. ``stale_rows`` counts
    the rows where they differ. Each receiver's window partition has one row per hour and load.
    """
    keys = ["nameDest", "step"]
    arrival_counts = stash(
        timed_inflows(arrivals).groupBy(*keys, "ingest_time").count()
    )
    ledger_counts = (
        Reach(arrival_counts).narrow(timed_inflows(ledger)).groupBy(*keys).count()
    )
    lookback_window = account_hourly_window(RECEIVER).rangeBetween(-hours, -1)
    row_count = col("count")

    def add_if_later(acc: Column, entry: Column) -> Column:
        is_later = entry["ingest_time"] > col("ingest_time")
        return acc + when(is_later, entry["count"]).otherwise(0)

    lookback_exprs = {
        "final": zeroifnull(F.sum(row_count).over(lookback_window)),
        "parts": collect_list(struct("ingest_time", row_count)).over(lookback_window),
    }
    final_count = col("final")
    missed_count = col("missed")
    return (
        arrival_counts.frame.unionByName(ledger_counts, allowMissingColumns=True)
        .withColumns(lookback_exprs)
        .filter(isnotnull("ingest_time"))
        .withColumn("missed", aggregate("parts", lit(0).cast("long"), add_if_later))
        .groupBy("ingest_time")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(missed_count > 0, row_count).otherwise(0)).alias("stale_rows"),
            (
                F.sum(1.0 * row_count * (final_count - missed_count)) / F.sum(row_count)
            ).alias("mean_count_on_arrival"),
            (F.sum(1.0 * row_count * final_count) / F.sum(row_count)).alias(
                "mean_final_count"
            ),
        )
    )
