"""Approximate distinct counts. Only fixed-size sketches are shuffled, never the values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from ledgerlens.functions.clock import DAYS_PER_WEEK, day_number
from ledgerlens.functions.flags import is_fraud
from ledgerlens.functions.stats import distinct_sketch
from ledgerlens.operators.cleaning import filter_types
from ledgerlens.schema import numeric_columns

# 16,384 HyperLogLog registers, for a standard error of 0.8%.
_DAILY_PRECISION = 14

MAX_SKETCH_TASKS_SETTING = "spark.ledgerlens.maxSketchTasks"


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to at most ``spark.ledgerlens.maxSketchTasks`` partitions, if configured.

    Every task emits a sketch per group, and one task merges a group's sketches. With a million
    file splits that merge can take longer than the scan, so a few tasks per core perform better.
    """
    max_tasks = df.sparkSession.conf.get(MAX_SKETCH_TASKS_SETTING, None)
    return df.coalesce(int(max_tasks)) if max_tasks else df


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Compute the named aggregates in one scan, returning one row per column."""
    arrays = (
        array(*map(func, columns)).alias(name) for name, func in agg_funcs.items()
    )
    wide_df = limit_sketch_partitions(df).agg(
        lit(list(columns)).alias("column_name"), *arrays
    )
    return wide_df.select(inline(arrays_zip(*wide_df.columns)))


def _estimate_distinct_count(name: str) -> Column:
    return hll_sketch_estimate(distinct_sketch(name))


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct non-null values in each column."""
    return _aggregate_per_column(df, columns, approx_distinct=_estimate_distinct_count)


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count, with exact counts of nulls and (if numeric) zeros."""
    numeric_cols = set(numeric_columns(df))

    def count_nulls(name: str) -> Column:
        return count_if(isnull(name))

    def count_zeros(name: str) -> Column:
        return expr(
            f"count_if(`{name}` = 0)" if name in numeric_cols else "bigint(NULL)"
        )

    return _aggregate_per_column(
        df,
        df.columns,
        approx_distinct=_estimate_distinct_count,
        null_count=count_nulls,
        zero_count=count_zeros,
    )


def estimate_active_accounts(ledger: DataFrame) -> DataFrame:
    """Count transactions per day and estimate daily and 7-day distinct senders and receivers.

    The trailing 7-day window includes the current day and is the union of seven daily sketches.
    """
    daily_sketches = (
        limit_sketch_partitions(ledger.filter(isnotnull("step")))
        .groupBy(day_number().alias("seen_on"))
        .agg(
            count("*").alias("rows"),
            distinct_sketch("nameOrig", _DAILY_PRECISION).alias("senders"),
            distinct_sketch("nameDest", _DAILY_PRECISION).alias("receivers"),
        )
    )
    window_end_days = explode(sequence("seen_on", col("seen_on") + (DAYS_PER_WEEK - 1)))
    same_day = col("day") == col("seen_on")
    roles = ("senders", "receivers")
    return (
        daily_sketches.withColumn("day", window_end_days)
        .groupBy("day")
        .agg(
            F.max(when(same_day, col("rows"))).alias("txn_count"),
            *(
                F.max(when(same_day, hll_sketch_estimate(role))).alias(role)
                for role in roles
            ),
            *(
                hll_sketch_estimate(hll_union_agg(role)).alias(f"{role}_7d")
                for role in roles
            ),
        )
        .filter(isnotnull("txn_count"))
    )


def receiver_fan_in(ledger: DataFrame) -> DataFrame:
    """Count rows, frauds and approximate distinct senders per transfer or cash-out receiver."""
    return (
        filter_types(ledger)
        .filter(isnotnull("nameDest"))
        .groupBy("nameDest")
        .agg(
            count("*").alias("txn_count"),
            count_if(is_fraud()).alias("fraud_count"),
            least(_estimate_distinct_count("nameOrig"), count("nameOrig")).alias(
                "approx_senders"
            ),
        )
    )
