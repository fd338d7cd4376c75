"""Descriptive reports over typed transactions. Each is one aggregation of a few columns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_last,
    get,
    isnull,
    least,
    lit,
    map_from_arrays,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from ledgerlens.functions.clock import day_number, day_of_week, hour_of_day
from ledgerlens.functions.reshape import explode_records
from ledgerlens.functions.stats import round_half_up, approx_quantiles
from ledgerlens.operators.cleaning import filter_fraud
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.operators.sketches import limit_sketch_partitions
from ledgerlens.operators.skew import join_null_safe
from ledgerlens.schema import LABEL

QUARTILES = {"q1_25pct": 0.25, "median_50pct": 0.5, "q3_75pct": 0.75}


def _fraud_percentage(label: str) -> Column:
    return try_divide(F.sum(label) * 100.0, count("*"))


def _summary_exprs(df: DataFrame, label: str) -> list[Column]:
    columns_per_type = Counter(data_type for _, data_type in df.dtypes)
    data_types = map_from_arrays(
        lit(list(columns_per_type)), lit(list(columns_per_type.values()))
    )
    return [
        array(count("*"), lit(len(df.columns))).alias("dataset_shape"),
        data_types.cast("map<string, long>").alias("data_types"),
        _fraud_percentage(label).alias("fraud_percentage"),
    ]


def _general_stats_exprs(label: str, value: str) -> list[Column]:
    fraud_rate = round_half_up(_fraud_percentage(label), 3).cast("string")
    return [
        count("*").alias("total_rows"),
        F.sum(label).alias("fraud_rows"),
        concat(fraud_rate, lit(" %")).alias("fraud_rate_percentage"),
        round_half_up(avg(value), 3).alias("avg_amount"),
        F.min(value).alias("min_amount"),
        F.max(value).alias("max_amount"),
        round_half_up(stddev_samp(value), 3).alias("std_amount"),
    ]


def _null_count_exprs(df: DataFrame) -> list[Column]:
    return [F.expr(f"count(*) - count(`{name}`)").alias(name) for name in df.columns]


def profile_summary(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return one row: ``dataset_shape`` (rows, columns), ``data_types``, ``fraud_percentage``."""
    return df.agg(*_summary_exprs(df, label))


def general_stats(
    df: DataFrame, label: str = LABEL, value: str = "amount"
) -> DataFrame:
    """Return one row with counts, a formatted fraud rate (``1.25 %``) and amount statistics."""
    return df.agg(*_general_stats_exprs(label, value))


def compute_overview_reports(df: DataFrame) -> DataFrame:
    """Compute the ``summary``, ``general_stats`` and ``null_metrics`` reports in one scan."""
    return df.agg(
        struct(*_summary_exprs(df, LABEL)).alias("summary"),
        struct(*_general_stats_exprs(LABEL, "amount")).alias("general_stats"),
        struct(*_null_count_exprs(df)).alias("null_metrics"),
    )


def _aggregate_volume(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("total_count"),
        F.sum(LABEL).alias("fraud_count"),
        avg("amount").alias("mean_amount"),
    )


def type_stats(df: DataFrame, by: str = "type") -> DataFrame:
    """Compute row count, fraud count and mean amount per type, highest fraud count first."""
    return _aggregate_volume(df, by).orderBy(desc_nulls_last("fraud_count"), by)


def daily_type_stats(df: DataFrame) -> DataFrame:
    """Compute the :func:`type_stats` metrics per day and type."""
    return _aggregate_volume(df, day_number().alias("day"), "type")


def value_distribution(
    df: DataFrame, by: str = LABEL, value: str = "amount", exact: bool = False
) -> DataFrame:
    """Compute the range, quartiles, mean and standard deviation of the amounts in each class.

    Quartiles are approximated with one sketch per class. Setting ``exact`` shuffles every distinct
    amount instead.
    """
    agg_exprs = [
        count("*").alias("count"),
        F.min(value).alias("min_amount"),
        F.max(value).alias("max_amount"),
        avg(value).alias("mean_amount"),
        stddev_samp(value).alias("std_dev"),
    ]
    probabilities = list(QUARTILES.values())
    if exact:
        quantiles_df = exact_quantiles(df, value, probabilities, [by])
        stats = join_null_safe(
            df.groupBy(by).agg(*agg_exprs), quantiles_df, [by], "left"
        )
    else:
        quantiles_expr = approx_quantiles(value, probabilities).alias("quantiles")
        stats = limit_sketch_partitions(df).groupBy(by).agg(*agg_exprs, quantiles_expr)
    quartiles = [
        get("quantiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return stats.select(
        by, "count", "min_amount", *quartiles, "max_amount", "mean_amount", "std_dev"
    )


def _aggregate_fraud_by_period(df: DataFrame, period: Column, cents: bool) -> DataFrame:
    metrics = {"total_fraud_amount": F.sum("amount"), "avg_fraud_amount": avg("amount")}
    if cents:
        metrics = {name: round_half_up(expr, 2) for name, expr in metrics.items()}
    agg_exprs = (expr.alias(name) for name, expr in metrics.items())
    return (
        filter_fraud(df)
        .groupBy(period)
        .agg(count("*").alias("fraud_count"), *agg_exprs)
    )


def fraud_by_hour(df: DataFrame) -> DataFrame:
    """Compute fraud count, total and mean amount per hour of day, highest count first."""
    hourly_stats = _aggregate_fraud_by_period(
        df, hour_of_day().alias("hour_of_day"), cents=True
    )
    return hourly_stats.orderBy(desc("fraud_count"), "hour_of_day")


def fraud_by_day(df: DataFrame) -> DataFrame:
    """Compute fraud count and total amount per day of week, ordered by day."""
    daily_stats = _aggregate_fraud_by_period(
        df, day_of_week().alias("day_of_week"), cents=True
    )
    return daily_stats.drop("avg_fraud_amount").orderBy("day_of_week")


def fraud_by_step(df: DataFrame) -> DataFrame:
    """Compute fraud count and unrounded total and mean amount per step, highest count first."""
    return _aggregate_fraud_by_period(df, col("step"), cents=False).orderBy(
        desc("fraud_count"), "step"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row with each column's null count. NaN and empty strings are not nulls."""
    return df.agg(*_null_count_exprs(df))


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, exact distinct count and null count.

    Values are unpivoted into one slot per data type and aggregated before the shuffle. This keeps
    shuffled rows narrow, whereas a distinct count per column would pad each to the table's width.
    """
    dtypes = dict(df.dtypes)
    slots = {
        dtype: f"slot{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    unpivoted = explode_records(
        {"position": position}
        | {
            slot: col(name) if dtype == dtypes[name] else None
            for dtype, slot in slots.items()
        }
        for position, name in enumerate(dtypes)
    )
    value_counts = df.select(unpivoted).groupBy("position", *slots.values()).count()
    is_null = least(lit(True), *(isnull(slot) for slot in slots.values()))
    # Placeholder rows keep every column in the report when the input is empty.
    placeholders = df.sparkSession.range(0, len(dtypes), 1, 1).selectExpr(
        "int(id) AS position"
    )
    return (
        value_counts.select("position", "count", is_null.alias("missing"))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            count_if(~col("missing")).alias("distinct_count"),
            F.sum(when(col("missing"), col("count")).otherwise(0)).alias("null_count"),
        )
        .select(
            get(lit(list(dtypes)), "position").alias("column_name"),
            get(lit(list(dtypes.values())), "position").alias("data_type"),
            "distinct_count",
            "null_count",
        )
    )
