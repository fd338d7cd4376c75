"""Outlier detection using interquartile range (IQR) bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    when,
)

from ledgerlens.functions.clock import day_number
from ledgerlens.functions.flags import flag
from ledgerlens.functions.reshape import explode_records
from ledgerlens.functions.stats import (
    IQR_MULTIPLIER,
    iqr_bounds,
    is_outlier,
    quantile_points,
    share,
)
from ledgerlens.operators.joins import join_lookup_table
from ledgerlens.operators.quantiles import column_quantiles
from ledgerlens.operators.sketches import limit_sketch_partitions
from ledgerlens.schema import numeric_columns

# Sketch size per day and type; quartiles from merged sketches are within 0.3% of the true rank.
SKETCH_POINTS_PER_DAY = 200


def _compute_quartiles(
    df: DataFrame, columns: Sequence[str], exact: bool
) -> dict[str, list[float]]:
    quartiles = column_quantiles(df, columns, (0.25, 0.75), exact)
    return {name: quartiles.get(name, [0.0, 0.0]) for name in columns}


def iqr_outliers(
    df: DataFrame, width: float = IQR_MULTIPLIER, exact: bool = False
) -> DataFrame:
    """Compute quartiles, IQR bounds and outlier counts for every numeric column in two scans.

    A column without values has quartiles of 0. ``percentage`` is of all rows, nulls included.
    """
    records = []
    for name, (q1, q3) in _compute_quartiles(df, numeric_columns(df), exact).items():
        lower, upper = iqr_bounds(q1, q3, width)
        records.append(
            {
                "column": name,
                "q1": q1,
                "q3": q3,
                "iqr": q3 - q1,
                "lower_bound": lower,
                "upper_bound": upper,
                "outlier_count": count_if(is_outlier(col(name), lower, upper)),
                "rows": count("*"),
            }
        )
    outlier_count = col("outlier_count").cast("double")
    metrics = {
        "outlier_count": outlier_count,
        "percentage": share(outlier_count * 100, col("rows")),
    }
    return df.select(explode_records(records)).withColumns(metrics).drop("rows")


def flag_outliers(
    df: DataFrame,
    column: str = "amount",
    width: float = IQR_MULTIPLIER,
    exact: bool = False,
) -> DataFrame:
    """Add the column's quartiles ``q1`` and ``q3``, and the flag ``is_<column>_outlier``."""
    q1, q3 = _compute_quartiles(df, [column], exact)[column]
    outlier_flag = flag(is_outlier(col(column), *iqr_bounds(q1, q3, width)))
    return df.withColumns(
        {"q1": lit(q1), "q3": lit(q3), f"is_{column}_outlier": outlier_flag}
    )


def count_rolling_outliers(
    df: DataFrame, days: int = 7, width: float = IQR_MULTIPLIER
) -> DataFrame:
    """Per day and type, count amounts outside the IQR bounds of the preceding ``days`` days.

    Each day is sketched once and the small daily sketches are merged, so transactions are not
    duplicated across overlapping windows. Quartiles and outlier counts are null without history.
    """
    keys = ["day", "type"]
    transactions = df.filter(isnotnull("step") & isnotnull("amount")).select(
        day_number().alias("day"), "type", "amount"
    )
    sketch = quantile_points("amount", SKETCH_POINTS_PER_DAY).alias("points")
    sketches = (
        limit_sketch_partitions(transactions)
        .groupBy(*keys)
        .agg(count("*").alias("weight"), sketch)
    )
    following_days = explode(sequence(col("day") + 1, col("day") + days))
    points = sketches.withColumn("day", following_days).withColumn(
        "point", explode("points")
    )

    # At most days * SKETCH_POINTS_PER_DAY rows per window partition.
    window = Window.partitionBy(*keys)
    cdf = F.sum("weight").over(window.orderBy("point")) / F.sum("weight").over(window)
    quartiles = (
        points.select(*keys, "weight", "point", cdf.alias("covered"))
        .groupBy(*keys)
        .agg(
            expr(f"sum(weight) div {SKETCH_POINTS_PER_DAY}").alias("history_rows"),
            F.min(when(col("covered") >= 0.25, col("point"))).alias("q1"),
            F.min(when(col("covered") >= 0.75, col("point"))).alias("q3"),
        )
    )
    out_of_bounds = is_outlier(col("amount"), *iqr_bounds(col("q1"), col("q3"), width))
    return (
        join_lookup_table(transactions, quartiles, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            coalesce(F.max("history_rows"), lit(0)).alias("history_rows"),
            F.max("q1").alias("q1"),
            F.max("q3").alias("q3"),
            F.sum(out_of_bounds.cast("int")).alias("outlier_count"),
        )
    )
