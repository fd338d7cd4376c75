"""Column profiles from mergeable moments, so incremental updates never rescan existing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    covar_pop,
    desc,
    expr,
    greatest,
    isnan,
    least,
    lit,
    row_number,
    sign,
    sqrt,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import StructType

from ledgerlens.functions.reshape import explode_records
from ledgerlens.schema import LABEL


def moment_schema() -> StructType:
    """Return the output schema of :func:`compute_moments`."""
    return StructType.fromDDL(
        "feature string, total_rows long, null_count long, used_rows long, mean double, "
        "variance double, covariance double, label_mean double, label_variance double"
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts and moments per column. Moments use only rows where all columns are finite."""
    all_finite = expr(
        " AND ".join(f"abs(double(`{name}`)) < double('inf')" for name in columns)
    )
    values = {name: when(col("_used"), col(name)) for name in columns}
    stats = explode_records(
        {
            "feature": name,
            "total_rows": F.count("*"),
            "null_count": F.count("*") - F.count(name),
            "used_rows": count_if("_used"),
            # Clamp to [min, max] so the mean of a constant column has no rounding error.
            "mean": least(greatest(avg(value), F.min(value)), F.max(value)),
            "variance": var_pop(value),
            "covariance": covar_pop(value, values[LABEL]),
            "label_mean": avg(values[LABEL]),
            "label_variance": var_pop(values[LABEL]),
        }
        for name, value in values.items()
    )
    return df.withColumn("_used", all_finite).select(stats)


def profile_from_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge moments of disjoint batches into column statistics and ranked label correlations."""
    used_rows = col("used_rows")
    feature_window = Window.partitionBy("feature")

    def mean_offset(mean_col: str) -> Column:
        # Shift by one batch's mean first so that equal means give an offset of exactly 0.
        shifted = col(mean_col) - col(f"some_{mean_col}")
        weighted_sum, count = (
            F.sum(value).over(feature_window)
            for value in (used_rows * shifted, used_rows)
        )
        return shifted - try_divide(weighted_sum, count)

    def pooled_comoment(moment_col: str, x_offset: str, y_offset: str) -> Column:
        return F.sum(used_rows * (col(moment_col) + col(x_offset) * col(y_offset)))

    sum_squares = pooled_comoment("variance", "off", "off")
    scale = sqrt(sum_squares) * sqrt(
        pooled_comoment("label_variance", "label_off", "label_off")
    )
    pearson = try_divide(pooled_comoment("covariance", "off", "label_off"), scale)
    pearson = when(F.abs(pearson) > 1, sign(pearson)).otherwise(pearson)
    correlation = coalesce(
        when(col("feature") == LABEL, 1.0), pearson, lit(float("nan"))
    )
    reference_means = {
        f"some_{name}": F.min(name).over(feature_window)
        for name in ("mean", "label_mean")
    }
    # Window inputs are small: one row per column and batch.
    rank_window = Window.orderBy(isnan("correlation"), desc("correlation"), "feature")
    return (
        partial_moments.withColumns(reference_means)
        .withColumns(
            {"off": mean_offset("mean"), "label_off": mean_offset("label_mean")}
        )
        .groupBy("feature")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_rows", "null_count", "used_rows")
            ),
            try_divide(F.sum(used_rows * col("mean")), F.sum(used_rows)).alias(
                "mean_value"
            ),
            sqrt(try_divide(sum_squares, F.sum(used_rows) - 1)).alias("std_dev"),
            correlation.alias("correlation"),
        )
        .withColumn("correlation_rank", row_number().over(rank_window))
    )
