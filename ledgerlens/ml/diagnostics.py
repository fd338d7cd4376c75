"""Model-free feature diagnostics: association with the label and drift over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from ledgerlens.functions.flags import is_fraud
from ledgerlens.ml.prepare import MODEL_INPUTS, TimeSplit
from ledgerlens.operators.features import FLAG_COLUMNS
from ledgerlens.operators.quantiles import cumulative_counts
from ledgerlens.scratch import checkpoint


def flag_lift(features: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Compute the fraud rate and its ``lift`` over the overall rate for each binary flag value.

    Rows are pre-aggregated by flag combination, so only a small table is unpivoted.
    """
    combinations = features.groupBy(*flags).agg(
        count("*").alias("rows"), count_if(is_fraud()).alias("frauds")
    )
    counts = (
        combinations.unpivot(["rows", "frauds"], list(flags), "flag_name", "flag_value")
        .groupBy("flag_name", "flag_value")
        .agg(F.sum("rows").alias("row_count"), F.sum("frauds").alias("fraud_count"))
    )
    flag_window = Window.partitionBy("flag_name")
    base_rate = F.sum("fraud_count").over(flag_window) / F.sum("row_count").over(
        flag_window
    )
    rate = col("fraud_count") / col("row_count")
    return counts.withColumns({"fraud_rate": rate, "lift": try_divide(rate, base_rate)})


def feature_drift(split: TimeSplit, columns: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Compute each feature's train and test means and exact Kolmogorov-Smirnov distance."""
    periods = ("train", "test")
    unpivoted_df = split.marked.unpivot("split", list(columns), "feature", "value")
    value_counts = checkpoint(
        unpivoted_df.groupBy("feature", "value").agg(
            *(count_if(col("split") == period).alias(period) for period in periods)
        )
    )
    cumulative_df = cumulative_counts(value_counts, ["feature"], "value", periods)
    train_cdf, test_cdf = (
        try_divide(f"{period}_so_far", f"{period}_in_all") for period in periods
    )
    means = (
        try_divide(F.sum(col("value") * col(period)), F.sum(period)).alias(
            f"{period}_mean"
        )
        for period in periods
    )
    ks_distance = F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance")
    return cumulative_df.groupBy("feature").agg(*means, ks_distance)
