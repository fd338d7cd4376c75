"""DeLong's test for comparing two models' AUCs (DeLong, DeLong and Clarke-Pearson, 1988)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    get,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from ledgerlens.functions.flags import is_fraud
from ledgerlens.ml.metrics import count_labels_by_score, filter_valid_scores
from ledgerlens.operators.joins import join_lookup_table
from ledgerlens.operators.quantiles import cumulative_counts
from ledgerlens.schema import LABEL
from ledgerlens.scratch import stash

_MODEL_PAIR_COLUMNS = ["model_a", "model_b"]


def paired_auc_test(scores: DataFrame, z_critical: float = 1.96) -> DataFrame:
    """Compare the AUCs of each model pair on transactions both scored with matching labels.

    ``better_model`` is set when the AUC difference exceeds ``z_critical`` standard errors.
    Ranks are computed over distinct scores, avoiding a cross join of fraud and non-fraud rows.
    """
    valid_df = filter_valid_scores(scores).select(
        "txn_id", LABEL, "model_name", "score"
    )
    left_df, right_df = (
        valid_df.toDF("txn_id", LABEL, f"model_{side}", f"score_{side}")
        for side in "ab"
    )
    pairs = left_df.join(right_df, ["txn_id", LABEL]).filter(
        col("model_a") < col("model_b")
    )
    placements = paired_scores = stash(pairs.drop("txn_id")).frame
    for side in "ab":
        join_keys = [*_MODEL_PAIR_COLUMNS, f"score_{side}"]
        lookup_df = _placement_values(
            paired_scores.withColumnRenamed(f"score_{side}", "score")
        )
        placements = join_lookup_table(
            placements,
            lookup_df.toDF(*join_keys, side),
            join_keys,
            keys_from=paired_scores,
        )
        placements = placements.withColumn(side, get(side, LABEL))

    placement_diff = col("a") - col("b")

    def variance_of_mean(in_class: Column) -> Column:
        return try_divide(var_samp(when(in_class, placement_diff)), count_if(in_class))

    std_error = sqrt(variance_of_mean(is_fraud()) + variance_of_mean(~is_fraud()))
    auc_diff = avg(when(is_fraud(), placement_diff))
    better_model = when(auc_diff > 0, col("model_a")).otherwise(col("model_b"))
    return placements.groupBy(*_MODEL_PAIR_COLUMNS).agg(
        count_if(is_fraud()).alias("fraud_rows"),
        count_if(~is_fraud()).alias("normal_rows"),
        *(avg(when(is_fraud(), col(side))).alias(f"auc_{side}") for side in "ab"),
        std_error.alias("std_error"),
        when(F.abs(auc_diff) > z_critical * std_error, better_model).alias(
            "better_model"
        ),
    )


def _placement_values(scores: DataFrame) -> DataFrame:
    """Compute DeLong placement values per model pair and score, as an array indexed by label.

    Index 0 is the fraction of frauds scoring higher; index 1 is the fraction of non-frauds scoring
    lower. Ties count as half.
    """
    cumulative_df = cumulative_counts(
        count_labels_by_score(scores, _MODEL_PAIR_COLUMNS),
        _MODEL_PAIR_COLUMNS,
        "score",
        ["frauds", "normals"],
    )
    frauds_above = col("frauds_in_all") - col("frauds_so_far") + col("frauds") / 2
    normals_below = col("normals_so_far") - col("normals") / 2
    placements = try_divide(frauds_above, "frauds_in_all"), try_divide(
        normals_below, "normals_in_all"
    )
    return cumulative_df.select(*_MODEL_PAIR_COLUMNS, "score", array(*placements))
