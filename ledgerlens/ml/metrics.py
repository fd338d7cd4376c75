"""Classification metrics over rows with a ``score`` and a label, overall or per group.

Rows with a null score or label are excluded, and rows are never weighted. Precision, recall and F1
are 0 when their denominator is 0. ROC AUC is null unless both classes are present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from ledgerlens.functions.flags import ALERT_THRESHOLD, flag, is_fraud
from ledgerlens.functions.reshape import explode_records
from ledgerlens.functions.stats import quantile_points, share, total
from ledgerlens.operators.sketches import limit_sketch_partitions
from ledgerlens.operators.skew import SLICE_COLUMN, assign_numeric_slices
from ledgerlens.schema import LABEL
from ledgerlens.scratch import MaterializedFrame, checkpoint

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")

# Quantile points per class in the score sketch, which bounds the AUC error at 0.0012.
AUC_SKETCH_POINTS = 1_000


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null score and label."""
    return scores_df.filter(isnotnull("score") & isnotnull(LABEL))


def is_alert(threshold: float = ALERT_THRESHOLD) -> Column:
    """Return whether the score exceeds ``threshold`` and so predicts fraud."""
    return col("score") > threshold


def confusion_matrix(
    scores_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Count rows per true label and ``prediction``, sorted in that order. Omits empty cells."""
    predictions_df = filter_valid_scores(scores_df).withColumn(
        "prediction", flag(is_alert(threshold))
    )
    cell_keys = [*group_cols, LABEL, "prediction"]
    return predictions_df.groupBy(*cell_keys).count().orderBy(*cell_keys)


def _confusion_counts(threshold: float) -> list[Column]:
    """Build the confusion matrix aggregates from per-score ``frauds`` and ``normals`` counts."""
    alert = is_alert(threshold)
    frauds = col("frauds")
    normals = col("normals")
    cells = (alert, frauds), (alert, normals), (~alert, normals), (~alert, frauds)
    named_cells = zip(CONFUSION_COLUMNS, cells, strict=True)
    return [total(when(*cell)).alias(name) for name, cell in named_cells]


def _per_class_metrics() -> list[dict[str, Column]]:
    """Build the metric expressions for class 0 and class 1 from the confusion counts."""
    tp, fp, tn, fn = map(col, CONFUSION_COLUMNS)
    return [
        {
            "label": lit(label),
            "support": support,
            "predicted_rows": predicted,
            "class_precision": share(correct, predicted),
            "class_recall": share(correct, support),
            "class_f1": share(2 * correct, support + predicted),
        }
        for label, correct, support, predicted in (
            (0, tn, tn + fp, tn + fn),
            (1, tp, tp + fn, tp + fp),
        )
    ]


def class_metrics(
    scores_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute support, precision, recall and F1 for both classes, even if one has no rows."""
    class_flags = {"frauds": flag(is_fraud()), "normals": flag(~is_fraud())}
    counts_df = (
        filter_valid_scores(scores_df)
        .withColumns(class_flags)
        .groupBy(*group_cols)
        .agg(*_confusion_counts(threshold))
    )
    return counts_df.select(*group_cols, explode_records(_per_class_metrics()))


def count_labels_by_score(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> MaterializedFrame:
    """Count the ``frauds`` and ``normals`` at each distinct score."""
    label_counts = count_if(is_fraud()).alias("frauds"), count_if(~is_fraud()).alias(
        "normals"
    )
    return checkpoint(
        filter_valid_scores(scores_df).groupBy(*group_cols, "score").agg(*label_counts)
    )


def _confusion_counts_and_auc(
    scores_df: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the confusion counts and the exact AUC.

    A running count over the distinct scores avoids a pairwise join. Concordant pairs are counted
    within each score slice, and pairs across slices are derived from the slice totals.
    """

    def count_preceding_normals(window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return zeroifnull(F.sum("normals").over(preceding_window)).alias("below")

    score_counts = count_labels_by_score(scores_df, group_cols)
    frauds = col("frauds")
    slices_df = (
        assign_numeric_slices(
            score_counts.frame, group_cols, "score", score_counts.rows
        )
        .select(
            "*",
            count_preceding_normals(
                Window.partitionBy(SLICE_COLUMN, *group_cols).orderBy("score")
            ),
        )
        .groupBy(SLICE_COLUMN, *group_cols)
        .agg(
            *_confusion_counts(threshold),
            F.sum(frauds * (col("below") + col("normals") / 2)).alias("beaten_within"),
            F.sum("frauds").alias("frauds"),
            F.sum("normals").alias("normals"),
        )
    )
    cumulative_df = slices_df.select(
        "*",
        count_preceding_normals(Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)),
    )
    concordant_pairs = F.sum(
        col("beaten_within") + frauds.cast("double") * col("below")
    )
    auc = try_divide(
        concordant_pairs, F.sum("frauds").cast("double") * F.sum("normals")
    )
    counts = (total(name).alias(name) for name in CONFUSION_COLUMNS)
    return cumulative_df.groupBy(*group_cols).agg(*counts, auc.alias("AUC"))


def evaluate(
    scores_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion counts and the eight logged metrics in one scan of ``scores_df``.

    ``F1_Score`` is the support-weighted F1 of both classes, not the fraud F1.
    ``AUC`` is the exact fraction of correctly ranked fraud/non-fraud pairs, with ties counting half.
    """
    counts_df = _confusion_counts_and_auc(scores_df, group_cols, threshold)
    normal, fraud = _per_class_metrics()
    row_count = normal["support"] + fraud["support"]
    weighted_f1 = (
        normal["class_f1"] * normal["support"] + fraud["class_f1"] * fraud["support"]
    )
    return counts_df.select(
        *group_cols,
        *CONFUSION_COLUMNS,
        share(col("tp") + col("tn"), row_count).alias("Accuracy"),
        normal["class_precision"].alias("Prec_Normal"),
        normal["class_recall"].alias("Rec_Normal"),
        fraud["class_precision"].alias("Prec_Fraud"),
        fraud["class_recall"].alias("Rec_Fraud"),
        ((normal["class_recall"] + fraud["class_recall"]) / 2).alias("Macro_Recall"),
        share(weighted_f1, row_count).alias("F1_Score"),
        "AUC",
    )


def roc_auc(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve as ``auc``."""
    return _confusion_counts_and_auc(scores_df, group_cols, ALERT_THRESHOLD).select(
        *group_cols, col("AUC").alias("auc")
    )


def approx_roc_auc(
    scores_df: DataFrame,
    group_cols: Sequence[str] = (),
    num_points: int = AUC_SKETCH_POINTS,
) -> DataFrame:
    """Compute exact class sizes and an ``approx_auc`` within ``1.2 / num_points`` of the exact AUC.

    Each class is reduced to equally weighted quantiles, so only sketches are shuffled. Unlike
    fixed-width bins, quantiles preserve the error bound when scores are tied or tightly clustered.
    """
    quantiles_df = (
        limit_sketch_partitions(filter_valid_scores(scores_df))
        .groupBy(*group_cols, LABEL)
        .agg(
            count("*").alias("rows"),
            quantile_points("score", num_points).alias("points"),
        )
        .select(*group_cols, LABEL, "rows", explode("points").alias("score"))
    )

    # Each window partition has at most 2 * num_points rows.
    score_window = Window.partitionBy(*group_cols).orderBy("score")
    normals = F.sum(flag(~is_fraud()))
    tied_normals = normals.over(
        score_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    concordant_fraction = (normals.over(score_window) - tied_normals / 2) / num_points
    fraud_rows, normal_rows = (
        coalesce(F.max(when(in_class, col("rows"))), lit(0))
        for in_class in (is_fraud(), ~is_fraud())
    )
    auc = when(normal_rows > 0, avg(when(is_fraud(), col("beaten"))))
    return (
        quantiles_df.withColumn("beaten", concordant_fraction)
        .groupBy(*group_cols)
        .agg(
            fraud_rows.alias("fraud_rows"),
            normal_rows.alias("normal_rows"),
            auc.alias("approx_auc"),
        )
    )
