"""Monitor deployed models using their scores on ledger transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    ln,
    rint,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from ledgerlens.functions.clock import day_number
from ledgerlens.functions.flags import flag, is_fraud
from ledgerlens.functions.reshape import explode_records
from ledgerlens.functions.stats import total
from ledgerlens.ml.metrics import (
    evaluate,
    is_alert,
    count_labels_by_score,
    filter_valid_scores,
)
from ledgerlens.operators.cleaning import filter_fraud
from ledgerlens.operators.joins import join_lookup_table, prefilter
from ledgerlens.operators.quantiles import cumulative_counts
from ledgerlens.operators.risk import ACTIVE_RISK_RULE, RiskRule
from ledgerlens.operators.verdicts import correct_labels
from ledgerlens.schema import LABEL
from ledgerlens.scratch import checkpoint

PER_MODEL = ("model_name",)


def threshold_curve(
    scores_df: DataFrame, group_cols: Sequence[str] = PER_MODEL
) -> DataFrame:
    """Compute the ROC and precision-recall curves by alerting at or above each distinct score.

    ``is_best`` marks the threshold with the best fraud F1. Ties go to the highest threshold.
    """
    score_counts = count_labels_by_score(scores_df, group_cols)
    negated_scores = score_counts.part(
        score_counts.frame.withColumn("score", -col("score"))
    )
    tp = col("frauds_so_far")
    fp = col("normals_so_far")
    points_df = cumulative_counts(
        negated_scores, group_cols, "score", ["frauds", "normals"]
    ).select(
        *group_cols,
        (-col("score")).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("alert_precision"),
        try_divide(tp, "frauds_in_all").alias("true_positive_rate"),
        try_divide(fp, "normals_in_all").alias("false_positive_rate"),
        (2 * tp / (tp + fp + col("frauds_in_all"))).alias("f1"),
    )
    curve_df = checkpoint(points_df).frame
    best_df = curve_df.groupBy(*group_cols).agg(
        F.max(struct("f1", "threshold"))["threshold"].alias("best")
    )
    flagged_df = join_lookup_table(curve_df, best_df, group_cols).withColumn(
        "is_best", col("threshold") == col("best")
    )
    return flagged_df.drop("f1", "best")


def _score_bin(num_bins: int) -> Column:
    """Return the score's equal-width bin index. A score of 1 falls in the last bin."""
    return least((col("score") * num_bins).cast("int"), lit(num_bins - 1)).alias("band")


def alert_costs(
    scores_df: DataFrame,
    ledger_df: DataFrame,
    cost_per_alert: float = 25.0,
    num_bins: int = 100,
) -> DataFrame:
    """Compute each model's cost using each score bin's lower edge as the alert threshold.

    The cost is the alert handling cost plus the amount of missed fraud, so unlike F1 it gives
    more weight to large frauds. Each model also gets a threshold above 1, which represents never
    alerting. Ties for the lowest cost go to the highest threshold.
    """
    losses_df = filter_fraud(ledger_df).select("txn_id", col("amount").alias("loss"))
    # score * num_bins can round across a bin edge, so compare the score with the nearest edge.
    nearest_edge = least(rint(col("score") * num_bins).cast("int"), lit(num_bins - 1))
    bin_record = {
        "band": nearest_edge - flag(col("score") < nearest_edge / num_bins),
        "rows": 1,
    }
    no_alert_record = {"band": num_bins + 1, "rows": 0}
    bin_totals_df = (
        join_lookup_table(scores_df.filter(isnotnull("score")), losses_df, ["txn_id"])
        .select("model_name", "loss", explode_records([bin_record, no_alert_record]))
        .groupBy("model_name", "band")
        .agg(
            F.sum("rows").alias("rows"), total(col("loss") * col("rows")).alias("loss")
        )
    )
    # Each window partition has only one row per bin.
    bin_window = Window.partitionBy("model_name").orderBy("band")
    alert_count = F.sum("rows").over(
        bin_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    missed_amount = F.sum("loss").over(
        bin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cost_window = Window.partitionBy("model_name").orderBy(
        "total_cost", desc("threshold")
    )
    return (
        bin_totals_df.select(
            "model_name",
            (col("band") / num_bins).alias("threshold"),
            alert_count.alias("alert_count"),
            coalesce(missed_amount, lit(0.0)).alias("missed_amount"),
        )
        .withColumn(
            "total_cost", col("alert_count") * cost_per_alert + col("missed_amount")
        )
        .withColumn("is_cheapest", row_number().over(cost_window) == 1)
    )


def score_drift(scores_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute each model's daily population stability index (PSI) against all earlier days' scores.

    PSI needs no labels, so it detects drift weeks before verdicts arrive. A value above about 0.25
    indicates a material shift. A pseudocount of 0.5 per bin keeps it finite when bins are empty.
    """
    count_cols = [f"band_{bin_index}" for bin_index in range(num_bins)]
    daily_df = (
        scores_df.filter(isnotnull("score") & isnotnull("step"))
        .select("model_name", day_number().alias("day"), _score_bin(num_bins))
        .groupBy("model_name", "day")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(col("band") == bin_index).alias(name)
                for bin_index, name in enumerate(count_cols)
            ),
        )
    )
    day_window = Window.partitionBy("model_name").orderBy("day")
    history_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    history_cols = {
        "history_rows": F.sum("row_count").over(history_window),
        "history": array(*(F.sum(name).over(history_window) for name in count_cols)),
    }

    def compute_psi_term(daily_count: Column, history_count: Column) -> Column:
        actual = (daily_count + 0.5) / (col("row_count") + num_bins / 2)
        expected = (history_count + 0.5) / (col("history_rows") + num_bins / 2)
        return (actual - expected) * ln(actual / expected)

    psi_terms = zip_with(array(*count_cols), "history", compute_psi_term)
    return daily_df.withColumns(history_cols).select(
        "model_name",
        "day",
        "row_count",
        zeroifnull("history_rows").alias("history_rows"),
        aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
    )


def calibration(
    scores_df: DataFrame, group_cols: Sequence[str] = PER_MODEL, num_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score per equal-width score bin."""
    return (
        filter_valid_scores(scores_df)
        .groupBy(*group_cols, _score_bin(num_bins))
        .agg(
            count("*").alias("row_count"),
            count_if(is_fraud()).alias("fraud_count"),
            avg("score").alias("mean_score"),
            avg(flag(is_fraud())).alias("fraud_rate"),
            avg((col("score") - col(LABEL)) ** 2).alias("brier_score"),
        )
    )


def daily_top_alerts(
    scores_df: DataFrame, ledger_df: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each model's ``top_n`` highest-scoring transactions per day, with ledger details.

    Spark applies the per-group limit in every task before the shuffle, and the ledger is
    prefiltered to the selected transaction ids as it is read.
    """
    rank_window = Window.partitionBy("model_name", "day").orderBy(
        desc("score"), "txn_id"
    )
    top_alerts = checkpoint(
        scores_df.filter(isnotnull("score") & isnotnull("step"))
        .withColumn("day", day_number())
        .withColumn("alert_rank", row_number().over(rank_window))
        .filter(col("alert_rank") <= top_n)
        .select("model_name", "day", "alert_rank", "txn_id", "score")
    )
    detail_cols = ["type", "amount", "nameOrig", "nameDest"]
    details_df = prefilter(
        ledger_df.select("txn_id", *detail_cols), top_alerts, ["txn_id"]
    )
    return top_alerts.frame.join(details_df, "txn_id", "left").select(
        *top_alerts.frame.columns, *detail_cols
    )


def daily_quality(scores_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Compute fraud, alert and true positive counts and the exact AUC per model and day.

    Labels are first corrected using ``verdicts_df``.
    """
    dated_df = scores_df.filter(isnotnull("score") & isnotnull("step")).withColumn(
        "day", day_number()
    )
    tp, fp, tn, fn = map(col, ("tp", "fp", "tn", "fn"))
    return evaluate(
        correct_labels(dated_df, verdicts_df), ["model_name", "day"]
    ).select(
        "model_name",
        "day",
        (tp + fp + tn + fn).alias("row_count"),
        (tp + fn).alias("fraud_count"),
        (tp + fp).alias("alert_count"),
        tp.alias("caught_count"),
        col("AUC").alias("auc"),
    )


def detector_overlap(
    scores_df: DataFrame,
    ledger_df: DataFrame,
    users_df: DataFrame,
    rule: RiskRule = ACTIVE_RISK_RULE,
) -> DataFrame:
    """Aggregate rows and frauds per model for each combination of the three detector flags.

    The detectors are the model, the source system's fraud flag and the risk rule on the sender.
    """
    risky_users_df = users_df.filter(rule.trips() & isnotnull("user_id"))
    risky_users_df = risky_users_df.select(
        col("user_id").alias("nameOrig"), lit(True).alias("risky")
    ).distinct()
    transactions_df = ledger_df.select(
        "txn_id", "nameOrig", "amount", LABEL, "isFlaggedFraud"
    )
    flagged_df = join_lookup_table(
        transactions_df, risky_users_df, ["nameOrig"]
    ).select(
        "txn_id",
        "amount",
        LABEL,
        flag(col("isFlaggedFraud") == 1).alias("source_flag"),
        flag(col("risky")).alias("rule_flag"),
    )
    return (
        scores_df.filter(isnotnull("score"))
        .select("txn_id", "model_name", flag(is_alert()).alias("model_flag"))
        .join(flagged_df, "txn_id")
        .groupBy("model_name", "model_flag", "source_flag", "rule_flag")
        .agg(
            count("*").alias("row_count"),
            count_if(is_fraud()).alias("fraud_count"),
            total(when(is_fraud(), col("amount"))).alias("fraud_amount"),
        )
    )
