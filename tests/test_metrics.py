"""Test exact and approximate classification metrics against hand-computed values and Spark ML."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col

from ledgerlens.ml import calibration, comparison, metrics, monitoring
from ledgerlens.queries import evaluation
from ledgerlens.scratch import create_literal_df
from ledgerlens.sources.tables import read_table
from tests.support import assert_same_rows, make_ledger_df, physical_plan, collect_rows

NORMAL_SCORES = (0.1, 0.2, 0.2, 0.3, 0.4, 0.6, 0.7)
FRAUD_SCORES = (0.4, 0.7, 0.9)


@pytest.fixture
def scores(spark):
    rows = [(score, 0) for score in NORMAL_SCORES] + [
        (score, 1) for score in FRAUD_SCORES
    ]
    return create_literal_df(
        spark, [*rows, (None, 1), (0.9, None)], "score double, isFraud int"
    )


def test_metrics_match_hand_computed_values(scores):
    assert metrics.evaluate(scores).first().asDict() == pytest.approx(
        {
            "tp": 2,
            "fp": 2,
            "tn": 5,
            "fn": 1,
            "Accuracy": 0.7,
            "Prec_Normal": 5 / 6,
            "Rec_Normal": 5 / 7,
            "Prec_Fraud": 1 / 2,
            "Rec_Fraud": 2 / 3,
            "Macro_Recall": 29 / 42,
            "F1_Score": 0.7 * 10 / 13 + 0.3 * 4 / 7,
            "AUC": 6 / 7,
        }
    )


def test_confusion_matrix_is_sorted_and_respects_threshold(scores):
    assert collect_rows(metrics.confusion_matrix(scores)) == [
        (0, 0, 5),
        (0, 1, 2),
        (1, 0, 1),
        (1, 1, 2),
    ]
    assert collect_rows(metrics.confusion_matrix(scores, threshold=0.9)) == [
        (0, 0, 7),
        (1, 0, 3),
    ]


def test_metrics_match_spark_ml(spark, sample_dir, as_if_large):
    scores = metrics.filter_valid_scores(read_table(spark, sample_dir, "model_scores"))
    labelled_df = scores.withColumns(
        {
            "label": col("isFraud").cast("double"),
            "prediction": metrics.is_alert().cast("double"),
        }
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled_df
    )
    weighted_f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(
        labelled_df
    )
    assert metrics.roc_auc(scores).first().auc == pytest.approx(auc)
    assert metrics.evaluate(scores).first().F1_Score == pytest.approx(weighted_f1)


def test_partitioned_auc_is_exact_with_one_scan_and_no_lambdas(spark, as_if_large):
    rng = np.random.default_rng(0)
    values = [-np.inf, -0.0, 0.0, np.inf, np.nan, *rng.normal(size=60)]
    samples = {
        name: (rng.choice(values, 300), rng.integers(2, size=300))
        for name in ("a", None)
    }
    rows = [(name, *row) for name, columns in samples.items() for row in zip(*columns)]

    def compute_auc(scores, labels):
        ranks = np.unique(scores, return_inverse=True)[1]
        return (
            float(np.sign(ranks[labels == 1, None] - ranks[labels == 0]).mean() + 1) / 2
        )

    auc_df = metrics.roc_auc(
        create_literal_df(spark, rows, "m string, score double, isFraud int"), ["m"]
    )
    plan = physical_plan(auc_df)
    assert_same_rows(
        auc_df, [(name, compute_auc(*columns)) for name, columns in samples.items()]
    )
    assert plan.count("Scan ExistingRDD") == 1 and "lambdafunction" not in plan


@pytest.mark.query("approx_roc_auc")
def test_approx_auc_is_within_error_bound(result, spark, data_dir):
    exact_df = metrics.evaluate(
        read_table(spark, data_dir, "model_scores"), ["model_name"]
    )
    expected = {
        row.model_name: (
            row.tp + row.fn,
            row.tn + row.fp,
            pytest.approx(row.AUC, abs=0.0012),
        )
        for row in exact_df.collect()
    }
    approx_rows = collect_rows(result)
    assert {row[0]: row[1:] for row in approx_rows} == expected


def test_evaluation_prunes_unused_columns(spark, sample_dir):
    plan = physical_plan(evaluation.class_metrics(spark, sample_dir))
    assert "ReadSchema: struct<model_name:string,score:double,isFraud:int>" in plan


def make_scores_df(spark, rows):
    return create_literal_df(
        spark, rows, "txn_id long, model_name string, score double, isFraud int"
    )


def test_alert_cost_threshold_is_inclusive_and_no_alerts_can_be_optimal(spark):
    ledger = make_ledger_df(spark, "amount isFraud", [(10.0, 1), (99.0, 0), (5.0, 0)])
    scores = make_scores_df(
        spark, [(1, "m", 0.29, 1), (2, "m", 0.57, 0), (3, "m", 1.0, 0)]
    )
    assert collect_rows(
        monitoring.alert_costs(scores, ledger).orderBy("threshold")
    ) == [
        ("m", 0.29, 3, 0.0, 75.0, False),
        ("m", 0.57, 2, 10.0, 60.0, False),
        ("m", 0.99, 1, 10.0, 35.0, False),
        ("m", 1.01, 0, 10.0, 10.0, True),
    ]


def test_paired_auc_test_matches_hand_computed_values(spark):
    labels = [1, 1, 0, 0]
    models = {"a": [0.9, 0.8, 0.2, 0.1], "b": [0.9, 0.5, 0.5, 0.6]}
    rows = [
        (i, name, scores[i], labels[i])
        for name, scores in models.items()
        for i in range(4)
    ]
    # Model b's placement values are 1 and 1/4 for fraud rows, and 3/4 and 1/2 for normal rows.
    std_error = (0.75**2 / 4 + 0.25**2 / 4) ** 0.5
    expected = [("a", "b", 2, 2, 1.0, 0.625, std_error, None)]
    assert_same_rows(comparison.paired_auc_test(make_scores_df(spark, rows)), expected)


def test_calibration_pools_adjacent_violators_and_ignores_test_labels(spark):
    train = [
        (0.2, 0),
        (0.3, 1),
        (0.4, 0),
        (0.4, 0),
        (0.6, 1),
        (0.7, 1),
        (0.1, None),
        (0.5, None),
    ]
    rows = [
        (i, "m", *row) for i, row in enumerate([*train, (0.59, 1), (1.0, 0), (None, 1)])
    ]
    scores = make_scores_df(spark, [*rows, (0, "unlabelled", 0.5, None)])
    calibrated_df = calibration.calibrate(
        scores.withColumn("step", col("txn_id").cast("int"))
    )
    rates = [0.0, 1 / 3, 1 / 3, 1 / 3, 1.0, 1.0, 0.0, 1 / 3, 1 / 3, 1.0, None]
    expected = list(zip(["train"] * 8 + ["test", "test", "train"], rates))
    assert [row[3:] for row in sorted(collect_rows(calibrated_df))] == expected


@pytest.mark.query("calibrate_scores")
def test_calibrated_scores_match_reference_isotonic_regression(result, db):
    raw_scores = db.sql("SELECT * FROM model_scores WHERE score IS NOT NULL").df()
    joined = raw_scores.merge(
        result.toPandas(), on=["model_name", "txn_id", "score"], validate="1:1"
    )
    assert len(joined) == len(raw_scores) == result.count()
    for _, group in joined.groupby("model_name"):
        steps = group.step.fillna(0)
        is_train = steps <= np.sort(steps)[-(-4 * len(group) // 5) - 1]
        assert (is_train == (group.split == "train")).all()
        counts = (
            group[is_train]
            .dropna(subset="isFraud")
            .groupby("score")
            .isFraud.agg(["sum", "size"])
        )
        rates, (fraud_counts, row_counts) = [], counts.to_numpy(float).T
        while len(rates) < len(counts):
            slopes = (
                fraud_counts[len(rates) :].cumsum() / row_counts[len(rates) :].cumsum()
            )
            rates += [slopes.min()] * (slopes.argmin() + 1)
        rate_indices = np.maximum(
            np.searchsorted(counts.index, group.score, "right") - 1, 0
        )
        np.testing.assert_allclose(
            group.calibrated_score, np.append(rates, np.nan)[rate_indices]
        )
