"""Model evaluation queries over the ``model_scores`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.ml import calibration, comparison, metrics, monitoring
from ledgerlens.ml.monitoring import PER_MODEL
from ledgerlens.sources.tables import read_table


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight classification metrics for each model."""
    return metrics.evaluate(_read_scores(spark, data_dir), PER_MODEL).drop(
        *metrics.CONFUSION_COLUMNS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by model, true label and prediction."""
    return metrics.confusion_matrix(_read_scores(spark, data_dir), PER_MODEL)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each model."""
    return metrics.class_metrics(_read_scores(spark, data_dir), PER_MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC without ranking its scores."""
    return metrics.approx_roc_auc(_read_scores(spark, data_dir), PER_MODEL)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves and flag its best threshold."""
    return monitoring.threshold_curve(_read_scores(spark, data_dir))


def alert_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's alert and missed-fraud costs per threshold and flag the cheapest."""
    return monitoring.alert_costs(
        _read_scores(spark, data_dir), read_table(spark, data_dir, "ledger")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily score drift (PSI) against its earlier scores."""
    return monitoring.score_drift(_read_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed fraud rates across ten score bins."""
    return monitoring.calibration(_read_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate scores to probabilities using the fraud rates in each model's earlier rows."""
    return calibration.calibrate(_read_scores(spark, data_dir))


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a significant AUC difference on their shared transactions."""
    return comparison.paired_auc_test(_read_scores(spark, data_dir))


def daily_top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily review queue: each model's top 20 transactions by score, with details."""
    ledger = read_table(spark, data_dir, "ledger")
    return monitoring.daily_top_alerts(_read_scores(spark, data_dir), ledger)


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily metrics against labels corrected by analyst verdicts."""
    verdicts = read_table(spark, data_dir, "fraud_verdicts")
    return monitoring.daily_quality(_read_scores(spark, data_dir), verdicts)


def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud detection overlap of each model, the source flag and the user risk rule."""
    ledger, users = (
        read_table(spark, data_dir, name) for name in ("ledger", "user_extract")
    )
    return monitoring.detector_overlap(_read_scores(spark, data_dir), ledger, users)
