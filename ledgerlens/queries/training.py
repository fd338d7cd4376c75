"""Feature preparation, model training, tuning and scoring queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.ml import (
    boosting,
    classifier,
    diagnostics,
    experiments,
    prepare,
    selection,
    tuning,
)
from ledgerlens.ml.binning import QuantileBins
from ledgerlens.ml.prepare import MODEL_INPUTS
from ledgerlens.operators.cleaning import filter_types
from ledgerlens.operators.correlation import target_correlations
from ledgerlens.operators.features import (
    fill_numeric,
    add_row_features,
    build_transaction_features,
)
from ledgerlens.plans import incremental, models
from ledgerlens.plans.layers import build_features
from ledgerlens.schema import LABEL, numeric_columns
from ledgerlens.scratch import scratch_folder, stash
from ledgerlens.session import run_jobs_concurrently
from ledgerlens.sources.layers import write_layer
from ledgerlens.sources.metric_log import MetricLog
from ledgerlens.sources.tables import read_table, table_path


def _read_filled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_numeric(filter_types(read_table(spark, data_dir, "ledger")))


def _prepare_model_data(
    spark: SparkSession, data_dir: str, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    features = build_transaction_features(read_table(spark, data_dir, "ledger"))
    return stash(prepare.select_model_columns(features, inputs)).frame


def _split_train_test(spark: SparkSession, data_dir: str) -> prepare.TimeSplit:
    return prepare.time_split(_prepare_model_data(spark, data_dir))


def _init_metric_log(spark: SparkSession, data_dir: str) -> MetricLog:
    metric_log = MetricLog(spark, scratch_folder(spark, "metric_log"))
    metric_log.append(read_table(spark, data_dir, "metric_log"))
    return metric_log


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transfers and cash-outs chronologically into training and test sets."""
    split = prepare.time_split(_read_filled_transactions(spark, data_dir))
    return split.marked.select("txn_id", "step", "cutoff_step", "split")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per class to show the imbalance that class weights correct."""
    return prepare.class_counts(
        prepare.time_split(_read_filled_transactions(spark, data_dir)).train
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upweight fraud rows in the training set so both classes have equal total weight."""
    weighted = prepare.add_split_weights(
        prepare.time_split(_read_filled_transactions(spark, data_dir))
    )
    return weighted.select("txn_id", LABEL, "split", prepare.WEIGHT_COLUMN)


def route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify features as categorical or continuous by their cardinality in the training set."""
    return selection.route_features(_split_train_test(spark, data_dir).train)


def chi_square_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of the categorical features against the label and flag the top ten."""
    return selection.chi_square_select(_split_train_test(spark, data_dir).train)


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit decile bins on the training set, bin and write all rows, and count the rows per bin."""
    split = _split_train_test(spark, data_dir)
    bins = QuantileBins.learn(split.train, MODEL_INPUTS)
    return bins.occupancy(
        write_layer(bins.apply(split.marked), scratch_folder(spark, "binned"))
    )


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feature layer's numeric columns by their correlation with the fraud label."""
    features = build_transaction_features(read_table(spark, data_dir, "ledger"))
    return target_correlations(stash(features.select(*numeric_columns(features))).frame)


def feature_flag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate lift of each binary feature."""
    return diagnostics.flag_lift(
        add_row_features(filter_types(read_table(spark, data_dir, "ledger")))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model input's distribution drift between the training and test periods."""
    return diagnostics.feature_drift(_split_train_test(spark, data_dir))


def fit_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier with a small ridge (L2) penalty and return its coefficient table."""
    train_df = _split_train_test(spark, data_dir).train
    return classifier.coefficient_table(classifier.fit_classifier(train_df), train_df)


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the nine regularization settings and flag the best one."""
    train_df = _split_train_test(spark, data_dir).train
    return tuning.cross_validate(train_df, MODEL_INPUTS).report(spark)


def fold_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature selection in each of three folds and report the selected features and scores."""
    return experiments.select_features_per_fold(
        _split_train_test(spark, data_dir).train
    )


def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training set, save and reload the model, and score all rows."""
    split = _split_train_test(spark, data_dir)
    model_path = scratch_folder(spark, "model")
    classifier.save_model(boosting.fit_boosted(split.train), model_path)
    scored = boosting.score_boosted(classifier.load_model(model_path), split.marked)
    return scored.select("txn_id", "split", LABEL, "probability", "prediction")


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit and save the classifier, log its test metrics, and return a run summary."""
    features_path = scratch_folder(spark, "features")
    model_path = scratch_folder(spark, "model")
    build_features(spark, table_path(data_dir, "ledger"), features_path)
    return models.train_model(
        spark, features_path, model_path, _init_metric_log(spark, data_dir)
    ).drop("run_id")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the classifier, then score the test set."""
    split = _split_train_test(spark, data_dir)
    model_path = scratch_folder(spark, "model")
    classifier.save_model(classifier.fit_classifier(split.train), model_path)
    scored = classifier.score(classifier.load_model(model_path), split.test)
    return scored.select("txn_id", LABEL, "probability", "prediction")


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that raise the score the most for each test set alert."""
    split = _split_train_test(spark, data_dir)
    return classifier.alert_reasons(
        classifier.fit_classifier(split.train), split.test, split.train
    )


def score_new_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly ingested transactions with a saved model trained on the full ledger."""
    ledger, bronze = (
        read_table(spark, data_dir, name) for name in ("ledger", "ledger_bronze")
    )
    model_path = scratch_folder(spark, "model")
    classifier.save_model(
        classifier.fit_classifier(_prepare_model_data(spark, data_dir)), model_path
    )
    return models.score_loads(
        ledger, bronze, model_path, scratch_folder(spark, "scores")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain weekly on an expanding window and evaluate on the following week."""
    return experiments.walk_forward_validate(_prepare_model_data(spark, data_dir))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether decile bins or currently unused features improve test AUC."""
    features = _prepare_model_data(spark, data_dir, experiments.EXTENDED_INPUTS)
    return experiments.compare_feature_sets(prepare.time_split(features))


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion model with a challenger tuned on merged loads and corrected labels."""
    metric_log = _init_metric_log(spark, data_dir)
    model_path = scratch_folder(spark, "model")
    original_path = scratch_folder(spark, "features")
    corrected_path = scratch_folder(spark, "features")

    def train_champion() -> None:
        build_features(spark, table_path(data_dir, "ledger"), original_path)
        models.train_model(
            spark, original_path, model_path, metric_log, grid=[classifier.LIGHT_RIDGE]
        )

    def build_corrected_features() -> None:
        ledger = read_table(spark, data_dir, "ledger")
        silver = incremental.init_silver_table(ledger, scratch_folder(spark, "silver"))
        incremental.merge_loads(silver, read_table(spark, data_dir, "ledger_bronze"))
        incremental.update_labels(silver, read_table(spark, data_dir, "fraud_verdicts"))
        incremental.rebuild_features(silver, corrected_path)

    run_jobs_concurrently(spark, train_champion, build_corrected_features)
    return models.retrain_and_promote(spark, corrected_path, model_path, metric_log)
