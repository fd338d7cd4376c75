"""Jobs for training, saving, promoting and scoring with the fraud model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number

from ledgerlens.ml import metrics
from ledgerlens.ml.classifier import (
    RUN_RECORD,
    ElasticNetPenalty,
    load_model,
    save_model,
    score,
)
from ledgerlens.ml.prepare import MODEL_INPUTS, TimeSplit, time_cutoff, time_split
from ledgerlens.ml.training import TrainingRun, evaluate_model, train
from ledgerlens.ml.tuning import PENALTY_GRID
from ledgerlens.operators.cleaning import filter_types, new_transactions
from ledgerlens.operators.features import build_incremental_features
from ledgerlens.schema import METRIC_COLUMNS
from ledgerlens.scratch import create_literal_df
from ledgerlens.session import run_jobs_concurrently
from ledgerlens.sources import files
from ledgerlens.sources.layers import read_layer, write_layer
from ledgerlens.sources.metric_log import MetricLog
from ledgerlens.sources.reports import write_summary

_RUN_SCHEMA = ", ".join(
    [
        "run_id long, cutoff_step int, reg_param double, l1_ratio double, train_rows long",
        *(f"{name} long" for name in metrics.CONFUSION_COLUMNS),
        *(f"{name} double" for name in METRIC_COLUMNS),
    ]
)


def read_run_record(spark: SparkSession, model: str) -> DataFrame:
    """Read the single-row training run record of the model saved at ``model``."""
    return spark.read.json(f"{model}/{RUN_RECORD}", schema=_RUN_SCHEMA)


def _with_run_id(run: TrainingRun, log: MetricLog) -> TrainingRun:
    run_id = lit(log.last_run_id() + 1).cast("long").alias("run_id")
    return run._replace(summary=run.summary.select(run_id, "*"))


def _save_run(run: TrainingRun, model: str) -> None:
    save_model(run.model, model)
    write_summary(run.summary, f"{model}/{RUN_RECORD}")


def log_stored_run(model: str, log: MetricLog) -> None:
    """Log the saved model's run if missing, e.g. after a failure between saving and logging."""
    log.append(read_run_record(log.spark, model))


def train_model(
    spark: SparkSession,
    features: str,
    model: str,
    log: MetricLog,
    grid: Sequence[ElasticNetPenalty] = PENALTY_GRID,
) -> DataFrame:
    """Train on a time-based split of the feature layer, overwrite ``model`` and log the run."""
    features_df = filter_types(read_layer(spark, features, MODEL_INPUTS))
    _save_run(_with_run_id(train(time_split(features_df), grid), log), model)
    log_stored_run(model, log)
    return read_run_record(spark, model)


def _archive(model: str) -> str:
    return f"{model.rstrip('/')}-archive"


def archived_model_path(model: str, run_id: int) -> str:
    """Return the archive path used for a run's model while it is not deployed at ``model``."""
    return f"{_archive(model)}/run-{run_id}"


def finish_promotion(model: str, log: MetricLog) -> None:
    """Complete a promotion interrupted after archiving the incumbent; otherwise do nothing.

    In that state no model is deployed, and the latest archived run is the one to promote.
    """
    spark = log.spark
    run_ids = [
        int(name.removeprefix("run-"))
        for name in files.list_subfolders(spark, _archive(model))
    ]
    if run_ids and not files.exists(spark, model):
        files.move(spark, archived_model_path(model, max(run_ids)), model)
        log.append(
            read_run_record(spark, model).withColumn(
                "model_name", lit("promoted challenger")
            )
        )


def retrain_and_promote(
    spark: SparkSession,
    features: str,
    model: str,
    log: MetricLog,
    min_gain: float = 0.0,
    grid: Sequence[ElasticNetPenalty] = PENALTY_GRID,
) -> DataFrame:
    """Train a challenger and promote it to ``model`` if AUC improves by more than ``min_gain``.

    Both models are evaluated on the same holdout period, which neither was trained on. The run is
    always logged and the losing model is archived, so a promotion can be rolled back and a failure
    cannot destroy a model. Returns one row per model, with ``in_service`` marking the deployed one.
    """
    finish_promotion(model, log)
    log_stored_run(model, log)
    features_df = filter_types(read_layer(spark, features, MODEL_INPUTS))
    record = read_run_record(spark, model).first()
    split = TimeSplit(
        features_df,
        max(record.cutoff_step, time_cutoff(features_df) or record.cutoff_step),
    )

    run, incumbent_metrics = run_jobs_concurrently(
        spark,
        lambda: _with_run_id(train(split, grid), log),
        lambda: evaluate_model(load_model(model), split.test).first(),
    )
    challenger = run.summary.first().asDict()
    incumbent = record.asDict() | incumbent_metrics.asDict()
    promoted = (
        challenger["AUC"] is not None
        and challenger["AUC"] > incumbent["AUC"] + min_gain
    )

    challenger_path = archived_model_path(model, challenger["run_id"])
    _save_run(run, challenger_path)
    if promoted:
        files.move(spark, model, archived_model_path(model, incumbent["run_id"]))
        files.move(spark, challenger_path, model)
    outcome = "promoted" if promoted else "rejected"
    log.append(run.summary.withColumn("model_name", lit(f"{outcome} challenger")))

    comparison = [
        ("incumbent", not promoted, *incumbent.values()),
        ("challenger", promoted, *map(challenger.get, incumbent)),
    ]
    return create_literal_df(
        spark, comparison, f"role string, in_service boolean, {_RUN_SCHEMA}"
    )


def score_loads(
    ledger: DataFrame, bronze: DataFrame, model: str, target: str
) -> DataFrame:
    """Score the bronze transfers and cash-outs not in the ledger and write them to ``target``.

    The output contains the cleaned input values, without null imputation.
    """
    features_df = build_incremental_features(ledger, new_transactions(bronze, ledger))
    scored_df = score(load_model(model), features_df)
    return write_layer(scored_df.select("given.*", "probability", "prediction"), target)


def log_evaluations(scores: DataFrame, log: MetricLog) -> None:
    """Log one run per model in ``scores``, assigning run IDs in model name order."""
    # The unpartitioned window is safe because there is only one row per model.
    run_id = (
        row_number().over(Window.orderBy("model_name")).cast("long") + log.last_run_id()
    )
    log.append(metrics.evaluate(scores, ["model_name"]).withColumn("run_id", run_id))
