"""Model training: feature selection, tuning, fitting and evaluation on the held-out period."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlens.ml.classifier import ElasticNetPenalty, fit_classifier, score
from ledgerlens.ml.metrics import evaluate
from ledgerlens.ml.prepare import MODEL_INPUTS, TimeSplit, class_sizes
from ledgerlens.ml.selection import select_inputs
from ledgerlens.ml.tuning import PENALTY_GRID, cross_validate
from ledgerlens.scratch import checkpoint


class TrainingRun(NamedTuple):
    """A fitted model and a one-row summary of its training parameters and test metrics."""

    model: PipelineModel
    summary: DataFrame


def evaluate_model(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return one row with the model's confusion counts and metrics on labelled feature rows."""
    return evaluate(score(model, df).withColumnRenamed("probability", "score"))


def train(
    split: TimeSplit,
    grid: Sequence[ElasticNetPenalty] = PENALTY_GRID,
    candidate_cols: Sequence[str] = MODEL_INPUTS,
) -> TrainingRun:
    """Select features, tune and fit on the training set only, then evaluate once on the test set."""
    if len(grid) > 1:
        cv_result = cross_validate(split.train, candidate_cols, grid)
        input_cols = cv_result.inputs
        penalty = cv_result.best
        sizes = cv_result.sizes
    else:
        input_cols = select_inputs(split.train, candidate_cols)
        penalty = grid[0]
        sizes = class_sizes(split.train)
    model = fit_classifier(split.train, input_cols, penalty, sizes=sizes)
    summary_df = evaluate_model(model, split.test).select(
        lit(split.cutoff).alias("cutoff_step"),
        lit(float(penalty.reg_param)).alias("reg_param"),
        lit(float(penalty.l1_ratio)).alias("l1_ratio"),
        lit(sum(sizes)).cast("long").alias("train_rows"),
        "*",
    )
    return TrainingRun(model, checkpoint(summary_df).frame)
