"""Class-weighted gradient-boosted trees for non-linear fraud patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from ledgerlens.functions.flags import ALERT_THRESHOLD, flag
from ledgerlens.ml.classifier import VECTOR_COLUMN
from ledgerlens.ml.prepare import (
    MODEL_INPUTS,
    WEIGHT_COLUMN,
    class_sizes,
    with_class_weights,
)
from ledgerlens.schema import LABEL
from ledgerlens.scratch import ensure_checkpoint_dir


def fit_boosted(
    train_df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    num_trees: int = 24,
    max_depth: int = 4,
) -> PipelineModel:
    """Fit gradient-boosted trees on ``inputs``, upweighting fraud rows to balance the classes."""
    sizes = class_sizes(train_df)
    if not sizes.has_both:
        raise ValueError("boosting needs train rows of both classes")
    # Spark ML only truncates the lineage of its residuals if a checkpoint directory is set.
    ensure_checkpoint_dir(train_df.sparkSession)
    gbt = GBTClassifier(
        featuresCol=VECTOR_COLUMN,
        labelCol=LABEL,
        weightCol=WEIGHT_COLUMN,
        maxIter=num_trees,
        maxDepth=max_depth,
        maxBins=128,
        stepSize=0.2,
        seed=0,
    )
    assembler = VectorAssembler(inputCols=list(inputs), outputCol=VECTOR_COLUMN)
    return Pipeline(stages=[assembler, gbt]).fit(with_class_weights(train_df, sizes))


def score_boosted(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the fraud ``probability`` and the 0/1 ``prediction``."""
    probability = vector_to_array("probability")[1]
    prediction = flag(probability > ALERT_THRESHOLD).alias("prediction")
    return model.transform(df).select(
        *df.columns, probability.alias("probability"), prediction
    )
