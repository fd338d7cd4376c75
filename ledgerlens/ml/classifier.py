"""Class-weighted logistic regression as a Spark ML pipeline over scalar feature columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, expr, posexplode, sort_array

from ledgerlens.functions.flags import ALERT_THRESHOLD, flag
from ledgerlens.ml.prepare import (
    MODEL_INPUTS,
    WEIGHT_COLUMN,
    ClassSizes,
    class_sizes,
    with_class_weights,
)
from ledgerlens.schema import LABEL
from ledgerlens.scratch import create_literal_df
from ledgerlens.sources import files

VECTOR_COLUMN = "input_vector"

# Model subdirectory where training jobs write run metadata once the model is complete.
RUN_RECORD = "training_run"
_MODEL_FOLDERS = ("metadata", "stages", RUN_RECORD)

# Each solver iteration is a Spark job, so only exceed one task per core if every task gets at
# least this many rows.
_MIN_ROWS_PER_TASK = 100_000


class ElasticNetPenalty(NamedTuple):
    """Elastic-net regularisation strength and L1 ratio, applied to standardised inputs."""

    reg_param: float
    l1_ratio: float


LIGHT_RIDGE = ElasticNetPenalty(0.01, 0.0)


class LinearModel(NamedTuple):
    """The unstandardised coefficients and intercept of a fitted regression."""

    coefficients: Mapping[str, float]
    intercept: float

    @classmethod
    def of(cls, model: PipelineModel) -> LinearModel:
        """Extract the parameters of a model from :func:`fit_classifier` or :func:`load_model`."""
        assembler, regression = model.stages
        values = regression.coefficients.toArray().tolist()
        return cls(
            dict(zip(assembler.getInputCols(), values, strict=True)),
            regression.intercept,
        )

    def log_odds(self) -> Column:
        """Return the fraud log-odds as a SQL expression, so one scan can apply many models."""
        terms = (
            f"double('{coef}') * `{name}`" for name, coef in self.coefficients.items()
        )
        return expr(" + ".join([*terms, f"double('{self.intercept}')"]))


def fit_classifier(
    train_df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    penalty: ElasticNetPenalty = LIGHT_RIDGE,
    label: str = LABEL,
    sizes: ClassSizes | None = None,
) -> PipelineModel:
    """Fit ``label`` on ``inputs``, upweighting fraud rows to balance the classes.

    Pass precomputed class ``sizes`` to avoid recounting them.
    """
    sizes = sizes or class_sizes(train_df, label)
    if not sum(sizes):
        raise ValueError("there are no labelled rows to train on")
    assembler = VectorAssembler(inputCols=list(inputs), outputCol=VECTOR_COLUMN)
    regression = LogisticRegression(
        featuresCol=VECTOR_COLUMN,
        labelCol=label,
        weightCol=WEIGHT_COLUMN,
        family="binomial",
        regParam=penalty.reg_param,
        elasticNetParam=penalty.l1_ratio,
    )
    assembled_df = assembler.transform(with_class_weights(train_df, sizes, label))
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, sum(sizes) // _MIN_ROWS_PER_TASK)
    return PipelineModel(
        [assembler, regression.fit(assembled_df.coalesce(num_partitions))]
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save the model to ``path``, overwriting any existing model."""
    model_dir = files.require_safe_to_overwrite(
        SparkSession.active(), path, also=_MODEL_FOLDERS
    )
    model.write().overwrite().save(model_dir)


def load_model(path: str) -> PipelineModel:
    """Load a model saved by :func:`save_model`."""
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the fraud ``probability`` and the 0/1 ``prediction`` to a batch or streaming DataFrame.

    Results match ``model.transform`` without building three vectors per row. A null input gives a
    null probability.
    """
    scored_df = df.withColumn(
        "probability", 1 / (1 + exp(-LinearModel.of(model).log_odds()))
    )
    return scored_df.withColumn(
        "prediction", flag(col("probability") > ALERT_THRESHOLD)
    )


def coefficient_table(model: PipelineModel, train_df: DataFrame) -> DataFrame:
    """Return the intercept and each coefficient, raw and scaled by weighted standard deviation."""
    (assembler, regression), linear_model = model.stages, LinearModel.of(model)
    label = regression.getLabelCol()
    assembled_df = assembler.transform(
        with_class_weights(train_df, class_sizes(train_df, label), label)
    )
    stddevs = (
        assembled_df.select(Summarizer.std(col(VECTOR_COLUMN), col(WEIGHT_COLUMN)))
        .first()[0]
        .toArray()
    )
    terms = [
        (name, coef, coef * stddev)
        for (name, coef), stddev in zip(
            linear_model.coefficients.items(), stddevs, strict=True
        )
    ]
    return create_literal_df(
        train_df.sparkSession,
        [*terms, ("intercept", linear_model.intercept, None)],
        "term string, coefficient double, std_coefficient double",
    )


def alert_reasons(
    model: PipelineModel, df: DataFrame, baseline_df: DataFrame, num_reasons: int = 3
) -> DataFrame:
    """Return the top contributing features for each row that triggers an alert.

    A feature's ``contribution`` is the log-odds it adds relative to its mean in ``baseline_df``.
    """
    coefficients = LinearModel.of(model).coefficients
    means = baseline_df.agg(*map(avg, coefficients)).first()
    contributions = [
        expr(
            f"named_struct('contribution', double('{coef}') * (`{name}` - double('{mean}')), "
            f"'feature', '{name}', 'value', double(`{name}`))"
        )
        for (name, coef), mean in zip(coefficients.items(), means, strict=True)
    ]
    top_contributions = F.slice(
        sort_array(array(*contributions), asc=False), 1, num_reasons
    )
    return (
        score(model, df)
        .filter(col("prediction") == 1)
        .select(
            "txn_id",
            "probability",
            posexplode(top_contributions).alias("place", "cause"),
        )
        .select(
            "txn_id", "probability", (col("place") + 1).alias("reason_rank"), "cause.*"
        )
    )
