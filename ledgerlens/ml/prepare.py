"""Split the feature layer into a class-weighted training set and an unweighted test set."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, percentile_approx, when

from ledgerlens.functions.flags import is_fraud
from ledgerlens.operators.sketches import limit_sketch_partitions
from ledgerlens.schema import LABEL

# Candidate features for the classifier.
MODEL_INPUTS = (
    "amount",
    "is_transfer",
    "is_cash_out",
    "hour_of_day",
    "day_of_week",
    "orig_prev_step",
    "orig_delta_step",
    "dest_prev_step",
    "dest_delta_step",
    "dest_tx_count_1h",
    "dest_amount_sum_1h",
    "is_dest_zero_init",
    "is_org_zero_init",
)
TRAIN_SHARE = 0.8
WEIGHT_COLUMN = "weight"


def select_model_columns(
    features_df: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Select the transaction id, step and label where present, followed by ``input_cols``."""
    base_cols = [
        name for name in ("txn_id", "step", LABEL) if name in features_df.columns
    ]
    return features_df.select(*base_cols, *input_cols)


class TimeSplit(NamedTuple):
    """A train/test split at a cutoff step, so no hour is in both sets.

    ``cutoff`` is None if there are no rows.
    """

    rows: DataFrame
    cutoff: int | None

    @property
    def train(self) -> DataFrame:
        """The rows up to and including the cutoff."""
        return self.rows.filter(col("step") <= self.cutoff)

    @property
    def test(self) -> DataFrame:
        """The rows after the cutoff."""
        return self.rows.filter(col("step") > self.cutoff)

    @property
    def marked(self) -> DataFrame:
        """All rows with added ``cutoff_step`` and ``split`` (``train`` or ``test``) columns."""
        split = when(col("step") <= self.cutoff, "train").otherwise("test")
        cutoff = lit(self.cutoff).cast("int")
        return self.rows.withColumns({"cutoff_step": cutoff, "split": split})


def time_cutoff(
    df: DataFrame, train_ratio: float = TRAIN_SHARE, relative_error: float = 0
) -> int | None:
    """Return the smallest step with at least ``train_ratio`` of the rows at or below it.

    The exact quantile needs only one counter per hour. A positive ``relative_error`` uses a sketch.
    """
    if relative_error:
        quantile = percentile_approx("step", train_ratio, math.ceil(1 / relative_error))
    else:
        quantile = expr(
            f"percentile_disc({float(train_ratio)}) WITHIN GROUP (ORDER BY step)"
        )
    return limit_sketch_partitions(df).agg(quantile.cast("int")).first()[0]


def time_split(
    df: DataFrame, train_ratio: float = TRAIN_SHARE, relative_error: float = 0
) -> TimeSplit:
    """Split rows with non-null steps into an earlier training set and a later test set."""
    return TimeSplit(df, time_cutoff(df, train_ratio, relative_error))


class ClassSizes(NamedTuple):
    """Row counts per class."""

    normal: int
    fraud: int

    @classmethod
    def together(cls, sizes: Iterable[ClassSizes]) -> ClassSizes:
        """Sum the class sizes of disjoint sets of rows."""
        return cls(*map(sum, zip((0, 0), *sizes, strict=True)))

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.normal > 0 and self.fraud > 0

    @property
    def fraud_weight(self) -> float:
        """The weight per fraud row that gives both classes the same total weight."""
        return max(self.normal, 1) / self.fraud if self.fraud else 1.0


def class_counts(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Count the rows per label value."""
    return df.groupBy(label_col).count()


def class_sizes(df: DataFrame, label_col: str = LABEL) -> ClassSizes:
    """Count the rows labelled 0 and those labelled 1."""
    return ClassSizes(
        *df.agg(count_if(col(label_col) == 0), count_if(is_fraud(label_col))).first()
    )


def class_sizes_by(df: DataFrame, group_col: str) -> dict[int, ClassSizes]:
    """Collect class sizes by a low-cardinality column, such as fold or week, sorted by key."""
    counts = (
        df.groupBy(group_col).agg(count_if(~is_fraud()), count_if(is_fraud())).collect()
    )
    return {key: ClassSizes(normal, fraud) for key, normal, fraud in sorted(counts)}


def with_class_weights(
    train_df: DataFrame, sizes: ClassSizes, label_col: str = LABEL
) -> DataFrame:
    """Add a ``weight`` column: ``sizes.fraud_weight`` for fraud rows and 1 otherwise."""
    return train_df.withColumn(
        WEIGHT_COLUMN, when(is_fraud(label_col), sizes.fraud_weight).otherwise(1.0)
    )


def add_split_weights(split: TimeSplit) -> DataFrame:
    """Add a ``weight`` column to ``split.marked``. Only training fraud rows are reweighted."""
    weighted_df = with_class_weights(split.marked, class_sizes(split.train))
    is_train = col("split") == "train"
    return weighted_df.withColumn(
        WEIGHT_COLUMN, when(is_train, col(WEIGHT_COLUMN)).otherwise(1.0)
    )
