"""Probability calibration by isotonic regression.

Uses the pool adjacent violators algorithm (PAVA): adjacent scores are pooled until their fraud
rates are strictly increasing. The result is independent of pooling order, so slices of a model's
scores are pooled separately and only the partial results are merged in a single task. Strictly
increasing rates are distinct fractions, so ``n`` rows yield at most about ``n ** (2 / 3)`` pools.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from ledgerlens.ml.metrics import count_labels_by_score
from ledgerlens.ml.monitoring import PER_MODEL
from ledgerlens.ml.prepare import TRAIN_SHARE
from ledgerlens.operators.joins import join_lookup_table
from ledgerlens.operators.skew import SLICE_COLUMN, SkewAwareWindow
from ledgerlens.scratch import stash


def isotonic_steps(scores: DataFrame) -> DataFrame:
    """Fit an isotonic regression per model and return each breakpoint's ``score`` and ``rate``."""

    def pool_violators(label_counts: pa.Table) -> pa.Table:
        label_counts = label_counts.sort_by("score")
        starts = np.arange(len(label_counts))
        counts = np.array(
            [label_counts["frauds"].to_numpy(), label_counts["normals"].to_numpy()]
        )
        while not (
            is_increasing := np.diff(counts[0] / counts.sum(axis=0), prepend=-1) > 0
        ).all():
            starts = starts[is_increasing]
            counts = np.add.reduceat(counts, np.flatnonzero(is_increasing), axis=1)
        pools = label_counts.select(["model_name", "score"]).take(starts)
        return pools.append_column("frauds", [counts[0]]).append_column(
            "normals", [counts[1]]
        )

    label_counts = count_labels_by_score(scores, PER_MODEL)
    schema = label_counts.frame.schema.toNullable()
    sliced_df = SkewAwareWindow(
        label_counts.frame, PER_MODEL, ["score"], label_counts.rows
    ).sliced(label_counts.frame)
    pools = sliced_df.groupBy(*PER_MODEL, SLICE_COLUMN).applyInArrow(
        pool_violators, schema
    )
    rate = col("frauds") / (col("frauds") + col("normals"))
    breakpoints = pools.groupBy(*PER_MODEL).applyInArrow(pool_violators, schema)
    return breakpoints.select(*PER_MODEL, "score", rate.alias("rate"))


def calibrate(scores: DataFrame, train_fraction: float = TRAIN_SHARE) -> DataFrame:
    """Return each scored row with its ``split`` and a ``calibrated_score`` fitted on train labels.

    Rows are split chronologically per model, treating a null ``step`` as 0. Each score maps to the
    rate of the last breakpoint at or below it, falling back to the first breakpoint. The calibrated
    score is null for models with no training labels.
    """
    df = scores.filter(isnotnull("score")).na.fill(0, ["step"])
    cutoff = expr(
        f"percentile_disc({float(train_fraction)}) WITHIN GROUP (ORDER BY step)"
    )
    split = when(col("step") <= col("cutoff"), "train").otherwise("test")
    df = join_lookup_table(
        df, df.groupBy(*PER_MODEL).agg(cutoff.alias("cutoff")), PER_MODEL
    )
    df = df.withColumn("split", split)

    breakpoints = stash(isotonic_steps(df.filter(col("split") == "train"))).frame
    # Nulls sort first, so for the forward fill each breakpoint precedes the rows with the same
    # score, and the minimum rate precedes all rows.
    min_rates = breakpoints.groupBy(*PER_MODEL).agg(F.min("rate").alias("rate"))
    output_cols = [*PER_MODEL, "txn_id", "score", "split"]
    combined_df = df.select(*output_cols)
    for rates_df in (breakpoints, min_rates):
        combined_df = combined_df.unionByName(rates_df, allowMissingColumns=True)
    return (
        SkewAwareWindow(combined_df, PER_MODEL, ["score", "txn_id"])
        .preceding(latest={"calibrated_score": col("rate")})
        .filter(isnotnull("split"))
        .select(*output_cols, "calibrated_score")
    )
