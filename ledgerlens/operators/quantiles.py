"""Approximate and exact quantiles over multiple columns or groups."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnan, isnotnull, when, zeroifnull

from ledgerlens.functions.stats import QUANTILE_ACCURACY
from ledgerlens.operators.joins import join_lookup_table
from ledgerlens.operators.sketches import limit_sketch_partitions
from ledgerlens.operators.skew import SkewAwareWindow
from ledgerlens.scratch import MaterializedFrame, checkpoint


def cumulative_counts(
    value_counts: MaterializedFrame,
    by: Sequence[str],
    value: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Compute exact cumulative distributions from counts per group and distinct ``value``.

    Adds ``<count>_so_far`` (inclusive running total) and ``<count>_in_all`` (group total).
    """
    window = SkewAwareWindow(value_counts.frame, by, [value], value_counts.rows)
    sums = {f"{name}_so_far": col(name) for name in count_cols}
    inclusive_sums = {name: zeroifnull(name) + count for name, count in sums.items()}
    running_totals = window.preceding(sums).withColumns(inclusive_sums)
    totals = value_counts.frame.groupBy(*by).agg(
        *(F.sum(name).alias(f"{name}_in_all") for name in count_cols)
    )
    return join_lookup_table(running_totals, totals, by, keys_from=value_counts.frame)


def exact_quantiles(
    df: DataFrame, value: str, probabilities: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Compute ``quantiles`` per group: the smallest value whose CDF reaches each probability.

    Spark's exact percentiles hold a group's values in one task. This ranks the distinct values
    across the cluster instead. Groups with only null values are omitted.
    """
    value_counts = checkpoint(df.filter(isnotnull(value)).groupBy(*by, value).count())
    running_count = col("count_so_far")
    group_size = col("count_in_all")
    quantile_exprs = [
        F.min(
            when(
                running_count * fraction.denominator >= group_size * fraction.numerator,
                col(value),
            )
        )
        for fraction in (Fraction(p).limit_denominator() for p in probabilities)
    ]
    ranked = cumulative_counts(value_counts, by, value, ["count"])
    return ranked.groupBy(*by).agg(array(*quantile_exprs).alias("quantiles"))


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    exact: bool = False,
    accuracy: int = QUANTILE_ACCURACY,
) -> dict[str, list[float]]:
    """Compute the quantiles of each column in one scan, ignoring nulls and NaN.

    Columns without values are omitted. Results are collected rather than returned as a lazy
    DataFrame because sketches are non-deterministic and every consumer must see the same values.
    """
    values = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in columns))
    if exact:
        unpivoted = values.unpivot([], list(columns), "column", "value").filter(
            ~isnan("value")
        )
        return dict(
            exact_quantiles(unpivoted, "value", probabilities, ["column"]).collect()
        )
    # Unlike the SQL aggregate, approxQuantile merges per-task sketches with tree aggregation.
    estimates = limit_sketch_partitions(values).approxQuantile(
        list(columns), list(probabilities), 1 / accuracy
    )
    return {
        name: quantiles
        for name, quantiles in zip(columns, estimates, strict=True)
        if quantiles
    }
