"""Aggregates, sketches and ratios with consistent null handling across reports."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    hll_sketch_agg,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

Number = TypeVar("Number", float, Column)

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# The relative rank error of an approximate quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 20_000

_GUARD_DIGITS = 7


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_up(column: Column, scale: int) -> Column:
    """Round an aggregate half up, ignoring floating-point error caused by summation order."""
    return F.round(F.round(column, scale + _GUARD_DIGITS), scale)


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two partial sums, ignoring nulls. The result is null only if both are null."""
    return coalesce(left + right, left, right)


def approx_quantiles(
    column: Column | str,
    probabilities: Sequence[float],
    accuracy: int = QUANTILE_ACCURACY,
) -> Column:
    """Return an array of approximate quantiles, all observed values, from one mergeable sketch."""
    return percentile_approx(column, list(probabilities), accuracy)


def quantile_points(column: Column | str, num_points: int) -> Column:
    """Aggregate to ``num_points`` observed values, each representing an equal fraction of rows.

    Their empirical CDF is within ``0.6 / num_points`` of the column's at every value, regardless
    of ties or skew.
    """
    # Use a single literal, since Spark would otherwise plan one expression per point.
    midpoints = lit(
        json.dumps([(index + 0.5) / num_points for index in range(num_points)])
    )
    return percentile_approx(
        column, from_json(midpoints, "array<double>"), 10 * num_points
    )


def distinct_sketch(col_name: str, precision: int = 12) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch.

    The standard error is ``1.04 / sqrt(2 ** precision)``. Values are hashed first because the
    sketch does not accept floating-point input and would ignore empty strings.
    """
    return hll_sketch_agg(when(isnotnull(col_name), xxhash64(col_name)), precision)


def iqr_bounds(
    q1: Number, q3: Number, multiplier: float = IQR_MULTIPLIER
) -> tuple[Number, Number]:
    """Return the lower and upper outlier bounds (Tukey's fences) for the given quartiles."""
    margin = multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


def is_outlier(column: Column, lower: Column | float, upper: Column | float) -> Column:
    """Return whether the value is strictly outside the bounds."""
    return ~column.between(lower, upper)
