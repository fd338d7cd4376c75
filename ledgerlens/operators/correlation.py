"""Pearson correlations between numeric columns, computed in a single aggregation."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    isnan,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from ledgerlens.schema import LABEL, numeric_columns

# Numeric columns that are not features: the transaction id and the source system's fraud flag.
EXCLUDED_COLUMNS = ("txn_id", "isFlaggedFraud")


def correlation_matrix(
    df: DataFrame, exclude: Sequence[str] = EXCLUDED_COLUMNS
) -> DataFrame:
    """Return ``feature_1``, ``feature_2`` and ``correlation`` per ordered pair of numeric columns.

    Rows with a null or NaN in any of these numeric columns are excluded from all pairs. The
    diagonal is 1; other pairs involving a constant column are NaN.
    """
    columns = numeric_columns(df, exclude)
    return _compute_correlations(df, columns, columns)


def target_correlations(
    df: DataFrame, label: str = LABEL, exclude: Sequence[str] = EXCLUDED_COLUMNS
) -> DataFrame:
    """Return each column's correlation with the label, highest first, skipping all other pairs."""
    return rank_by_label_correlation(
        _compute_correlations(df, numeric_columns(df, exclude), [label]), label
    )


def rank_by_label_correlation(matrix: DataFrame, label: str = LABEL) -> DataFrame:
    """Derive :func:`target_correlations` from a precomputed correlation matrix."""
    pairs = matrix.filter(col("feature_2") == label)
    correlations = pairs.select(col("feature_1").alias("feature"), "correlation")
    return correlations.orderBy(isnan("correlation"), desc("correlation"), "feature")


def _drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Use one predicate per column: with na.drop, the optimiser infers a constraint per column subset.
    predicates = (f"`{name}` IS NOT NULL AND NOT isnan(`{name}`)" for name in columns)
    return df.filter(" AND ".join(predicates))


def _covariance_sql(*pair: str) -> str:
    """Build the covariance SQL for a column pair, sorted so both orderings share one aggregate."""
    left, right = sorted(pair)
    return (
        f"var_samp(`{left}`)" if left == right else f"covar_samp(`{left}`, `{right}`)"
    )


def _compute_correlations(
    df: DataFrame, left_columns: Sequence[str], right_columns: Sequence[str]
) -> DataFrame:
    def build_covariance_array(pairs: Iterable[tuple[str, str]]) -> str:
        return f"array({', '.join(itertools.starmap(_covariance_sql, pairs))})"

    moments = _drop_incomplete_rows(
        df, sorted({*left_columns, *right_columns})
    ).selectExpr(
        f"{build_covariance_array(itertools.product(left_columns, right_columns))} AS covariances",
        f"{build_covariance_array((name, name) for name in left_columns)} AS variances_1",
        f"{build_covariance_array((name, name) for name in right_columns)} AS variances_2",
    )
    row_index = (col("cell") / len(right_columns)).cast("int")
    column_index = col("cell") % len(right_columns)
    name_1 = get(lit(list(left_columns)), row_index)
    name_2 = get(lit(list(right_columns)), column_index)
    stddev_product = sqrt(get("variances_1", row_index)) * sqrt(
        get("variances_2", column_index)
    )
    pearson = coalesce(try_divide("covariance", stddev_product), lit(float("nan")))
    return moments.select(
        "*", posexplode("covariances").alias("cell", "covariance")
    ).select(
        name_1.alias("feature_1"),
        name_2.alias("feature_2"),
        when(name_1 == name_2, 1.0).otherwise(pearson).alias("correlation"),
    )
