"""Feature selection: keep all continuous features and the top-ranked categorical ones."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, lit, size, when

from ledgerlens.ml.prepare import MODEL_INPUTS
from ledgerlens.operators.sketches import estimate_cardinalities
from ledgerlens.schema import LABEL
from ledgerlens.scratch import create_literal_df

MAX_CATEGORIES = 100
NUM_TOP_CATEGORICAL_INPUTS = 10

_SELECTION_SCHEMA = "feature string, statistic double, degrees_of_freedom int, p_value double, selected boolean"


class ChiSquareResult(NamedTuple):
    """The result of a chi-square independence test between a categorical feature and the label."""

    feature: str
    statistic: float = 0.0
    degrees_of_freedom: int = 0
    p_value: float = 1.0


def route_features(
    train_df: DataFrame,
    columns: Sequence[str] = MODEL_INPUTS,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Classify each feature as ``continuous`` or ``categorical`` by its estimated cardinality."""
    feature_type = when(
        col("approx_distinct") > max_categories, "continuous"
    ).otherwise("categorical")
    return estimate_cardinalities(train_df, columns).select(
        col("column_name").alias("feature"),
        "approx_distinct",
        feature_type.alias("route"),
    )


def chi_square_select(
    train_df: DataFrame,
    columns: Sequence[str] = MODEL_INPUTS,
    keep: int = NUM_TOP_CATEGORICAL_INPUTS,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Test each categorical feature for independence from the label and flag the top ``keep``.

    A feature is categorical if its exact cardinality is at most ``max_categories``. Sketches
    first exclude features far above that limit to avoid shuffling all their values.
    """
    results = rank_chi_square_tests(
        train_df,
        _find_categorical_candidates(train_df, columns, max_categories),
        max_categories,
    )
    rows = [(*result, rank < keep) for rank, result in enumerate(results)]
    return create_literal_df(train_df.sparkSession, rows, _SELECTION_SCHEMA)


def make_input_selector(
    train_df: DataFrame,
    columns: Sequence[str] = MODEL_INPUTS,
    keep: int = NUM_TOP_CATEGORICAL_INPUTS,
) -> Callable[[DataFrame], tuple[str, ...]]:
    """Return a function that selects features from ``columns`` using any subset of ``train_df``.

    The chi-square tests are skipped if there are too few categorical features to drop any.
    """
    candidate_cols = _find_categorical_candidates(train_df, columns, MAX_CATEGORIES)

    def select_features(df: DataFrame) -> tuple[str, ...]:
        results = (
            rank_chi_square_tests(df, candidate_cols)
            if len(candidate_cols) > keep
            else []
        )
        dropped_cols = {result.feature for result in results[keep:]}
        return tuple(name for name in columns if name not in dropped_cols)

    return select_features


def select_inputs(
    train_df: DataFrame,
    columns: Sequence[str] = MODEL_INPUTS,
    keep: int = NUM_TOP_CATEGORICAL_INPUTS,
) -> list[str]:
    """Return ``columns`` minus the categorical features not selected by :func:`chi_square_select`."""
    return list(make_input_selector(train_df, columns, keep)(train_df))


def continuous_inputs(
    train_df: DataFrame, columns: Sequence[str] = MODEL_INPUTS
) -> list[str]:
    """Return the ``columns`` above the categorical cardinality limit, counted exactly near it."""
    results = rank_chi_square_tests(
        train_df, _find_categorical_candidates(train_df, columns, MAX_CATEGORIES)
    )
    categorical_cols = (
        {result.feature for result in results} if not train_df.isEmpty() else columns
    )
    return [name for name in columns if name not in categorical_cols]


def _find_categorical_candidates(
    train_df: DataFrame, columns: Sequence[str], max_categories: int
) -> list[str]:
    estimates = estimate_cardinalities(train_df, columns).collect()
    return [name for name, estimate in estimates if estimate <= 2 * max_categories]


def rank_chi_square_tests(
    train_df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> list[ChiSquareResult]:
    """Return chi-square results for the categorical ``columns``, sorted by ascending p-value."""
    if not columns:
        return []
    statistics_df = _chi_square(train_df, columns).filter(
        col("categories") <= max_categories
    )
    results = [
        ChiSquareResult(name, statistic, dof, chi_square_tail(statistic, dof))
        for name, statistic, dof in statistics_df.drop("categories").collect()
    ]
    return sorted(results, key=lambda result: (result.p_value, result.feature))


def _chi_square(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's statistic for every column from contingency tables built in one scan."""
    cells_df = train_df.unpivot([LABEL], list(columns), "feature", "value")
    cells_df = cells_df.groupBy("feature", "value", LABEL).agg(
        count("*").cast("double").alias("seen")
    )

    def marginal_total(*keys: str) -> Column:
        return F.sum("seen").over(Window.partitionBy("feature", *keys))

    expected = marginal_total("value") * marginal_total(LABEL) / marginal_total()
    contingency_df = cells_df.repartition("feature").withColumn("expected", expected)
    # Each empty cell contributes its expected count. Together these equal the observed total
    # minus the expected counts of the non-empty cells.
    non_empty_term = F.sum((col("seen") - col("expected")) ** 2 / col("expected"))
    empty_term = greatest(F.sum("seen") - F.sum("expected"), lit(0.0))
    num_categories = size(collect_set("value"))
    num_labels = size(collect_set(LABEL))
    has_empty_cells = count("*") < num_categories * num_labels
    return contingency_df.groupBy("feature").agg(
        (non_empty_term + when(has_empty_cells, empty_term).otherwise(0.0)).alias(
            "statistic"
        ),
        ((num_categories - 1) * (num_labels - 1)).alias("degrees_of_freedom"),
        num_categories.alias("categories"),
    )


def chi_square_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the chi-square upper-tail probability (Abramowitz and Stegun, 26.4.4-5)."""
    if degrees_of_freedom <= 0 or statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    num_terms, is_odd = divmod(degrees_of_freedom, 2)
    powers = (index + is_odd / 2 for index in range(num_terms))
    series = sum(
        math.exp(p * math.log(half_statistic) - half_statistic - math.lgamma(p + 1))
        for p in powers
    )
    return min(1.0, series + is_odd * math.erfc(math.sqrt(half_statistic)))
