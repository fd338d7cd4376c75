"""Tests for train/test splitting, class weights, and feature routing, selection and binning."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import col, lit

from ledgerlens.ml import prepare, selection
from ledgerlens.ml.binning import QuantileBins
from ledgerlens.ml.prepare import MODEL_INPUTS, ClassSizes
from ledgerlens.queries.training_sql import SPLIT_FEATURES
from ledgerlens.scratch import create_literal_df
from tests.support import assert_approx_quantile, collect_rows


@pytest.fixture(scope="module")
def features(sample_db):
    return sample_db.sql(SPLIT_FEATURES).df()


@pytest.fixture(scope="module")
def train(features):
    return features[features.split == "train"]


@pytest.mark.parametrize(
    ("normal", "fraud", "weight"),
    [(7, 3, 7 / 3), (7, 0, 1.0), (0, 4, 0.25), (0, 0, 1.0)],
)
def test_fraud_weight(normal, fraud, weight):
    assert ClassSizes(normal, fraud).fraud_weight == weight


@pytest.mark.parametrize(
    ("rows", "cutoff"), [(1, 1), (5, 4), (6, 5), (35, 28), (1001, 801)]
)
def test_cutoff_is_smallest_step_covering_train_fraction(spark, rows, cutoff):
    steps_df = spark.range(1, rows + 1).toDF("step")
    assert prepare.time_cutoff(steps_df) == cutoff
    assert prepare.time_cutoff(steps_df, relative_error=0.01) == pytest.approx(
        cutoff, abs=rows / 100
    )


@pytest.mark.query("route_features")
def test_feature_routing_uses_train_cardinality_only(result, train):
    rows = result.collect()
    assert [row.feature for row in rows] == list(MODEL_INPUTS)
    for row in rows:
        assert row.approx_distinct == pytest.approx(
            train[row.feature].nunique(), rel=0.08
        )
        assert row.route == (
            "continuous" if row.approx_distinct > 100 else "categorical"
        )


@pytest.mark.query("chi_square_selection")
def test_chi_square_matches_spark_ml(result, spark, train):
    categorical_cols = [name for name in MODEL_INPUTS if train[name].nunique() <= 100]
    train_df = spark.createDataFrame(
        pa.Table.from_pandas(train[[*categorical_cols, "isFraud"]])
    )
    vectors = VectorAssembler(inputCols=categorical_cols, outputCol="vector").transform(
        train_df
    )
    expected = {
        categorical_cols[row.featureIndex]: (
            pytest.approx(row.statistic),
            row.degreesOfFreedom,
            pytest.approx(row.pValue, abs=1e-12),
            True,
        )
        for row in ChiSquareTest.test(
            vectors, "vector", "isFraud", flatten=True
        ).collect()
    }
    assert {row[0]: row[1:] for row in collect_rows(result)} == expected


def test_selection_keeps_continuous_and_top_categorical_features(spark):
    id_col = col("id")
    candidates = {
        "continuous": id_col % 101,
        "hundred_values": (id_col / 2).cast("int") % 100,
        "telling_b": id_col % 2,
        "telling_a": id_col % 2,
        "constant": lit(0),
    }
    df = spark.range(400).withColumns({"isFraud": id_col % 2, **candidates})
    assert selection.select_inputs(df, list(candidates), keep=1) == [
        "continuous",
        "telling_a",
    ]
    assert selection.select_inputs(df, ["id"]) == ["id"]


@pytest.mark.parametrize(
    ("statistic", "freedom", "tail"),
    [
        (3.841459, 1, 0.05),
        (9.21034, 2, 0.01),
        (123.225221, 99, 0.05),
        (0, 0, 1),
        (1e9, 7, 0),
    ],
)
def test_chi_square_tail_matches_published_critical_values(statistic, freedom, tail):
    assert selection.chi_square_tail(statistic, freedom) == pytest.approx(
        tail, abs=1e-7
    )


@pytest.mark.query("quantile_bins")
def test_quantile_bins_are_contiguous_with_correct_row_counts(result, features, train):
    rows = result.orderBy("bin").collect()
    for name in MODEL_INPUTS:
        bins = [row for row in rows if row.feature == name]
        cuts = [row.upper_edge for row in bins[:-1]]
        assert [(row.bin, row.lower_edge) for row in bins] == list(
            enumerate([None, *cuts])
        )
        assert (
            bins[-1].upper_edge is None and cuts == sorted(set(cuts)) and len(cuts) <= 9
        )
        for decile in range(1, 10):
            lower_bound = np.quantile(
                train[name], decile / 10 - 0.002, method="inverted_cdf"
            )
            cut = min(cut for cut in cuts if cut >= lower_bound)
            assert_approx_quantile(train[name].tolist(), cut, decile / 10, error=0.003)
        for split in ("train", "test"):
            bin_ids = np.searchsorted(
                cuts, features[features.split == split][name], side="right"
            )
            counts = np.bincount(bin_ids, minlength=len(bins)).tolist()
            assert [row[f"{split}_rows"] for row in bins] == counts


def test_binning_assigns_nan_separate_bin_and_preserves_null(spark):
    df = create_literal_df(
        spark, [(1.0,), (2.0,), (3.0,), (4.0,), (math.nan,), (None,)], "x double"
    )
    bins = QuantileBins.learn(df, ["x"], buckets=2)
    assert bins.cuts == {"x": [2.0]}
    assert [row.x_bin for row in bins.apply(df).collect()] == [0, 1, 1, 1, 2, None]
