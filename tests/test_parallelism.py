"""Test that jobs do not limit stage parallelism unless configured to."""

from pyspark.ml.classification import LogisticRegression

from ledgerlens.ml.classifier import fit_classifier
from ledgerlens.operators.sketches import (
    MAX_SKETCH_TASKS_SETTING,
    limit_sketch_partitions,
)
from ledgerlens.session import temporary_settings


def test_fit_uses_one_partition_per_core_for_small_input(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda _, df: partition_counts.append(df.rdd.getNumPartitions()),
    )
    train = spark.range(200, numPartitions=3 * num_cores).selectExpr(
        "id", "int(id % 2) AS isFraud"
    )
    fit_classifier(train, ["id"])
    assert partition_counts == [num_cores]


def test_sketch_partitions_are_limited_only_when_configured(spark):
    df = spark.range(20_000, numPartitions=20_000)
    assert limit_sketch_partitions(df).rdd.getNumPartitions() == 20_000
    with temporary_settings(spark, {MAX_SKETCH_TASKS_SETTING: 50}):
        assert limit_sketch_partitions(df).rdd.getNumPartitions() == 50
