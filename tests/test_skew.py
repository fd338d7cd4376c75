"""Tests that slicing and salting distribute hot keys without changing results."""

import itertools
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, repeat, when, zeroifnull

from ledgerlens.operators import joins
from ledgerlens.operators.skew import (
    MIN_SLICE_ROWS_SETTING,
    SLICE_COLUMN,
    SkewAwareWindow,
    join_null_safe,
)
from ledgerlens.scratch import create_literal_df, stash
from ledgerlens.session import SHUFFLE_PARTITIONS, temporary_settings
from tests.support import assert_same_rows, physical_plan, collect_rows

ROWS = 90_000

EVENTS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, "", "cold"]),
        st.sampled_from(
            [None, -math.inf, -0.0, 0.0, 1e-300, 1.0, 2.5, math.inf, math.nan]
        ),
        st.none() | st.integers(-5, 5),
    ),
    min_size=30,
    max_size=80,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have a null key and other keys have five rows."""
    key = when(col("id") >= ROWS / 3, (col("id") / 5).cast("long"))
    return spark.range(ROWS).withColumns({"key": key, "step": lit(1)})


def spark_order(row):
    _, time, row_id, _ = row
    if time is None or math.isnan(time):
        return (-1 if time is None else 1), 0.0, row_id
    return 0, time, row_id


@given(EVENTS)
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
def test_preceding_matches_python_reference(spark, as_if_large, events):
    rows = [
        (key, time, row_id, value) for row_id, (key, time, value) in enumerate(events)
    ]
    expected, history_by_key = [], {}
    for key, _, row_id, value in sorted(rows, key=spark_order):
        history = history_by_key.setdefault(key, [])
        expected.append(
            (row_id, sum(history), history[-1]) if history else (row_id, None, None)
        )
        history.extend([] if value is None else [value])

    df = create_literal_df(
        spark, rows, "key string, time double, number int, value long"
    )
    window = SkewAwareWindow(df, ["key"], ["time", "number"])
    result = window.preceding({"total": col("value")}, {"last": col("value")})
    assert window.has_hot_groups
    assert_same_rows(result.select("number", "total", "last"), expected)


def test_slicing_splits_hot_key_within_single_step(skewed):
    sliced_df = SkewAwareWindow(skewed, ["key"], ["step", "id"]).sliced(skewed)
    slice_sizes_df = sliced_df.groupBy("key", SLICE_COLUMN).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < ROWS / 10
    assert slice_sizes_df.filter(isnotnull("key") & (col(SLICE_COLUMN) != 0)).isEmpty()


def test_running_count_is_correct_with_thousands_of_slices(spark):
    df = spark.range(ROWS)
    with temporary_settings(
        spark, {MIN_SLICE_ROWS_SETTING: 16, SHUFFLE_PARTITIONS: 4000}
    ):
        window = SkewAwareWindow(df, [], ["id"])
    assert window.sliced(df).select(SLICE_COLUMN).distinct().count() > 4000
    running_counts_df = window.preceding({"before": lit(1)})
    assert running_counts_df.filter(zeroifnull("before") != col("id")).isEmpty()


def test_salting_applies_only_to_hot_key(skewed):
    salter = joins.SkewSalter(skewed, ["key"])
    max_count_df = (
        salter.spread(skewed)
        .groupBy("key", joins.SALT_COLUMN)
        .count()
        .agg(F.max("count"))
    )
    keys_df = skewed.select("key").distinct()
    assert max_count_df.first()[0] < ROWS / 10
    assert collect_rows(
        salter.repeat(keys_df).filter(col(joins.SALT_COLUMN) == 1).select("key")
    ) == [(None,)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how):
    keys = itertools.cycle([None, None, None, "a", "a", "b", "c", "", "unknown"])
    df = create_literal_df(spark, zip(range(200), keys), "id int, key string")
    lookup_df = create_literal_df(
        spark, [(None, 1), ("b", 2), ("", 3), ("unused", 4)], "key string, v int"
    )
    joined_df = joins.join_lookup_table(df, lookup_df, ["key"], how)
    assert joins.SALT_COLUMN in physical_plan(joined_df)
    assert_same_rows(joined_df, join_null_safe(df, lookup_df, ["key"], how))


def test_salting_supports_maps_variants_and_dotted_column_names(skewed):
    complex_exprs = (
        "map('id', id) AS `a.b`",
        "array(struct(parse_json(string(id)))) AS nested",
    )
    df = skewed.selectExpr("key", *complex_exprs)
    salted_df = joins.SkewSalter(df, ["key"]).spread(df)
    assert salted_df.columns == [*df.columns, joins.SALT_COLUMN]
    assert (
        salted_df.groupBy("key", joins.SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < ROWS / 10
    )


@pytest.mark.parametrize(("limit", "is_salted"), [(-1, True), (10**9, False)])
def test_large_table_join_matches_plain_join_and_salts_when_shuffled(
    spark, skewed, limit, is_salted
):
    materialized = stash(skewed.na.fill(0, ["key"]))
    lookup_df = spark.range(0, ROWS, 7).selectExpr("id AS key", "-id AS value")
    with temporary_settings(spark, {joins.MAX_BROADCAST_BYTES_SETTING: limit}):
        joined_df = joins.join_large_table(materialized, lookup_df, ["key"])
    assert (joins.SALT_COLUMN in physical_plan(joined_df)) == is_salted
    assert_same_rows(joined_df, lookup_df.join(materialized.frame, "key"))


def test_lookup_table_is_broadcast_only_within_byte_limit(spark, skewed):
    def get_join_plan(text_length):
        lookup_df = spark.range(10).select(
            col("id").alias("key"), repeat(lit("x"), text_length)
        )
        return physical_plan(
            joins.join_lookup_table(skewed, lookup_df.toDF("key", "text"), ["key"])
        )

    broadcast_conf = {
        joins.MAX_BROADCAST_BYTES_SETTING: 5000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_settings(spark, broadcast_conf):
        assert "SortMergeJoin" not in get_join_plan(10)
        assert "SortMergeJoin" in get_join_plan(1000)


def test_prefilter_keeps_all_matches_regardless_of_broadcast_limit(spark, skewed):
    keys_df = create_literal_df(spark, [(None,), (7000,)] * 50, "key int")
    for limit in (10_000, 100, 1):
        with temporary_settings(spark, {joins.MAX_BROADCAST_BYTES_SETTING: limit}):
            assert joins.prefilter(skewed, keys_df, ["key"]).count() == ROWS / 3 + 5


def test_prefilter_prunes_rows_at_scan_when_keys_exceed_broadcast_limit(
    spark, as_if_large
):
    filtered_df = joins.prefilter(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
    )
    assert (
        filtered_df.filter("id % 10 = 0").count() == 10_000
        and filtered_df.count() < 11_000
    )
    plan = physical_plan(filtered_df)
    assert (
        plan.index("BroadcastHashJoin") < plan.index("Range") < plan.index("Exchange")
    )
