"""Sessionize alerts into cases: groups of closely spaced alerts per model and receiver."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.functions.clock import HOURS_PER_DAY, hour_number
from ledgerlens.functions.stats import total
from ledgerlens.ml.metrics import is_alert
from ledgerlens.operators.joins import prefilter
from ledgerlens.scratch import stash
from ledgerlens.sources.keyed_table import KEY_BUCKETS, KeyedTable, key_bucket
from ledgerlens.streaming.control import StreamConfig

_CASE_GROUP_KEYS = ("model_name", "nameDest")


def case_table(
    spark: SparkSession, path: str, num_buckets: int = KEY_BUCKETS
) -> KeyedTable:
    """Return the table of all cases. Cases merged into an earlier one have ``alert_count`` 0."""
    schema = StructType.fromDDL(
        "model_name string, nameDest string, first_step int, last_step int, alert_count long, "
        "total_amount double, top_txn_id long, top_score double"
    )
    keys = [*_CASE_GROUP_KEYS, "first_step"]
    return KeyedTable(
        spark, path, schema, keys, part=key_bucket("nameDest", num_buckets)
    )


def standing(cases: DataFrame) -> DataFrame:
    """Return the cases that have not been merged into another case."""
    return cases.filter(col("alert_count") > 0)


def maintain_cases(
    scores: DataFrame,
    ledger: DataFrame,
    cases: KeyedTable,
    progress: StreamConfig,
    max_gap: int = HOURS_PER_DAY,
) -> StreamingQuery:
    """Extend and merge cases as alerts arrive in any order, splitting on gaps over ``max_gap`` hours.

    Session windows would require a watermark and drop late alerts. Alerts are pre-aggregated by
    hour, so even a hot receiver's window partition has only one row per hour and existing case.
    """

    def upsert_cases(batch_df: DataFrame, batch_id: int) -> None:
        alerts = stash(batch_df)
        transactions_df = ledger.filter(col("nameDest") != "").select(
            "txn_id", "nameDest", "amount"
        )
        single_alert_cases_df = alerts.frame.join(
            prefilter(transactions_df, alerts, ["txn_id"]), "txn_id"
        ).select(*_CASE_GROUP_KEYS, "step", "step", lit(1), "amount", "txn_id", "score")
        hourly_cases = (
            single_alert_cases_df.toDF(*cases.schema.names)
            .groupBy(*_CASE_GROUP_KEYS, "first_step")
            .agg(*_case_aggregates())
        )
        hourly_cases = stash(hourly_cases.withColumn("arrived", lit(True)))
        key_filter = partial(prefilter, wanted=hourly_cases, keys=_CASE_GROUP_KEYS)
        existing_df = standing(
            cases.read(batch_id, key_filter, cases.parts_of(hourly_cases.frame))
        )
        intervals_df = hourly_cases.frame.unionByName(
            existing_df.withColumn("arrived", lit(False))
        )
        cases.upsert(_changed_cases(intervals_df, max_gap), batch_id)

    alerts_df = scores.filter(is_alert() & isnotnull("step"))
    return progress.for_each_batch(
        alerts_df.select("txn_id", "model_name", "step", "score"), upsert_cases
    )


def _case_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several cases into one."""
    sort_key = struct(-col("top_score"), "top_txn_id")
    return [
        F.max("last_step").alias("last_step"),
        F.sum("alert_count").alias("alert_count"),
        total("total_amount").alias("total_amount"),
        min_by("top_txn_id", sort_key).alias("top_txn_id"),
        F.max("top_score").alias("top_score"),
    ]


def _changed_cases(intervals_df: DataFrame, max_gap: int) -> DataFrame:
    """Return the cases with new alerts, plus a tombstone row for each case merged into them."""
    window = Window.partitionBy(*_CASE_GROUP_KEYS).orderBy("first_step", "arrived")
    prev_end_step = F.max("last_step").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        intervals_df.withColumn(
            "opens", hour_number("first_step") - prev_end_step > max_gap
        )
        .withColumn("case", count_if("opens").over(window))
        .groupBy(*_CASE_GROUP_KEYS, "case")
        .agg(
            *_case_aggregates(),
            F.min("first_step").alias("start"),
            collect_list(when(~col("arrived"), col("first_step"))).alias(
                "former_starts"
            ),
            bool_or("arrived").alias("changed"),
        )
        .filter("changed")
    )
    start_steps = explode(array_union(array("start"), "former_starts"))
    alert_count = when(col("first_step") == col("start"), col("alert_count")).otherwise(
        0
    )
    return merged_df.withColumn("first_step", start_steps).withColumn(
        "alert_count", alert_count
    )
