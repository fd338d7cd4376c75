"""Incremental jobs that update a stored table by writing only what changed.

Each table has an ``init_*`` job that performs the initial load. Updates are idempotent, so they
can be retried after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, isnotnull, isnull, lit
from pyspark.sql.types import StructType

from ledgerlens.operators import activity, late_rows, risk, verdicts
from ledgerlens.operators.cleaning import conform_to_schema, exclude_existing
from ledgerlens.operators.days import collect_distinct_days, filter_by_days
from ledgerlens.operators.features import fill_numeric, build_transaction_features
from ledgerlens.operators.joins import join_lookup_table
from ledgerlens.operators.profiling import daily_type_stats
from ledgerlens.schema import LABEL, LEDGER, USER_FEATURES
from ledgerlens.scratch import MaterializedFrame, checkpoint, stash
from ledgerlens.sources.daily_table import DailyTable
from ledgerlens.sources.keyed_table import KeyedTable
from ledgerlens.sources.layers import write_layer


def find_new_transactions(
    table: DailyTable, incoming_df: DataFrame, lowest: Sequence[str] = ()
) -> DataFrame:
    """Return distinct incoming transactions not in ``table``, reading only their day partitions.

    Resent rows carry their original label, so they are compared against the label as first booked.
    """
    incoming_df = checkpoint(incoming_df).frame
    existing_df = table.read(collect_distinct_days(incoming_df))
    if "booked_isFraud" in existing_df.columns:
        existing_df = existing_df.withColumn(LABEL, col("booked_isFraud"))
    return exclude_existing(incoming_df, existing_df, lowest)


def silver_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the incremental silver table: transactions with ingest time and verdict provenance."""
    provenance_schema = StructType.fromDDL(
        "first_ingest_time timestamp, booked_isFraud int, verdict_id long, decided_step int"
    )
    return DailyTable(spark, path, StructType([*LEDGER, *provenance_schema]))


def init_silver_table(ledger: DataFrame, path: str) -> DailyTable:
    """Initialize the silver table from the ledger."""
    silver = silver_table(ledger.sparkSession, path)
    silver.replace(verdicts.add_verdict_columns(ledger))
    return silver


def find_rows_to_insert(silver: DailyTable, bronze: DataFrame) -> DataFrame:
    """Return each ``bronze`` transaction not yet in silver, with its earliest ingest time."""
    inserts_df = find_new_transactions(
        silver, conform_to_schema(bronze, keep=["ingest_time"]), lowest=["ingest_time"]
    )
    return verdicts.add_verdict_columns(
        inserts_df.withColumnRenamed("ingest_time", "first_ingest_time")
    )


def merge_loads(silver: DailyTable, bronze: DataFrame) -> None:
    """Append the rows from :func:`find_rows_to_insert` to silver."""
    silver.recover()
    silver.append(find_rows_to_insert(silver, bronze))


class LabelUpdatePlan(NamedTuple):
    """The relabelled rows, and the full new contents of each day partition with a new verdict."""

    relabelled: DataFrame
    whole_days: DataFrame


def plan_label_updates(
    silver: DailyTable, verdicts_df: DataFrame
) -> LabelUpdatePlan | None:
    """Return the changes that analyst verdicts make to silver, or None if there are none.

    Only rows with a verdict are joined to the verdict data. The rest use an anti join on ids alone.
    """
    latest_verdicts = stash(verdicts.get_latest_verdicts(verdicts_df))
    existing_df = silver.read().withColumn("former", col(LABEL))
    matched_df = stash(
        verdicts.apply_verdicts(existing_df, latest_verdicts, "inner")
    ).frame
    if not (days := collect_distinct_days(matched_df.filter("changed"))):
        return None
    txn_ids = MaterializedFrame(latest_verdicts.frame.select("txn_id"))
    unmatched_df = join_lookup_table(
        silver.read(days), txn_ids, ["txn_id"], "left_anti"
    )
    replacement_df = unmatched_df.union(
        filter_by_days(matched_df, days).select(unmatched_df.columns)
    )
    return LabelUpdatePlan(
        matched_df.filter(~equal_null("former", LABEL)), replacement_df
    )


def update_labels(silver: DailyTable, verdicts_df: DataFrame) -> None:
    """Apply analyst verdicts to silver, overwriting only the day partitions with changed rows."""
    silver.recover()
    if update_plan := plan_label_updates(silver, verdicts_df):
        silver.replace_days(update_plan.whole_days)


def rebuild_features(silver: DailyTable, target: str) -> DataFrame:
    """Rebuild the feature layer from silver, including merged rows and corrected labels.

    Merged rows have no id. Within a step they sort after booked rows, by ingest time, then value.
    """
    transactions = silver.read().select("first_ingest_time", *LEDGER.names)
    return write_layer(
        build_transaction_features(transactions, tie_break=transactions.columns), target
    )


def user_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of cumulative user features, with the risk flag and last merge action."""
    derived_schema = StructType.fromDDL("rule_risk_flag int, merge_action string")
    return KeyedTable(
        spark, path, StructType([*USER_FEATURES, *derived_schema]), ["user_id"]
    )


def init_user_table(extract_df: DataFrame, path: str) -> KeyedTable:
    """Initialize the user table with an extract of user features as period 0."""
    users = user_table(extract_df.sparkSession, path)
    users.upsert(risk.build_initial_users(extract_df), batch_id=0)
    return users


def upsert_user_period(users: KeyedTable, transactions: DataFrame, period: int) -> None:
    """Aggregate one numbered period's transactions and upsert them into the user table.

    Rerunning the latest period is a no-op if it was committed, and a retry if it was interrupted.
    """
    latest_period = users.last_batch_id()
    if latest_period is not None and period < latest_period:
        raise ValueError(
            f"period {period} is older than period {latest_period} in {users.path}"
        )
    if period != latest_period:
        users.upsert(
            risk.accumulate_user_features(users.read(before=period), transactions),
            period,
        )


def velocity_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the per-transaction receiver velocity table. Corrected rows have ``old_count_24h``."""
    schema = StructType.fromDDL(
        "txn_id long, nameDest string, step int, old_count_24h long, "
        "dest_tx_count_1h long, dest_amount_sum_1h double, "
        "dest_tx_count_24h long, dest_amount_sum_24h double"
    )
    return DailyTable(spark, path, schema)


def init_velocity_table(ledger: DataFrame, path: str) -> DailyTable:
    """Initialize receiver velocity from the ledger's transfers and cash-outs that have a step."""
    table = velocity_table(ledger.sparkSession, path)
    table.replace(activity.velocity(late_rows.timed_inflows(ledger), activity.RECEIVER))
    return table


def refresh_velocity(
    table: DailyTable, silver: DailyTable, incoming_df: DataFrame
) -> None:
    """Update the velocity rows whose 24-hour lookback window gains a late-arriving transaction.

    Call this after merging the batch into ``silver``, which supplies all earlier batches.
    ``incoming_df`` only determines the affected range; velocity is recomputed from hourly totals.
    """

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return activity.hourly_totals(late_rows.timed_inflows(df), activity.RECEIVER)

    table.recover()
    scope = late_rows.Reach(checkpoint(aggregate_hourly(incoming_df)))
    in_scope_df = scope.narrow(silver.read(scope.days))
    is_booked = isnotnull("txn_id")
    recomputed_df = late_rows.revised_hours(
        *map(aggregate_hourly, map(in_scope_df.where, (is_booked, ~is_booked)))
    )
    recomputed_df = filter_by_days(recomputed_df, scope.changed_days)
    aliases = {
        name: f"fresh_{name}" for name in ("old_count_24h", *late_rows.VELOCITY_COLUMNS)
    }
    updates = checkpoint(
        fill_numeric(recomputed_df.filter(col("arrived_24h") > 0))
        .withColumn("old_count_24h", col("dest_tx_count_24h") - col("arrived_24h"))
        .select(*late_rows.HOUR_KEYS, *aliases)
        .withColumnsRenamed(aliases)
    )
    if updates.rows:
        joined_df = join_lookup_table(
            table.read(collect_distinct_days(updates.frame)),
            updates,
            late_rows.HOUR_KEYS,
        )
        merged_cols = {name: coalesce(alias, name) for name, alias in aliases.items()}
        table.replace_days(joined_df.withColumns(merged_cols))


def daily_report_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of volume and fraud per day and type. ``rewritten`` flags backfilled days."""
    schema = StructType.fromDDL(
        "day int, type string, total_count long, fraud_count long, mean_amount double, "
        "rewritten boolean"
    )
    return DailyTable(spark, path, schema)


def init_daily_report_table(ledger: DataFrame, path: str) -> DailyTable:
    """Initialize the daily report with the ledger's statistics per day and transaction type."""
    report = daily_report_table(ledger.sparkSession, path)
    report.replace(daily_type_stats(ledger).withColumn("rewritten", lit(False)))
    return report


def backfill_daily_report(
    report: DailyTable, silver: DailyTable, incoming_df: DataFrame
) -> None:
    """Recompute the report from ``silver`` for the days in ``incoming_df`` that have merged rows."""
    report.recover()
    days = collect_distinct_days(
        silver.read(collect_distinct_days(incoming_df)).filter(isnull("txn_id"))
    )
    if days:
        stats_df = daily_type_stats(silver.read(days))
        report.replace_days(stats_df.withColumn("rewritten", lit(True)))
