"""Streaming features and scores. Micro-batches must contain complete steps in ascending order.

Account state is stored in a table because a per-key stateful function would send all rows for a
hot account to one task. Features within a micro-batch are computed by the sliced batch operators.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    raise_error,
    struct,
    try_subtract,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.functions.clock import hour_number
from ledgerlens.functions.reshape import explode_records
from ledgerlens.functions.stats import total
from ledgerlens.ml.classifier import score
from ledgerlens.operators.activity import (
    RECEIVER,
    SENDER,
    AccountFeatureSpec,
    AccountSide,
    add_account_features,
)
from ledgerlens.operators.cleaning import filter_types
from ledgerlens.operators.features import fill_numeric, fill_sentinel, add_row_features
from ledgerlens.operators.joins import join_lookup_table, prefilter
from ledgerlens.operators.late_rows import timed_inflows
from ledgerlens.schema import LABEL
from ledgerlens.scratch import MaterializedFrame, checkpoint
from ledgerlens.sources.keyed_table import (
    KEY_BUCKETS,
    BatchFolders,
    KeyedTable,
    key_bucket,
)
from ledgerlens.streaming.control import StreamConfig

_STATE_KEYS = ("side", "account")

# Map each account state column to the receiver feature it carries across batches.
_LIFETIME_COLUMNS = dict(
    zip(("rows", "amounts", "frauds"), RECEIVER.history_columns, strict=True)
)
_LAST_HOUR_COLUMNS = dict(
    zip(("last_rows", "last_amounts"), RECEIVER.velocity_columns(1), strict=True)
)
_STATE_COLUMNS = ("last_step", *_LIFETIME_COLUMNS, *_LAST_HOUR_COLUMNS)

_SENDER_RECENCY = AccountFeatureSpec(SENDER, recency=True)
_HISTORY_FEATURES = (
    _SENDER_RECENCY,
    AccountFeatureSpec(RECEIVER, recency=True, history=True),
)
_SCORING_FEATURES = (
    _SENDER_RECENCY,
    AccountFeatureSpec(RECEIVER, recency=True, velocity_spans=[1]),
)


def account_state_table(
    spark: SparkSession, path: str, num_buckets: int = KEY_BUCKETS
) -> KeyedTable:
    """Return the state table: last step, lifetime and last-hour totals per side and account."""
    schema = StructType.fromDDL(
        "side string, account string, last_step int, rows long, amounts double, frauds long, "
        "last_rows long, last_amounts double"
    )
    return KeyedTable(
        spark, path, schema, _STATE_KEYS, part=key_bucket("account", num_buckets)
    )


def account_history_table(spark: SparkSession, path: str) -> BatchFolders:
    """Return the table of recency and history features, with one row per transaction."""
    schema = StructType.fromDDL(
        "txn_id long, orig_prev_step int, orig_delta_step int, dest_prev_step int, "
        "dest_delta_step int, dest_count_past long, dest_sum_amount_past double, "
        "dest_hist_fraud long"
    )
    return BatchFolders(spark, path, schema)


def score_table(spark: SparkSession, path: str) -> BatchFolders:
    """Return the table of model probabilities and predictions, with one row per transaction."""
    schema = StructType.fromDDL(
        "txn_id long, step int, probability double, prediction int"
    )
    return BatchFolders(spark, path, schema)


def emit_account_history(
    transactions: DataFrame,
    state: KeyedTable,
    target: BatchFolders,
    progress: StreamConfig,
) -> StreamingQuery:
    """Append recency and history features for each transfer and cash-out with a non-null step."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.write(
            _update_state_and_add_features(
                batch_df, batch_id, state, _HISTORY_FEATURES
            ),
            batch_id,
        )

    inflows_df = timed_inflows(transactions).select(
        "txn_id", "step", "amount", "nameOrig", "nameDest", LABEL
    )
    return progress.for_each_batch(inflows_df, process_batch)


def emit_scores(
    transactions: DataFrame,
    model: PipelineModel,
    state: KeyedTable,
    target: BatchFolders,
    progress: StreamConfig,
    after_step: int | None = None,
) -> StreamingQuery:
    """Append a score per transfer and cash-out. Rows up to ``after_step`` only update the state."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = _update_state_and_add_features(
            batch_df, batch_id, state, _SCORING_FEATURES
        )
        to_score_df = (
            features_df
            if after_step is None
            else features_df.filter(col("step") > after_step)
        )
        target.write(
            score(model, to_score_df).withColumn("step", col("given.step")), batch_id
        )

    stream_df = add_row_features(filter_types(transactions)).withColumn(
        "given", struct("step")
    )
    return progress.for_each_batch(stream_df, process_batch)


def _update_state_and_add_features(
    batch_df: DataFrame,
    batch_id: int,
    state: KeyedTable,
    wanted: Sequence[AccountFeatureSpec],
) -> DataFrame:
    """Upsert account state and return the batch with ``wanted`` features added and nulls filled."""
    transactions_df = checkpoint(batch_df).frame
    account_state = checkpoint(_compute_account_state(transactions_df, state, batch_id))
    state.upsert(account_state.frame, batch_id)
    features_df = add_account_features(transactions_df, wanted)
    for spec in wanted:
        features_df = _merge_prior_state(
            features_df, transactions_df, account_state, spec.side
        )
    return fill_numeric(fill_sentinel(features_df))


def _compute_account_state(
    batch_df: DataFrame, state: KeyedTable, batch_id: int
) -> DataFrame:
    """Compute the new state of the batch's accounts, with the prior state in ``had_*`` columns."""
    account_sides = explode_records(
        {"side": side.prefix, "account": col(side.account)}
        for side in (SENDER, RECEIVER)
    )
    legs_df = batch_df.select(
        account_sides, col("step").alias("last_step"), "amount", LABEL
    )
    hourly_df = legs_df.groupBy(*_STATE_KEYS, "last_step").agg(
        count("*").alias("rows"),
        total("amount").alias("amounts"),
        total(LABEL).alias("frauds"),
        count("*").alias("last_rows"),
        total("amount").alias("last_amounts"),
        lit(True).alias("arrived"),
    )
    prior_state_df = state.read(
        batch_id,
        partial(prefilter, wanted=legs_df, keys=_STATE_KEYS),
        state.parts_of(legs_df),
    )
    is_new = isnotnull("arrived")
    merged_df = (
        hourly_df.unionByName(prior_state_df, allowMissingColumns=True)
        .groupBy(*_STATE_KEYS)
        .agg(
            F.max("last_step").alias("last_step"),
            *(F.sum(name).alias(name) for name in _LIFETIME_COLUMNS),
            *(max_by(name, "last_step").alias(name) for name in _LAST_HOUR_COLUMNS),
            *(
                F.max(when(~is_new, col(name))).alias(f"had_{name}")
                for name in _STATE_COLUMNS
            ),
            F.min(when(is_new, col("last_step"))).alias("first_new_step"),
            bool_or(is_new).alias("active"),
        )
    )
    out_of_order = col("first_new_step") <= col("had_last_step")
    ordering_error = raise_error(lit("batches must hold whole steps in rising order"))
    return merged_df.filter(when(out_of_order, ordering_error).otherwise(col("active")))


def _merge_prior_state(
    features_df: DataFrame,
    batch_df: DataFrame,
    account_state: MaterializedFrame,
    side: AccountSide,
) -> DataFrame:
    """Combine one side's within-batch features with the account state from earlier batches."""
    prior_columns = [f"had_{name}" for name in _STATE_COLUMNS]
    side_state_df = account_state.frame.filter(col("side") == side.prefix)
    lookup_df = side_state_df.select(col("account").alias(side.account), *prior_columns)

    prev_step = coalesce(side.prev_step, "had_last_step")
    updates = {
        side.prev_step: prev_step,
        side.delta_step: try_subtract("step", prev_step),
    }
    if side == RECEIVER:
        is_previous_hour = col("had_last_step") == hour_number() - 1
        prior_values = {
            feature: col(f"had_{name}") for name, feature in _LIFETIME_COLUMNS.items()
        }
        prior_values |= {
            feature: when(is_previous_hour, col(f"had_{name}"))
            for name, feature in _LAST_HOUR_COLUMNS.items()
        }
        updates |= {
            feature: col(feature) + zeroifnull(prior_value)
            for feature, prior_value in prior_values.items()
            if feature in features_df.columns
        }
    joined_df = join_lookup_table(
        features_df, account_state.part(lookup_df), [side.account], keys_from=batch_df
    )
    return joined_df.withColumns(updates).drop(*prior_columns)
