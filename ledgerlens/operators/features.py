"""The feature layer: 22 derived columns for every transfer and cash-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ledgerlens.functions.clock import day_of_week, hour_of_day
from ledgerlens.functions.flags import flag
from ledgerlens.operators.activity import (
    RECEIVER,
    SENDER,
    VELOCITY_HOURS,
    AccountFeatureSpec,
    AccountTimelines,
    add_account_features,
    default_tie_break,
)
from ledgerlens.operators.cleaning import filter_types
from ledgerlens.operators.joins import prefilter
from ledgerlens.schema import LABEL

# The derived columns in output order.
FEATURE_COLUMNS = (
    "errorBalanceOrig",
    "errorBalanceDest",
    "is_errorBalanceOrig",
    "is_errorBalanceDest",
    "is_transfer",
    "is_cash_out",
    "hour_of_day",
    "day_of_week",
    "orig_prev_step",
    "orig_delta_step",
    "dest_prev_step",
    "dest_delta_step",
    "dest_count_past",
    "dest_sum_amount_past",
    "dest_hist_fraud",
    "dest_tx_count_1h",
    "dest_amount_sum_1h",
    "dest_tx_count_24h",
    "dest_amount_sum_24h",
    "is_all_orig_balance",
    "is_dest_zero_init",
    "is_org_zero_init",
)
FLAG_COLUMNS = tuple(name for name in FEATURE_COLUMNS if name.startswith("is_"))

# Sentinel for the elapsed hours when there is no previous row; 0 would mean the same hour.
NO_PREVIOUS_ROW = -1

ACCOUNT_FEATURES = (
    AccountFeatureSpec(SENDER, recency=True),
    AccountFeatureSpec(
        RECEIVER, recency=True, history=True, velocity_spans=VELOCITY_HOURS
    ),
)


def balance_residuals(df: DataFrame) -> DataFrame:
    """Add each side's balance residual: the expected closing balance minus the recorded one."""
    amount = col("amount")
    expected_sender_balance = col("oldbalanceOrg") - amount
    expected_receiver_balance = col("oldbalanceDest") + amount
    return df.withColumns(
        {
            "errorBalanceOrig": expected_sender_balance - col("newbalanceOrig"),
            "errorBalanceDest": expected_receiver_balance - col("newbalanceDest"),
        }
    )


def residual_flags(df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Flag absolute residuals above ``tolerance``. At 0, floating-point noise is flagged too."""
    residuals = ("errorBalanceOrig", "errorBalanceDest")
    return df.withColumns(
        {f"is_{name}": flag(F.abs(name) > tolerance) for name in residuals}
    )


def type_indicators(
    df: DataFrame, types: Sequence[str] = ("TRANSFER", "CASH_OUT")
) -> DataFrame:
    """Add an ``is_<type>`` flag for each of ``types``."""
    return df.withColumns(
        {f"is_{name.lower()}": flag(col("type") == name) for name in types}
    )


def time_context(df: DataFrame, step: str = "step") -> DataFrame:
    """Add ``hour_of_day`` and ``day_of_week``."""
    return df.withColumns(
        {"hour_of_day": hour_of_day(step), "day_of_week": day_of_week(step)}
    )


def account_flags(df: DataFrame) -> DataFrame:
    """Flag senders who move their entire balance, and accounts with a zero opening balance."""
    sender_opening = col("oldbalanceOrg")
    receiver_opening = col("oldbalanceDest")
    return df.withColumns(
        {
            "is_all_orig_balance": flag(sender_opening == col("amount")),
            "is_dest_zero_init": flag(receiver_opening == 0),
            "is_org_zero_init": flag(sender_opening == 0),
        }
    )


def add_row_features(df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add the eleven row-level features, which need no account history."""
    return (
        df.transform(balance_residuals)
        .transform(residual_flags, tolerance)
        .transform(type_indicators)
        .transform(time_context)
        .transform(account_flags)
    )


def fill_sentinel(
    df: DataFrame,
    columns: Sequence[str] = ("orig_delta_step", "dest_delta_step"),
    value: int = NO_PREVIOUS_ROW,
) -> DataFrame:
    """Fill missing values in ``columns`` with a sentinel that cannot occur in the data."""
    return df.na.fill(value, list(columns))


def fill_numeric(
    df: DataFrame, value: float = 0, subset: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN in every numeric column, labels included, or in ``subset`` only."""
    return df.na.fill(value, None if subset is None else list(subset))


def _finalise_features(
    df: DataFrame, passthrough_columns: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    filled = fill_numeric(fill_sentinel(add_row_features(df, tolerance)))
    return filled.select(*passthrough_columns, *FEATURE_COLUMNS)


def build_transaction_features(
    silver: DataFrame, tie_break: Sequence[str] | None = None, tolerance: float = 0.0
) -> DataFrame:
    """Add ``FEATURE_COLUMNS`` to silver transfers and cash-outs, filling missing numeric values.

    Other types are dropped first, so they never count towards an account's history. The rows are
    shuffled twice, once per side.
    """
    with_account_features = add_account_features(
        filter_types(silver), ACCOUNT_FEATURES, tie_break
    )
    return _finalise_features(with_account_features, silver.columns, tolerance)


def build_incremental_features(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute features for a new ``batch``, using the ledger and the batch itself as history.

    Only ledger rows for the batch's accounts are shuffled, and they sort first within a step.
    The ``given`` column holds each new row's original values, before nulls are filled.
    """
    tracking_exprs = {"is_new": lit(True), "given": struct(*batch.columns)}
    result = incoming = filter_types(batch).withColumns(tracking_exprs)
    ledger_tie_break = default_tie_break(ledger)
    tie_break = list(
        dict.fromkeys(["is_new", *ledger_tie_break, *default_tie_break(batch)])
    )
    for spec in ACCOUNT_FEATURES:
        account = spec.side.account
        required_columns = dict.fromkeys(
            [account, "step", "amount", LABEL, *ledger_tie_break]
        )
        history = prefilter(
            filter_types(ledger).select(*required_columns), incoming, [account]
        )
        combined, source = (
            df.unionByName(history, allowMissingColumns=True)
            for df in (result, incoming)
        )
        [timelines] = AccountTimelines.prepare(source, [spec], tie_break)
        result = timelines.add_features(combined).filter("is_new")
    return _finalise_features(result, [*batch.columns, "given"])
