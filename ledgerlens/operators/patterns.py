"""Detection of transaction patterns that are typical of fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerlens.functions.clock import HOURS_PER_DAY, day_number, hour_number
from ledgerlens.functions.flags import flag, is_fraud
from ledgerlens.functions.reshape import explode_records
from ledgerlens.functions.stats import total
from ledgerlens.operators.activity import RECEIVER, account_hourly_window, hourly_totals
from ledgerlens.operators.cleaning import filter_types
from ledgerlens.operators.joins import join_lookup_table
from ledgerlens.operators.skew import SkewAwareWindow
from ledgerlens.schema import LABEL


def find_peak_bursts(ledger: DataFrame, window_hours: int = HOURS_PER_DAY) -> DataFrame:
    """Find each receiver's sliding window with the most transactions; ties go to the earliest.

    Peaks are found from hourly totals, so distinct senders are counted only within the peak window.
    """
    transactions = filter_types(ledger).filter(
        isnotnull("nameDest") & isnotnull("step")
    )
    transactions = transactions.select(
        "txn_id", "nameDest", "nameOrig", "step", "amount", LABEL
    )
    sliding_window = account_hourly_window(RECEIVER).rangeBetween(
        1 - window_hours, Window.currentRow
    )
    receiver_window = Window.partitionBy("nameDest")
    peaks = (
        hourly_totals(transactions, RECEIVER)
        .withColumn("in_span", F.sum("tx_count").over(sliding_window))
        .withColumn("is_peak", col("in_span") == F.max("in_span").over(receiver_window))
        .groupBy("nameDest")
        .agg(
            F.min(when(col("is_peak"), col("step"))).alias("peak_end_step"),
            F.sum("tx_count").alias("total_count"),
        )
    )
    hours_to_peak_end = hour_number("peak_end_step") - hour_number()
    metrics = {
        "peak_count": count("*"),
        "peak_amount": total("amount"),
        "peak_senders": count_distinct("nameOrig"),
        "peak_frauds": count_if(is_fraud()),
    }
    return (
        join_lookup_table(transactions, peaks, ["nameDest"], "inner")
        .filter(hours_to_peak_end.between(0, window_hours - 1))
        .groupBy(*peaks.columns)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .select("nameDest", "peak_end_step", *metrics, "total_count")
    )


def match_transfers_to_cashouts(
    ledger: DataFrame, max_gap: int = HOURS_PER_DAY
) -> DataFrame:
    """Match each transfer to the next cash-out of the same amount from the receiving account.

    The cash-out may be up to ``max_gap`` hours later. Both types share one window per account and
    amount, in reverse time order, which avoids generating candidate pairs with a self-join.
    """
    is_transfer = col("type") == "TRANSFER"
    transactions = (
        filter_types(ledger, ("TRANSFER", "CASH_OUT"))
        .select(
            "txn_id",
            "step",
            "amount",
            when(is_transfer, col("nameDest"))
            .otherwise(col("nameOrig"))
            .alias("account"),
            flag(is_fraud()).alias("fraud"),
            is_transfer.alias("is_transfer"),
            bitwise_not("step").alias("step_descending"),
            bitwise_not("txn_id").alias("id_descending"),
        )
        .filter(isnotnull("account") & isnotnull("amount") & isnotnull("step"))
    )
    cash_out = when(~col("is_transfer"), struct("txn_id", "step", "fraud"))
    reverse_order = ["step_descending", "is_transfer", "id_descending"]
    gap = hour_number("next.step") - hour_number()
    return (
        SkewAwareWindow(transactions, ["account", "amount"], reverse_order)
        .preceding(latest={"next": cash_out})
        .filter(col("is_transfer") & (gap <= max_gap))
        .select(
            col("txn_id").alias("transfer_id"),
            col("next.txn_id").alias("cashout_id"),
            "account",
            "amount",
            gap.cast("int").alias("gap_steps"),
            greatest("fraud", "next.fraud").alias("any_fraud"),
        )
    )


def find_pass_through_accounts(ledger: DataFrame, min_ratio: float = 0.9) -> DataFrame:
    """Find accounts with days of nearly equal inflow and outflow, a sign of a money mule.

    A day qualifies if the smaller flow is at least ``min_ratio`` times the larger. Only transfers
    and cash-outs between two different accounts with non-empty names are counted.
    """
    amount = col("amount")
    legs = explode_records(
        [
            {"account": col("nameDest"), "inflow": amount, "outflow": 0.0},
            {"account": col("nameOrig"), "inflow": 0.0, "outflow": amount},
        ]
    )
    daily_flows = (
        filter_types(ledger)
        .filter(isnotnull("step") & (amount > 0) & (col("nameOrig") != col("nameDest")))
        .filter((col("nameOrig") != "") & (col("nameDest") != ""))
        .select(legs, day_number().alias("day"), LABEL)
        .groupBy("account", "day")
        .agg(
            least(F.sum("inflow"), F.sum("outflow")).alias("passed"),
            greatest(F.sum("inflow"), F.sum("outflow")).alias("larger_flow"),
            count_if(is_fraud()).alias("frauds"),
        )
    )
    is_pass_through = col("passed") >= min_ratio * col("larger_flow")
    return (
        daily_flows.groupBy("account")
        .agg(
            count("*").alias("active_days"),
            count_if(is_pass_through).alias("pass_through_days"),
            F.sum(when(is_pass_through, col("passed"))).alias("passed_amount"),
            F.sum(when(is_pass_through, col("frauds"))).alias("fraud_count"),
        )
        .filter(col("pass_through_days") > 0)
    )


def compute_payee_history(ledger: DataFrame) -> DataFrame:
    """For each transfer and cash-out, aggregate the sender's prior payments to the same receiver.

    A new payee can signal account takeover, which per-account history does not show. Rows missing
    a step or either account name are dropped, and ``txn_id`` breaks ties within an hour.
    """
    pair_keys = ["nameOrig", "nameDest"]
    payments = filter_types(ledger).select("txn_id", *pair_keys, "step", "amount")
    payments = payments.filter(
        isnotnull("step") & (col("nameOrig") != "") & (col("nameDest") != "")
    )
    history = SkewAwareWindow(payments, pair_keys, ["step", "txn_id"]).preceding(
        sums={"payments": lit(1), "paid": col("amount")},
        latest={"last_step": col("step")},
    )
    return history.select(
        "txn_id",
        flag(isnull("payments")).alias("is_new_payee"),
        zeroifnull("payments").alias("payee_count_past"),
        zeroifnull("paid").alias("payee_amount_past"),
        (hour_number() - hour_number("last_step")).alias("hours_since_payee"),
    )
