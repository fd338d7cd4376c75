"""Per-user features and rule-based risk flags. A user is a sending account."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ledgerlens.functions.clock import day_number
from ledgerlens.functions.flags import flag
from ledgerlens.functions.reshape import explode_records
from ledgerlens.functions.stats import share
from ledgerlens.schema import LABEL, USER_FEATURES

_ADDITIVE_COLUMNS = ("txn_count", "total_amount", "fraud_count")


class RiskRule(NamedTuple):
    """Flags users with more than ``min_txns`` transactions and a mean amount above ``min_avg``."""

    min_txns: int = 20
    min_avg: float = 500

    def trips(self) -> Column:
        """Return whether ``txn_count`` and ``avg_amount`` exceed the thresholds; null if unknown."""
        return (col("txn_count") > self.min_txns) & (col("avg_amount") > self.min_avg)


ACTIVE_RISK_RULE = RiskRule()


def has_fraud() -> Column:
    """Return whether a user has at least one fraudulent transaction."""
    return col("fraud_count") > 0


def compute_user_features(
    transactions: DataFrame, user_col: str = "nameOrig"
) -> DataFrame:
    """Aggregate counts and amounts per user across all transaction types. Supports streaming."""
    return transactions.groupBy(col(user_col).alias("user_id")).agg(
        count("*").alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        avg("amount").alias("avg_amount"),
        F.sum(LABEL).alias("fraud_count"),
    )


def stage_users(users: DataFrame) -> DataFrame:
    """Select the five user columns that the risk mart builds on."""
    return users.select(*USER_FEATURES.names)


def user_risk(users: DataFrame, rule: RiskRule = ACTIVE_RISK_RULE) -> DataFrame:
    """Build the gold table: each user's features, ``rule_risk_flag`` and the fraud ``label``."""
    flags = {"rule_risk_flag": flag(rule.trips()), "label": flag(has_fraud())}
    return users.select(
        "user_id", "txn_count", "avg_amount", "fraud_count"
    ).withColumns(flags)


def compute_risk_periods(
    ledger: DataFrame, rule: RiskRule = ACTIVE_RISK_RULE
) -> DataFrame:
    """Build an SCD Type 2 history of user risk flags, evaluated at the end of each active day.

    ``to_day`` is exclusive, and null for the current period. The windows process one row per
    user and day, regardless of transaction volume.
    """
    daily_totals = (
        ledger.filter(isnotnull("nameOrig") & isnotnull("step"))
        .groupBy(col("nameOrig").alias("user_id"), day_number().alias("from_day"))
        .agg(
            count("*").alias("rows"),
            count("amount").alias("amounts"),
            F.sum("amount").alias("amount_sum"),
        )
    )
    window = Window.partitionBy("user_id").orderBy("from_day")
    running_metrics = {
        "txn_count": F.sum("rows").over(window),
        "avg_amount": try_divide(
            F.sum("amount_sum").over(window), F.sum("amounts").over(window)
        ),
    }
    return (
        daily_totals.withColumns(running_metrics)
        .withColumn("rule_risk_flag", flag(rule.trips()))
        .withColumn("flag_before", lag("rule_risk_flag").over(window))
        .filter(~equal_null("rule_risk_flag", "flag_before"))
        .select(
            "user_id",
            "from_day",
            lead("from_day").over(window).alias("to_day"),
            "rule_risk_flag",
            col("txn_count").alias("txn_count_at_start"),
        )
    )


def evaluate_rules(users: DataFrame, rules: Sequence[RiskRule]) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall against the label in one scan."""
    is_positive = coalesce(has_fraud(), lit(False))
    counts = users.select(
        explode_records(
            rule._asdict()
            | {
                "tp": count_if(rule.trips() & is_positive),
                "flagged": count_if(rule.trips()),
                "guilty": count_if(is_positive),
                "innocent": count_if(~is_positive),
            }
            for rule in rules
        )
    )
    true_positives = col("tp")
    false_positives = col("flagged") - true_positives
    return counts.select(
        *RiskRule._fields,
        true_positives,
        false_positives.alias("fp"),
        (col("guilty") - true_positives).alias("fn"),
        (col("innocent") - false_positives).alias("tn"),
        share(true_positives, col("flagged")).alias("rule_precision"),
        share(true_positives, col("guilty")).alias("rule_recall"),
    )


def _with_avg_and_risk_flag(
    users: DataFrame, merge_action: Column, rule: RiskRule
) -> DataFrame:
    return users.withColumn(
        "avg_amount", try_divide("total_amount", "txn_count")
    ).select(
        *USER_FEATURES.names,
        flag(rule.trips()).alias("rule_risk_flag"),
        merge_action.alias("merge_action"),
    )


def build_initial_users(
    extract: DataFrame, rule: RiskRule = ACTIVE_RISK_RULE
) -> DataFrame:
    """Deduplicate by non-null ``user_id``, keeping the row with the highest metrics (nulls as 0)."""
    metrics = struct(*(zeroifnull(name).alias(name) for name in _ADDITIVE_COLUMNS))
    deduped = (
        extract.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.max(metrics).alias("of"))
    )
    return _with_avg_and_risk_flag(deduped.select("user_id", "of.*"), lit("kept"), rule)


def accumulate_user_features(
    stored_users: DataFrame, transactions: DataFrame, rule: RiskRule = ACTIVE_RISK_RULE
) -> DataFrame:
    """Build upsert rows for the senders in ``transactions`` by summing stored and new metrics."""
    batch_features = compute_user_features(transactions.filter(isnotnull("nameOrig")))
    stored_features = stored_users.select(
        "user_id", struct(*_ADDITIVE_COLUMNS).alias("stored")
    )
    sums = {
        name: zeroifnull(f"stored.{name}") + zeroifnull(name)
        for name in _ADDITIVE_COLUMNS
    }
    merge_action = when(isnull("stored"), "inserted").otherwise("updated")
    merged = batch_features.join(stored_features, "user_id", "left").withColumns(sums)
    return _with_avg_and_risk_flag(merged, merge_action, rule)
