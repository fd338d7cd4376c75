"""Declarative data quality checks that report violations without removing rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, isnull, when

from ledgerlens.functions.reshape import explode_records
from ledgerlens.schema import TRANSACTION_TYPES


@dataclass(frozen=True)
class NotNull:
    """The column must not contain nulls. Empty strings are allowed."""

    column: str
    name: ClassVar[str] = "not_null"

    def violated(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """The column must be null or exactly match one of ``values``."""

    column: str
    values: Sequence[object]
    name: ClassVar[str] = "accepted_values"

    def violated(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""
        return ~col(self.column).isin(*self.values)


Check = NotNull | AcceptedValues

USER_RISK_CHECKS = (NotNull("user_id"), AcceptedValues("rule_risk_flag", (0, 1)))
LEDGER_CHECKS = (
    AcceptedValues("type", TRANSACTION_TYPES),
    AcceptedValues("isFraud", (0, 1)),
    AcceptedValues("isFlaggedFraud", (0, 1)),
)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its violation count, computed in a single aggregation."""
    check_results = explode_records(
        {
            "check_name": check.name,
            "column_name": check.column,
            "rows_checked": count("*"),
            "violating_rows": count_if(check.violated()),
        }
        for check in checks
    )
    return df.select(check_results).withColumn("passed", col("violating_rows") == 0)


def violating_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows that fail any check, with the failures listed in ``failed_checks``."""
    failures = (
        when(check.violated(), f"{check.name}({check.column})") for check in checks
    )
    checked = df.withColumn("failed_checks", concat_ws(",", *failures))
    return checked.filter(col("failed_checks") != "")


def violating_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each column's invalid values as strings, with their row counts."""
    value_records = explode_records(
        {
            "column_name": check.column,
            "bad_value": col(check.column).cast("string"),
            "violated": check.violated(),
        }
        for check in checks
    )
    violations = violating_rows(df, checks).select(value_records).filter("violated")
    return violations.groupBy("column_name", "bad_value").agg(
        count("*").alias("row_count")
    )
