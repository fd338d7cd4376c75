"""Expressions for 0/1 flags and the fraud label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from ledgerlens.schema import LABEL

# Fraud is predicted for scores strictly above this probability.
ALERT_THRESHOLD = 0.5


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_fraud(label_col: str = LABEL) -> Column:
    """Return whether the row is labelled as fraud."""
    return col(label_col) == 1
