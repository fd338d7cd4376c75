"""Time expressions derived from ``step``, the ledger's hour index. No dates or time zones apply.

Steps start at 1 and are not shifted, so day 0 has 23 hours and step 24 is hour 0 of day 1.
Division truncates and remainders keep the sign of the step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def hour_number(step_col: str = "step") -> Column:
    """Cast the step to long so that adding or subtracting hours cannot overflow."""
    return col(step_col).cast("long")


def hour_of_day(step_col: str = "step") -> Column:
    """Return the hour of the day, 0 to 23."""
    return col(step_col) % HOURS_PER_DAY


def day_number(step_col: str = "step") -> Column:
    """Return the number of whole days since the start of the ledger."""
    return (col(step_col) / HOURS_PER_DAY).cast("int")


def day_of_week(step_col: str = "step") -> Column:
    """Return the day of the week, 0 to 6."""
    return day_number(step_col) % DAYS_PER_WEEK


def week_number(step_col: str = "step") -> Column:
    """Return the number of whole weeks since the start of the ledger."""
    return (col(step_col) / (HOURS_PER_DAY * DAYS_PER_WEEK)).cast("int")
