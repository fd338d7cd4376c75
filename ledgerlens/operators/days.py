"""Filter historical data to the days affected by a change."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from ledgerlens.functions.clock import HOURS_PER_DAY, day_number

# Day numbers, where None represents rows with a null step.
Days = Collection[int | None]


def collect_distinct_days(df: DataFrame) -> set[int | None]:
    """Collect the distinct days in ``df``. The result grows with the time span, not the row count."""
    return {row[0] for row in df.select(day_number()).distinct().collect()}


def expand_days(days: Days, days_before: int, days_after: int) -> set[int]:
    """Expand each non-null day to include the preceding ``days_before`` and next ``days_after``."""
    return {
        day + offset
        for day in days
        if day is not None
        for offset in range(-days_before, days_after + 1)
    }


def filter_by_days(df: DataFrame, days: Days) -> DataFrame:
    """Filter to ``days`` using plain step ranges, which allow Parquet predicate pushdown."""
    non_null_days = {day for day in days if day is not None}
    starts, ends = (
        sorted(day for day in non_null_days if day + offset not in non_null_days)
        for offset in (-1, 1)
    )
    predicates = [isnull("step") if None in days else lit(False)]
    for start_day, end_day in zip(starts, ends, strict=True):
        # Day numbers are truncated toward zero, so a day's remaining hours extend away from zero.
        min_step = start_day * HOURS_PER_DAY - (HOURS_PER_DAY - 1) * (start_day <= 0)
        max_step = end_day * HOURS_PER_DAY + (HOURS_PER_DAY - 1) * (end_day >= 0)
        predicates.append(col("step").between(min_step, max_step))
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return df.filter(predicates[0])
