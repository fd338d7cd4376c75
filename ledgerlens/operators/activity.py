"""Per-account features computed from prior transactions: recency, history and velocity.

An account's rows are ordered by step, nulls first, then by tie-break columns. Account names are
matched exactly, and all rows with a null name form one account. No feature uses future rows, so
they can be computed before the data is split into train and test periods.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    try_subtract,
    when,
    zeroifnull,
)

from ledgerlens.functions.clock import hour_number
from ledgerlens.functions.reshape import explode_records
from ledgerlens.functions.stats import null_safe_add, total
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.skew import (
    SLICE_COLUMN,
    SkewAwareWindow,
    find_slice_boundaries_for_groupings,
    join_null_safe,
    preceding_window_exprs,
)
from ledgerlens.schema import LABEL, TRANSACTION_COLUMNS
from ledgerlens.scratch import checkpoint

VELOCITY_HOURS = (1, 24)
_HOUR = "_hour"
_CELL_HOUR = "_cell_hour"


class AccountSide(NamedTuple):
    """The sender or receiver side of a transaction: its account column and feature prefix."""

    account: str
    prefix: str

    @property
    def prev_step(self) -> str:
        """Column name for the step of the account's previous transaction."""
        return f"{self.prefix}_prev_step"

    @property
    def delta_step(self) -> str:
        """Column name for the hours since the account's previous transaction."""
        return f"{self.prefix}_delta_step"

    @property
    def history_columns(self) -> tuple[str, ...]:
        """Column names for the count, total amount and fraud count of all prior transactions."""
        metrics = "count_past", "sum_amount_past", "hist_fraud"
        return tuple(f"{self.prefix}_{metric}" for metric in metrics)

    def velocity_columns(self, hours: int) -> tuple[str, str]:
        """Return the column names for the count and total amount over the previous ``hours``."""
        return f"{self.prefix}_tx_count_{hours}h", f"{self.prefix}_amount_sum_{hours}h"


SENDER = AccountSide("nameOrig", "orig")
RECEIVER = AccountSide("nameDest", "dest")


def default_tie_break(df: DataFrame) -> list[str]:
    """Return the sort columns within a step: ``txn_id``, or else the value columns, labels last."""
    if "txn_id" in df.columns:
        return ["txn_id"]
    return [
        name for name in TRANSACTION_COLUMNS if name != "step" and name in df.columns
    ]


class AccountFeatureSpec(NamedTuple):
    """The features to compute for one side. Any combination costs a single shuffle."""

    side: AccountSide
    recency: bool = False
    history: bool = False
    velocity_spans: Sequence[int] = ()

    @property
    def summed(self) -> Sequence[str]:
        """Names of the selected features that are cumulative sums over an account's prior rows."""
        return self.side.history_columns if self.history else ()

    @property
    def columns(self) -> list[str]:
        """Names of all selected features."""
        side = self.side
        recency = (side.prev_step, side.delta_step) if self.recency else ()
        velocity = (
            name
            for hours in self.velocity_spans
            for name in side.velocity_columns(hours)
        )
        return [*recency, *self.summed, *velocity]


class AccountTimelines:
    """Computes skew-aware window features for the accounts on one side of a transaction.

    A regular account is a single window partition. A hot account is split into cells: one per
    hour, with oversized hours sliced further. The window runs within each cell, and pre-aggregated
    cell totals supply the contribution of earlier cells.
    """

    def __init__(self, wanted: AccountFeatureSpec, groups: SkewAwareWindow) -> None:
        self._wanted = wanted
        self._side = wanted.side
        self._groups = groups
        self._ties, self._cells = groups.order[1:], None

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        wanted: Sequence[AccountFeatureSpec],
        tie_break: Sequence[str] | None = None,
    ) -> list[AccountTimelines]:
        """Build the timelines for each spec, sharing one sample and one pass over hot accounts."""
        order = list(dict.fromkeys(["step", *(tie_break or default_tie_break(df))]))
        account_columns = [spec.side.account for spec in wanted]
        groupings = [
            ([key], [name for name in order if name != key]) for key in account_columns
        ]
        side_plans = zip(
            wanted,
            groupings,
            find_slice_boundaries_for_groupings(df, groupings),
            strict=True,
        )
        sides = [
            cls(
                spec,
                SkewAwareWindow(df, *grouping, cut_ties_only=True, cuts=boundaries),
            )
            for spec, grouping, boundaries in side_plans
        ]
        if skewed_sides := [side for side in sides if side._groups.has_hot_groups]:
            cls._sum_up_cells(df, skewed_sides)
        return sides

    def add_features(self, df: DataFrame) -> DataFrame:
        """Add the features to ``df``, which must hold the prepared rows but may have extra columns."""
        side, groups = self._side, self._groups
        hour_exprs = {
            _HOUR: hour_number(),
            _CELL_HOUR: when(groups.is_hot, col("step")),
        }
        cell_window = Window.partitionBy(side.account, SLICE_COLUMN, _CELL_HOUR)
        local_exprs = self._features(cell_window, self._ties, _row_totals())
        result = groups.sliced(df).withColumns(hour_exprs).withColumns(local_exprs)
        if self._cells is not None:
            result = self._add_earlier_cells(result, local_exprs)

        final_exprs = {name: zeroifnull(name) for name in self._wanted.summed}
        if self._wanted.recency:
            final_exprs[side.delta_step] = try_subtract("step", side.prev_step)
        return result.select(*df.columns, *local_exprs).withColumns(final_exprs)

    def _features(
        self, window: WindowSpec, tie_break: Sequence[str], totals: Sequence[Column]
    ) -> dict[str, Column]:
        """Build the feature expressions over ``window`` from ``totals``: count, amount and frauds."""
        spec = self._wanted
        by_hour = window.orderBy(_HOUR)
        sums = dict(zip(spec.summed, totals, strict=True)) if spec.history else {}
        latest = {self._side.prev_step: col("step")} if spec.recency else {}
        preceding_exprs = preceding_window_exprs(
            window.orderBy(_HOUR, *tie_break), sums, latest
        )
        return preceding_exprs | _rolling_totals(
            by_hour, self._side, spec.velocity_spans, *totals[:2]
        )

    @staticmethod
    def _sum_up_cells(df: DataFrame, sides: Sequence[AccountTimelines]) -> None:
        """Aggregate hot accounts to one row per cell and store the cell features on each side."""
        window = Window.partitionBy("_side", "_account")
        totals = list(map(F.sum, _row_totals()))
        prior_exprs = [side._features(window, [SLICE_COLUMN], totals) for side in sides]
        side_records = explode_records(
            {
                "_side": when(groups.is_hot, i),
                "_account": col(*groups.keys),
                SLICE_COLUMN: groups.slice_number,
            }
            for i, groups in enumerate(side._groups for side in sides)
        )
        cells = checkpoint(
            df.filter(greatest(lit(False), *(side._groups.is_hot for side in sides)))
            .select("*", side_records, hour_number().alias(_HOUR))
            .filter(isnotnull("_side"))
            .groupBy("_side", "_account", SLICE_COLUMN, "step", _HOUR)
            .agg(
                *(
                    expr.alias(_prior_column_name(name))
                    for exprs in prior_exprs
                    for name, expr in exprs.items()
                )
            )
        )
        for i, side in enumerate(sides):
            keys = col("_account").alias(side._side.account), SLICE_COLUMN, "step"
            side_cells = cells.frame.filter(col("_side") == i).select(
                *keys, *map(_prior_column_name, prior_exprs[i])
            )
            side._cells = broadcast_if_small(cells.part(side_cells))

    def _add_earlier_cells(
        self, df: DataFrame, feature_names: Iterable[str]
    ) -> DataFrame:
        """Merge the within-cell features with those from earlier cells.

        Velocity comes from the cell aggregates, history is the sum of both, and the previous step
        comes from the same cell when available.
        """
        side = self._side
        merged = {
            name: coalesce(_prior_column_name(name), name) for name in feature_names
        }
        for name in self._wanted.summed:
            merged[name] = null_safe_add(col(_prior_column_name(name)), col(name))
        if self._wanted.recency:
            merged[side.prev_step] = coalesce(
                side.prev_step, _prior_column_name(side.prev_step)
            )
        # Cells are small, so this join has no hot keys even when it shuffles.
        joined = join_null_safe(
            df, self._cells, [side.account, SLICE_COLUMN, "step"], "left"
        )
        return joined.withColumns(merged)


def _row_totals() -> list[Column]:
    return [lit(1), col("amount"), col(LABEL)]


def _prior_column_name(name: str) -> str:
    return f"_before_{name}"


def add_account_features(
    df: DataFrame,
    wanted: Sequence[AccountFeatureSpec],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Add each side's features to a materialized ``df``, shuffling it once per side."""
    result = df
    for timelines in AccountTimelines.prepare(df, wanted, tie_break):
        result = timelines.add_features(result)
    return result


def recency(df: DataFrame, side: AccountSide) -> DataFrame:
    """Add ``*_prev_step`` and ``*_delta_step``: the previous row's step and the hours elapsed.

    Both are null on an account's first row.
    """
    return add_account_features(df, [AccountFeatureSpec(side, recency=True)])


def history(df: DataFrame, side: AccountSide) -> DataFrame:
    """Add ``*_count_past``, ``*_sum_amount_past`` and ``*_hist_fraud`` over all prior rows."""
    return add_account_features(df, [AccountFeatureSpec(side, history=True)])


def velocity(
    df: DataFrame, side: AccountSide, lookback_hours: Sequence[int] = VELOCITY_HOURS
) -> DataFrame:
    """Add the rolling transaction count and total amount for each of ``lookback_hours``.

    The current hour is excluded. For a row with a null step, the window covers all of the
    account's null-step rows.
    """
    return add_account_features(
        df, [AccountFeatureSpec(side, velocity_spans=lookback_hours)]
    )


def hourly_totals(df: DataFrame, side: AccountSide) -> DataFrame:
    """Aggregate ``tx_count`` and ``amount_sum`` per account and step.

    Even a hot account has only one row per hour, so windows over the result are safe from skew.
    """
    return df.groupBy(side.account, "step").agg(
        F.count("*").alias("tx_count"), total("amount").alias("amount_sum")
    )


def account_hourly_window(side: AccountSide) -> WindowSpec:
    """Return a window for hourly totals, partitioned by account and ordered by hour."""
    return Window.partitionBy(side.account).orderBy(hour_number())


def add_rolling_totals(
    hourly: DataFrame, side: AccountSide, lookback_hours: Sequence[int] = VELOCITY_HOURS
) -> DataFrame:
    """Add the :func:`velocity` columns to the output of :func:`hourly_totals`."""
    return hourly.withColumns(
        _rolling_totals(
            account_hourly_window(side), side, lookback_hours, "tx_count", "amount_sum"
        )
    )


def _rolling_totals(
    by_hour: WindowSpec,
    side: AccountSide,
    lookback_hours: Sequence[int],
    count: Column | str,
    amount: str,
) -> dict[str, Column]:
    return {
        name: coalesce(F.sum(value).over(by_hour.rangeBetween(-hours, -1)), lit(0))
        for hours in lookback_hours
        for name, value in zip(
            side.velocity_columns(hours), (count, amount), strict=True
        )
    }
