"""Skew-aware running totals over ordered groups.

A standard window sends each group to one task, and adaptive query execution cannot split it. This
module detects hot keys from a bounded sample and range-partitions their groups into slices. The
window runs per slice, and aggregates from earlier slices are carried forward. Sampling only
affects partitioning; results are exact for any sample.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from ledgerlens.functions.stats import null_safe_add
from ledgerlens.session import SHUFFLE_PARTITIONS

MIN_SLICE_ROWS_SETTING = "spark.ledgerlens.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 4_000

# These bound the size of the sample and everything derived from it, regardless of input size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16
SLICES_PER_TASK = 16

SLICE_COLUMN = "_slice"


def group_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the group keys, used only to distribute work."""
    return xxhash64(lit(0), *keys)


def find_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    row_count: int | None = None,
) -> list[dict]:
    """Return evenly spaced boundaries within every group that is larger than one slice.

    Each boundary holds the ``group`` hash and one value per ``order_by`` column. There are at most
    about ``MAX_SLICES`` boundaries, and none if no group is hot.
    """
    return find_slice_boundaries_for_groupings(rows, [(keys, order_by)], row_count)[0]


def find_slice_boundaries_for_groupings(
    rows: DataFrame,
    groupings: Sequence[tuple[Sequence[str], Sequence[str]]],
    row_count: int | None = None,
) -> list[list[dict]]:
    """Like :func:`find_slice_boundaries`, for several ``(keys, order_by)`` pairs from one sample."""
    spark = rows.sparkSession
    row_count = rows.count() if row_count is None else row_count
    num_tasks = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )
    rows_per_slice = max(
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
        row_count / min(SLICES_PER_TASK * num_tasks, MAX_SLICES),
    )
    if row_count <= 2 * rows_per_slice:
        return [[] for _ in groupings]
    sample_df = rows.sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)
    stride = int(min(SAMPLES_PER_SLICE, rows_per_slice))
    sorted_samples = (
        sort_array(collect_list(_sort_key(*grouping))) for grouping in groupings
    )
    boundary_exprs = (
        to_json(F.filter(arr, lambda _, i: i % stride == 0)) for arr in sorted_samples
    )
    return [
        _filter_tied_boundaries(json.loads(cuts), "group")
        for cuts in sample_df.agg(*boundary_exprs).first()
    ]


def _filter_tied_boundaries(cuts: list[dict], *fields: str) -> list[dict]:
    """Keep boundaries that tie with another on ``fields`` and therefore enclose a full slice."""
    values = [tuple(map(cut.get, fields)) for cut in cuts]
    counts = Counter(values)
    return [cut for cut, value in zip(cuts, values, strict=True) if counts[value] > 1]


def _sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    order_cols = (
        col(name).alias(f"order{index}") for index, name in enumerate(order_by)
    )
    return struct(group_hash(keys).alias("group"), *order_cols)


def _bisect_right(rising: Column, length: int, value: Column) -> Column:
    """Count items <= ``value`` by binary search in ``rising``, a sorted array of size ``length``."""

    def advance(count: Column, stride: Column) -> Column:
        can_advance = try_element_at(rising, count + stride) <= value
        return when(can_advance, count + stride).otherwise(count)

    strides = ", ".join(str(2**bit) for bit in reversed(range(length.bit_length())))
    return aggregate(expr(f"array({strides})"), lit(0), advance)


def assign_numeric_slices(
    rows: DataFrame, keys: Sequence[str], numeric_col: str, row_count: int | None = None
) -> DataFrame:
    """Add a ``_slice`` that is non-decreasing in the non-null ``numeric_col``; 0 outside hot groups.

    All hot groups share one list of numeric splits, which is much cheaper to search than the
    boundaries of :class:`SkewAwareWindow`. The trade-off is that each hot group may have up to
    about ``MAX_SLICES`` slices.
    """
    cuts = find_slice_boundaries(rows, keys, [numeric_col], row_count)
    splits = sorted(filter(math.isfinite, {float(cut["order0"]) for cut in cuts}))
    if not splits:
        return rows.withColumn(SLICE_COLUMN, lit(0))
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], handleInvalid="keep")
    # Adding zero normalizes -0.0 so that it lands in the same slice as 0.0.
    numeric_df = rows.withColumn("_number", col(numeric_col).cast("double") + 0.0)
    bucketed_df = (
        bucketizer.setInputCol("_number")
        .setOutputCol(SLICE_COLUMN)
        .transform(numeric_df)
        .drop("_number")
    )
    is_hot = group_hash(keys).isin(sorted({cut["group"] for cut in cuts}))
    return bucketed_df.withColumn(
        SLICE_COLUMN, when(is_hot, col(SLICE_COLUMN).cast("int")).otherwise(0)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


class SkewAwareWindow:
    """A window over ``rows``, partitioned by ``keys``, that splits hot groups into slices.

    Rows are sorted by ``order_by``: ascending, nulls first, NaN last. The ordering must have no
    ties between distinct rows. ``rows`` is scanned several times, a few columns at a time, so pass
    a stored table or a checkpoint rather than an expensive plan.

    Callers that already partition hot groups by the first sort column can set ``cut_ties_only``
    to split only where a single value of that column still has too many rows.
    Pass ``cuts`` to reuse precomputed slice boundaries.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
        cut_ties_only: bool = False,
        cuts: list[dict] | None = None,
    ) -> None:
        self.rows = rows
        self.keys = list(keys)
        self.order = list(order_by)
        cuts = (
            find_slice_boundaries(rows, keys, order_by, row_count)
            if cuts is None
            else cuts
        )
        self._hot_groups = sorted({cut["group"] for cut in cuts})
        self._cuts = (
            _filter_tied_boundaries(cuts, "group", "order0") if cut_ties_only else cuts
        )

    @property
    def has_hot_groups(self) -> bool:
        """Whether any group is too large for one task."""
        return bool(self._hot_groups)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row belongs to a group that is too large for one task."""
        return group_hash(self.keys).isin(self._hot_groups)

    @cached_property
    def slice_number(self) -> Column:
        """The row's slice index: non-decreasing in its group's sort order, 0 outside hot groups."""
        if not self._cuts:
            return lit(0)
        # Wrap the sort key in an array so it is built once per row instead of once per comparison.
        key_array = array(_sort_key(self.keys, self.order))
        array_type = self.rows.select(key_array).schema[0].dataType.toNullable()
        cuts = sort_array(from_json(lit(json.dumps(self._cuts)), array_type))
        search = partial(_bisect_right, cuts, len(self._cuts))
        slice_index = transform(key_array.cast(array_type), search)[0]
        return coalesce(when(self.is_hot, slice_index), lit(0))

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add :attr:`slice_number` as the ``_slice`` column."""
        return df.withColumn(SLICE_COLUMN, self.slice_number)

    def preceding(
        self,
        sums: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add aggregates over the rows that strictly precede each row in its group.

        ``sums`` defines running sums and ``latest`` defines last non-null values. Both map output
        column names to expressions, and yield null if no preceding row has a value.
        """
        sums, latest = sums or {}, latest or {}
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        windowed_df = self.sliced(self.rows).withColumns(
            preceding_window_exprs(slice_window, sums, latest)
        )
        if not self._cuts:
            return windowed_df.drop(SLICE_COLUMN)
        # Safe to broadcast: one row per hot-group slice, so at most about MAX_SLICES rows.
        carry_df = broadcast(self._carried_into_slices(sums, latest))
        merged_cols = {
            name: null_safe_add(col(_carry_column_name(name)), col(name))
            for name in sums
        }
        merged_cols |= {
            name: coalesce(name, _carry_column_name(name)) for name in latest
        }
        joined_df = join_null_safe(
            windowed_df, carry_df, [*self.keys, SLICE_COLUMN], "left"
        )
        return joined_df.withColumns(merged_cols).drop(
            SLICE_COLUMN, *map(_carry_column_name, merged_cols)
        )

    def _carried_into_slices(
        self, sums: Mapping[str, Column], latest: Mapping[str, Column]
    ) -> DataFrame:
        """For each slice of a hot group, aggregate all preceding slices."""
        sort_key = struct(*self.order)
        agg_exprs = [F.sum(value).alias(name) for name, value in sums.items()]
        agg_exprs += [
            max_by(value, when(value.isNotNull(), sort_key)).alias(name)
            for name, value in latest.items()
        ]
        slices_df = (
            self.sliced(self.rows.filter(self.is_hot))
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*agg_exprs)
        )
        carry_cols = preceding_window_exprs(
            Window.partitionBy(group_hash(self.keys), *self.keys).orderBy(SLICE_COLUMN),
            {_carry_column_name(name): col(name) for name in sums},
            {_carry_column_name(name): col(name) for name in latest},
        )
        return slices_df.withColumns(carry_cols).drop(*sums, *latest)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def preceding_window_exprs(
    window: WindowSpec, sums: Mapping[str, Column], latest: Mapping[str, Column]
) -> dict[str, Column]:
    """Build window expressions for sums and last non-null values over strictly preceding rows."""
    frame = window.rowsBetween(Window.unboundedPreceding, -1)
    sum_cols = {name: F.sum(value).over(frame) for name, value in sums.items()}
    return sum_cols | {
        name: last(value, True).over(frame) for name, value in latest.items()
    }
