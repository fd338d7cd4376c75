"""Quantile binning, fitted on training data and applied to any DataFrame."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from ledgerlens.operators.quantiles import column_quantiles
from ledgerlens.scratch import create_literal_df


@dataclass(frozen=True)
class QuantileBins:
    """Sorted, distinct cut points per feature.

    A value's bin index is the number of cut points at or below it.
    """

    cuts: Mapping[str, Sequence[float]]

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        buckets: int = 10,
        relative_error: float = 0.001,
    ) -> QuantileBins:
        """Compute deduplicated cut points for all columns in one scan.

        A ``relative_error`` of 0 gives exact quantiles.
        """
        if not columns:
            return cls({})
        probabilities = [index / buckets for index in range(1, buckets)]
        if relative_error:
            quantiles = column_quantiles(
                train_df, columns, probabilities, accuracy=math.ceil(1 / relative_error)
            )
        else:
            quantiles = column_quantiles(train_df, columns, probabilities, exact=True)
        return cls({name: sorted(set(quantiles.get(name, ()))) for name in columns})

    @property
    def columns(self) -> list[str]:
        """The names of the columns that :meth:`apply` adds."""
        return [f"{name}_bin" for name in self.cuts]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_bin`` columns. Nulls are preserved; NaN goes in an extra final bin."""
        return df.withColumns(
            dict(zip(self.columns, map(self._bin, self.cuts), strict=True))
        )

    def _bin(self, name: str) -> Column:
        cuts = self.cuts[name]
        cases = (
            f"WHEN `{name}` < double('{cut}') THEN {index}"
            for index, cut in enumerate(cuts)
        )
        return expr(
            f"CASE {' '.join(cases)} WHEN isnan(`{name}`) THEN {len(cuts) + 1} "
            f"WHEN `{name}` IS NOT NULL THEN {len(cuts)} END"
        )

    def occupancy(self, binned_df: DataFrame) -> DataFrame:
        """Return each bin's edges and its train and test row counts.

        The input needs a ``split`` column. Empty bins are included. A null edge is unbounded.
        """
        edges = create_literal_df(
            binned_df.sparkSession,
            [
                (name, index, lower, upper)
                for name, cuts in self.cuts.items()
                for index, (lower, upper) in enumerate(
                    itertools.pairwise([None, *cuts, None])
                )
            ],
            "feature string, bin int, lower_edge double, upper_edge double",
        )
        return (
            binned_df.select("split", *self.columns)
            .toDF("split", *self.cuts)
            .unpivot("split", None, "feature", "bin")
            .unionByName(edges, allowMissingColumns=True)
            .groupBy("feature", "bin")
            .agg(
                F.max("lower_edge").alias("lower_edge"),
                F.max("upper_edge").alias("upper_edge"),
                count_if(col("split") == "train").alias("train_rows"),
                count_if(col("split") == "test").alias("test_rows"),
            )
        )
