"""Group sequences into optimal length buckets and split each into batches within a token budget.

Only keys and lengths are shuffled. Bucket boundaries are chosen from a histogram with at most one
row per possible length, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from ledgerlens.llm.batches import sizes_to_offsets
from ledgerlens.operators.skew import SkewAwareWindow
from ledgerlens.scratch import stash


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` upper length bounds that minimise total padding.

    Uses dynamic programming: ``cost[j]`` is the minimum padded size of the ``j`` shortest lengths
    with the current number of buckets. The optimal start of the last bucket is non-decreasing in
    ``j``, so each layer is computed by divide and conquer.
    """
    lengths = sorted(histogram)
    cum_counts = sizes_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    cost = cum_counts * np.array([0, *lengths])
    backpointers = [np.zeros_like(cost)]
    for _ in range(min(buckets, len(lengths)) - 1):
        best_start = np.zeros_like(cost)
        next_cost = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            first, last, low, high = stack.pop()
            if first <= last:
                end = (first + last) // 2
                starts = slice(low, min(high + 1, end))
                candidate_costs = (
                    cost[starts]
                    + (cum_counts[end] - cum_counts[starts]) * lengths[end - 1]
                )
                best_start[end], next_cost[end] = (
                    low + candidate_costs.argmin(),
                    candidate_costs.min(),
                )
                stack += [
                    (first, end - 1, low, best_start[end]),
                    (end + 1, last, best_start[end], high),
                ]
        backpointers.append(best_start)
        cost = next_cost
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def plan_batches(
    docs: DataFrame,
    key: str = "doc_id",
    length_col: str = "n_tokens",
    max_length: int = 2_048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence with its document key, token range and batch assignment.

    A document longer than ``max_length`` is split, never truncated: a sequence is the ``n_tokens``
    tokens starting at ``token_start``. It is padded to its ``bucket``'s ``padded_length`` and
    assigned a ``slot`` in a batch. ``batch_id`` is consecutive from 0, no padded batch exceeds
    ``token_budget``, and only the last batch of a bucket can be partial.

    Each bucket is ordered by a seeded hash of the key, so the plan does not depend on partitioning.
    Rows with null or duplicate keys each get a slot. A null, zero or negative length yields one row
    with 0 tokens and no bucket or batch.
    """
    if buckets < 1 or not 0 < max_length <= token_budget:
        raise ValueError(
            "at least one bucket is needed, and the budget must hold any sequence"
        )
    total = col("total")
    start = col("token_start")
    n_tokens = col("n_tokens")
    starts = sequence(lit(0), greatest(total - 1, lit(0)), lit(max_length))
    sequences = stash(
        docs.select(key, greatest(col(length_col).cast("long"), lit(0)))
        .toDF("key", "total")
        .withColumn("token_start", explode(starts))
        .select("key", start, least(total - start, lit(max_length)).alias("n_tokens"))
        .withColumn("order", xxhash64(lit(seed), "key", start, n_tokens))
    ).frame
    histogram = dict(sequences.filter(n_tokens > 0).groupBy(n_tokens).count().collect())

    # Each layout holds a bucket's id, padded length, batch size and first batch id.
    layouts, num_batches, prev_length = [], 0, 0
    for bucket_id, padded_length in enumerate(optimal_boundaries(histogram, buckets)):
        batch_size = token_budget // padded_length
        layout = lit([bucket_id, padded_length, batch_size, num_batches]).cast(
            "array<long>"
        )
        layouts.append(when(n_tokens.between(1, padded_length), layout))
        num_sequences = sum(
            count
            for length, count in histogram.items()
            if prev_length < length <= padded_length
        )
        num_batches, prev_length = (
            num_batches + (num_sequences + batch_size - 1) // batch_size,
            padded_length,
        )
    layout = coalesce(*layouts, lit(None).cast("array<long>"))

    bucketed = sequences.withColumn("bucket", layout[0].cast("int"))
    window = SkewAwareWindow(
        bucketed, ["bucket"], ["order", "key", "token_start", "n_tokens"]
    )
    position = coalesce("ahead", lit(0))
    return window.preceding(sums={"ahead": lit(1)}).select(
        col("key").alias(key),
        start,
        n_tokens,
        "bucket",
        layout[1].alias("padded_length"),
        (layout[3] + call_function("div", position, layout[2])).alias("batch_id"),
        (position % layout[2]).cast("int").alias("slot"),
    )
