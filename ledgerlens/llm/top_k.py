"""Exact top-k search by integer inner product, with columnar branch and bound.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size, and each
task searches one block against one shard. Neither side is broadcast. Within a task, candidates are
stored in a columnar layout. Scores are accumulated one block of dimensions at a time, and a
candidate is pruned once the Cauchy-Schwarz bound on the remaining dimensions shows that it cannot
enter any query's top k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from ledgerlens.llm.batches import flat

_BLOCK_DIMENSIONS = 8
_QUERY_BATCH_SIZE = 16
_MAX_STRIPE = 4_096
_MIN_SHARD_ROWS = 256
_MAX_EXACT_DOUBLE = 2**52
# Compensates for rounding error in the square roots, so a bound is never too tight.
_SAFETY_FACTOR = 1 + 1e-9


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if not a finite 64-bit integer."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    skip_own_key: bool = True,
    tile_values: int = 4_000_000,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``key`` and ``score`` for each query's top ``k`` candidates.

    Both DataFrames need an integer ``key`` and a ``vector`` of integers. Ties are broken by the
    smaller key. Rows with a null key, vector or component are ignored. Shorter vectors are
    zero-padded. Rows are deduplicated by key, keeping the maximum vector. A score that overflows
    64 bits raises an error.

    Each task holds about ``tile_values`` vector components from each side.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_df = _select_valid_vectors(queries, key, vector)
    candidate_df = _select_valid_vectors(candidates, key, vector)
    (num_queries, query_dim), (num_candidates, candidate_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (query_df, candidate_df)
    )
    tile_rows = max(1, tile_values // max(query_dim or 1, candidate_dim or 1))
    num_blocks = max(1, math.ceil(num_queries / tile_rows))
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    parallel_shards = min(
        math.ceil(3 * num_cores / num_blocks), num_candidates // _MIN_SHARD_ROWS
    )
    num_shards = max(1, math.ceil(num_candidates / tile_rows), parallel_shards)

    def group_by_tile(
        df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
    ) -> GroupedData:
        deduped_df = df.groupBy("id").agg(F.max("vector").alias("vector"))
        replica_id = explode(sequence(lit(0), lit(replicas - 1)))
        tiled_df = deduped_df.select(
            "*",
            pmod(F.hash("id"), lit(buckets)).alias(bucket_col),
            replica_id.alias(replica_col),
        )
        return tiled_df.groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard.sort_by("id"), k, skip_own_key)

    matches_df = (
        group_by_tile(query_df, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(candidate_df, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search, "query_id long, id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k_df = matches_df.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k_df.select("query_id", "rank", col("id").alias(key), "score")


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return (
        df.select(col(key).cast("long"), col(vector).cast("array<long>"))
        .toDF("id", "vector")
        .filter(isnotnull("id") & forall("vector", isnotnull))
    )


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table to a matrix of row vectors, in a dtype that keeps inner products exact."""
    flattened = [flat(table["vector"].combine_chunks()) for table in tables]
    max_length = max(int(np.diff(offsets).max(initial=1)) for _, offsets in flattened)
    width = math.ceil(max_length / _BLOCK_DIMENSIONS) * _BLOCK_DIMENSIONS
    score_bound = width * math.prod(
        np.abs(values.astype(float)).max(initial=1) for values, _ in flattened
    )
    matrices = []
    for values, offsets in flattened:
        matrix = np.zeros(
            (len(offsets) - 1, width),
            float if score_bound < _MAX_EXACT_DOUBLE else object,
        )
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        matrices.append(matrix)
    return matrices


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm over the dimensions remaining after each block."""
    blocks = vectors.astype(float).reshape(len(vectors), -1, _BLOCK_DIMENSIONS)
    squared_norms = np.einsum("vbd,vbd->bv", blocks, blocks)[::-1].cumsum(axis=0)[::-1]
    return (
        np.sqrt(np.vstack([squared_norms[1:], np.zeros(len(vectors))])) * _SAFETY_FACTOR
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_key: bool
) -> pa.Table:
    """Find a shard's top candidates for each query in a block. The shard must be sorted by id."""
    names = ["query_id", "id", "score"]
    if not len(block) or not len(shard):
        return pa.table([pa.array([], pa.int64())] * 3, names)
    queries, candidates = _to_matrices(block, shard)
    query_norms = _suffix_norms(queries)
    candidate_norms = _suffix_norms(candidates)
    columns = np.ascontiguousarray(candidates.T)
    limit = min(k + skip_own_key, len(shard))
    batches = (
        slice(i, i + _QUERY_BATCH_SIZE) for i in range(0, len(block), _QUERY_BATCH_SIZE)
    )
    results = [
        _best(queries[batch], query_norms[:, batch], columns, candidate_norms, limit)
        for batch in batches
    ]
    scores, indices = (np.concatenate(parts).ravel() for parts in zip(*results))
    query_ids = np.repeat(block["id"].to_numpy(), limit)
    ids = shard["id"].to_numpy()[indices]
    mask = (query_ids != ids) | (not skip_own_key)
    return pa.table([query_ids[mask], ids[mask], scores[mask].astype(np.int64)], names)


def _best(
    queries: np.ndarray,
    query_norms: np.ndarray,
    columns: np.ndarray,
    candidate_norms: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` scores and column indices per query, breaking ties by lowest index."""
    scores = queries @ columns[:, :k]
    indices = np.broadcast_to(np.arange(k), scores.shape)
    start = k
    while start < columns.shape[1]:
        # Start with small stripes to raise the pruning threshold before scanning the large ones.
        stop = min(columns.shape[1], start + min(3 * start, _MAX_STRIPE))
        active = np.arange(start, stop)
        threshold = scores.min(axis=1, keepdims=True)
        score_gap = np.repeat(threshold, len(active), axis=1)
        for block in range(len(candidate_norms)):
            dimensions = slice(
                block * _BLOCK_DIMENSIONS, (block + 1) * _BLOCK_DIMENSIONS
            )
            score_gap -= queries[:, dimensions] @ columns[dimensions].take(
                active, axis=1
            )
            can_qualify = (
                score_gap < np.outer(query_norms[block], candidate_norms[block, active])
            ).any(axis=0)
            if not can_qualify.all():
                active = active[can_qualify]
                score_gap = score_gap[:, can_qualify]
        scores = np.hstack([scores, threshold - score_gap])
        indices = np.hstack([indices, np.broadcast_to(active, score_gap.shape)])
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        scores, indices = (
            np.take_along_axis(array, order, axis=1) for array in (scores, indices)
        )
        start = stop
    return scores, indices
