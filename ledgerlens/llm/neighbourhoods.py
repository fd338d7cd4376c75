"""Verify near-duplicate candidates on their full shingle sets without materializing all pairs.

A neighbourhood is the union of the LSH buckets that have the same minimum node, the pivot. Each
task processes bounded-size tiles of it and emits only enough edges to connect each component.

Nearly every neighbourhood fits in one tile. An oversized one is first hash-partitioned into blocks
that each include the pivot, which connects a cluster of near duplicates in linear time. Members
that are still disconnected are then compared with the few others that share one of their rare
shingles. Only members that could match on common shingles alone are compared with the rest block by
block. No candidate is dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerlens.llm.batches import flat, segment_ids
from ledgerlens.operators.joins import (
    broadcast_if_small,
    join_large_table,
    join_lookup_table,
)
from ledgerlens.operators.network import find_connected_components
from ledgerlens.scratch import MaterializedFrame, stash

# Each set counts as at least this many shingles, which also caps the number of sets per tile.
_MIN_WEIGHT = 1_024
_MAX_RARE_DOC_FREQUENCY = 16
_MATRIX_CELLS = 1 << 21


def cluster_similar_sets(
    members: MaterializedFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    block_shingles: int,
) -> MaterializedFrame:
    """Return the ``node`` and connected component ``label`` of each set that has a match.

    ``members`` has columns ``pivot``, ``node`` and ``size``; ``shingle_sets`` holds each node's
    ``shingles``.
    """
    weight = greatest("size", lit(_MIN_WEIGHT)) / block_shingles
    # A set larger than a block counts as exactly one block.
    block_fraction = least(weight, lit(1.0))
    block_counts = members.frame.groupBy("pivot").agg(
        ceil(F.sum(block_fraction)).alias("blocks")
    )
    oversized = stash(block_counts.filter("blocks > 1"))
    with_blocks = join_lookup_table(members.frame, oversized, ["pivot"]).na.fill(
        1, ["blocks"]
    )
    is_pivot = col("node") == col("pivot")
    block_ids = when(is_pivot, _index_sequence(col("blocks"))).otherwise(
        array(_block_id(col("blocks")))
    )
    tiles = with_blocks.select(
        "pivot", "node", col("node").alias("label"), explode(block_ids)
    )
    labels = find_connected_components(
        _find_edges(tiles.withColumnRenamed("col", "tile"), shingle_sets, threshold_pct)
    )
    if not oversized.rows:
        return labels

    split_members = join_lookup_table(
        with_blocks.filter((col("blocks") > 1) & ~is_pivot), labels, ["node"]
    )
    label = coalesce("label", "node").alias("label")
    split_members = stash(
        split_members.select(
            "pivot", "node", "size", label, block_fraction.alias("share")
        )
    )
    candidates = _prune_candidates(split_members.frame, shingle_sets, threshold_pct)
    rare_tiles = candidates.select(
        lit(-1).alias("pivot"), "node", "label", explode("holders")
    ).distinct()
    tiles = _build_comparison_tiles(
        candidates.filter(_can_meet_threshold("common", threshold_pct))
    ).union(rare_tiles)
    cross_edges = _find_edges(tiles, shingle_sets, threshold_pct)
    if cross_edges.isEmpty():
        return labels
    # A label is itself a node of its component, so each (node, label) pair is a valid edge.
    return find_connected_components(
        cross_edges.union(labels.frame.select("node", "label"))
    )


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "node"), num_blocks)


def _can_meet_threshold(overlap_col: str, threshold_pct: int) -> Column:
    """Check whether the overlap would meet the Jaccard threshold against the ``smallest`` set."""
    return 100 * col(overlap_col) >= threshold_pct * (
        col("size") + col("smallest") - col(overlap_col)
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the members that share enough shingles with other components to possibly match.

    This filters out texts that only quote a common passage, and copies with too many edits. For
    each member, ``common`` counts its frequent shared shingles, and ``holders`` contains a hash of
    the set of nodes containing each rare one.
    """
    nodes = stash(members.select("node", "label", "size").distinct())
    node_shingles = shingle_sets.join(broadcast_if_small(nodes), "node").select(
        "node", "label", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("mixed"),
        when(F.count("*") <= _MAX_RARE_DOC_FREQUENCY, bit_xor(xxhash64("node"))).alias(
            "rare"
        ),
    )
    overlaps = (
        join_lookup_table(
            node_shingles,
            stash(shingle_stats.filter("mixed").drop("mixed")),
            ["shingle"],
            "inner",
        )
        .groupBy("node", "size")
        .agg(
            F.count("*").alias("shared"),
            count_if(isnull("rare")).alias("common"),
            collect_set("rare").alias("holders"),
        )
        .filter(100 * col("shared") >= threshold_pct * col("size"))
    )
    candidates = join_lookup_table(
        members, stash(overlaps.drop("size")), ["node"], "inner"
    )
    min_sizes = stash(candidates.groupBy("pivot").agg(F.min("size").alias("smallest")))
    return join_lookup_table(candidates, min_sizes, ["pivot"]).filter(
        _can_meet_threshold("shared", threshold_pct)
    )


def _build_comparison_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a neighbourhood, except within its largest component."""
    component_sizes = members.groupBy("pivot", "label").agg(
        F.sum("share").alias("share")
    )
    layout = component_sizes.groupBy("pivot").agg(
        max_by("label", struct("share", "label")).alias("core"),
        ceil(F.max("share")).alias("core_blocks"),
        ceil(F.sum("share") - F.max("share")).alias("rest_blocks"),
    )
    core_blocks, rest_blocks, own_block, other_block = map(
        col, ("core_blocks", "rest_blocks", "own", "other")
    )
    in_core = col("label") == col("core")
    return (
        join_lookup_table(
            members, stash(layout.filter(rest_blocks > 0)), ["pivot"], "inner"
        )
        .withColumn(
            "own",
            when(in_core, rest_blocks + _block_id(core_blocks)).otherwise(
                _block_id(rest_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                _index_sequence(
                    when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks)
                )
            ),
        )
        .withColumn(
            "tile",
            least(own_block, other_block) * (rest_blocks + core_blocks)
            + greatest(own_block, other_block),
        )
        .select("pivot", "node", "label", "tile")
    )


def _find_edges(
    tiles: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return (``source``, ``target``) edges between labels that are connected within a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles, offsets = flat(tile["shingles"].combine_chunks())
        intersections = _intersection_sizes(shingles, offsets)
        sizes = np.diff(offsets)
        adjacency = 100 * intersections >= threshold_pct * (
            sizes[:, None] + sizes - intersections
        )
        labels = tile["label"].to_numpy()
        min_labels = _propagate_min_labels(adjacency, labels)
        changed = min_labels != labels
        return pa.table({"source": labels[changed], "target": min_labels[changed]})

    # Every tile of an oversized neighbourhood needs the pivot's set, so the pivot is a hot key.
    with_shingles = join_large_table(stash(tiles), shingle_sets, ["node"]).drop("node")
    edges = with_shingles.groupBy("pivot", "tile").applyInArrow(
        find_tile_edges, "source long, target long"
    )
    return stash(edges).frame


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the pairwise intersection sizes of a tile's sets as an incidence matrix product."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles)
    is_repeat = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    rows = segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    intersections = np.zeros((num_sets, num_sets), np.int64)
    chunk_width = max(1, _MATRIX_CELLS // num_sets)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((num_sets, columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    min_labels = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for start in np.argsort(labels):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_labels[frontier], unvisited[frontier] = labels[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_labels
