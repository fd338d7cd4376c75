"""Near-duplicate detection: find candidates with min-max LSH and verify them on full shingle sets.

Texts with identical shingle sets are first collapsed into one node, so exact duplicates add no
comparisons. The corpus is scanned twice: once for signatures and once for the candidates' sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from ledgerlens.llm.min_max_hash import SimilarityConfig
from ledgerlens.llm.neighbourhoods import cluster_similar_sets
from ledgerlens.operators.joins import join_lookup_table
from ledgerlens.scratch import MaterializedFrame, stash

BLOCK_SHINGLES = 1 << 18

# The text hash distinguishes different texts with duplicate or null keys.
_DOC_KEY_COLUMNS = ["key", "text_hash"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest key in the row's connected component, and that document is
    marked ``kept``. Texts that are null or contain no words have no shingles and match nothing.
    Null keys sort last. Rows that share a key are evaluated on their own texts, and duplicate rows
    get the same result.

    Each task compares about ``2 * block_shingles`` shingles at a time, or a few very long texts.
    """
    components = _assign_components(docs, similarity, key, text, block_shingles)
    return components.select(
        col("key").alias(key), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows :func:`find_near_duplicates` keeps, unchanged, with one per repeated text."""
    components = _assign_components(docs, similarity, key, text, BLOCK_SHINGLES).filter(
        "n_shingles > 0"
    )
    duplicates = stash(
        components.groupBy(*_DOC_KEY_COLUMNS, "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    rows = docs.select(*_doc_key_columns(key, text), struct("*").alias("row"))
    deduplicated = join_lookup_table(
        rows,
        duplicates.part(duplicates.frame.select(*_DOC_KEY_COLUMNS)),
        _DOC_KEY_COLUMNS,
        "left_anti",
    )
    repeated_keys = duplicates.frame.filter("kept").select(*_DOC_KEY_COLUMNS)
    if not repeated_keys.isEmpty():
        repeated_rows = join_lookup_table(
            rows, duplicates.part(repeated_keys), _DOC_KEY_COLUMNS, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(_DOC_KEY_COLUMNS)
        )
    return deduplicated.select("row.*")


def _doc_key_columns(key: str, text: str) -> list[Column]:
    return [col(key).alias("key"), xxhash64(text).alias("text_hash")]


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    key: str,
    text: str,
    block_shingles: int,
) -> DataFrame:
    texts = docs.select(*_doc_key_columns(key, text), col(text).alias("text"))
    with_sketch = texts.withColumn("sketch", similarity.sketch("text"))
    sketches = stash(with_sketch.select(*_DOC_KEY_COLUMNS, "sketch.*")).frame
    sort_key = struct(isnull("key").alias("keyless"), *_DOC_KEY_COLUMNS)
    nodes = stash(
        sketches.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("copies"),
            any_value("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    ).frame

    members = _build_neighbourhoods(nodes)
    candidate_keys = stash(
        nodes.join(members.frame, "node", "left_semi").select("node", "first.*")
    )
    candidates = join_lookup_table(
        texts, candidate_keys, _DOC_KEY_COLUMNS, "inner"
    ).dropDuplicates(["node"])
    shingle_sets = stash(
        candidates.select("node", similarity.shingles("text").alias("shingles"))
    ).frame
    labels = cluster_similar_sets(
        members, shingle_sets, similarity.percent, block_shingles
    )

    clustered = stash(
        join_lookup_table(nodes.drop("bands"), labels, ["node"])
        .filter("copies > 1 OR label IS NOT NULL")
        .select("digest", "first", coalesce("label", "node").alias("label"))
    ).frame
    canonical_keys = stash(
        clustered.groupBy("label").agg(F.min("first").alias("keeper"))
    )
    canonical_keys = stash(
        join_lookup_table(clustered, canonical_keys, ["label"]).select(
            "digest", "keeper"
        )
    )
    canonical_key = coalesce("keeper", sort_key)
    return join_lookup_table(sketches.drop("bands"), canonical_keys, ["digest"]).select(
        *_DOC_KEY_COLUMNS,
        col("size").alias("n_shingles"),
        canonical_key["key"].alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
    )


def _build_neighbourhoods(nodes: DataFrame) -> MaterializedFrame:
    """Pair each ``node`` with the distinct ``pivot`` (minimum node) of every bucket it shares."""
    node_buckets = nodes.select("node", "size", explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("held")
    )
    shared_buckets = stash(buckets.filter("held > 1").drop("held"))
    return stash(
        join_lookup_table(node_buckets, shared_buckets, ["bucket"], "inner")
        .drop("bucket")
        .distinct()
    )
