"""Skew-aware joins that broadcast a table only after measuring its size."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ledgerlens.operators.skew import find_slice_boundaries, group_hash, join_null_safe
from ledgerlens.scratch import MaterializedFrame, checkpoint, create_literal_df, stash

MAX_BROADCAST_BYTES_SETTING = "spark.ledgerlens.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_FILTER_BYTES_SETTING = "spark.ledgerlens.maxFilterBytes"
DEFAULT_MAX_FILTER_BYTES = 512 * 1024 * 1024
_BYTES_PER_HASH = 16

# Each key sets 5 bits in one 64-bit Bloom filter word, for a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BLOOM_NUM_HASHES = 5

SALT_COLUMN = "_salt"

_log = logging.getLogger(__name__)


def _get_max_broadcast_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def _can_broadcast(table: MaterializedFrame) -> bool:
    return table.bytes <= _get_max_broadcast_bytes(table.frame.sparkSession)


def broadcast_if_small(table: MaterializedFrame) -> DataFrame:
    """Return the table, with a broadcast hint if its measured size is within the limit."""
    return broadcast(table.frame) if _can_broadcast(table) else table.frame


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` with at most one row per key, using null-safe equality.

    The table is materialized once and broadcast if it is small enough. Otherwise both sides are
    shuffled, and the hot keys in ``rows`` are salted. If ``rows`` is expensive to compute, pass a
    cheaper DataFrame with the same keys as ``keys_from`` for hot key detection.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The join keys must have the
    same types on both sides.
    """
    materialized = table if isinstance(table, MaterializedFrame) else checkpoint(table)
    if _can_broadcast(materialized):
        return join_null_safe(rows, broadcast(materialized.frame), keys, how)
    salter = SkewSalter(rows if keys_from is None else keys_from, keys)
    if how in ("inner", "left_semi"):
        rows = prefilter(rows, materialized, keys)
    salted = salter.spread(rows), salter.repeat(materialized.frame)
    return join_null_safe(*salted, salter.join_keys, how).drop(SALT_COLUMN)


def join_large_table(
    rows: MaterializedFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join materialized ``rows`` to a large ``table`` with at most one row per key.

    If ``rows`` can be broadcast, the table is not shuffled. Otherwise hot keys are salted, so no
    single task has to replicate a wide row for all of its matches. Null keys never match.
    """
    if _can_broadcast(rows):
        return table.join(broadcast(rows.frame), list(keys))
    salter = SkewSalter(rows.frame, keys, rows.rows)
    return (
        salter.repeat(table)
        .join(salter.spread(rows.frame), salter.join_keys)
        .drop(SALT_COLUMN)
    )


class SkewSalter:
    """Salts each hot key in ``rows`` across a number of tasks proportional to its row count.

    Join the outputs of :meth:`spread` and :meth:`repeat` on :attr:`join_keys`. Other keys have a
    single salt value, so the replicated table grows by a bounded number of rows.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> None:
        self._keys = keys
        self._salts = Counter(
            boundary["group"]
            for boundary in find_slice_boundaries(rows, keys, row_count=row_count)
        )

    @property
    def join_keys(self) -> list[str]:
        """The join keys, followed by the salt column if any key is hot."""
        return [*self._keys, SALT_COLUMN] if self._salts else list(self._keys)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt derived from its contents, so task retries are deterministic."""
        # Spark cannot hash map columns, so cast the row to a string first.
        salt = pmod(xxhash64(struct("*").cast("string")), col("_salts"))
        return self._salted(rows, when(col("_salts") > 1, salt).otherwise(0))

    def repeat(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._salted(table, explode(sequence(lit(0), col("_salts") - 1)))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self._salts:
            return df
        # Safe to broadcast: one row per hot key, bounded by the number of slice boundaries.
        hot_keys = create_literal_df(
            df.sparkSession, self._salts.items(), "_group long, _salts long"
        )
        with_salt_counts = df.join(
            broadcast(hot_keys), group_hash(self._keys) == col("_group"), "left"
        )
        return (
            with_salt_counts.na.fill(1, ["_salts"])
            .select("*", salt.alias(SALT_COLUMN))
            .drop("_group", "_salts")
        )


def prefilter(
    rows: DataFrame, wanted: DataFrame | MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Cheaply drop rows whose keys are not in ``wanted`` before a shuffle.

    This is an optimisation, not an exact join: all matching rows are kept, false positives are
    possible, and rows with equal keys are kept or dropped together. The key hashes of ``wanted``
    are broadcast if they fit; otherwise a Bloom filter sized to the key count is used.
    """
    is_materialized = isinstance(wanted, MaterializedFrame)
    keys_df, row_count = (
        (wanted.frame, wanted.rows) if is_materialized else (wanted, wanted.count())
    )
    typed_keys = keys_df.select(
        *(col(key).cast(rows.schema[key].dataType) for key in keys)
    )
    hashes = typed_keys.select(group_hash(keys).alias("_wanted"))
    max_hashes = _get_max_broadcast_bytes(rows.sparkSession) // _BYTES_PER_HASH
    if row_count > max_hashes:
        distinct_hashes = stash(hashes.distinct())
        if distinct_hashes.rows > max_hashes:
            return _apply_bloom_filter(rows, group_hash(keys), distinct_hashes)
        hashes = distinct_hashes.frame
    return rows.join(broadcast(hashes), group_hash(keys) == col("_wanted"), "left_semi")


def _apply_bloom_filter(
    rows: DataFrame, probe_hash: Column, hashes: MaterializedFrame
) -> DataFrame:
    """Keep rows whose hash may be in ``hashes``, using a broadcast Bloom filter of 64-bit words."""
    max_bytes = rows.sparkSession.conf.get(
        MAX_FILTER_BYTES_SETTING, str(DEFAULT_MAX_FILTER_BYTES)
    )
    required_words = 1 + hashes.rows // _KEYS_PER_WORD
    num_words = max(1, min(required_words, int(max_bytes) // _BYTES_PER_HASH))
    if num_words < required_words:
        _log.warning(
            "raise %s to filter well by %d keys", MAX_FILTER_BYTES_SETTING, hashes.rows
        )

    def get_word_index(value: Column) -> Column:
        return pmod(shiftright(value, 6 * _BLOOM_NUM_HASHES), lit(num_words))

    def build_bitmask(value: Column) -> Column:
        # A shift uses only the lowest six bits of the shift distance.
        one = lit(1).cast("long")
        bit_positions = pmod(value, lit(64**_BLOOM_NUM_HASHES)).cast("int")
        shifts = (shiftright(bit_positions, 6 * i) for i in range(_BLOOM_NUM_HASHES))
        masks = (call_function("shiftleft", one, shift) for shift in shifts)
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    key_hash = col("_wanted")
    by_word = hashes.frame.groupBy(get_word_index(key_hash).alias("_word"))
    bloom_filter = broadcast(
        by_word.agg(bitwise_not(bit_or(build_bitmask(key_hash))).alias("_unset"))
    )
    all_bits_set = build_bitmask(probe_hash).bitwiseAND(col("_unset")) == 0
    return rows.join(
        bloom_filter,
        (get_word_index(probe_hash) == col("_word")) & all_bits_set,
        "left_semi",
    )
