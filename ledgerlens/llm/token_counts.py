"""Compute exact token counts without materialising token ids.

A text's token count is the sum of frequency times piece count over its distinct pre-tokens. Piece
counts are computed once per distinct pre-token in the corpus. The most common pre-tokens would be
hot keys, so they are resolved by a map-side join against a bounded lookup table; only the rare
ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from ledgerlens.llm.batches import to_list_array, slice_texts, sanitize_text
from ledgerlens.llm.pre_tokens import PreTokenizer
from ledgerlens.scratch import stash

_SLICE_BYTES = 1024 * 1024
_MAX_COMMON_PRE_TOKEN_BYTES = 32
_FREQUENCIES_SCHEMA = (
    "common_tokens long, rare array<struct<pre_token: string, frequency: long>>"
)
_EMPTY_COMMON_TABLE = pa.schema(
    {"pre_token": pa.string(), "pieces": pa.int64()}
).empty_table()


def count_tokens(
    docs: DataFrame,
    tokenizer: PreTokenizer,
    key_col: str = "doc_id",
    text_col: str = "text",
    max_common: int = 200_000,
    sample_size: int = 10_000,
) -> DataFrame:
    """Return ``key_col``, ``n_bytes`` and ``n_tokens`` per row, even for null or duplicate keys.

    No special tokens are added; those already in a text count as one token each. Null texts are
    treated as empty. Up to ``max_common`` pre-tokens, chosen from about ``sample_size`` texts, are
    joined map-side. Both settings affect only performance, not the result.
    """
    texts_df = docs.select(
        col(key_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    common_table = _find_common_pre_tokens(texts_df, tokenizer, max_common, sample_size)
    frequencies_df = texts_df.select(
        "key",
        octet_length("text").cast("long").alias("n_bytes"),
        _pre_token_frequencies(tokenizer, common_table).alias("found"),
    )
    row_id = monotonically_increasing_id().alias("row")
    indexed_df = stash(frequencies_df.select(row_id, "key", "n_bytes", "found.*")).frame

    rare_df = indexed_df.select("row", inline("rare"))
    # Materialising both join sides lets AQE split any skewed key that the sample missed.
    pieces_df = stash(
        rare_df.select("pre_token").distinct().select("*", _count_pieces(tokenizer))
    ).frame
    rare_counts_df = (
        rare_df.join(pieces_df, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
    totals_df = indexed_df.join(rare_counts_df, "row", "left")
    return totals_df.select(
        col("key").alias(key_col), "n_bytes", n_tokens.alias("n_tokens")
    )


def _find_common_pre_tokens(
    texts_df: DataFrame, tokenizer: PreTokenizer, limit: int, sample_size: int
) -> pa.Table:
    """Return the top ``limit`` short pre-tokens by sampled document frequency, with ``pieces``."""
    sample_df = texts_df.sample(
        min(1.0, sample_size / max(1, texts_df.count())), seed=0
    )
    return (
        sample_df.select(
            inline(_pre_token_frequencies(tokenizer, _EMPTY_COMMON_TABLE)["rare"])
        )
        .filter(octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES)
        .groupBy("pre_token")
        .count()
        .filter(col("count") > 1)
        .orderBy(desc("count"), "pre_token")
        .limit(limit)
        .select("pre_token", _count_pieces(tokenizer))
        .toArrow()
    )


def _count_pieces(tokenizer: PreTokenizer) -> Column:
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(tokenizer.count_pieces, batches)

    return arrow_udf(count, "long")("pre_token").alias("pieces")


def _pre_token_frequencies(tokenizer: PreTokenizer, common_table: pa.Table) -> Column:
    """Compute each text's token count for common pre-tokens and the frequencies of rare ones."""

    def count_pre_tokens(texts: pa.Array) -> pa.Array:
        rows, pre_tokens = tokenizer.split(texts)
        encoded = pre_tokens.dictionary_encode()
        pairs, frequency = np.unique(
            rows << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        rows, codes = pairs >> 32, pairs & 0xFFFFFFFF
        # Common pre-tokens absent from these texts are written to an extra slot at index -1.
        piece_counts = np.full(len(encoded.dictionary) + 1, -1)
        common_codes = pc.index_in(
            common_table["pre_token"], encoded.dictionary
        ).fill_null(-1)
        piece_counts[common_codes.to_numpy()] = common_table["pieces"].to_numpy()
        token_counts = piece_counts[codes] * frequency
        rare_idx = np.flatnonzero(token_counts < 0)
        rare_entries = pa.StructArray.from_arrays(
            [encoded.dictionary.take(codes[rare_idx]), frequency[rare_idx]],
            ["pre_token", "frequency"],
        )
        common_counts = np.bincount(
            rows, np.maximum(token_counts, 0), len(texts)
        ).astype(np.int64)
        rare_lists = to_list_array(
            rare_entries, np.searchsorted(rows[rare_idx], np.arange(len(texts) + 1))
        )
        return pa.StructArray.from_arrays(
            [common_counts, rare_lists], ["common_tokens", "rare"]
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                count_pre_tokens(texts[rows])
                for rows in slice_texts(texts, _SLICE_BYTES)
            )

    return arrow_udf(process_batches, _FREQUENCIES_SCHEMA)("text")
