"""Predefined corpus queries. Each takes a SparkSession and the directory of the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, lit, sha2, size, to_json

from ledgerlens.llm import piece_encoding
from ledgerlens.llm.inputs import (
    SENTENCEPIECE_MODEL,
    WORD_TOKENIZER,
    read,
    tokenizer_path,
)
from ledgerlens.llm.length_buckets import plan_batches
from ledgerlens.llm.main_text import extract_main_text
from ledgerlens.llm.min_max_hash import SimilarityConfig
from ledgerlens.llm.near_duplicates import find_near_duplicates
from ledgerlens.llm.piece_model import PieceModel
from ledgerlens.llm.pre_tokens import PreTokenizer
from ledgerlens.llm.sentence_spans import remove_repeated_spans
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.top_k import quantise, top_k
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity

CONTEXT_TOKENS = 2_048


def held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out()))
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHA-256 digests of each document's SentencePiece ids and decoded text."""
    model = PieceModel.load(tokenizer_path(SENTENCEPIECE_MODEL))
    return piece_encoding.round_trip(read(spark, data_dir, "documents"), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    tokenizer = PreTokenizer.load(tokenizer_path(WORD_TOKENIZER))
    counts_df = count_tokens(read(spark, data_dir, "documents"), tokenizer)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's sequences to batches and slots, minimising padding."""
    return plan_batches(token_counts(spark, data_dir), max_length=CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    embeddings_df = read(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return top_k(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5)


def span_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages across all documents, keeping the first occurrence."""
    return remove_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles, and flag the first in each group."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), SimilarityConfig(words=4)
    )
