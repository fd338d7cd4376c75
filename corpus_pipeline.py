"""Pipeline that turns raw documents into a training batch plan.

Each stage takes the session, the output of the previous stage, and the input table directory. Its
result is checkpointed to Parquet, so losing an executor never forces an earlier stage to be
recomputed. To run all stages: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from ledgerlens.llm.inputs import WORD_TOKENIZER, read, tokenizer_path
from ledgerlens.llm.length_buckets import plan_batches
from ledgerlens.llm.near_duplicates import drop_near_duplicates
from ledgerlens.llm.pre_tokens import PreTokenizer
from ledgerlens.llm.sentence_spans import remove_repeated_spans
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.toxicity import drop_toxic, fit_toxicity
from ledgerlens.scratch import scratch_folder
from ledgerlens.session import build_session


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    All rows are kept unless the labels contain both classes. Null and empty texts are always kept,
    and duplicate rows get the same prediction.
    """
    return drop_toxic(docs, fit_toxicity(docs, read(spark, sf_dir, "labels")))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null ids sort last. Null texts and texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update ``n_chars`` and drop documents that become empty.

    Rows without duplicate passages, including null and empty texts, are unchanged.
    """
    texts = docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    metadata = col("rest")
    is_modified = col("n_removed_sentences") > 0
    columns = {name: metadata[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            metadata["n_chars"]
        )
    deduplicated = remove_repeated_spans(texts, drop_emptied=True)
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document's tokens to batches. A text with no tokens yields an unassigned row."""
    return plan_batches(
        count_tokens(docs, PreTokenizer.load(tokenizer_path(WORD_TOKENIZER)))
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the batch plan.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to the shared
    scratch directory. The plan refers to the texts written by the stage before packing.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to training batches."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    paths = parser.parse_args()
    run(build_session("corpus-pipeline"), paths.tables, paths.output)
