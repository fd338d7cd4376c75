"""Read corpus tables and locate tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.batches import limit_arrow_batch_size
from ledgerlens.sources.tables import table_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` and limit Arrow batch size."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file does not need to exist on the executors.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
