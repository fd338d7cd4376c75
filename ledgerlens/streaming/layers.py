"""Streaming writers that incrementally load exports into the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.operators.cleaning import conform_to_schema, add_ingest_time
from ledgerlens.plans.incremental import find_new_transactions
from ledgerlens.schema import BRONZE, EXPORT
from ledgerlens.sources.daily_table import DailyTable
from ledgerlens.sources.exports import source_file_name
from ledgerlens.streaming.control import StreamConfig

STREAMING_BRONZE_SCHEMA = StructType(
    [*EXPORT, StructField("file_name", StringType()), BRONZE["ingest_time"]]
)


def append_to_bronze(
    exports_df: DataFrame,
    bronze_path: str,
    config: StreamConfig,
    file_name: Column | None = None,
) -> StreamingQuery:
    """Append each export file to bronze exactly once, adding its file name and ingest time."""
    file_name_col = source_file_name() if file_name is None else file_name
    bronze_df = add_ingest_time(exports_df.withColumn("file_name", file_name_col))
    writer = bronze_df.writeStream.format("parquet").option("path", bronze_path)
    return config.start(exports_df.sparkSession, writer)


def append_to_silver(
    bronze_df: DataFrame, silver_table: DailyTable, config: StreamConfig
) -> StreamingQuery:
    """Clean the bronze stream and append the transactions that are not already in silver.

    Duplicates can arrive arbitrarily late, so a state store would have to retain a full copy of
    silver indefinitely. Deduplicating against silver avoids this and makes batch replays idempotent.
    """

    def append_new_transactions(batch_df: DataFrame, _batch_id: int) -> None:
        silver_table.append(find_new_transactions(silver_table, batch_df))

    return config.for_each_batch(conform_to_schema(bronze_df), append_new_transactions)
