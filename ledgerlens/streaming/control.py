"""Helpers for starting streaming queries and replaying historical data through them."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lpad, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlens.functions.flags import flag
from ledgerlens.functions.stats import approx_quantiles
from ledgerlens.scratch import scratch_folder
from ledgerlens.session import (
    SHUFFLE_PARTITIONS,
    choose_partition_count,
    temporary_settings,
)
from ledgerlens.sources import files
from ledgerlens.sources.exports import restore_exports, stream_exports

# Streaming state never expires, so store it off-heap in RocksDB unless the session overrides this.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location, trigger interval and partition count for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available data and terminates, which suits scheduled jobs. ``partitions``
    overrides the session's shuffle partitions; the state partition count is fixed on first start.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, or resume it if the checkpoint exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        # A query copies the session settings on start, so they can be restored immediately.
        with _QUERY_START_LOCK:
            query_settings = {
                name: spark.conf.get(name, value)
                for name, value in _ROCKSDB_STATE_CONFIG.items()
            }
            if self.partitions:
                query_settings[SHUFFLE_PARTITIONS] = self.partitions
            with temporary_settings(spark, query_settings):
                return writer.start()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` per micro-batch. A crash may replay a batch."""
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self.start(stream_df.sparkSession, writer)


class Replay:
    """Replays stored data through a streaming job in batches, restarting the job for each.

    This backfills the job's tables and exercises checkpoint recovery. Create the job's input
    streams from this object, then pass the function that starts the job to :meth:`run`.
    """

    def __init__(self, spark: SparkSession, num_batches: int = 3) -> None:
        self.folder = scratch_folder(spark, "replay")
        self._spark = spark
        self._deliveries = num_batches
        self._inputs: list[tuple[str, str]] = []

    def shuffled(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Stream ``df`` out of time order. Rows with equal ``keys`` arrive in the same batch."""
        return self._stage(df, pmod(xxhash64(*keys), lit(self._deliveries)))

    def in_order(self, df: DataFrame, order_by: str) -> DataFrame:
        """Stream ``df`` by ascending ``order_by``, nulls first. Ties arrive in the same batch."""
        probabilities = [
            (index + 1) / self._deliveries for index in range(self._deliveries)
        ]
        sort_key = col(order_by).cast("double")
        upper_bounds = (
            df.agg(approx_quantiles(sort_key, probabilities, accuracy=100)).first()[0]
            or []
        )
        return self._stage(
            df, sum((flag(sort_key > bound) for bound in upper_bounds[:-1]), lit(0))
        )

    def exports(self, lines_df: DataFrame) -> DataFrame:
        """Stream archived CSV exports without splitting any export across batches."""
        staging_dir, input_dir = self._new_input()
        restore_exports(lines_df, staging_dir)
        return stream_exports(self._spark, input_dir)

    def run(self, start_query: Callable[[StreamConfig], StreamingQuery]) -> None:
        """Move each batch into the input directories, then run the query until it terminates."""
        partitions = choose_partition_count(
            self._spark, files.size_in_bytes(self._spark, self.folder)
        )
        config = StreamConfig(f"{self.folder}/checkpoint", partitions=partitions)
        pending = {
            staging_dir: files.list_subfolders(self._spark, staging_dir)
            for staging_dir, _ in self._inputs
        }
        for batch_index in range(self._deliveries):
            for staging_dir, input_dir in self._inputs:
                for name in pending[staging_dir][batch_index :: self._deliveries]:
                    files.move(
                        self._spark, f"{staging_dir}/{name}", f"{input_dir}/{name}"
                    )
            start_query(config).awaitTermination()

    def _stage(self, df: DataFrame, batch_index: Column) -> DataFrame:
        staging_dir, input_dir = self._new_input()
        padded_index = lpad(batch_index.cast("string"), len(str(self._deliveries)), "0")
        df.withColumn("delivery", padded_index).write.parquet(
            staging_dir, partitionBy="delivery"
        )
        return self._spark.readStream.schema(df.schema).parquet(
            input_dir, recursiveFileLookup=True
        )

    def _new_input(self) -> tuple[str, str]:
        base_dir = f"{self.folder}/input-{len(self._inputs)}"
        self._inputs.append((f"{base_dir}/waiting", f"{base_dir}/inbox"))
        files.make_folder(self._spark, f"{base_dir}/inbox")
        return self._inputs[-1]
