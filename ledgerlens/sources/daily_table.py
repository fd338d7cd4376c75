"""Parquet tables partitioned by ledger day, for jobs that process a few days of a long history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerlens.functions.clock import day_number
from ledgerlens.operators.days import Days
from ledgerlens.scratch import scratch_folder, create_literal_df
from ledgerlens.sources import files

DAY = "day"

# Spark's placeholder for a null value in a partition directory name.
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"
# One numbered entry per partition overwrite, pointing to its staged data. Table scans ignore it.
_JOURNAL = "_replacements"
_ENTRY = "source string, bytes long"
_APPLIED = "_applied"


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by ``day``, which is derived from ``step`` if not in the schema."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``days`` without listing other partitions' files."""
        if self._pending():
            raise OSError(
                f"days of {self.path} are half-replaced; let its update finish or rerun"
            )
        partitions = [
            name
            for name in files.list_subfolders(self.spark, self.path)
            if name.startswith(DAY)
        ]
        if days is not None:
            requested = {f"{DAY}={_NO_DAY if day is None else day}" for day in days}
            partitions = [name for name in partitions if name in requested]
        if not partitions:
            return create_literal_df(self.spark, [], self.schema.toDDL())
        fields = [field for field in self.schema if field.name != DAY]
        reader = self.spark.read.schema(
            StructType([*fields, StructField(DAY, IntegerType())])
        )
        paths = (f"{self.path}/{name}" for name in partitions)
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table, even if it is half-replaced."""
        files.require_safe_to_overwrite(
            self.spark, self.path, also=[f"{DAY}=", _JOURNAL]
        )
        self._writer(rows).option("partitionOverwriteMode", "static").save(
            mode="overwrite"
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files, leaving existing files unchanged."""
        self.recover()
        self._writer(rows).save(mode="append", **files.isolated_staging_options())

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite only the day partitions present in ``rows``.

        ``rows`` may be derived from this table, as they are staged in the scratch directory first.
        If the overwrite from the staged data fails or is killed, reads raise an error until
        :meth:`recover` has reapplied it.
        """
        self.recover()
        staging_path = files.qualify_path(
            self.spark, scratch_folder(self.spark, "days")
        )
        rows.to(self.schema).write.parquet(staging_path)
        entry_df = create_literal_df(
            self.spark,
            [(staging_path, files.size_in_bytes(self.spark, staging_path))],
            _ENTRY,
        )
        entry_df.write.parquet(self._entry(self._last_number() + 1))
        self.recover()

    def recover(self) -> None:
        """Apply the pending partition overwrite, if any. Call only from the table's single writer.

        The overwrite is idempotent, so it is safe to retry after an interruption at any point.
        """
        if entry_path := self._pending():
            staging_path, expected_size = (
                self.spark.read.schema(_ENTRY).parquet(entry_path).first()
            )
            # Scratch files may expire individually, and applying incomplete data would lose rows.
            actual_size = files.exists(
                self.spark, staging_path
            ) and files.size_in_bytes(self.spark, staging_path)
            if actual_size != expected_size:
                raise OSError(
                    f"{staging_path} is no longer whole; restore it or rebuild {self.path}"
                )
            staged_df = self.spark.read.schema(self.schema).parquet(staging_path)
            self._writer(staged_df).option("partitionOverwriteMode", "dynamic").save(
                mode="overwrite"
            )
            files.make_folder(self.spark, f"{entry_path}/{_APPLIED}")

    def _pending(self) -> str | None:
        """Return the latest journal entry's path if it is fully written but not yet applied."""
        entry_path = self._entry(self._last_number())
        is_written = files.get_completion_time(self.spark, entry_path) is not None
        return (
            entry_path
            if is_written and not files.exists(self.spark, f"{entry_path}/{_APPLIED}")
            else None
        )

    def _last_number(self) -> int:
        return max(
            map(int, files.list_subfolders(self.spark, f"{self.path}/{_JOURNAL}")),
            default=0,
        )

    def _entry(self, entry_number: int) -> str:
        return f"{self.path}/{_JOURNAL}/{entry_number}"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        typed_df = rows.to(self.schema)
        with_day_df = (
            typed_df
            if DAY in self.schema.names
            else typed_df.withColumn(DAY, day_number())
        )
        # Rebalance to avoid small files and to split large day partitions across tasks.
        writer = with_day_df.hint("rebalance", DAY).write
        return writer.format("parquet").partitionBy(DAY).option("path", self.path)
