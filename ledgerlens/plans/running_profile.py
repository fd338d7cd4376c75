"""A silver table and its profile history, updated incrementally from per-load statistical moments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from ledgerlens.operators.cleaning import conform_to_schema
from ledgerlens.operators.correlation import EXCLUDED_COLUMNS
from ledgerlens.operators.days import collect_distinct_days
from ledgerlens.operators.moments import (
    moment_schema,
    compute_moments,
    profile_from_moments,
)
from ledgerlens.plans import incremental, profiling
from ledgerlens.schema import TRANSACTION_COLUMNS, numeric_columns
from ledgerlens.sources.keyed_table import BatchFolders

# Sentinel ID that sorts the initial ledger before all other loads.
_LEDGER_LOAD_ID = -(2**63) + 1


def load_id_expr() -> Column:
    """Return a bronze row's sortable load ID: its ingest time in epoch microseconds."""
    return unix_micros("ingest_time")


def list_load_ids(bronze: DataFrame) -> list[int]:
    """Collect the load IDs, oldest first. The result grows with load count, not row count."""
    return sorted(row[0] for row in bronze.select(load_id_expr()).distinct().collect())


class IncrementalProfile:
    """Manages the ``silver``, ``moments``, ``history`` and ``reports`` folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        history_schema = StructType.fromDDL(
            "ingest_time timestamp, feature string, total_rows long, null_count long, "
            "used_rows long, mean_value double, std_dev double, correlation double, "
            "correlation_rank int"
        )
        self.silver = incremental.silver_table(spark, f"{root}/silver")
        self.history = BatchFolders(spark, f"{root}/history", history_schema)
        self._moments = BatchFolders(spark, f"{root}/moments", moment_schema())
        self._reports = f"{root}/reports"

    def start(self, ledger: DataFrame) -> None:
        """Initialize silver from the ledger. Full-ledger moments are computed only here."""
        incremental.init_silver_table(ledger, self.silver.path)
        self._measure(ledger, _LEDGER_LOAD_ID)

    def add_loads(self, bronze: DataFrame) -> None:
        """Merge each load in order and snapshot the profile, skipping loads already in the history.

        Each load's rows are read back from silver, so a failure after the merge loses no data.
        """
        for load_id in list_load_ids(bronze):
            if self.history.is_finished(load_id):
                continue
            ingest_time = timestamp_micros(lit(load_id))
            load_df = bronze.filter(col("ingest_time") == ingest_time)
            incremental.merge_loads(self.silver, load_df)
            affected_days_df = self.silver.read(
                collect_distinct_days(conform_to_schema(load_df))
            )
            self._measure(
                affected_days_df.filter(col("first_ingest_time") == ingest_time),
                load_id,
            )
            profile = profile_from_moments(self._moments.read(before=load_id + 1))
            self.history.write(profile.withColumn("ingest_time", ingest_time), load_id)

    def write_reports(self) -> DataFrame:
        """Rebuild the full reports and label correlation ranking from the current silver table."""
        return profiling.write_reports(self.silver.read(), self._reports)

    def _measure(self, df: DataFrame, load_id: int) -> None:
        columns = numeric_columns(df.select(*TRANSACTION_COLUMNS), EXCLUDED_COLUMNS)
        self._moments.write(compute_moments(df, columns), load_id)
