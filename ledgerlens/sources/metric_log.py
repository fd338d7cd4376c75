"""Append-only CSV log of model runs. Concurrent writers are not supported."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from ledgerlens.schema import METRIC_LOG
from ledgerlens.scratch import checkpoint, create_literal_df
from ledgerlens.sources import files
from ledgerlens.sources.reports import read_report, write_report


@dataclass(frozen=True)
class MetricLog:
    """A directory of CSV files with headers and one row per run: id, model name, eight metrics."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return all logged runs, or an empty DataFrame if nothing has been logged."""
        if not files.exists(self.spark, self.path):
            return create_literal_df(self.spark, [], METRIC_LOG.toDDL())
        return read_report(self.spark, self.path, METRIC_LOG)

    def last_run_id(self) -> int:
        """Return the highest run id, or 0 if the log is empty."""
        return self.read().agg(coalesce(F.max("run_id"), lit(0))).first()[0]

    def append(self, runs_df: DataFrame) -> None:
        """Append runs as a new file, skipping already logged ids so that retries are idempotent."""
        new_runs = checkpoint(
            runs_df.join(self.read(), "run_id", "left_anti").to(METRIC_LOG)
        )
        if new_runs.rows:
            write_report(new_runs.frame, self.path, mode="append")
