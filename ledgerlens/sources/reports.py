"""Small human-readable outputs: single-file CSV reports with headers, and JSON summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources import files

# Spark's defaults would trim whitespace and read empty strings back as null.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"}


def write_report(report: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``report`` as a single CSV file, preserving row order, and read the directory back.

    A single task writes the file, so use this for small aggregates rather than full layers.
    """
    writer = report.coalesce(1).write.options(
        **files.isolated_staging_options(), **_WRITE_OPTIONS
    )
    writer.csv(files.require_safe_to_overwrite(report.sparkSession, path), mode=mode)
    return read_report(report.sparkSession, path, report.schema)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory of CSV files written by :func:`write_report`."""
    return spark.read.csv(path, schema=schema, **_READ_OPTIONS)


def write_summary(summary: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``summary`` in JSON Lines format and read it back."""
    output_path = files.require_safe_to_overwrite(summary.sparkSession, path)
    summary.coalesce(1).write.json(
        output_path, mode="overwrite", ignoreNullFields=False
    )
    return summary.sparkSession.read.json(path, schema=summary.schema)
