"""Parquet layers (bronze, silver, features, gold), each fully overwritten on write."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import require_columns
from ledgerlens.sources import files


def read_layer(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet file, directory or glob, raising on an incomplete write or missing columns."""
    if (
        files.exists(spark, f"{path}/_temporary")
        and files.get_completion_time(spark, path) is None
    ):
        raise OSError(f"{path} is half-written; run the job that builds it again")
    return require_columns(spark.read.parquet(path), required_columns)


def write_layer(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the layer at ``path`` and read it back."""
    df.write.parquet(
        files.require_safe_to_overwrite(df.sparkSession, path), mode="overwrite"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite the external table ``name`` at ``path`` and return it from the catalog."""
    location = files.qualify_path(
        df.sparkSession, files.require_safe_to_overwrite(df.sparkSession, path)
    )
    df.write.saveAsTable(name, format="parquet", mode="overwrite", path=location)
    return df.sparkSession.table(name)
