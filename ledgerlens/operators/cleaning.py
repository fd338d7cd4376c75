"""Parse raw exports into typed, deduplicated transactions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    current_timestamp,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructType

from ledgerlens.functions.flags import is_fraud
from ledgerlens.functions.parsing import is_unparseable, parse_column
from ledgerlens.operators.days import collect_distinct_days, filter_by_days
from ledgerlens.operators.joins import prefilter
from ledgerlens.schema import LABEL, RISKY_TYPES, SILVER, TRANSACTION_COLUMNS
from ledgerlens.scratch import checkpoint


def add_ingest_time(raw: DataFrame, timestamp: datetime | None = None) -> DataFrame:
    """Add one ``ingest_time`` for the whole load: ``timestamp``, or the query execution time."""
    return raw.withColumn(
        "ingest_time", current_timestamp() if timestamp is None else lit(timestamp)
    )


def conform_to_schema(
    bronze: DataFrame,
    schema: StructType = SILVER,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Trim and cast the schema's columns and drop all others, except those in ``keep``.

    No rows are dropped: an unparseable number becomes null, or fails the job if ``strict`` is set.
    """
    columns = []
    for field in schema:
        value = parse_column(field.name, field.dataType)
        if strict:
            parse_error = raise_error(
                concat(lit(f"unreadable {field.name}: "), field.name)
            )
            value = when(
                is_unparseable(field.name, field.dataType), parse_error
            ).otherwise(value)
        columns.append(value.alias(field.name))
    return bronze.select(*columns, *keep)


def deduplicate(df: DataFrame, lowest: Sequence[str] = ()) -> DataFrame:
    """Remove duplicate rows, treating null as equal to null and NaN as equal to NaN.

    Columns in ``lowest``, such as an id or ingest time, are not compared and keep their minimum.
    """
    if not lowest:
        return df.distinct()
    dedup_keys = [name for name in df.columns if name not in lowest]
    min_exprs = [F.min(name).alias(name) for name in lowest]
    return df.groupBy(*dedup_keys).agg(*min_exprs).select(*df.columns)


def clean(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Convert bronze to silver, casting first so that differently formatted duplicates match."""
    return deduplicate(conform_to_schema(bronze, strict=strict))


def unparseable_columns(schema: StructType = SILVER) -> Column:
    """Return the comma-separated names of a bronze row's unparseable fields; empty if none."""
    names = [
        when(is_unparseable(field.name, field.dataType), field.name)
        for field in schema
        if not isinstance(field.dataType, StringType)
    ]
    return concat_ws(",", *names)


def split_unparseable(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bronze into fully parseable rows and invalid rows annotated with ``bad_columns``."""
    checked = bronze.withColumn("bad_columns", unparseable_columns())
    is_parseable = col("bad_columns") == ""
    return checked.filter(is_parseable).drop("bad_columns"), checked.filter(
        ~is_parseable
    )


def exclude_existing(
    incoming: DataFrame, existing: DataFrame, lowest: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct typed transactions in ``incoming`` that are not in ``existing``.

    A single aggregation replaces a distinct and an anti-join. Partial aggregation merges duplicates
    before the shuffle, so a heavily duplicated transaction on either side costs one row per task.
    """
    candidates = prefilter(
        existing.select(*TRANSACTION_COLUMNS), incoming, TRANSACTION_COLUMNS
    )
    combined = incoming.withColumn("_new", lit(True)).unionByName(
        candidates.withColumn("_new", lit(False)), allowMissingColumns=True
    )
    deduplicated = deduplicate(
        combined.select(*TRANSACTION_COLUMNS, *lowest, "_new"), [*lowest, "_new"]
    )
    return deduplicated.filter("_new").drop("_new")


def new_transactions(bronze: DataFrame, ledger: DataFrame) -> DataFrame:
    """Checkpoint and return the distinct cleaned ``bronze`` rows that are not in the ledger."""
    incoming = checkpoint(conform_to_schema(bronze)).frame
    return checkpoint(
        exclude_existing(
            incoming, filter_by_days(ledger, collect_distinct_days(incoming))
        )
    ).frame


def filter_types(df: DataFrame, types: Sequence[str] = RISKY_TYPES) -> DataFrame:
    """Keep the transactions whose type exactly matches one of ``types``."""
    return df.filter(col("type").isin(*types))


def filter_fraud(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep the rows labelled as fraud."""
    return df.filter(is_fraud(label))
