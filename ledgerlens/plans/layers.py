"""Full-refresh jobs that rebuild a layer from its upstream layer and return the written output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cleaning, features, risk
from ledgerlens.schema import TRANSACTION_COLUMNS
from ledgerlens.sources.exports import read_exports
from ledgerlens.sources.layers import read_layer, write_layer


def build_bronze(spark: SparkSession, source: str, bronze: str) -> DataFrame:
    """Ingest the CSV exports at ``source`` as raw strings and add the ingest time."""
    return write_layer(cleaning.add_ingest_time(read_exports(spark, source)), bronze)


def build_silver(
    spark: SparkSession, bronze: str, silver: str, strict: bool = False
) -> DataFrame:
    """Cast, trim and deduplicate bronze. With ``strict``, an unparseable number fails the job."""
    raw_df = read_layer(spark, bronze, TRANSACTION_COLUMNS)
    return write_layer(cleaning.clean(raw_df, strict), silver)


def build_silver_with_quarantine(
    spark: SparkSession, bronze: str, silver: str, quarantine: str
) -> DataFrame:
    """Build silver from fully parseable rows; quarantine and return the rest with reasons."""
    valid_df, invalid_df = cleaning.split_unparseable(
        read_layer(spark, bronze, TRANSACTION_COLUMNS)
    )
    write_layer(cleaning.clean(valid_df), silver)
    return write_layer(invalid_df, quarantine)


def build_features(spark: SparkSession, silver: str, target: str) -> DataFrame:
    """Build transaction features for the transfers and cash-outs in silver."""
    transactions = read_layer(spark, silver, TRANSACTION_COLUMNS)
    return write_layer(features.build_transaction_features(transactions), target)


def build_user_features(spark: SparkSession, silver: str, target: str) -> DataFrame:
    """Aggregate silver by sender to produce the risk mart's input."""
    return write_layer(
        risk.compute_user_features(read_layer(spark, silver, TRANSACTION_COLUMNS)),
        target,
    )
