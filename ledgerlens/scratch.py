"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StructType,
    TimestampType,
)

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_BYTES_PER_FIELD = 8


def _is_fixed_width(data_type: DataType) -> bool:
    return isinstance(data_type, NumericType | BooleanType | TimestampType)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with lazily computed size statistics."""

    frame: DataFrame
    part_of: MaterializedFrame | None = None

    @property
    def rows(self) -> int:
        """The row count; an upper bound for a subset created by :meth:`part`."""
        return self._size[0]

    @property
    def bytes(self) -> int:
        """The uncompressed size in bytes; an upper bound for a subset created by :meth:`part`."""
        return self._size[1]

    def part(self, df: DataFrame) -> MaterializedFrame:
        """Wrap a subset of this frame's rows or columns, possibly renamed, reusing its size."""
        return MaterializedFrame(df, self)

    @cached_property
    def _size(self) -> tuple[int, int]:
        if self.part_of:
            return self.part_of._size
        variable_width_columns = (
            field.name
            for field in self.frame.schema
            if not _is_fixed_width(field.dataType)
        )
        size_exprs = (
            f"coalesce(sum(octet_length(string(`{name}`))), 0)"
            for name in variable_width_columns
        )
        row_count, *text_bytes = self.frame.selectExpr("count(*)", *size_exprs).first()
        return row_count, row_count * _BYTES_PER_FIELD * (
            len(self.frame.columns) + 1
        ) + sum(text_bytes)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which is also made the checkpoint folder.

    Where the setting is absent, a session on one machine gets a temporary folder. On a cluster
    that would be a different folder on every machine, so there it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="ledgerlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_prefix() -> str:
    """Return a unique prefix for table and view names."""
    return f"run_{uuid.uuid4().hex}_"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> MaterializedFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return MaterializedFrame(df.checkpoint())


def stash(df: DataFrame) -> MaterializedFrame:
    """Materialize ``df`` and truncate its lineage by writing it to Parquet and reading it back.

    Prefer this to :func:`checkpoint` when later reads prune columns, and for iterative self-joins:
    a checkpoint inherits its plan's size estimate, which each iteration would square.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "stash")
    df.write.parquet(path)
    return MaterializedFrame(spark.read.schema(df.schema).parquet(path))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local values, such as coefficients, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
