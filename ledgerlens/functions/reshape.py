"""Unpivot columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that emits one row per record for every input row.

    Each record maps the same output column names to columns or literals. Selecting this from a
    single-row aggregate unpivots per-column statistics without collecting them to the driver.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
