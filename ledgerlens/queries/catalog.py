"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.queries import (
    evaluation,
    features,
    incremental,
    investigation,
    layers,
    quality,
    reports,
    risk,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    layers,
    features,
    reports,
    quality,
    risk,
    incremental,
    training,
    evaluation,
    investigation,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
