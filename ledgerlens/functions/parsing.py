"""Parse typed values from exported text, independently of Spark's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    replace,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

# Accepted formats, with optional surrounding ASCII whitespace. A plain Spark cast would also
# accept control characters, hexadecimal floats and type suffixes, and throw on every invalid value.
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_FLOAT_PATTERN = (
    r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity)\s*+\z"
)


def parse_column(col_name: str, data_type: DataType) -> Column:
    """Parse a column as ``data_type``. Strings are trimmed and unparseable values become null."""
    text = col(col_name).cast("string")
    if isinstance(data_type, StringType):
        return trim(text)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_FLOAT_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def is_unparseable(col_name: str, data_type: DataType) -> Column:
    """Return whether the value is non-null but :func:`parse_column` would convert it to null."""
    return col(col_name).isNotNull() & parse_column(col_name, data_type).isNull()


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only ASCII whitespace."""
    return line.rlike(r"\A\s*+\z")


def field_count(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside fully quoted fields."""
    without_quoted = regexp_replace(line, r'(?<![^,])"[^"]*+"(?![^,])', "")
    unquoted = when(line.contains('"'), without_quoted).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1
