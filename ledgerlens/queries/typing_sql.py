"""Shared DuckDB SQL fragments for casting bronze string columns to typed transactions."""

from ledgerlens.schema import SILVER, TRANSACTION_COLUMNS

COLUMN_LIST = ", ".join(TRANSACTION_COLUMNS)
WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"

_NUMERIC_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "double": r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)",
}
_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in SILVER}


def parse_column_sql(name: str) -> str:
    """Return SQL that trims a string column or casts a numeric one, yielding null if invalid."""
    if _COLUMN_TYPES[name] == "string":
        return f"trim({name}, ' ')"
    pattern = f"^{WHITESPACE_PATTERN}({_NUMERIC_PATTERNS[_COLUMN_TYPES[name]]}){WHITESPACE_PATTERN}$"
    return f"TRY_CAST(regexp_extract({name}, '{pattern}', 1) AS {_COLUMN_TYPES[name]})"


TYPED_COLUMN_LIST = ", ".join(
    f"{parse_column_sql(name)} AS {name}" for name in TRANSACTION_COLUMNS
)

CLEANED_BRONZE = f"SELECT DISTINCT {TYPED_COLUMN_LIST} FROM ledger_bronze"
NEW_TRANSACTIONS = f"({CLEANED_BRONZE}) EXCEPT SELECT {COLUMN_LIST} FROM ledger"
LEDGER_AND_NEW = f"SELECT * FROM ledger UNION ALL BY NAME ({NEW_TRANSACTIONS})"

LEDGER_MATCH_CONDITION = " AND ".join(
    f"ledger.{name} IS NOT DISTINCT FROM arrived.{name}" for name in TRANSACTION_COLUMNS
)
