"""DuckDB SQL equivalents of the ingestion and cleaning queries."""

from ledgerlens.queries.features_sql import features_sql
from ledgerlens.queries.risk_sql import user_features_sql, user_risk_sql
from ledgerlens.queries.typing_sql import (
    WHITESPACE_PATTERN,
    CLEANED_BRONZE,
    TYPED_COLUMN_LIST,
    parse_column_sql,
)
from ledgerlens.schema import TRANSACTION_COLUMNS

LINE_FIELDS = """regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)"""

_FIELDS_BY_POSITION = ", ".join(
    rf"""nullif(regexp_replace(fields[{position}], '^"(.*)"$', '\1'), '') AS {name}"""
    for position, name in enumerate(TRANSACTION_COLUMNS, 1)
)

EXPORTED_ROWS = f"""
SELECT {_FIELDS_BY_POSITION}, file_name
FROM (
    SELECT file_name, {LINE_FIELDS} AS fields FROM ledger_lines
    WHERE line_no <> 1 AND NOT regexp_full_match(line_text, '{WHITESPACE_PATTERN}')
)
"""

CLEAN_SILVER = CLEANED_BRONZE

_PARSE_FAILURE_EXPRS = ", ".join(
    f"CASE WHEN {name} IS NOT NULL AND {parse_column_sql(name)} IS NULL THEN '{name}' END"
    for name in TRANSACTION_COLUMNS
)

QUARANTINE_BAD_ROWS = f"""
SELECT * FROM (SELECT *, concat_ws(',', {_PARSE_FAILURE_EXPRS}) AS bad_columns FROM ledger_bronze)
WHERE bad_columns <> ''
"""

EXPORTED_SILVER = f"SELECT DISTINCT {TYPED_COLUMN_LIST} FROM ({EXPORTED_ROWS})"

FILES_TO_FEATURES = features_sql(
    f"({EXPORTED_SILVER})", tie_break=TRANSACTION_COLUMNS[1:], ids=()
)

FILES_TO_USER_RISK = user_risk_sql(f"({user_features_sql(f'({EXPORTED_SILVER})')})")
