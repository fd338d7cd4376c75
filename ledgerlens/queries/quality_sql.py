"""DuckDB SQL equivalents of the data quality checks and audits."""

from ledgerlens.queries.evaluation_sql import LATEST_VERDICTS
from ledgerlens.queries.features_sql import RISKY_TYPE_FILTER
from ledgerlens.queries.layers_sql import LINE_FIELDS
from ledgerlens.queries.typing_sql import (
    WHITESPACE_PATTERN,
    LEDGER_MATCH_CONDITION,
    TYPED_COLUMN_LIST,
    COLUMN_LIST,
)
from ledgerlens.schema import EXPORT_HEADER

ACCEPTED_VALUE_VIOLATIONS = """
SELECT column_name, bad_value, count(*) AS row_count
FROM (
    SELECT 'type' AS column_name, type AS bad_value FROM ledger
    WHERE type NOT IN ('CASH_OUT', 'TRANSFER', 'CASH_IN', 'PAYMENT', 'DEBIT')
    UNION ALL
    SELECT 'isFraud', isFraud::VARCHAR FROM ledger WHERE isFraud NOT IN (0, 1)
    UNION ALL
    SELECT 'isFlaggedFraud', isFlaggedFraud::VARCHAR FROM ledger WHERE isFlaggedFraud NOT IN (0, 1)
)
GROUP BY ALL
"""

RAW_FILE_AUDIT = f"""
WITH lines AS (
    SELECT file_name, line_no = 1 AND line_text = '{EXPORT_HEADER}' AS heads_file,
        CASE WHEN line_no = 1 THEN NULL
            WHEN regexp_full_match(line_text, '{WHITESPACE_PATTERN}') THEN 'blank'
            WHEN line_text = '{EXPORT_HEADER}' THEN 'header'
            WHEN len({LINE_FIELDS}) < 11 THEN 'short'
            WHEN len({LINE_FIELDS}) > 11 THEN 'long'
            ELSE 'good' END AS shape
    FROM ledger_lines
)
SELECT file_name, bool_or(heads_file) AS header_ok,
    count(*) FILTER (shape = 'blank') AS blank_lines,
    count(*) FILTER (shape = 'header') AS header_lines,
    count(*) FILTER (shape = 'short') AS short_lines,
    count(*) FILTER (shape = 'long') AS long_lines,
    count(*) FILTER (shape = 'good') AS good_lines
FROM lines GROUP BY file_name
"""

BRONZE_LOAD_RECONCILIATION = f"""
WITH arrived AS (
    SELECT *, count(*) AS copies FROM (SELECT {TYPED_COLUMN_LIST}, ingest_time FROM ledger_bronze)
    GROUP BY ALL
),
judged AS (
    SELECT ingest_time, copies,
        CASE WHEN EXISTS (SELECT 1 FROM ledger WHERE {LEDGER_MATCH_CONDITION}) THEN 'booked'
            WHEN ingest_time > min(ingest_time) OVER (PARTITION BY {COLUMN_LIST}) THEN 'resent'
            WHEN step <= (SELECT max(step) FROM ledger) THEN 'late'
            ELSE 'fresh' END AS outcome
    FROM arrived
)
SELECT ingest_time, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeated_in_load,
    count(*) FILTER (outcome = 'booked') AS in_ledger,
    count(*) FILTER (outcome = 'resent') AS in_earlier_load,
    count(*) FILTER (outcome = 'late') AS late_rows,
    count(*) FILTER (outcome = 'fresh') AS fresh_rows
FROM judged GROUP BY ingest_time
"""

BALANCE_RESIDUAL_AUDIT = f"""
SELECT type, isFraud, side,
    count(*) FILTER (size IS NULL) AS unknown_rows,
    count(*) FILTER (size = 0) AS exact_rows,
    count(*) FILTER (size > 0 AND size <= 0.005) AS noise_rows,
    count(*) FILTER (size > 0.005) AS mismatch_rows,
    coalesce(sum(size) FILTER (size > 0.005), 0) AS mismatch_amount
FROM (
    SELECT type, isFraud, 'sender' AS side, abs((oldbalanceOrg - amount) - newbalanceOrig) AS size
    FROM ledger
    UNION ALL
    SELECT type, isFraud, 'receiver', abs((oldbalanceDest + amount) - newbalanceDest) FROM ledger
)
WHERE {RISKY_TYPE_FILTER} GROUP BY ALL
"""

BALANCE_CONTINUITY_BREAKS = """
WITH legs AS (
    SELECT txn_id, step, 'sender' AS side, nameOrig AS account, oldbalanceOrg AS old_balance,
        newbalanceOrig AS new_balance
    FROM ledger
    UNION ALL
    SELECT txn_id, step, 'receiver', nameDest, oldbalanceDest, newbalanceDest FROM ledger
)
SELECT txn_id, side, account, old_balance, lag(txn_id) OVER booked AS previous_txn_id,
    lag(new_balance) OVER booked AS previous_balance
FROM legs WHERE account IS NOT NULL AND step IS NOT NULL
WINDOW booked AS (PARTITION BY account ORDER BY step, txn_id, side DESC)
QUALIFY abs(old_balance - previous_balance) > 0.005
"""

DOUBLE_BOOKINGS = f"""
SELECT *, min(txn_id) OVER alike AS first_txn_id, count(*) OVER alike AS bookings
FROM ledger WINDOW alike AS (PARTITION BY {COLUMN_LIST})
QUALIFY txn_id <> first_txn_id
"""

LABEL_MATURITY = f"""
SELECT *, sum(frauds_found + frauds_cleared) OVER (ORDER BY delay_days)
    / nullif(sum(frauds_found + frauds_cleared) OVER (), 0) AS corrections_so_far
FROM (
    SELECT greatest(decided_step - step, 0) // 24 AS delay_days, count(*) AS verdicts,
        count(*) FILTER (won.isFraud = 1 AND ledger.isFraud IS DISTINCT FROM 1) AS frauds_found,
        count(*) FILTER (won.isFraud = 0 AND ledger.isFraud = 1) AS frauds_cleared
    FROM ledger JOIN ({LATEST_VERDICTS}) AS won USING (txn_id)
    WHERE step IS NOT NULL AND decided_step IS NOT NULL
    GROUP BY ALL
)
"""

_FIRST_ARRIVALS = f"""
SELECT {COLUMN_LIST}, min(ingest_time) AS ingest_time
FROM (
    SELECT {TYPED_COLUMN_LIST}, ingest_time FROM (FROM ledger_bronze UNION ALL FROM ledger_backlog)
) AS arrived
WHERE step IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ledger WHERE {LEDGER_MATCH_CONDITION})
GROUP BY ALL
"""

ARRIVAL_LATENESS = f"""
WITH arrivals AS ({_FIRST_ARRIVALS}),
delays AS (
    SELECT isFraud, greatest(
        (SELECT max(step) FROM arrivals WHERE ingest_time < own.ingest_time) - step::BIGINT, 0
    ) AS hours_late
    FROM arrivals AS own
)
SELECT hours_late, count(*) AS row_count, count(*) FILTER (isFraud = 1) AS fraud_count,
    (SELECT avg((hours_late > own.hours_late)::INT) FROM delays) AS share_later
FROM delays AS own GROUP BY hours_late
"""

VELOCITY_SERVING_SKEW = f"""
WITH inflows AS (
    SELECT row_number() OVER () AS id, nameDest, step, ingest_time
    FROM (({_FIRST_ARRIVALS}) UNION ALL BY NAME FROM ledger) WHERE {RISKY_TYPE_FILTER}
),
counts AS (
    SELECT own.id, own.ingest_time, count(past.id) AS final,
        count(*) FILTER (past.ingest_time > own.ingest_time) AS missed
    FROM inflows AS own LEFT JOIN inflows AS past ON past.nameDest IS NOT DISTINCT FROM own.nameDest
        AND own.step::BIGINT - past.step BETWEEN 1 AND 24
    WHERE own.ingest_time IS NOT NULL GROUP BY ALL
)
SELECT ingest_time, count(*) AS row_count, count(*) FILTER (missed > 0) AS stale_rows,
    avg(final - missed) AS mean_count_on_arrival, avg(final) AS mean_final_count
FROM counts GROUP BY ingest_time
"""
