"""Brute-force DuckDB SQL equivalents of the investigation queries."""

from ledgerlens.queries.evaluation_sql import LATEST_VERDICTS
from ledgerlens.queries.features_sql import RECEIVER_KNOWN_FRAUD, RISKY_TYPE_FILTER

RECEIVER_PEAK_BURSTS = f"""
WITH spans AS (
    SELECT nameDest, step AS peak_end_step, count(*) OVER span AS peak_count,
        coalesce(sum(amount) OVER span, 0) AS peak_amount,
        count(DISTINCT nameOrig) OVER span AS peak_senders,
        coalesce(sum(isFraud) OVER span, 0)::BIGINT AS peak_frauds,
        count(*) OVER (PARTITION BY nameDest) AS total_count
    FROM ledger WHERE {RISKY_TYPE_FILTER} AND nameDest IS NOT NULL AND step IS NOT NULL
    WINDOW span AS (PARTITION BY nameDest ORDER BY step RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY nameDest ORDER BY peak_count DESC, peak_end_step) = 1
"""

TRANSFER_CASHOUT_PAIRS = """
SELECT sent.txn_id AS transfer_id, cashed.txn_id AS cashout_id, sent.nameDest AS account,
    sent.amount, cashed.step - sent.step AS gap_steps,
    if(sent.isFraud = 1 OR cashed.isFraud = 1, 1, 0) AS any_fraud
FROM ledger AS sent JOIN ledger AS cashed
    ON sent.nameDest = cashed.nameOrig AND sent.amount = cashed.amount
    AND cashed.step::BIGINT - sent.step BETWEEN 0 AND 24
WHERE sent.type = 'TRANSFER' AND cashed.type = 'CASH_OUT'
QUALIFY row_number() OVER (PARTITION BY sent.txn_id ORDER BY cashed.step, cashed.txn_id) = 1
"""

PASS_THROUGH_ACCOUNTS = f"""
WITH moves AS (
    SELECT *, trunc(step / 24) AS day FROM ledger
    WHERE {RISKY_TYPE_FILTER} AND step IS NOT NULL AND amount > 0 AND nameOrig <> nameDest
        AND '' NOT IN (nameOrig, nameDest)
),
got AS (
    SELECT nameDest AS account, day, sum(amount) AS flow, count(*) FILTER (isFraud = 1) AS frauds
    FROM moves GROUP BY ALL
),
sent AS (
    SELECT nameOrig AS account, day, sum(amount) AS flow, count(*) FILTER (isFraud = 1) AS frauds
    FROM moves GROUP BY ALL
)
SELECT account, count(*) AS active_days, count(*) FILTER (balanced) AS pass_through_days,
    sum(passed) FILTER (balanced) AS passed_amount,
    (sum(frauds) FILTER (balanced))::BIGINT AS fraud_count
FROM (
    SELECT account, least(got.flow, sent.flow) AS passed, got.frauds + sent.frauds AS frauds,
        got.flow >= 0.9 * sent.flow AND sent.flow >= 0.9 * got.flow AS balanced
    FROM got FULL JOIN sent USING (account, day)
)
GROUP BY account HAVING pass_through_days > 0
"""

BLOCKLIST_BACKTEST = f"""
SELECT min_known_frauds, count(DISTINCT nameDest) AS blocked_receivers,
    count(*) FILTER (fraud) AS frauds_stopped,
    coalesce(sum(amount) FILTER (fraud), 0) AS fraud_amount,
    count(*) FILTER (NOT fraud) AS genuine_refused,
    coalesce(sum(amount) FILTER (NOT fraud), 0) AS genuine_amount
FROM (
    SELECT unnest([1, 2, 3, 5, 10]) AS min_known_frauds, dest_known_fraud, ledger.nameDest, amount,
        coalesce(won.isFraud, ledger.isFraud, 0) = 1 AS fraud
    FROM ledger JOIN ({RECEIVER_KNOWN_FRAUD}) USING (txn_id)
    LEFT JOIN ({LATEST_VERDICTS}) AS won USING (txn_id)
)
WHERE nameDest <> '' AND dest_known_fraud >= min_known_frauds GROUP BY ALL
"""

_TRANSFERS = """
SELECT txn_id, step, nameOrig AS source, nameDest AS target, amount, isFraud FROM ledger
WHERE type = 'TRANSFER' AND nameOrig <> '' AND nameDest <> ''
"""

FRAUD_RINGS = f"""
WITH RECURSIVE links AS ({_TRANSFERS} AND isFraud = 1),
edges AS (SELECT source, target FROM links UNION SELECT target, source FROM links),
reach (account, other) AS (
    SELECT source, source FROM edges
    UNION
    SELECT account, target FROM reach JOIN edges ON other = source
),
members AS (SELECT account, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY ALL),
rings AS (
    SELECT ring_id, count(*) AS ring_transfers, coalesce(sum(amount), 0) AS ring_amount
    FROM links JOIN members ON source = account GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
"""

TRACE_FRAUD_FUNDS = f"""
WITH RECURSIVE moves AS ({_TRANSFERS} AND step IS NOT NULL),
tainted (txn_id, account, step, depth) USING KEY (txn_id) AS (
    SELECT txn_id, target, step, 1 FROM moves WHERE isFraud = 1
    UNION ALL
    SELECT DISTINCT moves.txn_id, target, moves.step, depth + 1
    FROM tainted JOIN moves ON source = account AND moves.step >= tainted.step
    WHERE moves.txn_id NOT IN (SELECT txn_id FROM recurring.tainted)
)
SELECT account, min(depth) AS min_depth, min(step) AS first_step, count(*) AS tainted_transfers
FROM tainted GROUP BY account
"""

_PROPAGATION_CTES = ", ".join(f"""
    risk_{iteration + 1} AS (
        SELECT own.account, own.neighbour_count, own.label,
            0.5::DOUBLE * own.label + 0.5 * avg(other.risk) AS risk
        FROM risk_0 AS own JOIN edges ON own.account = source
        JOIN risk_{iteration} AS other ON other.account = target
        GROUP BY own.account, own.neighbour_count, own.label
    )
    """ for iteration in range(10))

ACCOUNT_RISK_PROPAGATION = f"""
WITH links AS ({_TRANSFERS} AND nameOrig <> nameDest),
edges AS MATERIALIZED (SELECT source, target FROM links UNION SELECT target, source FROM links),
risk_0 AS MATERIALIZED (
    SELECT *, label::DOUBLE AS risk FROM (
        SELECT source AS account, count(*) AS neighbour_count,
            if(source IN (SELECT nameOrig FROM ledger WHERE isFraud = 1), 1, 0) AS label
        FROM edges GROUP BY source
    )
),
{_PROPAGATION_CTES}
SELECT * FROM risk_10
"""
