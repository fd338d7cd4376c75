"""DuckDB SQL for the expected results of the streaming queries after all input is processed."""

from ledgerlens.queries.evaluation_sql import LATEST_VERDICTS
from ledgerlens.queries.features_sql import (
    RISKY_TYPE_FILTER,
    features_sql,
    velocity_sql,
)
from ledgerlens.queries.layers_sql import CLEAN_SILVER
from ledgerlens.queries.risk_sql import USER_FEATURES, user_risk_sql
from ledgerlens.queries.typing_sql import LEDGER_AND_NEW

_TIMED_FEATURES = features_sql("(SELECT * FROM ledger WHERE step IS NOT NULL)")

STREAM_CLEAN_SILVER = CLEAN_SILVER

STREAM_RECEIVER_VELOCITY = f"""
SELECT nameDest, step, count(*) AS tx_count, sum(amount) AS amount_sum,
    min(dest_tx_count_1h) AS dest_tx_count_1h, min(dest_amount_sum_1h) AS dest_amount_sum_1h,
    min(dest_tx_count_24h) AS dest_tx_count_24h, min(dest_amount_sum_24h) AS dest_amount_sum_24h
FROM ({_TIMED_FEATURES}) GROUP BY nameDest, step
"""

STREAM_ACCOUNT_HISTORY = f"""
SELECT txn_id, orig_prev_step, orig_delta_step, dest_prev_step, dest_delta_step, dest_count_past,
    dest_sum_amount_past, dest_hist_fraud
FROM ({_TIMED_FEATURES})
"""

STREAM_USER_RISK = user_risk_sql(f"({USER_FEATURES})")

STREAM_FRAUD_MONITOR = """
SELECT end_step, type, count(*) AS total_count, count(*) FILTER (isFraud = 1) AS fraud_count,
    count(*) FILTER (isFlaggedFraud = 1) AS flagged_count,
    coalesce(sum(amount) FILTER (isFraud = 1), 0) AS total_fraud_amount
FROM (SELECT *, step + unnest(range(24)) AS end_step FROM ledger WHERE step IS NOT NULL)
GROUP BY end_step, type
"""

STREAM_ALERT_OUTCOMES = f"""
SELECT txn_id, model_name, score, verdict_id,
    CASE won.isFraud WHEN 1 THEN 'confirmed' WHEN 0 THEN 'dismissed' ELSE 'open' END AS status
FROM model_scores LEFT JOIN ({LATEST_VERDICTS}) AS won USING (txn_id)
WHERE score > 0.5
"""

# Provisional alerts still active at the end of the stream. Retractions depend on arrival order.
SUSPECT_INFLOWS = f"""
SELECT step, type, amount, nameOrig, nameDest, dest_tx_count_24h,
    dest_amount_sum_24h / nullif(dest_tx_count_24h, 0) AS usual_amount
FROM (
    SELECT *, {velocity_sql("nameDest", "dest", 24)} FROM ({LEDGER_AND_NEW})
    WHERE {RISKY_TYPE_FILTER} AND step IS NOT NULL
)
WHERE txn_id IS NULL AND NOT isnan(amount) AND amount >= 1000
    AND amount > 3 * coalesce(usual_amount, 0)
"""

STREAM_ALERT_CASES = """
WITH alerts AS (
    SELECT model_name, nameDest, scored.step, txn_id, score, amount,
        scored.step::BIGINT - lag(scored.step) OVER (
            PARTITION BY model_name, nameDest ORDER BY scored.step
        ) AS gap
    FROM model_scores AS scored JOIN ledger USING (txn_id)
    WHERE score > 0.5 AND scored.step IS NOT NULL AND nameDest <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 24) OVER (PARTITION BY model_name, nameDest ORDER BY step)
        AS number
    FROM alerts
)
SELECT model_name, nameDest, min(step) AS first_step, max(step) AS last_step,
    count(*) AS alert_count, coalesce(sum(amount), 0) AS total_amount,
    first(txn_id ORDER BY score DESC, txn_id) AS top_txn_id, max(score) AS top_score
FROM numbered GROUP BY model_name, nameDest, number
"""
