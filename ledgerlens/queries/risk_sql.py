"""DuckDB SQL equivalents of the user-risk queries."""

RULE_RISK_FLAG = "if(txn_count > 20 AND avg_amount > 500, 1, 0)"


def user_features_sql(source: str) -> str:
    """Build SQL that aggregates a transaction table into per-sender features."""
    return f"""
    SELECT nameOrig AS user_id, count(*) AS txn_count, sum(amount) AS total_amount,
        avg(amount) AS avg_amount, sum(isFraud)::BIGINT AS fraud_count
    FROM {source} GROUP BY nameOrig
    """


def user_risk_sql(source: str) -> str:
    """Build SQL that derives the gold user-risk table from user features."""
    return f"""
    SELECT * EXCLUDE (total_amount), {RULE_RISK_FLAG} AS rule_risk_flag,
        if(fraud_count > 0, 1, 0) AS label
    FROM {source}
    """


USER_FEATURES = user_features_sql("ledger")
USER_RISK_MART = user_risk_sql("user_extract")

USER_RISK_CHECKS = f"""
WITH gold AS ({USER_RISK_MART})
SELECT *, violating_rows = 0 AS passed
FROM (
    SELECT 'not_null' AS check_name, 'user_id' AS column_name, count(*) AS rows_checked,
        count(*) FILTER (user_id IS NULL) AS violating_rows
    FROM gold
    UNION ALL
    SELECT 'accepted_values', 'rule_risk_flag', count(*),
        count(*) FILTER (rule_risk_flag NOT IN (0, 1))
    FROM gold
)
"""

USER_RISK_VIOLATIONS = f"""
SELECT *, 'not_null(user_id)' AS failed_checks FROM ({USER_RISK_MART}) WHERE user_id IS NULL
"""

USER_RISK_HISTORY = f"""
WITH sent AS (
    SELECT nameOrig AS user_id, trunc(step / 24)::INT AS day, amount FROM ledger
    WHERE nameOrig IS NOT NULL AND step IS NOT NULL
),
days AS (
    SELECT DISTINCT user_id, day, txn_count, {RULE_RISK_FLAG} AS rule_risk_flag
    FROM (
        SELECT user_id, day, count(*) OVER so_far AS txn_count,
            avg(amount) OVER so_far AS avg_amount
        FROM sent WINDOW so_far AS (PARTITION BY user_id ORDER BY day)
    )
),
starts AS (
    SELECT * FROM days
    QUALIFY rule_risk_flag <> lag(rule_risk_flag, 1, -1) OVER (PARTITION BY user_id ORDER BY day)
)
SELECT user_id, day AS from_day, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS to_day,
    rule_risk_flag, txn_count AS txn_count_at_start
FROM starts
"""

RISK_RULE_SWEEP = " UNION ALL ".join(f"""
    SELECT {min_txns} AS min_txns, {min_avg} AS min_avg,
        count(*) FILTER (flagged AND guilty) AS tp,
        count(*) FILTER (flagged AND NOT guilty) AS fp,
        count(*) FILTER (NOT flagged AND guilty) AS fn,
        count(*) FILTER (NOT flagged AND NOT guilty) AS tn,
        tp / greatest(tp + fp, 1) AS rule_precision,
        tp / greatest(tp + fn, 1) AS rule_recall
    FROM (
        SELECT coalesce(fraud_count > 0, false) AS guilty,
            coalesce(txn_count > {min_txns} AND avg_amount > {min_avg}, false) AS flagged
        FROM user_extract
    )
    """ for min_txns in (10, 20, 40) for min_avg in (250, 500, 1000))
