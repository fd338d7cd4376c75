"""DuckDB reference SQL that computes the expected results of incremental updates as full rebuilds."""

from ledgerlens.queries.evaluation_sql import EVALUATE_PREDICTIONS, LATEST_VERDICTS
from ledgerlens.queries.features_sql import (
    LEDGER_ROWS_FIRST,
    RISKY_TYPE_FILTER,
    features_sql,
    fill_missing_sql,
    velocity_sql,
)
from ledgerlens.queries.risk_sql import (
    RULE_RISK_FLAG,
    USER_FEATURES,
    user_features_sql,
    user_risk_sql,
)
from ledgerlens.queries.typing_sql import (
    LEDGER_AND_NEW,
    LEDGER_MATCH_CONDITION,
    TYPED_COLUMN_LIST,
    COLUMN_LIST,
)

MERGE_BRONZE_INTO_SILVER = f"""
SELECT * FROM ledger
UNION ALL BY NAME
SELECT {COLUMN_LIST}, min(ingest_time) AS first_ingest_time
FROM (SELECT {TYPED_COLUMN_LIST}, ingest_time FROM ledger_bronze) AS arrived
WHERE NOT EXISTS (SELECT 1 FROM ledger WHERE {LEDGER_MATCH_CONDITION})
GROUP BY ALL
"""

APPLY_FRAUD_VERDICTS = f"""
SELECT ledger.* REPLACE (coalesce(won.isFraud, ledger.isFraud) AS isFraud),
    ledger.isFraud AS booked_isFraud, verdict_id
FROM ledger LEFT JOIN ({LATEST_VERDICTS}) AS won USING (txn_id)
"""

UPSERT_USER_FEATURES = f"""
WITH opening AS (
    SELECT * FROM (
        SELECT user_id, {fill_missing_sql("txn_count", "total_amount", "fraud_count")}, 'kept' AS alone
        FROM user_extract
    )
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY txn_count DESC, total_amount DESC, fraud_count DESC
    ) = 1
),
merged AS (
    SELECT user_id, sum(txn_count)::BIGINT AS txn_count,
        coalesce(sum(total_amount), 0) AS total_amount,
        coalesce(sum(fraud_count), 0)::BIGINT AS fraud_count,
        if(count(*) = 2, 'updated', min(alone)) AS merge_action
    FROM (FROM opening UNION ALL BY NAME SELECT *, 'inserted' AS alone FROM ({USER_FEATURES}))
    WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, txn_count, total_amount, total_amount / nullif(txn_count, 0) AS avg_amount,
    fraud_count, {RULE_RISK_FLAG} AS rule_risk_flag, merge_action
FROM merged
"""

REFRESH_LATE_VELOCITY = f"""
SELECT txn_id, old_count_24h, dest_tx_count_1h, {fill_missing_sql("dest_amount_sum_1h")},
    dest_tx_count_24h, {fill_missing_sql("dest_amount_sum_24h")}
FROM (
    SELECT txn_id, {velocity_sql("nameDest", "dest", 1)}, {velocity_sql("nameDest", "dest", 24)},
        count(txn_id) OVER (
            PARTITION BY nameDest ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING
        ) AS old_count_24h
    FROM ({LEDGER_AND_NEW}) WHERE {RISKY_TYPE_FILTER} AND step IS NOT NULL
)
WHERE txn_id IS NOT NULL AND old_count_24h < dest_tx_count_24h
"""

BACKFILL_DAILY_TYPE_STATS = f"""
SELECT day, type, count(*) AS total_count, sum(isFraud)::BIGINT AS fraud_count,
    avg(amount) AS mean_amount, bool_or(touched) AS rewritten
FROM (
    SELECT *, trunc(step / 24)::INT AS day,
        bool_or(txn_id IS NULL) OVER (PARTITION BY day) AS touched
    FROM ({LEDGER_AND_NEW})
)
GROUP BY day, type
"""

APPEND_METRIC_LOG = f"""
SELECT (SELECT coalesce(max(run_id), 0) FROM metric_log) + row_number() OVER (ORDER BY model_name)
    AS run_id, *
FROM ({EVALUATE_PREDICTIONS})
UNION ALL BY NAME
SELECT * FROM metric_log
"""

MAINTAIN_ALL_LAYERS = f"""
WITH silver AS (
    SELECT merged.* REPLACE (coalesce(won.isFraud, merged.isFraud) AS isFraud)
    FROM ({LEDGER_AND_NEW}) AS merged LEFT JOIN ({LATEST_VERDICTS}) AS won USING (txn_id)
)
SELECT features.*, txn_count AS sender_txn_count, rule_risk_flag AS sender_risk_flag,
    label AS sender_label
FROM ({features_sql("silver", LEDGER_ROWS_FIRST)}) AS features
    JOIN ({user_risk_sql(f"({user_features_sql("silver")})")})
    ON user_id IS NOT DISTINCT FROM nameOrig
"""

_PROFILED_COLUMNS = "step amount oldbalanceOrg newbalanceOrig oldbalanceDest newbalanceDest isFraud".split()

PROFILE_AFTER_LOADS = f"""
WITH cells AS (
    SELECT ingest_time, isFraud, unnest({_PROFILED_COLUMNS}) AS feature,
        unnest([{", ".join(_PROFILED_COLUMNS)}]) AS value,
        {" AND ".join(f"isfinite({name})" for name in _PROFILED_COLUMNS)} AS used
    FROM ({MERGE_BRONZE_INTO_SILVER}) JOIN (SELECT DISTINCT ingest_time FROM ledger_bronze)
        ON first_ingest_time IS NULL OR first_ingest_time <= ingest_time
),
figures AS (
    SELECT ingest_time, feature, count(*) AS total_rows, count(*) - count(value) AS null_count,
        count(*) FILTER (used) AS used_rows, avg(if(used, value, NULL)) AS mean_value,
        stddev_samp(if(used, value, NULL)) AS std_dev,
        if(feature = 'isFraud', 1, coalesce(corr(if(used, value, NULL), isFraud), 'NaN'))
            AS correlation
    FROM cells GROUP BY ingest_time, feature
)
SELECT *, (row_number() OVER (
    PARTITION BY ingest_time ORDER BY isnan(correlation), correlation DESC, feature
))::INT AS correlation_rank
FROM figures
"""
