"""DuckDB SQL equivalents of the exact model preparation steps."""

from ledgerlens.ml.prepare import MODEL_INPUTS
from ledgerlens.operators.features import FEATURE_COLUMNS, FLAG_COLUMNS
from ledgerlens.queries.features_sql import TRANSACTION_FEATURES
from ledgerlens.queries.reports_sql import MEASURE_COLUMNS, correlations_sql

SPLIT_FEATURES = f"""
WITH features AS MATERIALIZED ({TRANSACTION_FEATURES}),
steps AS (
    SELECT step FROM features QUALIFY 5 * count(*) OVER (ORDER BY step) >= 4 * count(*) OVER ()
)
SELECT *, if(step <= cutoff_step, 'train', 'test') AS split
FROM (SELECT *, (SELECT min(step) FROM steps) AS cutoff_step FROM features)
"""

TIME_SPLIT = f"SELECT txn_id, step, cutoff_step, split FROM ({SPLIT_FEATURES})"

CLASS_COUNTS = f"""
SELECT isFraud, count(*) AS count FROM ({SPLIT_FEATURES}) WHERE split = 'train' GROUP BY isFraud
"""

CLASS_WEIGHTS = f"""
SELECT txn_id, isFraud, split,
    if(split = 'train' AND isFraud = 1,
        greatest(sum(1 - isFraud) OVER own_set, 1) / sum(isFraud) OVER own_set, 1) AS weight
FROM ({SPLIT_FEATURES}) WINDOW own_set AS (PARTITION BY split)
"""

_LABEL_CORRELATIONS = correlations_sql(
    f"({TRANSACTION_FEATURES})", [*MEASURE_COLUMNS, *FEATURE_COLUMNS], ["isFraud"]
)
FEATURE_LABEL_CORRELATIONS = (
    f"SELECT feature_1 AS feature, correlation FROM ({_LABEL_CORRELATIONS})"
)

FEATURE_FLAG_LIFT = f"""
WITH features AS ({TRANSACTION_FEATURES})
SELECT flag_name, flag_value, count(*) AS row_count, sum(isFraud)::BIGINT AS fraud_count,
    avg(isFraud) AS fraud_rate,
    avg(isFraud) / (SELECT nullif(avg(isFraud), 0) FROM features) AS lift
FROM features UNPIVOT (flag_value FOR flag_name IN ({", ".join(FLAG_COLUMNS)}))
GROUP BY flag_name, flag_value
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT feature, value, (split = 'train')::INT AS in_train, (split = 'test')::INT AS in_test
    FROM ({SPLIT_FEATURES}) UNPIVOT (value FOR feature IN ({", ".join(MODEL_INPUTS)}))
),
gaps AS (
    SELECT *, sum(in_train) OVER rising / sum(in_train) OVER whole
        - sum(in_test) OVER rising / nullif(sum(in_test) OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, avg(value) FILTER (in_train = 1) AS train_mean,
    avg(value) FILTER (in_test = 1) AS test_mean, max(abs(gap)) AS ks_distance
FROM gaps GROUP BY feature
"""
