"""DuckDB SQL equivalents of the exact profiling reports."""

from collections.abc import Sequence

from ledgerlens.schema import SILVER, TRANSACTION_COLUMNS

GENERAL_STATS = """
SELECT count(*) AS total_rows, sum(isFraud)::BIGINT AS fraud_rows,
    round(100 * sum(isFraud) / count(*), 3)::VARCHAR || ' %' AS fraud_rate_percentage,
    round(avg(amount)::DECIMAL(38, 10), 3)::DOUBLE AS avg_amount,
    min(amount) AS min_amount, max(amount) AS max_amount,
    round(stddev_samp(amount), 3) AS std_amount
FROM ledger
"""

TYPE_STATS = """
SELECT type, count(*) AS total_count, sum(isFraud)::BIGINT AS fraud_count,
    avg(amount) AS mean_amount
FROM ledger GROUP BY type
"""

EXACT_VALUE_BEHAVIOR_STATS = """
SELECT isFraud, count(*) AS count, min(amount) AS min_amount,
    quantile_disc(amount, 0.25) AS q1_25pct, quantile_disc(amount, 0.5) AS median_50pct,
    quantile_disc(amount, 0.75) AS q3_75pct, max(amount) AS max_amount,
    avg(amount) AS mean_amount, stddev_samp(amount) AS std_dev
FROM ledger GROUP BY isFraud
"""

FRAUD_BY_HOUR = """
SELECT step % 24 AS hour_of_day, count(*) AS fraud_count,
    round(sum(amount), 2) AS total_fraud_amount,
    round(avg(amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_fraud_amount
FROM ledger WHERE isFraud = 1 GROUP BY ALL
"""

FRAUD_BY_DAY = """
SELECT trunc(step / 24)::INT % 7 AS day_of_week, count(*) AS fraud_count,
    round(sum(amount), 2) AS total_fraud_amount
FROM ledger WHERE isFraud = 1 GROUP BY ALL
"""

FRAUD_BY_STEP = """
SELECT step, count(*) AS fraud_count, sum(amount) AS total_fraud_amount,
    avg(amount) AS avg_fraud_amount
FROM ledger WHERE isFraud = 1 GROUP BY step
"""

_NULL_COUNTS = (
    f"count(*) - count(ledger.{name}) AS {name}" for name in TRANSACTION_COLUMNS
)
NULL_METRICS = f"SELECT {', '.join(_NULL_COUNTS)} FROM ledger"

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
        count(DISTINCT {field.name}) AS distinct_count,
        count(*) FILTER ({field.name} IS NULL) AS null_count
    FROM ledger
    """ for field in SILVER)


def correlations_sql(
    source: str, columns: Sequence[str], target_columns: Sequence[str]
) -> str:
    """Build Pearson correlation SQL for each column-target pair, excluding rows with nulls."""
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    pairs_sql = " UNION ALL ".join(f"""
        SELECT '{column}' AS feature_1, '{target}' AS feature_2,
            if({column == target}, 1, coalesce(corr({column}, {target}), 'NaN')) AS correlation
        FROM complete
        """ for column in columns for target in target_columns)
    return f"WITH complete AS MATERIALIZED (SELECT * FROM {source} WHERE {not_null}) {pairs_sql}"


MEASURE_COLUMNS = (
    "step",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
)
CORRELATION_MATRIX = correlations_sql("ledger", MEASURE_COLUMNS, MEASURE_COLUMNS)
TARGET_CORRELATIONS = f"""
SELECT feature_1 AS feature, correlation FROM ({CORRELATION_MATRIX}) WHERE feature_2 = 'isFraud'
"""
