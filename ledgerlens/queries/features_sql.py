"""DuckDB reference SQL for the feature queries, using simple windows partitioned by account."""

from collections.abc import Sequence

from ledgerlens.queries.typing_sql import LEDGER_AND_NEW
from ledgerlens.schema import TRANSACTION_COLUMNS

RISKY_TYPE_FILTER = "type IN ('CASH_OUT', 'TRANSFER')"

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_SENDER_RESIDUAL = "(oldbalanceOrg - amount) - newbalanceOrig"
_RECEIVER_RESIDUAL = "(oldbalanceDest + amount) - newbalanceDest"

_ROW_LEVEL_EXPRS = f"""
    {_SENDER_RESIDUAL} AS errorBalanceOrig,
    {_RECEIVER_RESIDUAL} AS errorBalanceDest,
    if({_SENDER_RESIDUAL} <> 0, 1, 0) AS is_errorBalanceOrig,
    if({_RECEIVER_RESIDUAL} <> 0, 1, 0) AS is_errorBalanceDest,
    if(type = 'TRANSFER', 1, 0) AS is_transfer,
    if(type = 'CASH_OUT', 1, 0) AS is_cash_out,
    step % 24 AS hour_of_day,
    trunc(step / 24)::INT % 7 AS day_of_week,
    if(amount = oldbalanceOrg, 1, 0) AS is_all_orig_balance,
    if(oldbalanceDest = 0, 1, 0) AS is_dest_zero_init,
    if(oldbalanceOrg = 0, 1, 0) AS is_org_zero_init
"""


def _window_spec_sql(account_col: str, tie_break: Sequence[str]) -> str:
    order_by = ", ".join(f"{name} NULLS FIRST" for name in ("step", *tie_break))
    return f"PARTITION BY {account_col} ORDER BY {order_by}"


def _recency_sql(
    account_col: str, prefix: str, tie_break: Sequence[str] = ("txn_id",)
) -> str:
    prev_step = f"lag(step) OVER ({_window_spec_sql(account_col, tie_break)})"
    return (
        f"{prev_step} AS {prefix}_prev_step, step - {prev_step} AS {prefix}_delta_step"
    )


def _history_sql(
    account_col: str, prefix: str, tie_break: Sequence[str] = ("txn_id",)
) -> str:
    window = (
        f"OVER ({_window_spec_sql(account_col, tie_break)} {_PRECEDING_ROWS_FRAME})"
    )
    return f"""
    count(*) {window} AS {prefix}_count_past,
    coalesce(sum(amount) {window}, 0) AS {prefix}_sum_amount_past,
    coalesce(sum(isFraud) {window}, 0)::BIGINT AS {prefix}_hist_fraud
    """


def velocity_sql(account_col: str, prefix: str, hours: int) -> str:
    """Build SELECT expressions for an account's count and amount over the previous ``hours``."""
    window = f"OVER ({_window_spec_sql(account_col, ())} RANGE BETWEEN {hours} PRECEDING AND 1 PRECEDING)"
    return f"""
    count(*) {window} AS {prefix}_tx_count_{hours}h,
    coalesce(sum(amount) {window}, 0) AS {prefix}_amount_sum_{hours}h
    """


def fill_missing_sql(*columns: str) -> str:
    """Build SELECT expressions that replace null and NaN with 0."""
    return ", ".join(
        f"if({name} IS NULL OR isnan({name}), 0, {name}) AS {name}" for name in columns
    )


def features_sql(
    source: str,
    tie_break: Sequence[str] = ("txn_id",),
    ids: Sequence[str] = ("txn_id",),
) -> str:
    """Build the feature layer query for a transaction table, passing through the ``ids`` columns."""
    return f"""
    SELECT {", ".join([*ids, fill_missing_sql("step")])}, type, {fill_missing_sql("amount")},
        nameOrig, {fill_missing_sql("oldbalanceOrg", "newbalanceOrig")},
        nameDest, {fill_missing_sql("oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud")},
        {fill_missing_sql("errorBalanceOrig", "errorBalanceDest")}, is_errorBalanceOrig, is_errorBalanceDest,
        is_transfer, is_cash_out, {fill_missing_sql("hour_of_day", "day_of_week")},
        {fill_missing_sql("orig_prev_step")}, coalesce(orig_delta_step, -1) AS orig_delta_step,
        {fill_missing_sql("dest_prev_step")}, coalesce(dest_delta_step, -1) AS dest_delta_step,
        dest_count_past, {fill_missing_sql("dest_sum_amount_past")}, dest_hist_fraud,
        dest_tx_count_1h, {fill_missing_sql("dest_amount_sum_1h")},
        dest_tx_count_24h, {fill_missing_sql("dest_amount_sum_24h")},
        is_all_orig_balance, is_dest_zero_init, is_org_zero_init
    FROM (
        SELECT *, {_ROW_LEVEL_EXPRS},
            {_recency_sql("nameOrig", "orig", tie_break)},
            {_recency_sql("nameDest", "dest", tie_break)},
            {_history_sql("nameDest", "dest", tie_break)},
            {velocity_sql("nameDest", "dest", 1)},
            {velocity_sql("nameDest", "dest", 24)}
        FROM {source} WHERE {RISKY_TYPE_FILTER}
    )
    """


def _feature_query_sql(account_col: str, *exprs: str) -> str:
    return f"SELECT txn_id, {account_col}, step, {', '.join(exprs)} FROM ledger WHERE {RISKY_TYPE_FILTER}"


TRANSACTION_FEATURES = features_sql("ledger")
ROW_LEVEL_FEATURES = (
    f"SELECT txn_id, {_ROW_LEVEL_EXPRS} FROM ledger WHERE {RISKY_TYPE_FILTER}"
)
SENDER_RECENCY = _feature_query_sql("nameOrig", _recency_sql("nameOrig", "orig"))
RECEIVER_RECENCY = _feature_query_sql("nameDest", _recency_sql("nameDest", "dest"))
SENDER_HISTORY = _feature_query_sql("nameOrig", _history_sql("nameOrig", "orig"))
RECEIVER_HISTORY = _feature_query_sql("nameDest", _history_sql("nameDest", "dest"))
SENDER_VELOCITY_24H = _feature_query_sql(
    "nameOrig", velocity_sql("nameOrig", "orig", 24)
)
RECEIVER_VELOCITY = _feature_query_sql(
    "nameDest",
    velocity_sql("nameDest", "dest", 1),
    velocity_sql("nameDest", "dest", 24),
)

LEDGER_ROWS_FIRST = ("txn_id IS NULL", "txn_id", *TRANSACTION_COLUMNS[1:])
NEW_LOAD_FEATURES = f"""
SELECT * EXCLUDE (txn_id) FROM ({features_sql(f"({LEDGER_AND_NEW})", LEDGER_ROWS_FIRST)})
WHERE txn_id IS NULL
"""

RECEIVER_KNOWN_FRAUD = f"""
WITH booked AS (SELECT txn_id, nameDest, step FROM ledger WHERE {RISKY_TYPE_FILTER}),
standing AS (
    SELECT booked.nameDest, booked.step, verdict.decided_step, verdict.isFraud,
        lead(decided_step) OVER (PARTITION BY txn_id ORDER BY decided_step, verdict_id) AS until
    FROM (
        SELECT DISTINCT verdict_id, txn_id, decided_step, isFraud FROM fraud_verdicts
        WHERE isFraud IS NOT NULL AND decided_step IS NOT NULL
    ) AS verdict JOIN booked USING (txn_id)
)
SELECT booked.txn_id, booked.nameDest, booked.step, count(standing.isFraud) AS dest_known_fraud
FROM booked LEFT JOIN standing
    ON standing.nameDest IS NOT DISTINCT FROM booked.nameDest AND standing.isFraud = 1
    AND standing.step < booked.step AND standing.decided_step < booked.step
    AND coalesce(standing.until, 2147483647) >= booked.step
GROUP BY ALL
"""

PAYEE_HISTORY = f"""
WITH paid AS (FROM ledger WHERE {RISKY_TYPE_FILTER} AND step IS NOT NULL AND nameOrig <> '' AND nameDest <> '')
SELECT own.txn_id, if(count(past.txn_id) = 0, 1, 0) AS is_new_payee,
    count(past.txn_id) AS payee_count_past, coalesce(sum(past.amount), 0) AS payee_amount_past,
    min(own.step::BIGINT - past.step) AS hours_since_payee
FROM paid AS own LEFT JOIN paid AS past
    ON own.nameOrig = past.nameOrig AND own.nameDest = past.nameDest
    AND (past.step, past.txn_id) < (own.step, own.txn_id)
GROUP BY own.txn_id
"""
