"""DuckDB reference SQL for the model evaluation queries."""

from ledgerlens.queries.risk_sql import RULE_RISK_FLAG

_VALID_SCORES = (
    "(SELECT * FROM model_scores WHERE score IS NOT NULL AND isFraud IS NOT NULL)"
)

LATEST_VERDICTS = """
SELECT txn_id, verdict_id, decided_step, isFraud FROM fraud_verdicts WHERE isFraud IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY txn_id ORDER BY decided_step DESC NULLS LAST, verdict_id DESC
) = 1
"""


def _confusion_and_auc_sql(source: str, keys: str) -> str:
    """Build SQL for confusion matrix counts and ROC AUC, using the Mann-Whitney rank sum."""
    return f"""
    SELECT {keys},
        count(*) FILTER (isFraud = 1 AND score > 0.5) AS tp,
        count(*) FILTER (isFraud = 0 AND score > 0.5) AS fp,
        count(*) FILTER (isFraud = 0 AND score <= 0.5) AS tn,
        count(*) FILTER (isFraud = 1 AND score <= 0.5) AS fn,
        (sum(mid_rank * isFraud) - (tp + fn) * (tp + fn + 1) / 2)
            / nullif((tp + fn) * (fp + tn), 0) AS area
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM {source} WINDOW by_score AS (PARTITION BY {keys} ORDER BY score)
    )
    GROUP BY {keys}
    """


_PER_MODEL_METRICS = _confusion_and_auc_sql(_VALID_SCORES, "model_name")

EVALUATE_PREDICTIONS = f"""
SELECT model_name, (tp + tn) / (tp + fp + tn + fn) AS Accuracy,
    tn / greatest(tn + fn, 1) AS Prec_Normal, tn / greatest(tn + fp, 1) AS Rec_Normal,
    tp / greatest(tp + fp, 1) AS Prec_Fraud, tp / greatest(tp + fn, 1) AS Rec_Fraud,
    (Rec_Normal + Rec_Fraud) / 2 AS Macro_Recall,
    (2 * tn / greatest(2 * tn + fp + fn, 1) * (tn + fp)
        + 2 * tp / greatest(2 * tp + fp + fn, 1) * (tp + fn)) / (tp + fp + tn + fn) AS F1_Score,
    area AS AUC
FROM ({_PER_MODEL_METRICS})
"""

CONFUSION_MATRIX = f"""
SELECT model_name, isFraud, if(score > 0.5, 1, 0) AS prediction, count(*) AS count
FROM {_VALID_SCORES} GROUP BY ALL
"""

CLASS_METRICS = f"""
SELECT model_name, label, support, predicted_rows,
    correct / greatest(predicted_rows, 1) AS class_precision,
    correct / greatest(support, 1) AS class_recall,
    2 * correct / greatest(support + predicted_rows, 1) AS class_f1
FROM (
    SELECT model_name, unnest([0, 1]) AS label, unnest([tn, tp]) AS correct,
        unnest([tn + fp, tp + fn]) AS support, unnest([tn + fn, tp + fp]) AS predicted_rows
    FROM ({_PER_MODEL_METRICS})
)
"""

THRESHOLD_CURVE = f"""
WITH points AS (
    SELECT DISTINCT model_name, score AS threshold,
        (sum(isFraud) OVER falling)::BIGINT AS tp, (sum(1 - isFraud) OVER falling)::BIGINT AS fp,
        sum(isFraud) OVER whole AS frauds, sum(1 - isFraud) OVER whole AS normals
    FROM {_VALID_SCORES}
    WINDOW whole AS (PARTITION BY model_name),
        falling AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, threshold, tp, fp, tp / (tp + fp) AS alert_precision,
    tp / nullif(frauds, 0) AS true_positive_rate, fp / nullif(normals, 0) AS false_positive_rate,
    row_number() OVER (
        PARTITION BY model_name ORDER BY 2 * tp / (tp + fp + frauds) DESC, threshold DESC
    ) = 1 AS is_best
FROM points
"""

ALERT_COST_CURVE = """
WITH scored AS (
    SELECT model_name, score, if(ledger.isFraud = 1, amount, 0) AS loss
    FROM model_scores LEFT JOIN ledger USING (txn_id) WHERE score IS NOT NULL
),
thresholds AS (
    SELECT DISTINCT model_name,
        unnest([list_max([n / 100 FOR n IN range(100) IF n / 100 <= score]), 1.01]) AS threshold
    FROM scored
),
costs AS (
    SELECT model_name, threshold, count(*) FILTER (score >= threshold) AS alert_count,
        coalesce(sum(loss) FILTER (score < threshold), 0) AS missed_amount,
        25 * alert_count + missed_amount AS total_cost
    FROM scored JOIN thresholds USING (model_name)
    GROUP BY model_name, threshold
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY total_cost, threshold DESC) = 1
    AS is_cheapest
FROM costs
"""

SCORE_DRIFT = """
WITH cells AS (
    SELECT model_name, trunc(step / 24)::INT AS day, band, count(*) AS row_count,
        count(*) FILTER (least(floor(score * 10), 9) = band) AS in_band
    FROM (SELECT *, unnest(range(10)) AS band FROM model_scores)
    WHERE score IS NOT NULL AND step IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *, sum(row_count) OVER earlier AS history_rows,
        (in_band + 0.5) / (row_count + 5) AS today,
        (sum(in_band) OVER earlier + 0.5) / (history_rows + 5) AS usual
    FROM cells WINDOW earlier AS (
        PARTITION BY model_name, band ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT model_name, day, row_count, coalesce(history_rows, 0)::BIGINT AS history_rows,
    sum((today - usual) * ln(today / usual)) AS psi
FROM shares GROUP BY ALL
"""

SCORE_CALIBRATION = f"""
SELECT model_name, least(floor(score * 10), 9)::INT AS band, count(*) AS row_count,
    sum(isFraud)::BIGINT AS fraud_count, avg(score) AS mean_score, avg(isFraud) AS fraud_rate,
    avg((score - isFraud) ^ 2) AS brier_score
FROM {_VALID_SCORES} GROUP BY ALL
"""

DAILY_TOP_ALERTS = """
WITH queued AS (
    SELECT model_name, trunc(step / 24)::INT AS day,
        (row_number() OVER (PARTITION BY model_name, day ORDER BY score DESC, txn_id))::INT
            AS alert_rank,
        txn_id, score
    FROM model_scores WHERE score IS NOT NULL AND step IS NOT NULL
    QUALIFY alert_rank <= 20
)
SELECT queued.*, type, amount, nameOrig, nameDest FROM queued LEFT JOIN ledger USING (txn_id)
"""

_CORRECTED_SCORES = f"""(
    SELECT model_name, trunc(step / 24)::INT AS day, score,
        coalesce(won.isFraud, scored.isFraud) AS isFraud
    FROM model_scores AS scored LEFT JOIN ({LATEST_VERDICTS}) AS won USING (txn_id)
    WHERE score IS NOT NULL AND step IS NOT NULL
        AND coalesce(won.isFraud, scored.isFraud) IS NOT NULL
)"""

DAILY_MODEL_QUALITY = f"""
SELECT model_name, day, tp + fp + tn + fn AS row_count, tp + fn AS fraud_count,
    tp + fp AS alert_count, tp AS caught_count, area AS auc
FROM ({_confusion_and_auc_sql(_CORRECTED_SCORES, "model_name, day")})
"""

DETECTOR_OVERLAP = f"""
SELECT model_name, model_flag, source_flag, rule_flag, count(*) AS row_count,
    count(*) FILTER (isFraud = 1) AS fraud_count,
    coalesce(sum(amount) FILTER (isFraud = 1), 0) AS fraud_amount
FROM (
    SELECT model_name, ledger.isFraud, amount, if(score > 0.5, 1, 0) AS model_flag,
        if(isFlaggedFraud = 1, 1, 0) AS source_flag,
        if(nameOrig IN (SELECT user_id FROM user_extract WHERE {RULE_RISK_FLAG} = 1), 1, 0)
            AS rule_flag
    FROM model_scores JOIN ledger USING (txn_id) WHERE score IS NOT NULL
)
GROUP BY ALL
"""


def _placement_value_sql(score_col: str) -> str:
    """Build SQL for a row's DeLong placement value, computed from mid-ranks.

    This is the fraction of opposite-class rows against which the row is ranked correctly.
    """

    def mid_rank_sql(keys: str) -> str:
        window = f"OVER (PARTITION BY {keys} ORDER BY {score_col})"
        return f"(rank() {window} + count(*) {window}) / 2"

    rank_diff = f"{mid_rank_sql('model_a, model_b')} - {mid_rank_sql('model_a, model_b, isFraud')}"
    return f"if(isFraud = 1, {rank_diff}, others - ({rank_diff})) / nullif(others, 0)"


PAIRED_MODEL_TEST = f"""
WITH shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, isFraud,
        a.score AS score_a, b.score AS score_b,
        count(*) OVER (PARTITION BY model_a, model_b)
            - count(*) OVER (PARTITION BY model_a, model_b, isFraud) AS others
    FROM {_VALID_SCORES} AS a JOIN {_VALID_SCORES} AS b USING (txn_id, isFraud) WHERE model_a < model_b
),
placed AS (SELECT *, {_placement_value_sql("score_a")} AS a, {_placement_value_sql("score_b")} AS b FROM shared)
SELECT model_a, model_b,
    count(*) FILTER (isFraud = 1) AS fraud_rows, count(*) FILTER (isFraud = 0) AS normal_rows,
    avg(a) FILTER (isFraud = 1) AS auc_a, avg(b) FILTER (isFraud = 1) AS auc_b,
    sqrt(
        var_samp(a - b) FILTER (isFraud = 1) / fraud_rows
        + var_samp(a - b) FILTER (isFraud = 0) / normal_rows
    ) AS std_error,
    if(abs(auc_a - auc_b) > 1.96 * std_error, if(auc_a > auc_b, model_a, model_b), NULL)
        AS better_model
FROM placed GROUP BY model_a, model_b
"""
