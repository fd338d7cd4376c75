"""Column names and schemas of the tables shared between jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Transaction columns in export order. The mixed Org/Orig spelling comes from the source system.
_TRANSACTION_FIELDS = {
    "step": IntegerType(),
    "type": StringType(),
    "amount": DoubleType(),
    "nameOrig": StringType(),
    "oldbalanceOrg": DoubleType(),
    "newbalanceOrig": DoubleType(),
    "nameDest": StringType(),
    "oldbalanceDest": DoubleType(),
    "newbalanceDest": DoubleType(),
    "isFraud": IntegerType(),
    "isFlaggedFraud": IntegerType(),
}
_TRANSACTION_STRING_FIELDS = dict.fromkeys(_TRANSACTION_FIELDS, StringType())

TRANSACTION_COLUMNS = tuple(_TRANSACTION_FIELDS)
EXPORT_HEADER = ",".join(TRANSACTION_COLUMNS)
LABEL = "isFraud"

# All valid transaction types, and the two in which fraud occurs.
TRANSACTION_TYPES = ("CASH_OUT", "TRANSFER", "CASH_IN", "PAYMENT", "DEBIT")
RISKY_TYPES = ("CASH_OUT", "TRANSFER")

# The held-out metrics logged for each training run, in log order.
METRIC_COLUMNS = (
    "Accuracy",
    "Prec_Normal",
    "Rec_Normal",
    "Prec_Fraud",
    "Rec_Fraud",
    "Macro_Recall",
    "F1_Score",
    "AUC",
)

EXPORT = _build_schema(**_TRANSACTION_STRING_FIELDS)
EXPORT_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
BRONZE = _build_schema(**_TRANSACTION_STRING_FIELDS, ingest_time=TimestampType())
SILVER = _build_schema(**_TRANSACTION_FIELDS)
LEDGER = _build_schema(txn_id=LongType(), **_TRANSACTION_FIELDS)
USER_FEATURES = _build_schema(
    user_id=StringType(),
    txn_count=LongType(),
    total_amount=DoubleType(),
    avg_amount=DoubleType(),
    fraud_count=LongType(),
)
MODEL_SCORES = _build_schema(
    txn_id=LongType(),
    model_name=StringType(),
    step=IntegerType(),
    score=DoubleType(),
    isFraud=IntegerType(),
)
VERDICTS = _build_schema(
    verdict_id=LongType(),
    txn_id=LongType(),
    decided_step=IntegerType(),
    isFraud=IntegerType(),
    note=StringType(),
)
METRIC_LOG = _build_schema(
    run_id=LongType(),
    model_name=StringType(),
    **dict.fromkeys(METRIC_COLUMNS, DoubleType()),
)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, omitting those in ``exclude``."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise a ``ValueError`` listing all missing required columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df
