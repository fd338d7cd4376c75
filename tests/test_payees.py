"""Test payee history and the blocklist backtest against hand-computed values."""

from ledgerlens.operators import patterns, verdicts
from ledgerlens.scratch import create_literal_df
from tests.support import assert_same_rows, make_ledger_df


def test_payee_is_new_only_on_first_payment_from_each_sender(spark):
    payments = [
        ("A", "B", 9, 1.0),
        ("A", "B", 2, 10.0),
        ("A", "B", 9, None),
        ("B", "A", 10, 5.0),
        ("C", "B", 10, 5.0),
        ("A", "B", None, 5.0),
        ("", "B", 1, 5.0),
    ]
    assert_same_rows(
        patterns.compute_payee_history(
            make_ledger_df(spark, "nameOrig nameDest step amount", payments)
        ),
        [
            (1, 0, 1, 10.0, 7),
            (3, 0, 2, 11.0, 0),
            *((txn_id, 1, 0, 0.0, None) for txn_id in (2, 4, 5)),
        ],
    )


def test_block_starts_after_fraud_verdict_and_ends_after_reversal(spark):
    payments = [
        (1, 1.0, 1),
        (5, 2.0, 1),
        (6, 4.0, 0),
        (7, 8.0, None),
        (9, 16.0, 1),
        (10, 32.0, 1),
    ]
    verdicts_df = create_literal_df(
        spark,
        [(1, 1, 5, 1), (2, 1, 9, 0), (3, 3, 50, 1)],
        "verdict_id long, txn_id long, decided_step int, isFraud int",
    )
    ledger = make_ledger_df(spark, "step amount isFraud", payments, nameDest="B")
    assert_same_rows(
        verdicts.backtest_blocklist(ledger, verdicts_df), [(1, 1, 2, 20.0, 1, 8.0)]
    )
