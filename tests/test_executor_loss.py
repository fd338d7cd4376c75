"""Tests that query results are unaffected by repeated loss of all executor state."""

import pytest

from ledgerlens.queries import features, features_sql, investigation, investigation_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (features.transaction_features, features_sql.TRANSACTION_FEATURES),
        (
            investigation.account_risk_propagation,
            investigation_sql.ACCOUNT_RISK_PROPAGATION,
        ),
    ],
    ids=["sliced windows", "salted iterations"],
)
def test_results_are_unaffected_by_executor_loss(
    spark, awkward_dir, awkward_db, as_if_large, losses, query, definition
):
    assert_same_rows(query(spark, awkward_dir), awkward_db.sql(definition))
    assert losses
