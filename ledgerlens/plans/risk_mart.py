"""Risk mart: a staging view over user features, the gold table and its data quality checks."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.checks import USER_RISK_CHECKS, run_checks
from ledgerlens.operators.risk import ACTIVE_RISK_RULE, RiskRule, stage_users, user_risk
from ledgerlens.schema import USER_FEATURES
from ledgerlens.sources.layers import publish_table, publish_view, read_layer
from ledgerlens.sources.reports import write_report

STAGING_VIEW = "stg_user_features"
GOLD_TABLE = "gold_user_risk"

# Subdirectories of the mart root.
TABLE_FOLDER = "user_risk"
CHECKS_FOLDER = "checks"

_log = logging.getLogger(__name__)


class RiskMart(NamedTuple):
    """The gold table and its data quality check results, as written to storage."""

    gold: DataFrame
    checks: DataFrame


def build_risk_mart(
    spark: SparkSession,
    users: str,
    mart: str,
    rule: RiskRule = ACTIVE_RISK_RULE,
    prefix: str = "",
) -> RiskMart:
    """Rebuild and validate the gold table under ``mart`` from the user features at ``users``.

    Failed checks are logged and written alongside the table, but do not block publishing.
    ``prefix`` is prepended to the catalog names so that multiple marts can coexist.
    """
    view_name = prefix + STAGING_VIEW
    table_name = prefix + GOLD_TABLE
    staging_df = publish_view(
        stage_users(read_layer(spark, users, USER_FEATURES.names)), view_name
    )
    gold = publish_table(
        user_risk(staging_df, rule), table_name, f"{mart}/{TABLE_FOLDER}"
    )
    return RiskMart(gold, check_gold(gold, f"{mart}/{CHECKS_FOLDER}"))


def check_gold(gold: DataFrame, report_path: str) -> DataFrame:
    """Run the gold data quality checks, write the results to ``report_path`` and log failures."""
    checks = write_report(run_checks(gold, USER_RISK_CHECKS), report_path)
    for check in checks.filter("NOT passed").collect():
        _log.warning(
            "%s: check %s failed on %s for %d of %d rows",
            report_path,
            check.check_name,
            check.column_name,
            check.violating_rows,
            check.rows_checked,
        )
    return checks
