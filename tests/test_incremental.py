"""Tests that incremental updates give the same table regardless of batching, order or replays."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth, lit

from ledgerlens.operators.cleaning import conform_to_schema, add_ingest_time
from ledgerlens.operators.days import filter_by_days
from ledgerlens.plans import incremental
from ledgerlens.plans.maintained import MaintainedLayers
from ledgerlens.plans.running_profile import IncrementalProfile
from ledgerlens.queries import incremental_sql
from ledgerlens.queries.features_sql import RISKY_TYPE_FILTER, features_sql
from ledgerlens.queries.typing_sql import LEDGER_AND_NEW
from ledgerlens.sources import daily_table
from ledgerlens.sources.tables import read_table
from tests.support import assert_same_rows, make_ledger_df, physical_plan, collect_rows


@pytest.fixture
def ledger(spark, awkward_dir):
    return read_table(spark, awkward_dir, "ledger")


@pytest.fixture
def bronze(spark, awkward_dir):
    return read_table(spark, awkward_dir, "ledger_bronze")


def assert_stored(table, expected):
    assert_same_rows(table.read().select(*expected.columns), expected)


def test_sequential_merges_match_single_merge(ledger, bronze, awkward_db, tmp_path):
    silver = incremental.init_silver_table(ledger, str(tmp_path))
    is_first_batch = dayofmonth("ingest_time") == 1
    for batch_filter in (is_first_batch, ~is_first_batch, is_first_batch):
        incremental.merge_loads(silver, bronze.filter(batch_filter))
    assert_stored(silver, awkward_db.sql(incremental_sql.MERGE_BRONZE_INTO_SILVER))


def test_late_arriving_verdict_does_not_overwrite_newer_verdict(
    spark, awkward_dir, awkward_db, tmp_path
):
    silver = incremental.init_silver_table(
        read_table(spark, awkward_dir, "ledger"), str(tmp_path)
    )
    verdicts = read_table(spark, awkward_dir, "fraud_verdicts")
    is_recent = coalesce(col("decided_step") > 150, lit(False))
    for batch_filter in (is_recent, ~is_recent):
        incremental.update_labels(silver, verdicts.filter(batch_filter))
    assert_stored(silver, awkward_db.sql(incremental_sql.APPLY_FRAUD_VERDICTS))

    stored_files = set(tmp_path.glob("*/*.parquet"))
    incremental.update_labels(silver, verdicts)
    assert set(tmp_path.glob("*/*.parquet")) == stored_files


def test_replayed_row_is_deduplicated_after_label_update(spark, tmp_path):
    ledger = make_ledger_df(spark, "step amount isFraud", [(1, 5.0, 0)])
    silver = incremental.init_silver_table(ledger, str(tmp_path))
    verdict = ledger.selectExpr(
        "txn_id", "7L AS verdict_id", "9 AS decided_step", "1 AS isFraud"
    )
    incremental.update_labels(silver, verdict)
    incremental.merge_loads(silver, add_ingest_time(ledger))
    assert collect_rows(silver.read().select("txn_id", "isFraud")) == [(1, 1)]


def test_label_update_recovers_all_partitions_after_interrupted_overwrite(
    spark, tmp_path, monkeypatch
):
    ledger = make_ledger_df(
        spark, "step isFraud", [(1, 0), (30, 0), (50, 0), (None, 0)]
    )
    verdicts = ledger.selectExpr(
        "txn_id", "txn_id verdict_id", "99 decided_step", "1 isFraud"
    )
    table_dir = tmp_path / "table"
    completed_dir = tmp_path / "finished"
    silver = incremental.init_silver_table(ledger, str(table_dir))
    incremental.update_labels(
        incremental.init_silver_table(ledger, str(completed_dir)), verdicts
    )
    # The second failure interrupts recovery from the first.
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(DataFrameWriter, "save", stop)
            incremental.update_labels(silver, verdicts)
    # Simulate a partial overwrite: day 0 is replaced, day 1 is deleted and the rest are unchanged.
    for partition in ("day=0", "day=1"):
        shutil.rmtree(table_dir / partition)
    shutil.copytree(completed_dir / "day=0", table_dir / "day=0")
    shutil.copytree(
        table_dir / "day=0", table_dir / ".spark-staging-unfinished" / "day=9"
    )

    silver = incremental.silver_table(spark, str(table_dir))
    with pytest.raises(OSError, match="half-replaced"):
        silver.read()
    incremental.update_labels(silver, verdicts)
    assert_same_rows(
        silver.read().select("txn_id", "isFraud"), [(1, 1), (2, 1), (3, 1), (4, 1)]
    )


def test_recovery_rejects_incomplete_staging_copy(spark, tmp_path, monkeypatch):
    ledger = make_ledger_df(spark, "step", [(1,), (30,)])
    silver = incremental.init_silver_table(ledger, str(tmp_path / "table"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_table, "scratch_folder", lambda *_: str(tmp_path / "copy"))
        patch.setattr(DataFrameWriter, "save", stop)
        silver.replace_days(silver.read())
    next(tmp_path.glob("copy/part-*")).unlink()

    with pytest.raises(OSError, match="no longer whole"):
        silver.recover()
    assert_stored(incremental.init_silver_table(ledger, silver.path), ledger)


def stop(*_, **__):
    raise InterruptedError


def test_all_layers_recover_after_failures_between_layers(
    spark, ledger, bronze, awkward_dir, awkward_db, tmp_path, monkeypatch
):
    layers = MaintainedLayers(spark, str(tmp_path))
    layers.start(ledger)
    verdicts = read_table(spark, awkward_dir, "fraud_verdicts")
    for failing_method, batch in (
        ("_feature_rows", (None, verdicts)),
        ("_user_rows", (bronze, None)),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(layers, failing_method, stop)
            layers.deliver(*batch)

    checks = MaintainedLayers(spark, str(tmp_path)).deliver(loads=bronze)
    assert_same_rows(checks.filter("NOT passed").select("column_name"), [("user_id",)])
    rebuild_sql = f"FROM ({incremental_sql.MAINTAIN_ALL_LAYERS})"
    assert_stored(
        layers.features, awkward_db.sql(f"SELECT * NOT LIKE 'sender%' {rebuild_sql}")
    )
    senders = awkward_db.sql(f"SELECT nameOrig, * LIKE 'sender%' {rebuild_sql}")
    gold = layers.gold.read().drop("avg_amount", "fraud_count")
    assert set(collect_rows(senders)) <= set(collect_rows(gold))


def test_profile_history_is_correct_after_failure_and_replay(
    spark, ledger, bronze, awkward_db, tmp_path, monkeypatch
):
    profile = IncrementalProfile(spark, str(tmp_path))
    profile.start(ledger)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(profile, "_measure", stop)
        profile.add_loads(bronze)
    profile.add_loads(bronze)
    stored_files = set(tmp_path.rglob("*.parquet"))
    profile.add_loads(bronze)
    assert set(tmp_path.rglob("*.parquet")) == stored_files
    assert_stored(profile.history, awkward_db.sql(incremental_sql.PROFILE_AFTER_LOADS))


def test_period_upsert_is_idempotent_and_rejects_older_periods(
    spark, awkward_dir, tmp_path
):
    users = incremental.init_user_table(
        read_table(spark, awkward_dir, "user_extract"), str(tmp_path)
    )
    period_df = make_ledger_df(spark, "amount", [(10.0,), (None,)], nameOrig="newcomer")
    for period in (1, 1, 2, 2):
        incremental.upsert_user_period(users, period_df, period)
    new_user_df = users.read().filter("user_id = 'newcomer'")
    assert collect_rows(new_user_df) == [("newcomer", 4, 20.0, 5.0, 0, 0, "updated")]
    with pytest.raises(ValueError, match="older than period 2"):
        incremental.upsert_user_period(users, period_df, 1)


def test_incremental_batches_match_full_rebuild(ledger, bronze, awkward_db, tmp_path):
    velocity = incremental.init_velocity_table(ledger, str(tmp_path / "velocity"))
    report = incremental.init_daily_report_table(ledger, str(tmp_path / "report"))
    silver = incremental.init_silver_table(ledger, str(tmp_path / "silver"))
    is_first_batch = dayofmonth("ingest_time") == 1
    for batch_df in map(
        bronze.where, (is_first_batch, ~is_first_batch, is_first_batch)
    ):
        incremental.merge_loads(silver, batch_df)
        incremental.refresh_velocity(velocity, silver, conform_to_schema(batch_df))
        incremental.backfill_daily_report(report, silver, conform_to_schema(batch_df))
    assert_stored(report, awkward_db.sql(incremental_sql.BACKFILL_DAILY_TYPE_STATS))

    result = velocity.read().drop("old_count_24h")
    source_sql = (
        f"(FROM ({LEDGER_AND_NEW}) WHERE {RISKY_TYPE_FILTER} AND step IS NOT NULL)"
    )
    rebuild_sql = f"SELECT {', '.join(result.columns)} FROM ({features_sql(source_sql)}) WHERE txn_id NOTNULL"
    assert_same_rows(result, awkward_db.sql(rebuild_sql))


@pytest.mark.parametrize("days", [{0}, {-1, 2}, {None}, {1, None}, set()])
def test_filter_by_days_returns_only_matching_rows(ledger, days):
    expected = [
        (txn_id,)
        for txn_id, step in collect_rows(ledger.select("txn_id", "step"))
        if (None if step is None else int(step / 24)) in days
    ]
    assert_same_rows(filter_by_days(ledger, days).select("txn_id"), expected)


def test_step_range_filter_is_pushed_down(ledger):
    assert "GreaterThanOrEqual(step," in physical_plan(filter_by_days(ledger, {5}))


def test_backfill_rewrites_only_affected_partitions(spark, ledger, tmp_path):
    report = incremental.init_daily_report_table(ledger, str(tmp_path / "report"))
    silver = incremental.init_silver_table(ledger, str(tmp_path / "silver"))
    original_files = set(tmp_path.glob("report/*/*.parquet"))
    late_df = make_ledger_df(spark, "step", [(30,)])
    for _ in range(2):
        incremental.merge_loads(silver, add_ingest_time(late_df))
        incremental.backfill_daily_report(report, silver, late_df)

    replaced_files = original_files - set(tmp_path.glob("report/*/*.parquet"))
    assert {file.parent.name for file in replaced_files} == {"day=1"}
    assert collect_rows(report.read().filter("rewritten").select("day").distinct()) == [
        (1,)
    ]
    assert report.read().agg(F.sum("total_count")).first()[0] == ledger.count() + 1
