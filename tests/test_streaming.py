"""Tests for streaming query restarts, replayed micro-batches, and late-arriving data."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlens.queries import streams_sql
from ledgerlens.queries.layers_sql import EXPORTED_ROWS
from ledgerlens.schema import LEDGER
from ledgerlens.streaming import accounts, aggregates, cases
from ledgerlens.streaming.control import StreamConfig, Replay
from tests.support import assert_same_rows, make_ledger_df, collect_rows

REFERENCE_SQL = {
    name.lower(): sql
    for name, sql in vars(streams_sql).items()
    if name.startswith("STREAM")
}


class CrashingReplay(Replay):
    """Delete the second micro-batch's commit after its output is written, forcing a retry."""

    def run(self, start_query):
        deleted_commits = []

        def start_and_crash_once(config):
            commits_dir = Path(config.checkpoint) / "commits"
            if (commits_dir / "1").exists() and not deleted_commits:
                deleted_commits.extend(commits_dir.glob("*1*"))
                for file in deleted_commits:
                    file.unlink()
            return start_query(config)

        super().run(start_and_crash_once)
        assert deleted_commits


class ManualLedgerStream:
    """A file-based streaming source that tests append ledger rows to on demand."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.folder.mkdir()
        self.progress = StreamConfig(str(base_dir / "checkpoint"))
        self.stream = spark.readStream.schema(LEDGER).parquet(str(self.folder))

    def deliver(self, start_query, *rows):
        batch_df = make_ledger_df(self.spark, "step amount", rows, nameDest="D")
        batch_df.write.parquet(str(self.folder), mode="append")
        start_query(self.progress).awaitTermination()


def test_state_partitions_are_configurable_without_changing_session_conf(
    spark, tmp_path
):
    source = ManualLedgerStream(spark, tmp_path)
    gold_table = aggregates.user_risk_table(spark, str(tmp_path / "gold"))
    source.progress = replace(source.progress, partitions=2)
    source.deliver(
        partial(aggregates.maintain_user_risk, source.stream, gold_table), (1, 5.0)
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_account_history_rejects_out_of_order_rows(spark, tmp_path):
    source = ManualLedgerStream(spark, tmp_path)
    state = accounts.account_state_table(spark, str(tmp_path / "state"))
    history = accounts.account_history_table(spark, str(tmp_path / "history"))
    start_query = partial(accounts.emit_account_history, source.stream, state, history)
    source.deliver(start_query, (5, 1.0))
    with pytest.raises(StreamingQueryException, match="whole steps in rising order"):
        source.deliver(start_query, (4, 1.0))


def corrupt_files(directories):
    """Corrupt the Parquet files in the given directories so any batch that reads them fails."""
    parquet_files = [
        file for directory in directories for file in directory.glob("*.parquet")
    ]
    assert parquet_files
    for file in parquet_files:
        file.write_bytes(b"unreadable")


def test_late_row_reads_only_adjacent_day_partitions(spark, tmp_path):
    source = ManualLedgerStream(spark, tmp_path)
    velocity_dir = tmp_path / "velocity"
    velocity = aggregates.receiver_velocity_table(spark, str(velocity_dir))
    start_query = partial(
        aggregates.maintain_receiver_velocity, source.stream, velocity
    )
    source.deliver(start_query, *((24 * day, 1.0) for day in range(40)))
    corrupt_files(
        velocity_dir / f"changes/batch=0/part={day}" for day in [0, *range(4, 39)]
    )
    source.deliver(start_query, (50, 7.0), (24 * 40, 1.0))
    updated_df = velocity.read(parts={2, 3, 40}).select("step", "dest_amount_sum_24h")
    assert_same_rows(updated_df, [(48, 1.0), (50, 1.0), (72, 8.0), (960, 1.0)])


def test_small_batch_reads_only_affected_account_buckets(spark, tmp_path):
    source = ManualLedgerStream(spark, tmp_path)
    state_dir = tmp_path / "state"
    state = accounts.account_state_table(spark, str(state_dir))
    history = accounts.account_history_table(spark, str(tmp_path / "history"))
    start_query = partial(accounts.emit_account_history, source.stream, state, history)
    other_accounts_df = make_ledger_df(
        spark, "nameDest", [(f"A{i}",) for i in range(200)], step=1
    )
    other_accounts_df.write.parquet(str(source.folder), mode="append")
    source.deliver(start_query, (2, 5.0))
    affected_buckets = state.parts_of(
        state.read().filter("account = 'D' OR account IS NULL")
    )
    corrupt_files(
        state_dir / f"changes/batch=0/part={bucket}"
        for bucket in set(range(16)) - affected_buckets
    )
    source.deliver(start_query, (9, 1.0))
    with_history_df = history.read().filter("dest_count_past > 0")
    assert collect_rows(
        with_history_df.select("dest_delta_step", "dest_sum_amount_past")
    ) == [(7, 5.0)]


def test_late_alert_merges_two_cases(spark, tmp_path):
    source = ManualLedgerStream(spark, tmp_path)
    table = cases.case_table(spark, str(tmp_path / "cases"))
    ledger_df = make_ledger_df(
        spark, "txn_id", [(txn_id,) for txn_id in range(100)], nameDest="D", amount=2.0
    )
    scores_df = source.stream.selectExpr(
        "bigint(step) AS txn_id", "'m' AS model_name", "step", "amount AS score"
    )

    def process_batch(*rows):
        source.deliver(
            partial(cases.maintain_cases, scores_df, ledger_df, table), *rows
        )
        return sorted(row[2:] for row in collect_rows(cases.standing(table.read())))

    assert process_batch((10, 0.9), (58, 0.9), (35, 0.5)) == [
        (10, 10, 1, 2.0, 10, 0.9),
        (58, 58, 1, 2.0, 58, 0.9),
    ]
    assert process_batch((34, 0.6), (5, 0.7), (83, 1.0)) == [
        (5, 58, 4, 8.0, 10, 0.9),
        (83, 83, 1, 2.0, 83, 1.0),
    ]


def assert_active_alerts(alerts_df, db):
    expected = db.sql(streams_sql.SUSPECT_INFLOWS)
    assert_same_rows(
        alerts_df.filter("status != 'withdrawn'").select(*expected.columns), expected
    )
    assert not alerts_df.filter("revision > 1").isEmpty()
