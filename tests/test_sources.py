"""Tests for storage read/write round trips and behavior after failed writes."""

import shutil
from types import SimpleNamespace

import pytest

from ledgerlens import scratch
from ledgerlens.queries.layers_sql import EXPORTED_ROWS
from ledgerlens.schema import LEDGER
from ledgerlens.scratch import create_literal_df
from ledgerlens.sources.daily_table import DailyTable
from ledgerlens.sources.layers import read_layer, write_layer
from ledgerlens.sources.metric_log import MetricLog
from ledgerlens.sources.reports import write_report
from ledgerlens.sources.tables import read_table
from tests.support import assert_same_rows, make_ledger_df, collect_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_report_round_trip_preserves_strings_nulls_and_order(spark, tmp_path):
    texts = [
        " padded ",
        "",
        None,
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "key",
        "é\t",
    ]
    rows = [(text, i) for i, text in enumerate(texts)]
    assert (
        collect_rows(
            write_report(
                create_literal_df(spark, rows, KEY_VALUE_SCHEMA), str(tmp_path)
            )
        )
        == rows
    )


def test_read_layer_rejects_missing_columns_and_partial_writes(spark, tmp_path):
    write_layer(spark.range(3), str(tmp_path))
    with pytest.raises(ValueError, match=r"missing columns \['step'\]"):
        read_layer(spark, str(tmp_path), ["id", "step"])
    (tmp_path / "_SUCCESS").unlink()
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(OSError, match="half-written"):
        read_layer(spark, str(tmp_path))


@pytest.mark.parametrize("write", [write_layer, write_report])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="holds notes.txt"):
            write(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_metric_log_is_append_only_and_idempotent(spark, tmp_path):
    log = MetricLog(spark, str(tmp_path / "log"))
    assert log.last_run_id() == 0
    log.append(create_literal_df(spark, [(4, 0.1 + 0.2)], "run_id long, AUC double"))
    [first_file] = (tmp_path / "log").glob("*.csv")
    for _ in range(2):
        log.append(
            create_literal_df(spark, [(4, 0.9), (5, None)], "run_id long, AUC double")
        )
    assert_same_rows(log.read().select("run_id", "AUC"), [(4, 0.1 + 0.2), (5, None)])
    assert first_file.exists() and len(list((tmp_path / "log").glob("*.csv"))) == 2


def test_daily_table_overwrites_and_reads_only_target_partitions(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), LEDGER)
    table.replace(
        make_ledger_df(spark, "step amount", [(1, 1.0), (30, 2.0), (None, 3.0)])
    )
    day_0_files = set(tmp_path.glob("day=0/*"))
    table.replace_days(make_ledger_df(spark, "step amount", [(31, 4.0), (None, 5.0)]))

    assert set(tmp_path.glob("day=0/*")) == day_0_files
    assert_same_rows(
        table.read({1, None}).select("step", "amount"), [(31, 4.0), (None, 5.0)]
    )
    assert {file.split("/")[-2] for file in table.read({1, 99}).inputFiles()} == {
        "day=1"
    }


def test_append_does_not_commit_orphaned_files_from_failed_write(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), LEDGER)
    table.replace(make_ledger_df(spark, "step", [(1,)]))
    shutil.copytree(
        tmp_path / "day=0", tmp_path / "_temporary/0/task_1_0001_m_000000/day=9"
    )
    table.append(make_ledger_df(spark, "step", [(2,)]))
    assert_same_rows(table.read().select("step"), [(1,), (2,)])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_SETTING)
    materialized = scratch.stash(spark.range(5))
    assert materialized.rows == 5 and all(
        checkpoint_dir in file for file in materialized.frame.inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
