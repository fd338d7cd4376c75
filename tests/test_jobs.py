"""End-to-end tests for resuming pipeline runs, model promotion and the CLI."""

import shutil
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import col

from ledgerlens import cli
from ledgerlens.ml.classifier import (
    LIGHT_RIDGE,
    LinearModel,
    ElasticNetPenalty,
    load_model,
)
from ledgerlens.ml.prepare import MODEL_INPUTS
from ledgerlens.plans import models
from ledgerlens.plans.end_to_end import Lake
from ledgerlens.plans.layers import build_features
from ledgerlens.queries import layers_sql
from ledgerlens.schema import EXPORT_HEADER
from ledgerlens.sources.metric_log import MetricLog
from ledgerlens.sources.tables import table_path
from tests.exact_models import ExactElasticNet
from tests.support import assert_same_rows, collect_rows

JOBS_THROUGH_FEATURES = ["bronze", "silver", "features"]
EXPORT_TEXT = (
    f"{EXPORT_HEADER}\n1,TRANSFER,5,A,5,0,B,0,5,1,0\n2,CASH_OUT,5,B,5,0,C,0,5,0,0\n"
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for name in ("export.csv", "export_again.csv"):
        (export_dir / name).write_text(EXPORT_TEXT)
    return str(export_dir)


@pytest.fixture(scope="module")
def lake(spark, source, tmp_path_factory):
    """Build the bronze, silver and feature layers from two transactions and train a model."""
    data_lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    data_lake.run(source, JOBS_THROUGH_FEATURES)
    features_path = data_lake.path("features")
    model_path = data_lake.path("model")
    models.train_model(
        spark, features_path, model_path, data_lake.metric_log, grid=[LIGHT_RIDGE]
    )
    return data_lake


def test_resume_reruns_only_unfinished_or_stale_jobs(spark, source, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    assert lake.run(source, ["bronze", "silver"]) == ["bronze", "silver"]
    assert lake.run(source, JOBS_THROUGH_FEATURES, resume=True) == ["features"]
    assert lake.run(source, JOBS_THROUGH_FEATURES, resume=True) == []
    baseline_rows = collect_rows(lake.layer("features"))

    (tmp_path / "lake" / "silver" / "_SUCCESS").unlink()
    with pytest.raises(RuntimeError, match="features reads silver"):
        lake.run(source, ["features"])
    assert lake.run(source, JOBS_THROUGH_FEATURES, resume=True) == [
        "silver",
        "features",
    ]

    lake.run(source, ["bronze"])
    assert lake.run(source, JOBS_THROUGH_FEATURES, resume=True) == [
        "silver",
        "features",
    ]
    assert len(baseline_rows) == 2
    assert_same_rows(lake.layer("features"), baseline_rows)


def test_resume_logs_saved_but_unlogged_model_exactly_once(source, lake):
    shutil.rmtree(lake.metric_log.path)
    for _ in range(2):
        assert lake.run(source, ["model"], resume=True) == []
    assert collect_rows(lake.metric_log.read().select("run_id", "AUC")) == [(1, None)]


def test_reports_job_is_unfinished_if_any_success_marker_is_missing(source, lake):
    lake.run(source, ["reports"])
    assert lake.is_finished("reports")
    Path(lake.path("reports"), "type_stats", "_SUCCESS").unlink()
    assert not lake.is_finished("reports")


def test_score_command_skips_rows_already_in_silver(spark, lake, tmp_path):
    (tmp_path / "new.csv").write_text(
        f"{EXPORT_TEXT}3,TRANSFER,,A,5,0,C,0,5,,0\n3,DEBIT,1\n"
    )
    cli.main(["score", str(tmp_path / "new.csv"), lake.root, str(tmp_path / "scores")])
    [scored] = spark.read.parquet(str(tmp_path / "scores")).collect()
    assert (scored.step, scored.amount) == (3, None) and 0 < scored.probability < 1


def test_run_rejects_unknown_jobs(spark, source, tmp_path):
    with pytest.raises(ValueError, match="unknown jobs"):
        Lake(spark, str(tmp_path)).run(source, ["platinum"])


@pytest.mark.query("run_all_jobs")
def test_full_run_summary_matches_reference_counts_and_auc(result, sample_db):
    def count_rows(sql):
        return len(sample_db.sql(sql))

    [run] = result.collect()
    assert run[:7] == (
        count_rows(layers_sql.EXPORTED_ROWS),
        count_rows(layers_sql.EXPORTED_SILVER),
        count_rows(layers_sql.FILES_TO_FEATURES),
        count_rows(layers_sql.FILES_TO_USER_RISK),
        count_rows(f"FROM ({layers_sql.FILES_TO_USER_RISK}) WHERE rule_risk_flag = 1"),
        8,
        count_rows("FROM metric_log") + 1,
    )
    features = sample_db.sql(layers_sql.FILES_TO_FEATURES).df()
    is_train = features.step <= run.cutoff_step
    optimum = ExactElasticNet(
        features[is_train], MODEL_INPUTS, run.reg_param, run.l1_ratio
    )
    assert run.AUC > 0.6 and run.AUC == pytest.approx(
        optimum.auc(features[~is_train]), abs=0.005
    )


def test_challenger_is_promoted_only_if_it_beats_incumbent(spark, sample_dir, tmp_path):
    features_path = str(tmp_path / "features")
    model_path = str(tmp_path / "model")
    log = MetricLog(spark, str(tmp_path / "log"))
    underfit_grid = [ElasticNetPenalty(1.0, 1.0)]
    build_features(spark, table_path(sample_dir, "ledger"), features_path)
    models.train_model(spark, features_path, model_path, log, grid=underfit_grid)

    def retrain_and_get_active(grid):
        outcome = models.retrain_and_promote(
            spark, features_path, model_path, log, grid=grid
        )
        return collect_rows(outcome.filter("in_service").select("role", "run_id"))

    assert retrain_and_get_active([LIGHT_RIDGE]) == [("challenger", 2)]
    promoted = LinearModel.of(load_model(model_path))
    assert retrain_and_get_active(underfit_grid) == [("incumbent", 2)]
    assert LinearModel.of(load_model(model_path)) == promoted and any(
        promoted.coefficients.values()
    )
    for run_id in (1, 3):
        archived = LinearModel.of(
            load_model(models.archived_model_path(model_path, run_id))
        )
        assert not any(archived.coefficients.values())
    assert collect_rows(
        log.read().orderBy("run_id").select("model_name", col("AUC") > 0.5)
    ) == [
        (None, False),
        ("promoted challenger", True),
        ("rejected challenger", False),
    ]


def test_incumbent_evaluation_and_challenger_training_run_concurrently(
    spark, awkward_dir, tmp_path, monkeypatch
):
    features_path = str(tmp_path / "features")
    model_path = str(tmp_path / "model")
    log = MetricLog(spark, str(tmp_path / "log"))
    start_barrier = Barrier(2, timeout=60)
    build_features(spark, table_path(awkward_dir, "ledger"), features_path)
    models.train_model(
        spark, features_path, model_path, log, grid=[ElasticNetPenalty(1.0, 1.0)]
    )

    def wait_then_raise(*_):
        start_barrier.wait()
        raise InterruptedError

    for func_name in ("train", "evaluate_model"):
        monkeypatch.setattr(models, func_name, wait_then_raise)
    with pytest.raises(InterruptedError):
        models.retrain_and_promote(spark, features_path, model_path, log)


def test_promotion_recovers_from_interruption_between_renames(
    spark, awkward_dir, tmp_path, monkeypatch
):
    features_path = str(tmp_path / "features")
    model_path = str(tmp_path / "model")
    log = MetricLog(spark, str(tmp_path / "log"))
    original_move = models.files.move
    build_features(spark, table_path(awkward_dir, "ledger"), features_path)
    models.train_model(
        spark, features_path, model_path, log, grid=[ElasticNetPenalty(1.0, 1.0)]
    )

    def move_then_raise(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(models.files, "move", move_then_raise)
        models.retrain_and_promote(
            spark, features_path, model_path, log, min_gain=-1, grid=[LIGHT_RIDGE]
        )
    assert not Path(model_path).exists()
    outcome = models.retrain_and_promote(
        spark, features_path, model_path, log, 1, [ElasticNetPenalty(1.0, 1.0)]
    )
    assert collect_rows(outcome.filter("in_service").select("role", "run_id")) == [
        ("incumbent", 2)
    ]
    assert log.read().filter("run_id = 2").first().model_name == "promoted challenger"


@pytest.mark.query("retrain_and_promote_model")
def test_challenger_and_incumbent_are_compared_on_same_holdout(result):
    outcome = result
    challenger, incumbent = outcome.orderBy("role").collect()
    assert challenger.cutoff_step >= incumbent.cutoff_step
    assert challenger.train_rows > incumbent.train_rows
    assert challenger.tp + challenger.fn == incumbent.tp + incumbent.fn
    assert challenger.tn + challenger.fp == incumbent.tn + incumbent.fp
    assert (
        challenger.in_service
        == (challenger.AUC > incumbent.AUC)
        != incumbent.in_service
    )
    assert challenger.AUC > 0.7


def test_cli_list_run_and_query_commands(spark, source, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    cli.main(["run", source, str(tmp_path / "lake"), "--jobs", "silver", "bronze"])
    cli.main(["query", "general_stats", sample_dir])
    cli.main(
        ["query", "general_stats", sample_dir, "--output", str(tmp_path / "stats")]
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("fraud_rings", ": bronze, silver", "total_rows")
    )
    assert spark.read.parquet(str(tmp_path / "stats")).count() == 1
