"""Test fitted models against exact reference solutions computed independently in NumPy."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    lit,
    nullif,
    pmod,
    when,
    xxhash64,
)

from ledgerlens.ml import classifier, experiments, tuning
from ledgerlens.ml.classifier import LIGHT_RIDGE, LinearModel, ElasticNetPenalty
from ledgerlens.ml.joint_fit import FitSpec, fit_together
from ledgerlens.ml.prepare import MODEL_INPUTS, class_sizes, time_split
from ledgerlens.ml.selection import chi_square_tail
from ledgerlens.operators.features import build_transaction_features
from ledgerlens.operators.skew import MIN_SLICE_ROWS_SETTING
from ledgerlens.queries import risk_sql
from ledgerlens.queries.features_sql import RISKY_TYPE_FILTER, features_sql
from ledgerlens.queries.training_sql import SPLIT_FEATURES
from ledgerlens.queries.typing_sql import NEW_TRANSACTIONS
from ledgerlens.schema import TRANSACTION_COLUMNS
from ledgerlens.scratch import stash
from ledgerlens.session import SHUFFLE_PARTITIONS, temporary_settings
from ledgerlens.sources.tables import read_table
from tests.exact_models import ExactElasticNet, ExactRidge, class_weights, pairwise_auc
from tests.support import assert_same_rows, make_ledger_df, physical_plan, collect_rows


@pytest.fixture
def features(db):
    return db.sql(f"{SPLIT_FEATURES} ORDER BY txn_id").df()


@pytest.fixture
def train(features):
    return features[features.split == "train"]


@pytest.fixture
def held_out(features):
    return features[features.split == "test"]


@pytest.fixture
def toy(spark):
    """Return a labelled dataset with a noisy predictor ``signal`` and a constant ``flat``."""
    label = (col("id") % 5 == 0).cast("int")
    noise = pmod(xxhash64("id"), lit(100)) / 50
    columns = {"isFraud": label, "signal": label + noise, "flat": lit(0.1)}
    return spark.range(600).withColumns(columns)


def assert_scores(scored, expected):
    np.testing.assert_allclose(scored.probability, expected, atol=0.01)
    assert (scored.prediction == (scored.probability > 0.5)).all()


@pytest.mark.query("fit_fraud_classifier")
def test_coefficients_are_optimal(result, train):
    terms = result.toPandas()
    assert terms.term.tolist() == [*MODEL_INPUTS, "intercept"]
    optimum = ExactRidge(train, MODEL_INPUTS).standardised[:-1]
    np.testing.assert_allclose(terms.std_coefficient, [*optimum, np.nan], atol=0.01)

    *coefs, intercept = terms.coefficient
    probability = 1 / (
        1 + np.exp(-(train[list(MODEL_INPUTS)].to_numpy() @ coefs + intercept))
    )
    weighted_mean = np.average(probability, weights=class_weights(train.isFraud))
    assert weighted_mean == pytest.approx(0.5, abs=0.002)


@pytest.mark.query("score_with_saved_model")
def test_saved_model_scores_holdout_rows(result, train, held_out):
    scored = result.orderBy("txn_id").toPandas()
    assert scored.txn_id.tolist() == held_out.txn_id.tolist()
    assert scored.isFraud.tolist() == held_out.isFraud.tolist()
    assert_scores(scored, ExactRidge(train, MODEL_INPUTS).probability(held_out))


@pytest.mark.query("alert_reasons")
def test_alert_reasons_are_top_feature_contributions(result, train, held_out):
    reference = ExactRidge(train, MODEL_INPUTS)
    reasons_df = result.orderBy("txn_id", "reason_rank")
    actual = reasons_df.toPandas()
    probability = reference.probability(held_out)
    is_alert = held_out.txn_id.isin(actual.txn_id)
    assert is_alert[probability > 0.51].all() and not is_alert[probability < 0.49].any()

    inputs = held_out[is_alert].set_index("txn_id")[list(MODEL_INPUTS)]
    contribs = (
        (inputs - train[list(MODEL_INPUTS)].mean())
        * reference.standardised[:-1]
        / reference.deviation
    )
    np.testing.assert_allclose(
        actual.contribution, -np.sort(-contribs)[:, :3].ravel(), 0.02, 0.02
    )
    assert actual.value.tolist() == [
        inputs.at[cell] for cell in zip(actual.txn_id, actual.feature)
    ]
    assert actual.reason_rank.tolist() == [1, 2, 3] * is_alert.sum()


@pytest.mark.query("score_new_loads")
def test_new_loads_are_scored_using_ledger_history(result, db, features):
    order_by = ", ".join(f"{name} NULLS FIRST" for name in TRANSACTION_COLUMNS)
    db.sql(
        f"CREATE TABLE arrived AS SELECT *, row_number() OVER (ORDER BY {order_by}) + "
        f"(SELECT max(txn_id) FROM ledger) AS txn_id FROM ({NEW_TRANSACTIONS}) WHERE {RISKY_TYPE_FILTER}"
    )
    combined_sql = features_sql("(FROM ledger UNION ALL BY NAME FROM arrived)")
    inputs = db.sql(
        f"FROM ({combined_sql}) SEMI JOIN arrived USING (txn_id) ORDER BY txn_id"
    ).df()

    scored = result.orderBy(*TRANSACTION_COLUMNS)
    expected = db.sql("SELECT * EXCLUDE (txn_id) FROM arrived")
    assert_same_rows(scored.select(*TRANSACTION_COLUMNS), expected)
    assert_scores(
        scored.toPandas(), ExactRidge(features, MODEL_INPUTS).probability(inputs)
    )


@pytest.mark.query("walk_forward_backtest")
def test_backtest_trains_on_earlier_weeks_only(result, features):
    weeks = np.trunc(features.step / 168)
    expected = []
    for week in sorted(set(weeks))[1:]:
        train = features[weeks < week]
        test = features[weeks == week]
        counts = len(train), train.isFraud.sum(), len(test), test.isFraud.sum()
        auc = ExactRidge(train, MODEL_INPUTS).auc(test)
        expected.append((week, *counts, pytest.approx(auc, abs=0.005)))
    assert collect_rows(result) == expected


def bin_by_decile(features, train):
    binned = features.copy()
    for name in MODEL_INPUTS:
        ranks = [-(-decile * len(train) // 10) - 1 for decile in range(1, 10)]
        cuts = np.unique(np.sort(train[name])[ranks])
        binned[name] = np.searchsorted(cuts, features[name], side="right")
    return binned


@pytest.mark.query("fold_feature_selection")
def test_feature_selection_and_fit_exclude_validation_fold(result, train):
    continuous_cols = [name for name in MODEL_INPUTS if train[name].nunique() > 100]
    binned = train.join(bin_by_decile(train, train)[continuous_cols].add_suffix("_bin"))
    candidates = {
        f"{name}_bin" if name in continuous_cols else name for name in MODEL_INPUTS
    }
    report = result.toPandas()
    assert len(report) == 39
    for fold, actual in report.groupby("fold"):
        fold_train = binned[binned.txn_id % 3 != fold]
        assert set(actual.feature) == candidates and actual.selected.sum() == 10
        for row in actual.itertuples():
            observed = pd.crosstab(
                fold_train[row.feature], fold_train.isFraud
            ).to_numpy()
            expected = (
                np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
            )
            assert row.statistic == pytest.approx(
                ((observed - expected) ** 2 / expected).sum()
            )
            assert row.degrees_of_freedom == len(observed) - 1
        p_values = np.array(
            list(map(chi_square_tail, actual.statistic, actual.degrees_of_freedom))
        )
        assert p_values[actual.selected].max() <= max(
            p_values[~actual.selected].min(), 1e-9
        ) * (1 + 1e-9)
        model = ExactRidge(
            fold_train, [*actual.feature[actual.selected], *continuous_cols]
        )
        auc = model.auc(binned.drop(fold_train.index))
        assert actual.auc.tolist() == [pytest.approx(auc, abs=0.01)] * 13


@pytest.mark.query("train_boosted_model")
def test_boosted_trees_are_class_balanced_and_beat_ridge_train_auc(
    result, features, train
):
    scored = result.orderBy("txn_id").toPandas()
    for name in ("txn_id", "split", "isFraud"):
        assert scored[name].tolist() == features[name].tolist()
    assert (scored.prediction == (scored.probability > 0.5)).all()
    train_scores = scored.probability[train.index].to_numpy()
    labels = train.isFraud.to_numpy()
    assert pairwise_auc(train_scores, labels) > ExactRidge(train, MODEL_INPUTS).auc(
        train
    )
    assert np.average(train_scores, weights=class_weights(labels)) == pytest.approx(
        0.5, abs=0.1
    )


def test_auc_is_preserved_when_outlier_compresses_score_range(spark):
    noise = np.random.default_rng(0).integers(400, size=2_000).tolist()
    amounts = [1e10, *(300.0 * (i % 5 == 0) + noise[i] for i in range(1, 2_000))]
    rows = [
        (1 if i < 1_600 else 200, amount, f"S{i}", f"R{i}", int(i % 5 == 0))
        for i, amount in enumerate(amounts)
    ]
    ledger = make_ledger_df(spark, "step amount nameOrig nameDest isFraud", rows)
    split = time_split(stash(build_transaction_features(ledger)).frame)
    exact_auc = pairwise_auc(
        np.array(amounts[1_600:]), np.array([row[-1] for row in rows[1_600:]])
    )
    assert exact_auc > 0.95
    assert experiments.walk_forward_validate(split.rows).first().auc == pytest.approx(
        exact_auc
    )
    assert experiments.compare_feature_sets(split).first().auc == pytest.approx(
        exact_auc
    )
    cv_result = tuning.cross_validate(split.train, MODEL_INPUTS, [LIGHT_RIDGE])
    assert cv_result.mean_auc[LIGHT_RIDGE] == pytest.approx(exact_auc, abs=0.02)


@pytest.mark.query("compare_feature_sets")
def test_feature_sets_are_compared_on_test_split(result, features, train):
    binned = bin_by_decile(features, train)

    def compute_expected_auc(df, input_cols):
        model = ExactRidge(df[df.split == "train"], input_cols)
        return pytest.approx(model.auc(df[df.split == "test"]), abs=0.005)

    assert collect_rows(result) == [
        ("base", 13, compute_expected_auc(features, MODEL_INPUTS)),
        ("binned", 13, compute_expected_auc(binned, MODEL_INPUTS)),
        ("extended", 22, compute_expected_auc(features, experiments.EXTENDED_INPUTS)),
    ]


@pytest.mark.query("user_risk_model")
def test_user_model_trains_on_extract_only(result, db):
    input_cols = list(experiments.USER_INPUTS)
    train_df = db.sql(risk_sql.USER_RISK_MART).df().dropna(subset=input_cols)
    gold_sql = risk_sql.user_risk_sql(f"({risk_sql.USER_FEATURES})")
    senders_sql = f"SELECT * EXCLUDE (fraud_count) FROM ({gold_sql}) WHERE user_id IS NOT NULL ORDER BY 1"
    expected = ExactRidge(train_df, input_cols, "label").probability(
        db.sql(senders_sql).df()
    )

    scored = result.orderBy("user_id")
    assert_same_rows(scored.drop("probability"), db.sql(senders_sql))
    np.testing.assert_allclose(scored.toPandas().probability, expected, atol=0.01)


def test_reloaded_pipeline_matches_scoring_expression(spark, toy, tmp_path):
    model = classifier.fit_classifier(toy, ["signal", "flat"])
    classifier.save_model(model, str(tmp_path / "model"))
    transformed = classifier.load_model(str(tmp_path / "model")).transform(toy)
    assert_same_rows(
        classifier.score(model, toy).select("id", "probability", "prediction"),
        transformed.select(
            "id", vector_to_array("probability")[1], expr("int(prediction)")
        ),
    )


@pytest.mark.parametrize("constant", [0.1, 1 / 3, 977.77])
def test_constant_feature_has_zero_coefficient(toy, constant):
    df = toy.where("id < 593").withColumn("flat", lit(constant))
    coefs = LinearModel.of(
        classifier.fit_classifier(df, ["signal", "flat"])
    ).coefficients
    assert coefs["flat"] == 0 and coefs["signal"] > 0


def test_joint_fits_match_spark_ml_fits(spark, sample_db):
    features = sample_db.sql(f"SELECT *, txn_id % 3 AS part FROM ({SPLIT_FEATURES})")
    df = spark.createDataFrame(features.to_arrow_table()).withColumn("flat", lit(0.1))
    df, input_cols = stash(df).frame, [*MODEL_INPUTS, "flat"]
    train_folds = {
        ElasticNetPenalty(0.01, 0.5): [0, 1],
        ElasticNetPenalty(0.1, 1.0): [2],
        ElasticNetPenalty(1.0, 0.5): [0, 2],
    }
    subsets = {
        penalty: df.where(col("part").isin(folds))
        for penalty, folds in train_folds.items()
    }
    specs = {
        penalty: FitSpec(penalty, folds, class_sizes(subsets[penalty]).fraud_weight)
        for penalty, folds in train_folds.items()
    }
    for penalty, model in fit_together(df, input_cols, "part", specs).items():
        reference = LinearModel.of(
            classifier.fit_classifier(subsets[penalty], input_cols, penalty)
        )
        assert (
            df.agg(avg(F.abs(model.log_odds() - reference.log_odds()))).first()[0]
            < 0.005
        )
        assert model.coefficients["flat"] == 0


def test_joint_fit_reaches_optimum_with_extreme_outlier(toy):
    df = toy.withColumn("wild", when(col("id") == 0, 1e9).otherwise(col("id")))
    input_cols = ["signal", "wild", "isFraud"]
    spec = FitSpec(LIGHT_RIDGE, [0], fraud_weight=4.0)
    model = fit_together(
        df.withColumn("part", lit(0)), input_cols, "part", {"only": spec}
    )["only"]
    reference = ExactRidge(df.toPandas(), input_cols)
    std_coefs = np.array(list(model.coefficients.values())) * reference.deviation
    np.testing.assert_allclose(std_coefs, reference.standardised[:-1], atol=1e-5)


def test_joint_fit_rejects_null_features(toy):
    df_with_null = toy.withColumns({"signal": nullif("id", lit(9)), "part": lit(0)})
    with pytest.raises(ValueError, match="null, NaN or infinite"):
        fit_together(
            df_with_null, ["signal"], "part", {"only": FitSpec(LIGHT_RIDGE, [0], 4.0)}
        )


@pytest.mark.parametrize(
    "limits", [{"max_scans": 2}, {"max_scans": 8, "steps_per_scan": 1}]
)
def test_joint_fit_raises_if_not_converged(toy, limits):
    df = toy.withColumn("part", lit(0))
    specs = {"only": FitSpec(LIGHT_RIDGE, [0], 4.0)}
    with pytest.raises(RuntimeError, match="not converged"):
        fit_together(df, ["signal"], "part", specs, **limits)


def test_fold_assignment_without_ids_is_independent_of_partitioning(spark, sample_dir):
    silver = read_table(spark, sample_dir, "ledger").drop("txn_id")

    def assign_folds(settings):
        with temporary_settings(spark, settings):
            df = build_transaction_features(silver)
            return collect_rows(df.select(*TRANSACTION_COLUMNS, tuning.fold_number(df)))

    assert_same_rows(
        assign_folds({MIN_SLICE_ROWS_SETTING: 16, SHUFFLE_PARTITIONS: 3}),
        assign_folds({}),
    )


def test_tuning_scans_only_fold_label_and_feature_columns(toy, monkeypatch):
    read_schemas = []

    def fit_spy(df, *args):
        read_schemas.extend(re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df)))
        return fit_together(df, *args)

    monkeypatch.setattr(tuning, "fit_together", fit_spy)
    tuning.cross_validate(toy, ["signal"], [LIGHT_RIDGE])
    assert read_schemas == ["fold:bigint,isFraud:int,signal:double"]


def test_fit_classifier_rejects_empty_input(toy):
    with pytest.raises(ValueError, match="no labelled rows"):
        classifier.fit_classifier(toy.where("id < 0"), ["signal"])


def test_tuning_does_not_depend_on_row_order(toy):
    original_auc, shuffled_auc = (
        tuning.cross_validate(df, ["signal"], [LIGHT_RIDGE]).mean_auc
        for df in (toy, toy.repartition(3).sortWithinPartitions(desc("id")))
    )
    assert original_auc == pytest.approx(shuffled_auc)


def test_tuning_skips_folds_without_fraud_and_breaks_ties_by_weakest_penalty(toy):
    grid = [ElasticNetPenalty(1.0, 1.0), LIGHT_RIDGE]
    one_fraud = tuning.cross_validate(
        toy.where("id = 0 OR isFraud = 0"), ["signal"], grid
    )
    no_fraud = tuning.cross_validate(toy.where("isFraud = 0"), ["signal"], grid)
    assert list(one_fraud.mean_auc.values()) == [0.5, 0.5]
    assert list(no_fraud.mean_auc.values()) == [None, None]
    assert one_fraud.best == no_fraud.best == LIGHT_RIDGE


@pytest.mark.query("tuning_report")
def test_tuning_report_matches_independent_cross_validation(result, sample_db):
    report = result.collect()
    auc_by_penalty = {(row.reg_param, row.l1_ratio): row.mean_auc for row in report}
    assert list(auc_by_penalty) == list(tuning.PENALTY_GRID)
    assert [row.mean_auc for row in report if row.is_best] == [
        max(auc_by_penalty.values())
    ]
    assert auc_by_penalty[1, 0.5] == auc_by_penalty[1, 1] == 0.5

    train = sample_db.sql(
        f"FROM ({SPLIT_FEATURES}) WHERE split = 'train' ORDER BY txn_id"
    ).df()
    fold_assignments = np.random.default_rng(0).integers(3, size=(4, len(train)))
    for penalty, auc in auc_by_penalty.items():
        expected = [
            ExactElasticNet(train[~is_validation], MODEL_INPUTS, *penalty).auc(
                train[is_validation]
            )
            for fold in range(3)
            for is_validation in fold_assignments == fold
        ]
        assert auc == pytest.approx(np.mean(expected), abs=0.02)


@pytest.mark.query("train_fraud_model")
def test_training_run_is_consistent_and_beats_random_baseline(result, sample_db):
    features = sample_db.sql(SPLIT_FEATURES).df()
    test = features[features.split == "test"]
    [run] = result.collect()
    assert (run.cutoff_step, run.train_rows) == (
        features.cutoff_step[0],
        len(features) - len(test),
    )
    assert (run.tp + run.fn, run.tn + run.fp) == (
        test.isFraud.sum(),
        (test.isFraud == 0).sum(),
    )
    assert run.Accuracy == pytest.approx((run.tp + run.tn) / len(test))
    assert (run.reg_param, run.l1_ratio) in tuning.PENALTY_GRID
    train = features[features.split == "train"]
    optimum = ExactElasticNet(train, MODEL_INPUTS, run.reg_param, run.l1_ratio)
    assert run.AUC > 0.7 and run.AUC == pytest.approx(optimum.auc(test), abs=0.005)
