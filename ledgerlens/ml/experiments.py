"""Experiments that retrain the classifier across time periods, feature sets, folds or datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from ledgerlens.functions.clock import week_number
from ledgerlens.functions.reshape import explode_records
from ledgerlens.ml import selection
from ledgerlens.ml.binning import QuantileBins
from ledgerlens.ml.classifier import (
    LIGHT_RIDGE,
    LinearModel,
    ElasticNetPenalty,
    fit_classifier,
    score,
)
from ledgerlens.ml.joint_fit import FitSpec, fit_together
from ledgerlens.ml.metrics import roc_auc
from ledgerlens.ml.prepare import (
    MODEL_INPUTS,
    ClassSizes,
    TimeSplit,
    class_sizes,
    class_sizes_by,
)
from ledgerlens.ml.tuning import FOLDS, held_out_auc
from ledgerlens.operators.features import FEATURE_COLUMNS
from ledgerlens.schema import LABEL
from ledgerlens.scratch import create_literal_df, stash
from ledgerlens.session import run_concurrently

# All stored features except the one derived from other rows' labels.
EXTENDED_INPUTS = (
    "amount",
    *(name for name in FEATURE_COLUMNS if name != "dest_hist_fraud"),
)
USER_INPUTS = ("txn_count", "avg_amount")

# P-values below this floor are treated as tied and ranked by the test statistic.
_MIN_P_VALUE = 1e-9


def walk_forward_validate(
    features: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    penalty: ElasticNetPenalty = LIGHT_RIDGE,
) -> DataFrame:
    """Compute the AUC for each week after the first, using a model trained on all prior weeks.

    The number of scans does not grow with the number of weeks. The AUC is null if the test week or
    its training data is missing a class.
    """
    df = features.withColumn("week", week_number())
    sizes = class_sizes_by(df, "week")
    weeks = list(sizes)
    train_weeks = {week: weeks[:index] for index, week in enumerate(weeks) if index}
    train_sizes = {
        week: ClassSizes.together(map(sizes.get, prior))
        for week, prior in train_weeks.items()
    }
    fit_specs = {
        week: FitSpec(penalty, train_weeks[week], train.fraud_weight)
        for week, train in train_sizes.items()
        if train.has_both
    }
    models = fit_together(df, inputs, "week", fit_specs)
    aucs = held_out_auc(df, "week", models, {week: week for week in models})
    return create_literal_df(
        features.sparkSession,
        [
            (
                week,
                sum(train),
                train.fraud,
                sum(sizes[week]),
                sizes[week].fraud,
                aucs.get(week),
            )
            for week, train in train_sizes.items()
        ],
        "week int, train_rows long, train_frauds long, "
        "test_rows long, test_frauds long, auc double",
    )


def compare_feature_sets(split: TimeSplit) -> DataFrame:
    """Compare held-out AUC across the base, decile-binned and extended feature sets."""
    spark = split.rows.sparkSession
    sizes = class_sizes(split.train)
    bins = QuantileBins.learn(split.train, MODEL_INPUTS, relative_error=0)
    binned_split = split._replace(rows=bins.apply(split.rows))
    feature_sets = {
        "base": MODEL_INPUTS,
        "binned": bins.columns,
        "extended": EXTENDED_INPUTS,
    }

    def fit_feature_set(name: str) -> dict:
        model = fit_classifier(binned_split.train, feature_sets[name], sizes=sizes)
        return {"feature_set": name, "score": LinearModel.of(model).log_odds()}

    aucs = {}
    if sizes.has_both:
        scores = explode_records(
            run_concurrently(spark, fit_feature_set, feature_sets, len(feature_sets))
        )
        aucs = dict(
            roc_auc(binned_split.test.select(LABEL, scores), ["feature_set"]).collect()
        )
    rows = [
        (name, len(inputs), aucs.get(name)) for name, inputs in feature_sets.items()
    ]
    return create_literal_df(
        spark, rows, "feature_set string, input_count int, auc double"
    )


def select_features_per_fold(
    train_df: DataFrame,
    num_folds: int = FOLDS,
    top_k: int = selection.NUM_TOP_CATEGORICAL_INPUTS,
) -> DataFrame:
    """Cross-validate chi-square feature selection, reporting selections and held-out AUC per fold.

    Each fold's selection and model use only the other folds. Candidates are the categorical inputs
    and the deciles of the continuous inputs; the raw continuous inputs are always included in the
    model. A feature selected in only some folds is unstable.
    """
    continuous = selection.continuous_inputs(train_df)
    bins = QuantileBins.learn(train_df, continuous, relative_error=0)
    candidates = [
        *(name for name in MODEL_INPUTS if name not in continuous),
        *bins.columns,
    ]
    df = stash(
        bins.apply(train_df).withColumn("fold", pmod("txn_id", lit(num_folds)))
    ).frame
    sizes = class_sizes_by(df, "fold")

    def sort_key(test: selection.ChiSquareResult) -> tuple:
        return max(test.p_value, _MIN_P_VALUE), -round(test.statistic, 4), test.feature

    def fit_excluding_fold(
        fold: int,
    ) -> tuple[list[selection.ChiSquareResult], LinearModel | None]:
        fold_train_df = df.filter(col("fold") != fold)
        tests = selection.rank_chi_square_tests(fold_train_df, candidates) or map(
            selection.ChiSquareResult, candidates
        )
        tests = sorted(tests, key=sort_key)
        if not ClassSizes.together(
            counts for i, counts in sizes.items() if i != fold
        ).has_both:
            return tests, None
        inputs = [*(test.feature for test in tests[:top_k]), *continuous]
        model = fit_classifier(
            fold_train_df, inputs, sizes=ClassSizes.together(sizes.values())
        )
        return tests, LinearModel.of(model)

    fold_results = run_concurrently(
        train_df.sparkSession, fit_excluding_fold, range(num_folds), num_folds
    )
    models = {fold: model for fold, (_, model) in enumerate(fold_results) if model}
    aucs = held_out_auc(df, "fold", models, {fold: fold for fold in models})
    return create_literal_df(
        train_df.sparkSession,
        [
            (fold, name, statistic, degrees_of_freedom, rank < top_k, aucs.get(fold))
            for fold, (tests, _) in enumerate(fold_results)
            for rank, (name, statistic, degrees_of_freedom, _) in enumerate(tests)
        ],
        "fold int, feature string, statistic double, degrees_of_freedom int, selected boolean, "
        "auc double",
    )


def predict_user_risk(past_gold: DataFrame, current_gold: DataFrame) -> DataFrame:
    """Add a fraud ``probability`` to the current gold table, training on an earlier snapshot.

    The model uses the same two features as the fixed rule. Users missing either feature get a null
    probability.
    """
    model = fit_classifier(
        past_gold.na.drop(subset=USER_INPUTS), USER_INPUTS, label="label"
    )
    return score(model, current_gold).drop("prediction")
