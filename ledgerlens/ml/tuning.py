"""Tune the elastic net penalty by cross-validation."""

from __future__ import annotations

import itertools
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from ledgerlens.ml.classifier import LinearModel, ElasticNetPenalty
from ledgerlens.ml.joint_fit import FitSpec, Key, fit_together
from ledgerlens.ml.metrics import roc_auc
from ledgerlens.ml.prepare import ClassSizes, class_sizes_by
from ledgerlens.ml.selection import make_input_selector
from ledgerlens.operators.features import FEATURE_COLUMNS
from ledgerlens.schema import LABEL
from ledgerlens.scratch import create_literal_df, stash

# Regularisation strengths and L1 ratios to search, the fold count and the fold assignment seed.
REG_PARAMS = (0.01, 0.1, 1.0)
L1_RATIOS = (0.0, 0.5, 1.0)
FOLDS = 3
SEED = 42

PENALTY_GRID = tuple(
    itertools.starmap(ElasticNetPenalty, itertools.product(REG_PARAMS, L1_RATIOS))
)

_CHANCE = 0.5


@dataclass(frozen=True)
class TuningResult:
    """The mean validation AUC per penalty, or None if no fold contained both classes.

    The class ``sizes`` and the selected ``inputs`` are computed over all folds combined.
    """

    mean_auc: Mapping[ElasticNetPenalty, float | None]
    sizes: ClassSizes
    inputs: Sequence[str]

    @property
    def best(self) -> ElasticNetPenalty:
        """The penalty with the highest mean AUC. Ties go to the weakest regularisation."""
        return min(
            self.mean_auc, key=lambda penalty: (-(self.mean_auc[penalty] or 0), penalty)
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per penalty, with ``is_best`` marking the selected one."""
        rows = [
            (*penalty, auc, penalty == self.best)
            for penalty, auc in self.mean_auc.items()
        ]
        schema = "reg_param double, l1_ratio double, mean_auc double, is_best boolean"
        return create_literal_df(spark, rows, schema)


def fold_number(
    train_df: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> Column:
    """Assign each row a deterministic fold by hashing its source transaction columns.

    Derived features are excluded because floating-point sums vary slightly with partitioning.
    """
    source_cols = [name for name in train_df.columns if name not in FEATURE_COLUMNS]
    hash_cols = ["txn_id", "step", "amount"] if "txn_id" in source_cols else source_cols
    return pmod(xxhash64(lit(seed), *hash_cols), lit(num_folds))


def held_out_auc(
    rows: DataFrame,
    group: str,
    models: Mapping[Key, LinearModel],
    held_out_groups: Mapping[Key, int],
) -> dict[Key, float | None]:
    """Compute each model's AUC on its held-out group, all in a single scan.

    The coefficients are joined in as a table. Inlining them as one expression per model
    would generate a method too large for the JVM to compile.
    """
    if not models:
        return {}
    input_cols = sorted(
        {name for model in models.values() for name in model.coefficients}
    )
    coef_cols = [f"_slope{index}" for index in range(len(input_cols))]
    coefficients_df = create_literal_df(
        rows.sparkSession,
        [
            (
                model_id,
                held_out_groups[key],
                intercept,
                *(coefficients.get(name, 0.0) for name in input_cols),
            )
            for model_id, (key, (coefficients, intercept)) in enumerate(models.items())
        ],
        f"_model int, {group} long, _intercept double, "
        + ", ".join(f"{c} double" for c in coef_cols),
    )
    terms = (
        f"{coef_col} * `{name}`"
        for coef_col, name in zip(coef_cols, input_cols, strict=True)
    )
    log_odds = expr(" + ".join([*terms, "_intercept"]))
    # The coefficient table has only one row per model, so it is safe to broadcast.
    scores_df = rows.join(broadcast(coefficients_df), group).withColumn(
        "score", log_odds
    )
    auc_by_model = dict(roc_auc(scores_df, ["_model"]).collect())
    return {key: auc_by_model.get(model_id) for model_id, key in enumerate(models)}


def cross_validate(
    train_df: DataFrame,
    input_cols: Sequence[str],
    grid: Sequence[ElasticNetPenalty] = PENALTY_GRID,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> TuningResult:
    """Run k-fold cross-validation for every penalty in ``grid``.

    Feature selection excludes the validation fold. The fold, label and input columns are stored
    once; all fits share their scans of that data, and one more scan evaluates all models. A
    validation fold missing a class is skipped. If the training folds lack a class, the AUC is 0.5.
    """
    folds_df = stash(
        train_df.select(
            fold_number(train_df, num_folds, seed).alias("fold"), LABEL, *input_cols
        )
    ).frame
    fold_sizes = class_sizes_by(folds_df, "fold")
    select_features = make_input_selector(folds_df, input_cols)
    total_sizes = ClassSizes.together(fold_sizes.values())
    cv_splits = {
        fold: fold_sizes.keys() - {fold}
        for fold, sizes in fold_sizes.items()
        if sizes.has_both
    }
    specs_by_features, models = {}, {}
    for fold, train_folds in cv_splits.items():
        if ClassSizes.together(map(fold_sizes.get, train_folds)).has_both:
            specs = specs_by_features.setdefault(
                select_features(folds_df.filter(col("fold") != fold)), {}
            )
            specs |= {
                (penalty, fold): FitSpec(penalty, train_folds, total_sizes.fraud_weight)
                for penalty in grid
            }
    for selected_cols, specs in specs_by_features.items():
        models |= fit_together(folds_df, selected_cols, "fold", specs)
    auc_by_model = held_out_auc(
        folds_df, "fold", models, {(penalty, fold): fold for penalty, fold in models}
    )

    def compute_mean_auc(penalty: ElasticNetPenalty) -> float | None:
        fold_aucs = [auc_by_model.get((penalty, fold), _CHANCE) for fold in cv_splits]
        # Round so that floating-point summation order cannot break ties between penalties.
        return round(statistics.fmean(fold_aucs), 12) if fold_aucs else None

    return TuningResult(
        {penalty: compute_mean_auc(penalty) for penalty in grid},
        total_sizes,
        select_features(folds_df),
    )
