"""Fit multiple logistic regressions on subsets of one table using shared scans.

Spark ML caches a copy of the rows for each model and makes about thirty passes over it. For the 27
models of a tuning run, that dominates training cost. With a dozen features, a single scan can
instead aggregate the gradient and Hessian of every model's loss, and Newton's method needs about
six scans in total and no cache. The objective matches Spark ML's, which still fits the saved model.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from ledgerlens.ml.classifier import LinearModel, ElasticNetPenalty
from ledgerlens.schema import LABEL

Key = TypeVar("Key")

# A fit has converged when a Newton step changes every standardised coefficient by less than this.
_STEP_TOLERANCE = 1e-3
_EPSILON = 1e-12


class FitSpec(NamedTuple):
    """The penalty, training groups and fraud class weight of one model to fit."""

    penalty: ElasticNetPenalty
    groups: Collection[int]
    fraud_weight: float


class _Loss(NamedTuple):
    """The weighted mean log loss with its gradient (``slope``) and Hessian (``curvature``)."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray


def fit_together(
    rows: DataFrame,
    input_cols: Sequence[str],
    group: str,
    specs: Mapping[Key, FitSpec],
    max_scans: int = 50,
    steps_per_scan: int = 2_000,
) -> dict[Key, LinearModel]:
    """Fit one model per spec, selecting its training rows by the integer column ``group``.

    Every fit needs rows of both classes, and the inputs must be non-null and finite. Raises
    ``RuntimeError`` if a fit has not converged after ``max_scans``. A Newton step that needs more
    than ``steps_per_scan`` inner iterations resumes after the next scan.
    """
    if not specs:
        return {}
    columns = enumerate([group, LABEL, *input_cols])
    numeric_df = rows.selectExpr(
        *(f"double(`{name}`) AS column{i}" for i, name in columns)
    )
    # Mean-centre the inputs to keep their sums of squares numerically stable.
    input_means = np.array(
        numeric_df.agg(*map(avg, numeric_df.columns[2:])).first(), dtype=float
    )
    solvers = {key: _NewtonSearch(spec, len(input_cols)) for key, spec in specs.items()}
    active = list(solvers.values())
    for _ in range(max_scans):
        for solver, loss in zip(
            active, _compute_losses(numeric_df, input_means, active), strict=True
        ):
            solver.advance(loss, steps_per_scan)
        if not (active := [solver for solver in active if not solver.done]):
            break
    else:
        raise RuntimeError(
            f"{len(active)} fits have not converged after {max_scans} scans"
        )

    def build_model(params: np.ndarray) -> LinearModel:
        coefficients = dict(zip(input_cols, params[1:].tolist(), strict=True))
        return LinearModel(coefficients, float(params[0] - params[1:] @ input_means))

    return {key: build_model(solver.point) for key, solver in solvers.items()}


def _compute_losses(
    numeric_df: DataFrame, input_means: np.ndarray, solvers: list[_NewtonSearch]
) -> list[_Loss]:
    """Compute each solver's current loss in one scan, with inputs centred on ``input_means``."""
    params = np.array([solver.point for solver in solvers])
    indices_by_groups = {}
    for index, solver in enumerate(solvers):
        indices_by_groups.setdefault(tuple(sorted(solver.fit.groups)), []).append(index)
    fraud_weights = np.array([[solver.fit.fraud_weight] for solver in solvers])
    num_models, num_params = params.shape

    # References nothing from this package, so executors need only NumPy and PyArrow.
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_models, 2 + num_params + num_params * num_params))
        for batch in batches:
            group, labels, *values = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            centred = np.vstack(
                [np.ones(len(labels)), np.array(values) - input_means[:, None]]
            )
            for groups, model_indices in indices_by_groups.items():
                row_mask = np.isin(group, groups)
                design, label = centred[:, row_mask], labels[row_mask]
                weight = np.where(label == 1, fraud_weights[model_indices], 1.0)
                log_odds = params[model_indices] @ design
                softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
                probability = np.exp(log_odds - softplus)
                hessian_weights = weight * probability * (1 - probability)
                sums[model_indices] += np.column_stack(
                    [
                        weight.sum(axis=1),
                        (weight * (softplus - label * log_odds)).sum(axis=1),
                        (weight * (probability - label)) @ design.T,
                        [((design * w) @ design.T).ravel() for w in hessian_weights],
                    ]
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums_df = numeric_df.mapInArrow(
        compute_partial_sums, "cell long, part double"
    )
    totals = partial_sums_df.groupBy("cell").sum("part").toArrow().sort_by("cell")
    sums = totals.column(1).to_numpy().reshape(num_models, -1)
    if not np.isfinite(sums).all():
        raise ValueError("the model inputs hold null, NaN or infinite values")
    means = sums[:, 1:] / sums[:, :1]
    return [
        _Loss(
            row[0],
            row[1 : 1 + num_params],
            row[1 + num_params :].reshape(num_params, num_params),
        )
        for row in means
    ]


class _NewtonSearch:
    """Proximal Newton solver for one fit (Lee, Sun and Saunders, 2014). Index 0 is the intercept."""

    def __init__(self, spec: FitSpec, num_inputs: int) -> None:
        strength = spec.penalty.reg_param * np.array([0.0] + [1.0] * num_inputs)
        self.fit = spec
        self.done = False
        self._l1 = strength * spec.penalty.l1_ratio
        self._l2 = strength * (1 - spec.penalty.l1_ratio)
        self._to_own_scale = np.eye(1 + num_inputs)
        self._trial = self._best = np.zeros(1 + num_inputs)
        self._best_objective = np.inf

    @property
    def point(self) -> np.ndarray:
        """The unstandardised coefficients to evaluate next, or the final ones once converged."""
        return self._to_own_scale @ self._trial

    def advance(self, loss: _Loss, max_iter: int) -> None:
        """Take a Newton step, or backtrack by halving the last step if the objective increased."""
        if np.isinf(self._best_objective):
            self._to_own_scale = _unstandardisation_matrix(loss.curvature)
        trial, scale = self._trial, self._to_own_scale
        objective = loss.value + self._l1 @ np.abs(trial) + self._l2 @ trial**2 / 2
        if objective > self._best_objective + _EPSILON:
            self._trial = (trial + self._best) / 2
            return
        self._best, self._best_objective = trial, objective
        gradient = scale.T @ loss.slope + self._l2 * trial
        hessian = scale.T @ loss.curvature @ scale + np.diag(self._l2)
        self._trial, converged = _minimise_quadratic(
            trial, gradient, hessian, self._l1, max_iter
        )
        self.done = converged and np.abs(self._trial - trial).max() < _STEP_TOLERANCE


def _unstandardisation_matrix(hessian_at_zero: np.ndarray) -> np.ndarray:
    """Return the matrix that unstandardises coefficients. Constant inputs get a coefficient of 0.

    With zero coefficients every row has the same predicted probability, so the Hessian is
    proportional to the inputs' weighted moments.
    """
    moments = hessian_at_zero / hessian_at_zero[0, 0]
    means = moments[0, 1:]
    second_moments = np.diag(moments)[1:]
    variances = second_moments - means**2
    inverse_std = (
        np.where(variances > _EPSILON * second_moments, variances, np.inf) ** -0.5
    )
    matrix = np.diag([1.0, *inverse_std])
    matrix[0, 1:] = -means * inverse_std
    return matrix


def _minimise_quadratic(
    start: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1: np.ndarray,
    max_iter: int,
) -> tuple[np.ndarray, bool]:
    """Minimise an L1-penalised quadratic with FISTA. Return the result and whether it converged."""
    step_size = 1 / (np.abs(hessian).sum(axis=1) + _EPSILON)
    current = lookahead = start
    for iteration in range(max_iter):
        updated = lookahead - step_size * (gradient + hessian @ (lookahead - start))
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
        if np.abs(thresholded - lookahead).max() < _STEP_TOLERANCE**3:
            return thresholded, True
        current, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - current
        )
    return current, False
