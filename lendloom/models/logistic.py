"""Fit multiple L2-regularised logistic regressions in shared passes over the data.

With 70 features the Hessian is small, so Newton's method converges in about five passes, compared
with about thirty for Spark ML's L-BFGS. Each pass also updates all models in a cross-validation or
ablation, which Spark ML would fit sequentially. Passes read materialized data and cache nothing
on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.features.labels import TARGET
from lendloom.models.dataset import FEATURE_VALUES
from lendloom.models.scaling import Scaling
from lendloom.operators.matrices import sum_over_rows

MAX_ITERATIONS = 50

# Convergence is quadratic, so the remaining error is on the order of this tolerance squared.
STEP_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Objective:
    """A weighted sum of log losses, plus ``penalty`` times the sum of squared coefficients.

    Each row has weight ``class_weights[target]``, or 0 if it is in ``held_out_fold``. Features
    excluded by the ``used`` mask are set to 0, which leaves their coefficients at 0.
    """

    scaling: Scaling
    used: Sequence[bool]
    class_weights: tuple[float, float]
    penalty: float
    held_out_fold: int | None = None


def _derivatives(objective: Objective, params: np.ndarray) -> Callable[..., np.ndarray]:
    """Return a function that computes a batch's loss, gradient and Hessian at ``params``.

    The last entry of ``params`` is the intercept. The closure captures only arrays and numbers, so
    executors do not need this library installed.
    """
    centers = np.array(objective.scaling.centers)
    factors = np.where(objective.used, objective.scaling.factors, 0.0)
    class_weights = np.array(objective.class_weights)
    held_out_fold = objective.held_out_fold

    def evaluate(
        log_values: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        inputs = np.column_stack(
            [(log_values - centers) * factors, np.ones(len(log_values))]
        )
        weights = class_weights[labels] * (folds != held_out_fold)
        log_odds = inputs @ params
        log_normaliser = np.logaddexp(0, log_odds)
        scores = np.exp(log_odds - log_normaliser)
        weighted_inputs = inputs * np.sqrt(weights * scores * (1 - scores))[:, None]
        loss = weights @ (log_normaliser - labels * log_odds)
        gradient = (weights * (scores - labels)) @ inputs
        return np.concatenate(
            [[loss], gradient, (weighted_inputs.T @ weighted_inputs).ravel()]
        )

    return evaluate


class _NewtonSolver:
    """Newton's method for one objective, halving any step that increases the loss."""

    def __init__(self, objective: Objective):
        num_features = len(objective.used)
        self.objective = objective
        self.curvature = np.append(np.full(num_features, 2 * objective.penalty), 0.0)
        self.point, self.step = np.zeros((2, num_features + 1))
        self.loss = np.inf
        self.converged = False

    def advance(self, totals: np.ndarray) -> None:
        """Take a Newton step or backtrack, given summed ``_derivatives`` at the current point."""
        num_params = len(self.point)
        loss = totals[0] + self.curvature @ self.point**2 / 2
        if not np.isfinite(loss):
            raise ValueError("The training rows hold infinite feature values")
        if loss > self.loss:
            self.step = self.step / 2
            self.point = self.point - self.step
            return
        gradient = totals[1 : num_params + 1] + self.curvature * self.point
        hessian = totals[num_params + 1 :].reshape(num_params, num_params) + np.diag(
            self.curvature
        )
        self.loss, self.step = loss, -np.linalg.solve(hessian, gradient)
        self.point = self.point + self.step
        self.converged = np.abs(self.step).max() < STEP_TOLERANCE


def _run_iteration(examples: DataFrame, solvers: Sequence[_NewtonSolver]) -> None:
    evaluators = [_derivatives(solver.objective, solver.point) for solver in solvers]

    def evaluate_batch(batch: np.ndarray) -> np.ndarray:
        labels = batch[:, 0].astype(int)
        folds = batch[:, 1]
        values = batch[:, 2:]
        values = np.where(np.isnan(values), 0.0, values)
        log_values = np.sign(values) * np.log1p(np.abs(values))
        return np.concatenate(
            [evaluate(log_values, labels, folds) for evaluate in evaluators]
        )

    totals = sum_over_rows(examples, evaluate_batch).reshape(len(solvers), -1)
    for solver, solver_totals in zip(solvers, totals):
        solver.advance(solver_totals)


def minimise(train_df: DataFrame, objectives: Sequence[Objective]) -> list[np.ndarray]:
    """Return each objective's optimal coefficients, followed by its intercept.

    Rows must have a label and packed features, and both classes must have nonzero weight.
    """
    if not objectives:
        return []
    fold = "fold" if "fold" in train_df.columns else F.lit(0)
    examples = train_df.select(
        F.concat(F.array(TARGET, fold).cast("array<double>"), FEATURE_VALUES)
    )
    solvers = [_NewtonSolver(objective) for objective in objectives]
    for _ in range(MAX_ITERATIONS):
        _run_iteration(examples, [solver for solver in solvers if not solver.converged])
        if all(solver.converged for solver in solvers):
            return [solver.point for solver in solvers]
    raise RuntimeError(f"No convergence in {MAX_ITERATIONS} passes; raise the penalty")
