"""A Newton solver that minimises L2-penalised log loss for multiple fits at once.

Each pass is one Spark job that sums gradients and Hessians over all rows. With up to a few hundred
coefficients the Hessian is small, and the solver converges in six to ten passes where L-BFGS
takes dozens. All fits share each pass, so cross-validating a grid of penalties needs no more
scans than a single fit. Networks use the Gauss-Newton approximation of the Hessian with
Levenberg-Marquardt damping.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from holdfast.errors import ModelError
from holdfast.functions.text import named
from holdfast.models.layers import sigmoid
from holdfast.operators.batches import sum_over_batches
from holdfast.training.architectures import Architecture

MAX_PASSES = 200

# Leading entries of the sums: training row count, churn count and loss; holdout row count and loss.
_N_TOTALS = 5


@dataclass(frozen=True)
class OptimizationProblem:
    """Minimise mean log loss + penalty / 2 * |weights|^2 on all folds except `held_out_fold`."""

    penalty: float
    held_out_fold: int | None = None


@dataclass(frozen=True)
class Solution:
    """A fit result. `coefficients` ends with the unpenalised bias, or is None if a class is missing."""

    coefficients: np.ndarray | None
    n_rows: int
    n_held_out: int
    held_out_loss: float | None


def solve(
    examples: DataFrame,
    feature_cols: Sequence[str],
    architecture: Architecture,
    problems: Sequence[OptimizationProblem],
) -> list[Solution]:
    """Solve each problem on rows with complete `feature_cols`, an `outcome` and an optional `fold`.

    `examples` is scanned once per pass, so it should be materialized.
    """
    fold = "fold" if "fold" in examples.columns else lit(0)
    input_df = examples.select(*map(named, feature_cols), "outcome", fold)
    states = [_SolverState(architecture, problem) for problem in problems]
    n_coefficients = len(architecture.start())
    for _ in range(MAX_PASSES):
        active_states = [state for state in states if not state.is_done]
        if not active_states:
            return [state.best for state in states]
        trials = [(state.trial, state.problem.held_out_fold) for state in active_states]
        shape = (len(trials), _N_TOTALS + n_coefficients + n_coefficients**2)
        all_sums = sum_over_batches(
            input_df, partial(_batch_sums, architecture, trials), shape
        )
        for state, sums in zip(active_states, all_sums):
            state.advance(sums)
    raise ModelError(f"training did not converge in {MAX_PASSES} passes")


class _SolverState:
    """Solver state for one problem. It converges when the expected gain falls below tolerance."""

    def __init__(self, architecture: Architecture, problem: OptimizationProblem):
        self.problem = problem
        self.tolerance = architecture.tolerance
        self.trial = architecture.start()
        self.damping = architecture.damping
        self.penalties = np.append(np.full(len(self.trial) - 1, problem.penalty), 0)
        # Step size relative to a full Newton step, which repeatedly overshoots on extreme outliers.
        self.stride = 1.0
        self.best: Solution | None = None
        self.best_objective = self.expected_gain = math.inf

    @property
    def is_done(self) -> bool:
        return self.expected_gain < self.tolerance

    def advance(self, sums: np.ndarray) -> None:
        """Accept or reject the trial coefficients based on `sums`, and choose the next trial."""
        n_coefficients = len(self.trial)
        totals, gradient, hessian = np.split(
            sums, [_N_TOTALS, _N_TOTALS + n_coefficients]
        )
        n_rows, n_churned, loss, n_held_out, held_out_loss = totals.tolist()
        if n_churned in (0, n_rows):
            self.best, self.expected_gain = (
                Solution(None, int(n_rows), int(n_held_out), None),
                0,
            )
            return
        objective = loss / n_rows + self.penalties @ self.trial**2 / 2
        if objective < self.best_objective:
            mean_held_out_loss = held_out_loss / n_held_out if n_held_out else None
            self.best = Solution(
                self.trial, int(n_rows), int(n_held_out), mean_held_out_loss
            )
            self.best_objective = objective
            self._step_on(
                gradient / n_rows,
                hessian.reshape(n_coefficients, n_coefficients) / n_rows,
            )
        else:
            self._step_half_back()

    def _step_on(self, loss_gradient: np.ndarray, loss_hessian: np.ndarray) -> None:
        gradient = loss_gradient + self.penalties * self.trial
        step = np.linalg.solve(
            loss_hessian + np.diag(self.penalties + self.damping), gradient
        )
        self.stride = min(1.0, 2 * self.stride)
        self.trial = self.trial - self.stride * step
        self.expected_gain = gradient @ step / 2
        self.damping /= 2

    def _step_half_back(self) -> None:
        self.trial = (self.best.coefficients + self.trial) / 2
        self.stride /= 2
        self.expected_gain /= 2
        self.damping *= 8


def _batch_sums(
    architecture: Architecture, trials: list[tuple], batch: np.ndarray
) -> np.ndarray:
    """Return a batch's totals, gradient and flattened Hessian, with one row per trial."""
    inputs = np.column_stack([batch[:, :-2], np.ones(len(batch))])
    outcomes, folds = batch[:, -2], batch[:, -1]
    result = []
    for coefficients, held_out_fold in trials:
        z, jacobian = architecture.logits(coefficients, inputs)
        p = sigmoid(z)
        losses = np.logaddexp(0, np.where(outcomes == 1, -z, z))
        held_out_mask = folds == held_out_fold
        train_mask = ~held_out_mask
        totals = [
            train_mask.sum(),
            outcomes @ train_mask,
            losses @ train_mask,
            held_out_mask.sum(),
            losses @ held_out_mask,
        ]
        gradient = ((p - outcomes) * train_mask) @ jacobian
        weighted_jac = jacobian * np.sqrt(p * (1 - p) * train_mask)[:, None]
        result.append(
            np.concatenate([totals, gradient, (weighted_jac.T @ weighted_jac).ravel()])
        )
    return np.array(result)
