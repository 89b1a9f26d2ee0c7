"""Ridge and logistic regression, solved from statistics aggregated in Spark.

Both need only the loss, gradient and Hessian summed over all rows. Ridge is solved in a single pass. Logistic
regression takes about ten Newton passes, a fraction of what a quasi-Newton solver needs for the same precision, and
cross-validation folds share those passes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from tabwright.functions import sql
from tabwright.functions.matrices import map_matrix, to_matrix
from tabwright.models.base import MatrixFunction, Predictor, logistic
from tabwright.models.sums import sum_over_rows
from tabwright.models.weights import Weighting, balanced, require_binary_labels
from tabwright.operators.encode import FEATURES, feature_names
from tabwright.operators.split import MAX_CLASSES
from tabwright.operators.steps import Learner
from tabwright.session import cached, collect_bounded, coalesce_scan

MAX_FEATURES = 4096

_MAX_TERMS_IN_SQL = 64
_MIN_ROWS_PER_TASK = 25_000
_STEP_TOLERANCE = 1e-5
_LOSS_TOLERANCE = 1e-12

# (block of rows, margins) -> (total loss, per-row first derivatives, per-row second derivatives).
Loss = Callable[[pa.Table, np.ndarray], tuple[float, np.ndarray, np.ndarray]]


@dataclass
class LinearModel(Predictor):
    """A model whose margin is the intercept plus the weighted sum of the features."""

    names: Sequence[str]
    weights: Sequence[float]
    intercept: float
    link: str

    def with_margin(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("margin", self.margin_column())

    def margin_column(self) -> Column:
        if len(self.weights) <= _MAX_TERMS_IN_SQL:
            products = (
                f"{FEATURES}[{index}] * {sql.literal(weight)}"
                for index, weight in enumerate(self.weights)
            )
            return expr(" + ".join([sql.literal(self.intercept), *products]))
        # Unlike a matrix product, this sums every row in the same order, so identical rows get identical margins.
        weights = np.array(self.weights)
        intercept = self.intercept
        return map_matrix(
            lambda matrix: (matrix * weights).sum(axis=1) + intercept,
            FEATURES,
            "double",
        )

    def margin_function(self) -> MatrixFunction:
        weights = np.array(self.weights)
        intercept = self.intercept
        return lambda matrix: matrix @ weights + intercept

    def coefficients(self) -> dict[str, float]:
        return {"intercept": self.intercept, **dict(zip(self.names, self.weights))}


def _derivative_sums(
    df: DataFrame, losses: Sequence[Loss], coefficient_matrix: np.ndarray
) -> np.ndarray:
    """Aggregate the loss, gradient and upper triangle of the Hessian for each model in a single pass."""
    n_params = coefficient_matrix.shape[1]
    if n_params > MAX_FEATURES + 1:
        raise ValueError(f"a linear model can have at most {MAX_FEATURES:,} features")

    def aggregate_block(block: pa.Table) -> np.ndarray:
        x = np.column_stack([to_matrix(block[FEATURES]), np.ones(len(block))])
        sums = []
        for loss, coefficients in zip(losses, coefficient_matrix):
            loss_value, gradients, hessians = loss(block, x @ coefficients)
            weighted_x = x * np.sqrt(hessians)[:, None]
            sums += [
                [loss_value],
                gradients @ x,
                (weighted_x.T @ weighted_x)[np.triu_indices(n_params)],
            ]
        return np.concatenate(sums)

    totals = sum_over_rows(
        df,
        aggregate_block,
        len(losses) * (1 + n_params + n_params * (n_params + 1) // 2),
    )
    if not (totals.any() and np.isfinite(totals).all()):
        raise ValueError(
            "a linear model needs rows to fit on, with finite features and labels"
        )
    return totals.reshape(len(losses), -1)


@dataclass
class _NewtonSolver:
    """Newton's method for an L2-regularised loss, with step halving. The intercept is the last coefficient."""

    loss: Loss
    penalty: float
    point: np.ndarray
    last_point: np.ndarray | None = None
    last_value: float = np.inf
    settled: bool = False

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration using the output of :func:`_derivative_sums` for the current coefficients."""
        n_params = len(self.point)
        penalties = np.append(np.full(n_params - 1, self.penalty), 0)
        objective = sums[0] + penalties @ self.point**2 / 2
        if objective > self.last_value * (1 + _LOSS_TOLERANCE):
            self.point = (self.point + self.last_point) / 2
            return
        upper = np.zeros((n_params, n_params))
        upper[np.triu_indices(n_params)] = sums[1 + n_params :]
        hessian = upper + np.triu(upper, 1).T + np.diag(penalties)
        step = np.linalg.solve(hessian, sums[1 : 1 + n_params] + penalties * self.point)
        self.last_point = self.point
        self.last_value = objective
        self.point = self.point - step
        self.settled = (
            np.abs(step).max() < _STEP_TOLERANCE or objective < _LOSS_TOLERANCE
        )

    def model(self, names: Sequence[str], link: str) -> LinearModel:
        return LinearModel(names, self.point[:-1].tolist(), float(self.point[-1]), link)


def _step_solvers(df: DataFrame, solvers: Sequence[_NewtonSolver]) -> None:
    losses = [solver.loss for solver in solvers]
    coefficient_matrix = np.array([solver.point for solver in solvers])
    for solver, sums in zip(solvers, _derivative_sums(df, losses, coefficient_matrix)):
        solver.advance(sums)


def _half_squared_error(block: pa.Table, margins: np.ndarray):
    errors = margins - block["label"].to_numpy()
    return errors @ errors / 2, errors, np.ones(len(errors))


def _log_loss(class_weights: Mapping[int, float], held_out_fold: int) -> Loss:
    weight_by_label = np.array([class_weights.get(0, 0.0), class_weights.get(1, 0.0)])

    def compute_loss(block: pa.Table, margins: np.ndarray):
        labels = block["label"].to_numpy()
        probability = logistic(margins)
        weight = weight_by_label[labels] * (block["fold"].to_numpy() != held_out_fold)
        loss_value = weight @ np.logaddexp(0, margins * (1 - 2 * labels))
        return (
            loss_value,
            weight * (probability - labels),
            weight * probability * logistic(-margins),
        )

    return compute_loss


@dataclass
class Ridge(Learner):
    """Minimise the sum of squared errors plus ``alpha * sum(weights**2)``. The intercept is not regularised.

    ``link`` is the transform already applied to the target to produce the label: 'identity' or 'log1p'.
    """

    label: str
    alpha: float = 1.0
    link: str = "identity"

    def _fit(self, dataset: DataFrame) -> LinearModel:
        names = feature_names(dataset)
        solver = _NewtonSolver(
            _half_squared_error, self.alpha, np.zeros(len(names) + 1)
        )
        _step_solvers(
            coalesce_scan(
                dataset.selectExpr(
                    FEATURES, f"double({sql.quote(self.label)}) AS label"
                )
            ),
            [solver],
        )
        return solver.model(names, self.link)


@dataclass
class Logistic(Learner):
    """Minimise the weighted log-loss plus ``penalty / 2 * sum(weights**2)``. The intercept is not regularised."""

    label: str
    penalty: float = 1.0
    weighting: Weighting = balanced
    max_passes: int = 1000

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return self.fit_without_each_fold(sql.with_columns(dataset, {"fold": "-1"}), 1)[
            0
        ]

    def fit_without_each_fold(
        self, dataset: DataFrame, folds: int
    ) -> list[LinearModel]:
        """Fit one model per held-out ``fold``, each with its own class weights, sharing passes over the data."""
        names = feature_names(dataset)
        with cached(
            dataset.selectExpr(
                FEATURES, "fold", f"int({sql.quote(self.label)}) AS label"
            )
        ) as train_df:
            counts = collect_bounded(
                train_df.groupBy("fold", "label").count(),
                folds * MAX_CLASSES,
                "classes",
            )
            solvers = [
                _NewtonSolver(
                    _log_loss(self._class_weights(counts, fold), fold),
                    self.penalty,
                    np.zeros(len(names) + 1),
                )
                for fold in range(folds)
            ]
            coalesced_df = coalesce_scan(
                train_df, sum(n for _, _, n in counts) * folds / _MIN_ROWS_PER_TASK
            )
            for _ in range(self.max_passes):
                _step_solvers(
                    coalesced_df, [solver for solver in solvers if not solver.settled]
                )
                if all(solver.settled for solver in solvers):
                    return [solver.model(names, "log_odds") for solver in solvers]
        raise RuntimeError(
            f"logistic regression did not converge in {self.max_passes} passes"
        )

    def _class_weights(
        self, counts: Sequence[Row], held_out_fold: int
    ) -> dict[int, float]:
        class_counts = Counter()
        for fold, label, n in counts:
            if fold != held_out_fold:
                class_counts[label] += n
        return self.weighting(require_binary_labels(class_counts))
