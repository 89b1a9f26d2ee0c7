"""Model-agnostic Shapley values, estimated by permutation sampling (Štrumbelj and Kononenko 2014).

Each permutation (or "walk") starts from a background row and substitutes the explained row's features one at a time,
attributing each change in the prediction to the substituted feature. Every background row gets its own random
permutation, plus a copy with the halves swapped so that each feature appears both early and late. Both are also
reversed (antithetic sampling), which makes the estimate exact for pairwise interactions. Additivity holds exactly for
any number of permutations.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabwright.functions import sql
from tabwright.functions.matrices import chunk_slices, map_matrix
from tabwright.models.base import MatrixFunction
from tabwright.operators.encode import FEATURES, feature_names, with_features
from tabwright.operators.split import SEED

NUM_PERMUTATIONS = 400

_CELLS_PER_CHUNK = 2**18


def _sample_permutations(
    background: np.ndarray, walks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return baseline rows and feature orders for at least ``walks`` permutations, equally many per background row."""
    n_rows, n_features = background.shape
    n_pairs = math.ceil(walks / 2 / n_rows)
    sampled = np.random.default_rng(SEED).permuted(
        np.tile(np.arange(n_features), (n_rows * math.ceil(n_pairs / 2), 1)), axis=1
    )
    forward = np.vstack([sampled, np.roll(sampled, n_features // 2, axis=1)])[
        : n_rows * n_pairs
    ]
    return np.tile(background, (2 * n_pairs, 1)), np.vstack([forward, forward[:, ::-1]])


def _predict_changed_rows(
    predict: MatrixFunction,
    perturbed: np.ndarray,
    changed: np.ndarray,
    prev_preds: np.ndarray,
) -> np.ndarray:
    """Score a (features, permutations, rows) array, skipping unchanged rows if they dominate, as with binary flags."""
    if changed.mean() > 0.5:
        return predict(perturbed.reshape(len(perturbed), -1).T).reshape(changed.shape)
    preds = prev_preds.copy()
    if changed.any():
        preds[changed] = predict(perturbed[:, changed].T)
    return preds


def explain_function(
    df: DataFrame,
    predict: MatrixFunction,
    background: np.ndarray,
    walks: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Explain any function that maps a (rows, features) matrix to one number per row. Requires no shuffle."""
    baselines, permutations = _sample_permutations(background, walks)
    baseline_preds = predict(baselines)
    perm_indices = np.arange(len(baselines))

    def compute_attributions(matrix: np.ndarray) -> np.ndarray:
        phi = np.zeros(matrix.shape)
        for chunk in chunk_slices(len(matrix), _CELLS_PER_CHUNK // baselines.size):
            instances = matrix[chunk].T
            perturbed = np.repeat(baselines.T[:, :, None], instances.shape[1], axis=2)
            contributions = np.empty(perturbed.shape)
            prev_preds = np.repeat(baseline_preds[:, None], instances.shape[1], axis=1)
            for feature_indices in permutations.T:
                changed = (
                    perturbed[feature_indices, perm_indices]
                    != instances[feature_indices]
                )
                perturbed[feature_indices, perm_indices] = instances[feature_indices]
                preds = _predict_changed_rows(predict, perturbed, changed, prev_preds)
                contributions[feature_indices, perm_indices] = preds - prev_preds
                prev_preds = preds
            phi[chunk] = contributions.mean(axis=1).T
        return phi

    return df.withColumns(
        {
            "phi": map_matrix(compute_attributions, FEATURES, "array<double>"),
            "base_value": lit(float(baseline_preds.mean())),
        }
    )


def explain_transformer(
    df: DataFrame,
    id_column: str,
    score: Callable[[DataFrame], DataFrame],
    background: np.ndarray,
    walks: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Explain a model that only scores DataFrames, such as an MLlib pipeline.

    Uses the same permutations as :func:`explain_function`. ``score`` must add ``prediction`` to rows with ``features``.
    Each row is exploded within its task into one perturbed row per permutation step, and the contributions are summed
    per feature before the shuffle.
    """
    names = feature_names(df)
    baselines, permutations = _sample_permutations(background, walks)
    steps = sql.select(
        df,
        [id_column],
        f"{FEATURES} AS own",
        f"explode(sequence(0, {len(baselines) - 1})) AS walk",
    )
    steps = steps.selectExpr("*", f"explode(sequence(0, {len(names)})) AS taken")
    baseline, order, ranks = (
        f"{sql.literal(matrix.tolist())}[walk]"
        for matrix in (baselines, permutations, permutations.argsort(axis=1))
    )
    perturbed = with_features(
        steps,
        f"transform(own, (x, i) -> if({ranks}[i] < taken, x, {baseline}[i]))",
        names,
    )
    scored = sql.with_columns(
        score(perturbed),
        {"last": f"get({order}, taken - 1)", "next": f"get({order}, taken)"},
    )
    phi_expr = sql.array(
        f"sum(prediction * (int(last <=> {index}) - int(next <=> {index}))) / {len(baselines)}"
        for index in range(len(names))
    )
    attributions = sql.aggregate(
        scored,
        [id_column],
        {"phi": phi_expr, "base_value": "avg(if(taken = 0, prediction, NULL))"},
    )
    return df.join(attributions, id_column)
