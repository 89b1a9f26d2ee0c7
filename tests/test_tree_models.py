import json
import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tabwright.models.boosting import BoostedClassifier, BoostedRegressor
from tabwright.models.ensemble import load_ensemble
from tabwright.operators.encode import AssembleFeatures, FeatureArray
from tabwright.operators.steps import fit, load_model, save_model
from tabwright.sources.schemas import FRAUD_TREES
from tests.support import values

ASSEMBLER = AssembleFeatures(["a", "b"], coded=["kind"])


def make_synthetic_df(spark, n_rows):
    """Generate rows whose label depends on a feature interaction and on a subset of categorical levels.

    No single threshold on the category codes separates that subset from the other levels.
    """
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=n_rows),
            "b": rng.integers(0, 4, n_rows),
            "kind": rng.choice(list("pqrs"), n_rows),
        }
    )
    pdf.loc[:99, "kind"] = None
    signal = 2 * pdf.a * (pdf.b > 1) + 4 * pdf.kind.isin(["p", "r"]) - 3
    return spark.createDataFrame(
        pdf.assign(
            signal=signal, y=(signal + rng.logistic(size=n_rows) > 0).astype(int)
        )
    )


@pytest.fixture(scope="module")
def planted(spark):
    return make_synthetic_df(spark, 3000)


@pytest.fixture(scope="module")
def large(spark):
    return make_synthetic_df(spark, 60_000)


def test_threshold_value_goes_right_and_null_follows_default_direction(table):
    nodes = [
        (1, 1, 0, "x", 2.0, 2, 3, True, 0.0, 2.0),
        (2, 1, 1, "leaf", 0.0, 2, 2, False, -1.0, 1.0),
        (3, 1, 1, "leaf", 0.0, 3, 3, False, 1.0, 1.0),
        (4, 2, 0, "leaf", 0.0, 4, 4, False, 0.25, 2.0),
    ]
    model = load_ensemble(table(FRAUD_TREES.ddl, nodes))
    assert values(model.transform(table("x double", [1.0, 2.0, None])), "margin") == [
        -0.75,
        1.25,
        -0.75,
    ]
    with pytest.raises(ValueError, match="lacks: x"):
        model.transform(table("other double", [1.0]))
    with pytest.raises(ValueError, match="child that does not exist"):
        load_ensemble(table(FRAUD_TREES.ddl, nodes[:2]))


@pytest.mark.parametrize(
    "learner",
    [BoostedClassifier("y", 6, 3, 0.3), BoostedRegressor("signal", 6, 3, 0.3)],
)
def test_leaf_values_match_mean_residual_after_previous_trees(large, learner):
    model = fit([ASSEMBLER, learner], large)
    scored_pdf = model.transform(large).toPandas()
    ensemble = model.stages[-1].ensemble
    is_classifier = learner.label == "y"
    y = scored_pdf[learner.label].to_numpy()
    weight = (
        np.where(y == 1, (y == 0).sum() / y.sum(), 1)
        if is_classifier
        else np.ones(len(y))
    )
    margin = np.zeros(len(y))
    assert (len(ensemble.roots), ensemble.depth) == (6, 3)
    for tree_index, leaves in enumerate(
        ensemble.leaves(np.stack(scored_pdf.features)).T
    ):
        residual = 4 * (y - 1 / (1 + np.exp(-margin))) if is_classifier else y - margin
        cover = np.bincount(leaves, weight)[leaves]
        leaf_values = (
            (learner.rate if tree_index else 1)
            * np.bincount(leaves, weight * residual)[leaves]
            / cover
        )
        np.testing.assert_allclose(ensemble.value[leaves], leaf_values, atol=1e-9)
        np.testing.assert_allclose(ensemble.cover[leaves], cover)
        margin += leaf_values
    np.testing.assert_allclose(scored_pdf.margin, margin, atol=1e-8)


def test_reloaded_model_matches_original_including_unseen_levels(
    spark, planted, table, tmp_path
):
    model = fit(
        [ASSEMBLER, BoostedClassifier("y", trees=6, depth=3, rate=0.3)], planted
    )
    save_model(spark, model, str(tmp_path))
    scoring_df = table(
        "a double, b int, kind string",
        [(0.0, 0, "p"), (0.0, 0, "q"), (None, None, None), (9.0, 3, "new")],
    )
    predictions = values(
        load_model(spark, str(tmp_path)).transform(scoring_df), "prediction"
    )
    assert predictions == values(model.transform(scoring_df), "prediction")
    assert predictions[0] > 0.5 > predictions[1] and all(0 < p < 1 for p in predictions)


@pytest.mark.parametrize(
    "learner", [BoostedClassifier("y", trees=5, depth=2, rate=0.3)]
)
def test_trees_handle_single_class_and_constant_features(table, learner):
    df = table("x double, y int", [(1.0, 0)] * 20)
    assert (
        max(values(fit([FeatureArray(["x"]), learner], df).transform(df), "prediction"))
        < 0.5
    )
