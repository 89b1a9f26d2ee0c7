"""Tests that compare feature attributions with exact Shapley values computed over all coalitions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabwright.explain import sampling
from tabwright.models.linear import LinearModel
from tabwright.operators.encode import FeatureArray
from tabwright.queries import explanations, saved_models_sql
from tests.support import shapley_values, shuffle_ids, tree_shapley_values, values


def _make_random_trees(max_depths: list[int]) -> list[dict]:
    """Build random unbalanced trees that split repeatedly on a few features, one of them categorical."""
    rng, nodes = np.random.default_rng(8), []

    def build_subtree(tree_id: int, depth: int, cover: float) -> int:
        node_id = len(nodes)
        node = {
            "node_id": node_id,
            "tree_id": tree_id,
            "node_depth": depth,
            "cover": cover,
            "left_levels": None,
        }
        node.update(
            threshold=float(rng.integers(-1, 2)), null_left=bool(rng.integers(2))
        )
        nodes.append(node)
        if depth == max_depths[tree_id] or (depth > 1 and rng.random() < 0.25):
            node.update(
                feature="leaf",
                left_id=node_id,
                right_id=node_id,
                leaf_value=rng.normal(),
            )
        else:
            node.update(
                feature=str(rng.choice(["a", "b", "c", "d", "code"])), leaf_value=0.0
            )
            if node["feature"] == "code":
                node["left_levels"] = rng.choice(4, 2, replace=False).tolist()
            left_fraction = rng.uniform(0.01, 0.99)
            node.update(
                left_id=build_subtree(tree_id, depth + 1, cover * left_fraction),
                right_id=build_subtree(tree_id, depth + 1, cover * (1 - left_fraction)),
            )
        return node_id

    for tree_id in range(len(max_depths)):
        build_subtree(tree_id, 0, 100.0)
    return nodes


def test_explain_function_matches_explain_transformer(spark):
    rng = np.random.default_rng(10)
    feature_names = ["a", "b", "c"]
    model = LinearModel(feature_names, [2.0, -1.0, 0.5], 0.3, "log_odds")
    background = rng.normal(size=(7, 3))
    pdf = pd.DataFrame(rng.normal(size=(20, 3)), columns=feature_names).reset_index(
        names="id"
    )
    df = FeatureArray(feature_names).transform(spark.createDataFrame(pdf))
    function_result = sampling.explain_function(
        df, model.prediction_function(), background, walks=40
    ).toPandas()
    explained_df = sampling.explain_transformer(
        df, "id", model.transform, background, walks=40
    )
    transformer_result = explained_df.orderBy("id").toPandas()
    assert np.stack(transformer_result.phi) == pytest.approx(
        np.stack(function_result.phi)
    )
    assert transformer_result.base_value.to_numpy() == pytest.approx(
        function_result.base_value
    )


def test_sampled_attributions_approximate_exact_shapley_values(
    spark, harsh_dir, harsh_duck
):
    terms = (
        harsh_duck.sql("FROM linear_models WHERE model_name = 'default_full'")
        .df()
        .set_index("feature")
    )
    intercept = terms.weight["intercept"]
    terms = terms.drop("intercept")
    raw = (
        harsh_duck.sql("FROM loans ORDER BY loan_id")
        .df()
        .set_index("loan_id")[terms.index]
        .astype(float)
    )
    contributions = (
        raw.fillna(terms.fill_value).clip(terms.lowest, terms.highest, axis=1)
        * terms.weight
    )
    background = contributions.loc[shuffle_ids(contributions.index, "background")[:100]]

    def value_fn(coalition):
        coalition_sum = contributions[list(coalition)].sum(axis=1)
        background_sum = background.drop(columns=list(coalition)).sum(axis=1)
        margins = coalition_sum.to_numpy()[:, None] + background_sum.to_numpy()
        return (1 / (1 + np.exp(-intercept - margins))).mean(axis=1)

    actual = explanations.explain_any_model(spark, harsh_dir).toPandas()
    phi = actual.pivot(index="loan_id", columns="feature", values="phi")
    errors = (
        (
            phi
            - pd.DataFrame(
                shapley_values(value_fn, list(contributions)), contributions.index
            )
        )
        .abs()
        .to_numpy()
    )
    assert errors.max() < 0.01 and errors.mean() < 0.001
    loans = actual.groupby("loan_id").first()
    assert (loans.base_value + phi.sum(axis=1)).to_numpy() == pytest.approx(
        value_fn(set(contributions)), abs=1e-12
    )
    assert loans.probability.to_numpy() == pytest.approx(
        value_fn(set(contributions)), abs=1e-12
    )


@pytest.fixture(scope="module")
def payments(harsh_duck) -> pd.DataFrame:
    return (
        harsh_duck.sql(saved_models_sql.SCORED_PAYMENTS)
        .df()
        .set_index("txn_id")
        .sort_index()
        .astype(float)
    )


@pytest.fixture(scope="module")
def exact_phi(harsh_duck, payments) -> pd.DataFrame:
    nodes = harsh_duck.sql("FROM fraud_trees").to_arrow_table().to_pylist()
    return tree_shapley_values(
        nodes, payments[sorted({node["feature"] for node in nodes} - {"leaf"})]
    )


def test_tree_shap_matches_exact_values_for_every_payment(
    spark, harsh_dir, payments, exact_phi
):
    actual = explanations.explain_trees(spark, harsh_dir).toArrow().to_pandas()
    phi = actual.pivot(index="txn_id", columns="feature", values="phi")
    np.testing.assert_allclose(phi, exact_phi, atol=1e-11)
    np.testing.assert_allclose(
        phi.sum(axis=1) + actual.base_value.unique().item(), payments.margin, atol=1e-11
    )


def test_importance_is_the_mean_absolute_attribution(spark, harsh_dir, exact_phi):
    expected = exact_phi.abs().mean().sort_values(ascending=False)
    top_features = (
        explanations.feature_importance(spark, harsh_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert top_features.feature.tolist() == expected.index[:10].tolist()
    assert top_features.importance.to_numpy() == pytest.approx(expected[:10].to_numpy())
    estimated = dict(
        values(
            explanations.approx_feature_importance(spark, harsh_dir),
            "feature",
            "importance",
        )
    )
    assert estimated == pytest.approx(expected.to_dict(), rel=0.1, abs=0.005)


def test_case_breakdown_accumulates_from_base_value_to_margin(
    spark, harsh_dir, payments, exact_phi
):
    actual = (
        explanations.case_breakdown(spark, harsh_dir).toPandas().sort_values("step")
    )
    assert set(actual.txn_id) == set(payments.index[payments.margin > 0])
    for txn_id, steps in actual.groupby("txn_id"):
        phi = exact_phi.loc[txn_id]
        payment = payments.loc[txn_id]
        top_features = sorted(
            phi.index, key=lambda name: (-round(abs(phi[name]), 9), name)
        )[:9]
        contributions = np.array([*phi[top_features], phi.drop(top_features).sum()])
        assert (steps.step.tolist(), steps.feature.tolist()) == (
            list(range(1, 11)),
            [*top_features, "other"],
        )
        np.testing.assert_allclose(
            steps.feature_value, [*payment[top_features], np.nan]
        )
        np.testing.assert_allclose(steps.phi, contributions, atol=1e-11)
        np.testing.assert_allclose(
            steps.running_total,
            payment.margin - phi.sum() + contributions.cumsum(),
            atol=1e-11,
        )
