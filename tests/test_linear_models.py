"""Compare the linear models, and the queries that use them, with NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tabwright.models.linear import Logistic, Ridge
from tabwright.operators.encode import FeatureArray
from tabwright.operators.steps import fit
from tabwright.plans.clinical import labelled
from tabwright.queries import credit, credit_sql, housing_sql
from tabwright.sources.schemas import (
    FINDINGS,
    LATE_COUNTERS,
    MEASUREMENTS,
    NUMERIC_PREDICTORS,
    PATIENTS,
    TEXT_PREDICTORS,
)
from tests.support import (
    average_precision,
    fit_balanced_logistic,
    assign_expected_folds,
    nearest_donors,
    ridge,
    standardise,
    values,
)


@pytest.fixture(scope="module")
def awkward_features() -> pd.DataFrame:
    """Return features on very different scales, including a constant, a collinear column and a rare indicator."""
    rng = np.random.default_rng(5)
    a = rng.normal(size=400)
    b = rng.lognormal(3, 1.5, 400)
    return pd.DataFrame(
        {
            "a": a,
            "b": b,
            "both": a + b,
            "constant": 1.0,
            "rare": (np.arange(400) < 2) * 1.0,
        }
    )


def test_ridge_matches_least_squares(spark, awkward_features):
    y = awkward_features.a * 2 + np.sin(awkward_features.b)
    df = spark.createDataFrame(awkward_features.assign(y=y))
    scored_df = fit(
        [FeatureArray(list(awkward_features)), Ridge("y", alpha=10.0)], df
    ).transform(df)
    assert values(scored_df, "prediction") == pytest.approx(
        ridge(awkward_features, y, 10.0)(awkward_features), abs=1e-8
    )


@pytest.mark.parametrize("noise", [1.0, 0.0], ids=["overlapping", "separable"])
def test_logistic_regression_converges_to_reference_solution(
    spark, awkward_features, noise
):
    y = (
        awkward_features.a + noise * np.random.default_rng(6).normal(size=400) > 1.5
    ).astype(int)
    df = spark.createDataFrame(awkward_features.assign(y=y))
    scored_df = fit(
        [FeatureArray(list(awkward_features)), Logistic("y")], df
    ).transform(df)
    assert values(scored_df, "prediction") == pytest.approx(
        fit_balanced_logistic(awkward_features, y)(awkward_features), abs=1e-8
    )


@pytest.mark.parametrize("labels", [[0, 2], [1, None], []])
def test_classifier_rejects_invalid_labels(table, labels):
    with pytest.raises(ValueError, match="labelled 0 or 1"):
        fit([FeatureArray(["y"]), Logistic("y")], table("y int", labels))


@pytest.fixture(scope="module")
def loans(harsh_duck) -> tuple[pd.DataFrame, pd.DataFrame]:
    loans_pdf = (
        harsh_duck.sql(credit_sql.PREPARE_CREDIT).df().set_index("loan_id", drop=False)
    )
    excluded_cols = [
        "loan_id",
        "split",
        "serious_dlq",
        "debt_ratio",
        "real_estate_loans",
        "dependents",
        "dependents_missing",
    ]
    x = loans_pdf.drop(columns=excluded_cols).astype(float)
    scaled_cols = ["monthly_income", "total_past_due", "open_lines", *LATE_COUNTERS]
    x[scaled_cols] = standardise(
        x[scaled_cols], x.loc[loans_pdf.split == "train", scaled_cols]
    )
    return loans_pdf, x.fillna(0)


def test_credit_default_model_matches_reference(spark, harsh_dir, loans):
    loans_pdf, x = loans
    is_train = loans_pdf.split == "train"
    expected = dict(
        zip(
            loans_pdf.loan_id,
            fit_balanced_logistic(x[is_train], loans_pdf.serious_dlq[is_train])(x),
        )
    )
    assert x.shape[1] == 16
    actual = dict(
        values(credit.fit_logistic(spark, harsh_dir), "loan_id", "probability")
    )
    assert actual == pytest.approx(expected, abs=1e-8)
    roundtrip_scores = dict(credit.model_roundtrip(spark, harsh_dir).collect())
    assert {
        loan_id: roundtrip_scores[loan_id] for loan_id in expected
    } == pytest.approx(expected, abs=1e-8)


def test_credit_default_cross_validation_matches_reference(spark, harsh_dir, loans):
    train_pdf, x = (pdf[loans[0].split == "train"] for pdf in loans)
    folds = assign_expected_folds(train_pdf, "loan_id", "serious_dlq")
    y = train_pdf.serious_dlq
    expected = [
        average_precision(
            y[folds == fold],
            fit_balanced_logistic(x[folds != fold], y[folds != fold])(x[folds == fold]),
        )
        for fold in range(5)
    ]
    actual = (
        credit.cross_validate_classifier(spark, harsh_dir)
        .toPandas()
        .sort_values("fold")
    )
    assert actual.n_rows.tolist() == np.bincount(folds).tolist()
    assert actual.average_precision.tolist() == pytest.approx(expected)
    assert (actual.cv_mean[0], actual.cv_std[0]) == pytest.approx(
        (np.mean(expected), np.std(expected))
    )


def _predict_ridge_prices(
    train_pdf: pd.DataFrame, scoring_pdf: pd.DataFrame
) -> np.ndarray:
    numeric_cols = list(NUMERIC_PREDICTORS)
    levels = [
        (column, level)
        for column in TEXT_PREDICTORS
        for level in set(train_pdf[column].dropna()) - {"None"}
    ]

    def build_features(pdf: pd.DataFrame) -> np.ndarray:
        scaled = standardise(
            pdf[numeric_cols].astype(float), train_pdf[numeric_cols].astype(float)
        ).fillna(0)
        return np.column_stack(
            [scaled, *(pdf[column] == level for column, level in levels)]
        )

    return np.expm1(
        ridge(build_features(train_pdf), train_pdf.sale_price_log, 10.0)(
            build_features(scoring_pdf)
        )
    )


@pytest.fixture(scope="module")
def homes(harsh_duck) -> pd.DataFrame:
    return harsh_duck.sql(housing_sql.PREPARE_HOUSING).df()


def _clinical_features(
    patients: pd.DataFrame, train_mask: np.ndarray, method: str
) -> np.ndarray:
    measurements = patients[list(MEASUREMENTS)].astype(float)
    if method == "median":
        measurements = measurements.fillna(measurements[train_mask].median())
    scaled = standardise(measurements, measurements[train_mask]).to_numpy().copy()
    if method == "knn":
        donors = scaled[train_mask]
        for (row, column), neighbours in nearest_donors(scaled, donors).items():
            scaled[row, column] = (
                donors[neighbours, column].mean() if len(neighbours) else 0
            )
    columns = [np.nan_to_num(scaled)]
    for finding in FINDINGS:
        levels = sorted(patients[finding][train_mask].dropna().unique())
        imputed = (
            patients[finding].fillna(patients[finding][train_mask].mode().min())
            if levels
            else None
        )
        columns += [
            imputed == level for level in (levels[1:] if len(levels) == 2 else levels)
        ]
    return np.column_stack(columns)
