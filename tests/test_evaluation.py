import numpy as np
import pandas as pd
import pytest

from tabwright.operators import evaluate
from tabwright.queries import profiles, saved_models, saved_models_sql
from tabwright.sources.schemas import PAYMENT_NUMERIC_COLUMNS
from tests.support import average_precision, values


@pytest.mark.parametrize(
    ("labels", "scores", "expected"),
    [
        ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 5 / 6),
        ([0, 0, 1, 1], [0.5] * 4, 0.5),
        ([0, 0], [0.1, 0.2], 0),
        ([], [], 0),
    ],
)
def test_average_precision_uses_stepwise_sum(table, labels, scores, expected):
    df = table("y int, p double", zip(labels, scores))
    assert evaluate.average_precision(
        df, "y", "p"
    ).first().average_precision == pytest.approx(expected)


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    signal = rng.normal(size=4000)
    labels = (signal + rng.normal(size=4000) > 2).astype(int)
    return pd.DataFrame(
        {
            "y": labels,
            "smooth": signal,
            "tied": signal.round(),
            "crowded": 1000 + signal * 1e-6,
        }
    )


def test_precision_recall_curve_is_exact_across_many_buckets(spark, scores):
    df = spark.createDataFrame(scores)
    curve = (
        evaluate.precision_recall_curve(df, "y", "smooth", rows_per_bucket=100)
        .toPandas()
        .sort_values("step")
    )
    assert curve.step.tolist() == list(range(1, len(scores) + 1))
    assert curve.tp.tolist() == scores.sort_values("smooth").y[::-1].cumsum().tolist()
    actual = (
        evaluate.average_precision(df, "y", "smooth", rows_per_bucket=100)
        .first()
        .average_precision
    )
    assert actual == pytest.approx(average_precision(scores.y, scores.smooth))


@pytest.mark.parametrize("tolerance", [0.005, 1e-5])
def test_estimated_average_precision_is_within_tolerance(spark, scores, tolerance):
    score_cols = {name: name for name in ("smooth", "tied", "crowded")}
    result_df = evaluate.estimate_average_precision(
        spark.createDataFrame(scores), "y", score_cols, tolerance
    )
    expected = {name: average_precision(scores.y, scores[name]) for name in score_cols}
    assert dict(values(result_df, "model_name", "average_precision")) == pytest.approx(
        expected, abs=tolerance
    )


def test_classification_metrics_match_confusion_matrix(table):
    counts_df = table(
        "y int, hit boolean, n int",
        [(0, False, 852), (0, True, 181), (1, False, 147), (1, True, 225)],
    )
    metrics = evaluate.classification_metrics(
        counts_df.selectExpr("*", "explode(sequence(1, n))"), "y", "hit"
    ).first()
    assert list(metrics) == pytest.approx(
        [852, 181, 147, 225, 0.76655, 0.55419, 0.60484, 0.57841], abs=1e-5
    )


def test_precision_recall_and_f1_are_zero_without_positive_predictions(table):
    metrics = evaluate.classification_metrics(
        table("y int", [0, 0]), "y", "false"
    ).first()
    assert (metrics.precision, metrics.recall, metrics.f1) == (0, 0, 0)


def test_r2_is_null_for_constant_target(table):
    metrics = evaluate.regression_metrics(
        table("y int, p double", [(3, 1.0), (3, 5.0)]), "y", "p"
    ).first()
    assert (metrics.rmse, metrics.mae, metrics.r2) == (2, 2, None)


def test_flag_best_model_breaks_ties_by_list_order(table):
    results_df = table(
        "model string, score double", [("a", 0.5), ("z", 0.5), ("failed", None)]
    )
    flagged_df = evaluate.flag_best_model(
        results_df, "model", "score DESC", ["failed", "z", "a"]
    )
    assert values(flagged_df.where("is_best"), "model") == ["z"]


def test_approx_average_precision_of_saved_models_matches_reference(
    spark, harsh_dir, harsh_duck
):
    scored = harsh_duck.sql(
        f"FROM ({saved_models_sql.SCORE_LOANS}) JOIN loans USING (loan_id)"
    ).df()
    results = saved_models.approx_average_precision(spark, harsh_dir).collect()
    assert {row.model_name for row in results} == set(scored.model_name)
    for row in results:
        preds = scored[scored.model_name == row.model_name]
        assert (row.n_rows, row.positives) == (len(preds), preds.serious_dlq.sum())
        assert row.average_precision == pytest.approx(
            average_precision(preds.serious_dlq, preds.probability), abs=0.004
        )


def _assert_near_quartiles(row, observed: np.ndarray) -> None:
    for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        assert (
            np.mean(observed < estimate) <= quantile + 0.001
            and np.mean(observed <= estimate) >= quantile - 0.001
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, harsh_dir, harsh_duck):
    payments = harsh_duck.sql("FROM card_txns").df()
    results = profiles.approx_describe_columns(spark, harsh_dir).collect()
    assert len(results) == 2 * len(PAYMENT_NUMERIC_COLUMNS)
    for row in results:
        observed = (
            payments.loc[payments.is_fraud == row.is_fraud, row.column_name]
            .dropna()
            .to_numpy()
        )
        if len(observed):
            assert (row.n, row.lowest, row.highest) == (
                len(observed),
                observed.min(),
                observed.max(),
            )
            _assert_near_quartiles(row, observed)
        else:
            assert row[2:] == (0, None, None, None, None, None)


def test_approx_distinct_counts_are_within_five_percent(spark, harsh_dir, harsh_duck):
    profile = profiles.approx_distinct_profile(spark, harsh_dir).toPandas()
    assert profile.table_name.nunique() == 5
    for name, estimates in profile.set_index("column_name").groupby("table_name"):
        source = harsh_duck.sql(f"FROM {name}").df()
        assert estimates.n_values.to_dict() == source.count().to_dict()
        assert estimates.distinct_estimate.to_dict() == pytest.approx(
            source.nunique().to_dict(), rel=0.05
        )
