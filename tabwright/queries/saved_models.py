"""Batch scoring and evaluation with the models saved in ``linear_models`` and ``fraud_trees``."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sql
from tabwright.functions.clock import hour_of_day
from tabwright.models.base import POSITIVE_MARGIN
from tabwright.models.ensemble import load_ensemble
from tabwright.models.scorecards import (
    Scorecard,
    load_scorecards,
    score_with_scorecards,
)
from tabwright.operators import cases, evaluate
from tabwright.operators.split import sample_rows
from tabwright.plans import credit, fraud, model_report
from tabwright.plans.housing import PRICE
from tabwright.plans.scoring import class_predictions
from tabwright.session import get_work_dir
from tabwright.sources.schemas import (
    CARD_TXNS,
    FRAUD_TREES,
    HOMES,
    LINEAR_MODELS,
    LISTINGS,
    LOANS,
)
from tabwright.sources.tables import write_table


def load_saved_scorecards(
    spark: SparkSession, sf_dir: str, task: str
) -> dict[str, Scorecard]:
    return load_scorecards(LINEAR_MODELS.load(spark, sf_dir), task)


def load_saved_fraud_model(spark: SparkSession, sf_dir: str) -> PipelineModel:
    return load_ensemble(FRAUD_TREES.load(spark, sf_dir))


def _scored_loans(spark: SparkSession, sf_dir: str) -> DataFrame:
    scorecards = load_saved_scorecards(spark, sf_dir, "default")
    return score_with_scorecards(
        LOANS.load(spark, sf_dir), scorecards, ["loan_id", credit.LABEL]
    )


def score_loans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all loans with each saved loan default model and write the predictions."""
    scores = class_predictions(_scored_loans(spark, sf_dir), ["loan_id", "model_name"])
    return write_table(scores, get_work_dir(spark, "loan-scores"))


def score_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all card payments with the saved tree ensemble and write the predictions."""
    scored = load_saved_fraud_model(spark, sf_dir).transform(
        CARD_TXNS.load(spark, sf_dir)
    )
    scores = scored.selectExpr(
        "txn_id",
        "margin",
        "prediction AS probability",
        f"{sql.flag(POSITIVE_MARGIN)} predicted",
    )
    return write_table(scores, get_work_dir(spark, "payment-scores"))


def score_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the price of every listing with each saved price model."""
    scored = score_with_scorecards(
        LISTINGS.load(spark, sf_dir),
        load_saved_scorecards(spark, sf_dir, "price"),
        ["listing_id"],
    )
    return scored.selectExpr(
        "listing_id", "model_name", "prediction AS predicted_price"
    ).distinct()


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for each saved loan default model."""
    return evaluate.classification_metrics(
        _scored_loans(spark, sf_dir), credit.LABEL, POSITIVE_MARGIN, ["model_name"]
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count payments by actual class and the class predicted by the saved fraud model."""
    scored = load_saved_fraud_model(spark, sf_dir).transform(
        CARD_TXNS.load(spark, sf_dir)
    )
    return evaluate.confusion_matrix(scored, fraud.LABEL, POSITIVE_MARGIN)


def average_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved fraud model's exact average precision, overall and by hour of day."""
    scored = load_saved_fraud_model(spark, sf_dir).transform(
        CARD_TXNS.load(spark, sf_dir)
    )
    scoped = scored.selectExpr(
        fraud.LABEL,
        "margin",
        f"explode(array('all', string({hour_of_day('time_s')}))) AS scope",
    )
    return evaluate.average_precision(
        scoped.filter("scope IS NOT NULL"), fraud.LABEL, "margin", ["scope"]
    )


def approx_average_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each saved loan default model's average precision to within 0.004 using score histograms."""
    margins = {
        name: scorecard.margin
        for name, scorecard in load_saved_scorecards(spark, sf_dir, "default").items()
    }
    return evaluate.estimate_average_precision(
        LOANS.load(spark, sf_dir), credit.LABEL, margins, tolerance=0.004
    )


def precision_recall_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision and recall of the ``default_full`` model at every threshold."""
    scored = load_saved_scorecards(spark, sf_dir, "default")["default_full"].score(
        LOANS.load(spark, sf_dir)
    )
    return evaluate.precision_recall_curve(scored, credit.LABEL, model_report.THRESHOLD)


def select_best_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the saved loan default models' metrics and flag the model with the highest average precision."""
    scorecards = load_saved_scorecards(spark, sf_dir, "default")
    comparison = model_report.compare_models(
        LOANS.load(spark, sf_dir), credit.LABEL, scorecards
    )
    return comparison.select(
        "model_name", *evaluate.RATES, "average_precision", "is_best"
    )


def metrics_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a JSON report comparing the saved loan default models and read back its scalar values."""
    path = f"{get_work_dir(spark, 'model-report')}/report.json"
    scorecards = load_saved_scorecards(spark, sf_dir, "default")
    model_report.write_model_report(
        LOANS.load(spark, sf_dir), credit.LABEL, scorecards, path
    )
    return model_report.read_report(spark, path)


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each saved price model on the original price scale and flag the one with the lowest RMSE."""
    scorecards = load_saved_scorecards(spark, sf_dir, "price")
    scored = score_with_scorecards(HOMES.load(spark, sf_dir), scorecards, [PRICE])
    metrics = evaluate.regression_metrics(scored, PRICE, "prediction", ["model_name"])
    return evaluate.flag_best_model(metrics, "model_name", "rmse", list(scorecards))


def predicted_vs_actual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each home's actual price and ``price_full`` prediction, with an axis range covering both."""
    scored = load_saved_scorecards(spark, sf_dir, "price")["price_full"].score(
        HOMES.load(spark, sf_dir)
    )
    predictions = scored.selectExpr("home_id", PRICE, "prediction AS predicted_price")
    return evaluate.with_axis_range(predictions, PRICE, "predicted_price")


def residual_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the homes with the smallest and largest absolute error for each saved price model."""
    scored = score_with_scorecards(
        HOMES.load(spark, sf_dir),
        load_saved_scorecards(spark, sf_dir, "price"),
        ["home_id", PRICE],
    )
    selected = cases.residual_cases(
        scored, "home_id", PRICE, "prediction", ["model_name"]
    )
    return selected.selectExpr(
        "model_name",
        "case_name",
        "home_id",
        PRICE,
        "prediction AS predicted_price",
        "abs_error",
    )


def risk_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the highest-risk loan and the loan nearest the decision threshold for each saved loan default model."""
    selected = cases.risk_cases(
        _scored_loans(spark, sf_dir), "loan_id", "prediction", ["model_name"]
    )
    return selected.selectExpr(
        "model_name", "case_name", "loan_id", "prediction AS probability"
    )


def first_positive_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first two payments in the explanation sample that the saved model classifies as fraud."""
    sample = sample_rows(
        CARD_TXNS.load(spark, sf_dir), "txn_id", fraud.EXPERIMENT.explained_rows
    )
    selected = cases.first_positive_cases(
        load_saved_fraud_model(spark, sf_dir).transform(sample),
        "position",
        POSITIVE_MARGIN,
    )
    return selected.selectExpr(
        "case_no", "txn_id", "position", "prediction AS probability"
    )
