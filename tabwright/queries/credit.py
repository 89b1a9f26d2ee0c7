"""Loan default queries over the ``loans`` table and the borrower file feed."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.models import weights
from tabwright.models.validation import cross_validate
from tabwright.operators.encode import FEATURES
from tabwright.operators.split import train_rows
from tabwright.operators.steps import fit
from tabwright.plans import credit, scoring
from tabwright.plans.credit_threshold import choose_thresholds
from tabwright.plans.experiment import CLASSIFIER_SUMMARY, prepare_and_train
from tabwright.plans.files_to_model import run_files_to_model
from tabwright.plans.preparation import PreparedData, run_preparation
from tabwright.queries.deliveries import landed_feed
from tabwright.session import get_work_dir
from tabwright.sources.schemas import LOANS


def _prepare_loans(spark: SparkSession, sf_dir: str) -> PreparedData:
    return credit.RECIPE.prepare(LOANS.load(spark, sf_dir))


def _fit_and_save_model(spark: SparkSession, sf_dir: str, output_dir: str) -> str:
    prepared = _prepare_loans(spark, sf_dir)
    credit.fit_default_model(prepared.rows, prepared.model, f"{output_dir}/model")
    return f"{output_dir}/model"


def prepare_credit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate, split, clean and scale the loans, using statistics from the training set only."""
    return run_preparation(
        spark, credit.RECIPE, LOANS.path_in(sf_dir), get_work_dir(spark, "credit")
    )


def train_credit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train logistic and boosted models, compare them on the test set and report the best model's top features."""
    results_df = prepare_and_train(
        credit.RECIPE,
        credit.EXPERIMENT,
        LOANS.load(spark, sf_dir),
        get_work_dir(spark, "credit"),
    )
    return results_df.select("model", *CLASSIFIER_SUMMARY)


def audit_credit_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the loans removed or flagged during preparation and check the output for nulls and out-of-range values."""
    return credit.cleaning_report(_prepare_loans(spark, sf_dir))


def audit_credit_scaling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics for the scaled loan columns before and after robust scaling."""
    return credit.scaling_report(_prepare_loans(spark, sf_dir))


def fit_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a class-balanced logistic model and return each prepared loan's probability of default."""
    prepared = _prepare_loans(spark, sf_dir)
    model = credit.fit_default_model(
        prepared.rows, prepared.model, get_work_dir(spark, "default-model")
    )
    return model.transform(prepared.rows).selectExpr(
        "loan_id", "split", credit.LABEL, "prediction AS probability"
    )


def cross_validate_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the logistic model's average precision with stratified 5-fold cross-validation on the training set."""
    train_df = train_rows(_prepare_loans(spark, sf_dir).rows)
    features_df = (
        fit(credit.FEATURE_STAGES, train_df)
        .transform(train_df)
        .select("loan_id", credit.LABEL, FEATURES)
    )
    return cross_validate(
        features_df, "loan_id", credit.EXPERIMENT.task, {"logistic": [credit.LOGISTIC]}
    ).drop("model")


def choose_default_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the minimum-cost refusal threshold for each cost of default and compare it with 0.5 on the test set."""
    return choose_thresholds(
        LOANS.load(spark, sf_dir), get_work_dir(spark, "default-threshold")
    )


def model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload a logistic model with its preprocessing, then predict each raw loan's probability of default."""
    output_dir = get_work_dir(spark, "loan-scores")
    return scoring.score_table(
        LOANS.load(spark, sf_dir),
        _fit_and_save_model(spark, sf_dir, output_dir),
        ["loan_id"],
        output_dir,
    )


def score_loan_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score default risk for each valid record in the borrower files, using a saved model trained on ``loans``."""
    output_dir = get_work_dir(spark, "loan-scores")
    return scoring.score_loan_files(
        landed_feed(spark, sf_dir, "credit"),
        _fit_and_save_model(spark, sf_dir, output_dir),
        output_dir,
    )


def credit_files_to_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline from borrower files to a saved model and report its counts and test average precision."""
    return run_files_to_model(
        landed_feed(spark, sf_dir, "credit"), get_work_dir(spark, "files-to-model")
    )


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each loan's weight under three weighting strategies for class imbalance."""
    strategies = {
        "balanced_weight": weights.balanced,
        "majority_weight": weights.up_to_majority,
        "positive_weight": weights.positives_like_negatives,
    }
    return weights.with_class_weights(
        LOANS.load(spark, sf_dir).select("loan_id", credit.LABEL),
        credit.LABEL,
        strategies,
    )
