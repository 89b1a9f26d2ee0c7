"""Feature attribution and importance queries for the saved models."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.explain import linear, sampling, summary, trees
from tabwright.explain.background import background_matrix
from tabwright.functions import sql
from tabwright.models.base import POSITIVE_MARGIN
from tabwright.models.ensemble import TreeModel
from tabwright.models.scorecards import Scorecard
from tabwright.operators.steps import find_step
from tabwright.plans.experiment import TOP_FEATURES
from tabwright.queries.saved_models import load_saved_fraud_model, load_saved_scorecards
from tabwright.session import repartition_if_small, get_work_dir
from tabwright.sources.schemas import CARD_TXNS, HOMES, LOANS
from tabwright.sources.tables import write_table


def _explain_scorecard(
    scorecard: Scorecard, df: DataFrame, id_column: str
) -> DataFrame:
    scored_df = scorecard.score(scorecard.assemble(df))
    return linear.explain_linear(
        scored_df, scorecard.model, background_matrix(scored_df, id_column)
    )


def _load_default_scorecard(spark: SparkSession, sf_dir: str) -> Scorecard:
    return load_saved_scorecards(spark, sf_dir, "default")["default_full"]


def _explain_payments(
    spark: SparkSession, sf_dir: str, condition: str = "true"
) -> DataFrame:
    model = load_saved_fraud_model(spark, sf_dir)
    scored_df = model.transform(
        repartition_if_small(CARD_TXNS.load(spark, sf_dir), "txn_id")
    )
    return trees.explain_trees(scored_df.filter(condition), find_step(model, TreeModel))


def explain_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feature attributions for each home's predicted log price under the full price model."""
    scorecard = load_saved_scorecards(spark, sf_dir, "price")["price_full"]
    attributions_df = summary.attribution_rows(
        _explain_scorecard(scorecard, HOMES.load(spark, sf_dir), "home_id"),
        ["home_id", "base_value"],
    )
    return attributions_df.select("home_id", "feature", "value", "phi", "base_value")


def explain_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact attributions of each payment's fraud log-odds to the features the saved trees split on."""
    attributions_df = summary.attribution_rows(
        _explain_payments(spark, sf_dir), ["txn_id", "base_value"]
    )
    return write_table(
        attributions_df.select("txn_id", "feature", "phi", "base_value"),
        get_work_dir(spark, "payment-attributions"),
    )


def explain_any_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute model-agnostic feature attributions for each borrower's probability of default."""
    scorecard = _load_default_scorecard(spark, sf_dir)
    loans_df = LOANS.load(spark, sf_dir)
    background = background_matrix(scorecard.assemble(loans_df), "loan_id")
    scored_df = scorecard.score(
        scorecard.assemble(repartition_if_small(loans_df, "loan_id"))
    )
    explained_df = sampling.explain_function(
        scored_df, scorecard.model.prediction_function(), background
    )
    attributions_df = summary.attribution_rows(
        explained_df, ["loan_id", "base_value", "prediction"]
    )
    return attributions_df.selectExpr(
        "loan_id", "feature", "phi", "base_value", "prediction AS probability"
    )


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved fraud model's ten most important features across all payments."""
    ranked_df = summary.feature_importance(_explain_payments(spark, sf_dir))
    return ranked_df.filter(f"importance_rank <= {TOP_FEATURES}").select(
        "importance_rank", "feature", "importance"
    )


def approx_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the fraud model's feature importances from a sample sized for 10% relative or 0.005 absolute error."""
    model = load_saved_fraud_model(spark, sf_dir)
    return summary.estimate_feature_importance(
        CARD_TXNS.load(spark, sf_dir),
        "txn_id",
        lambda payments_df: trees.explain_trees(
            model.transform(payments_df), find_step(model, TreeModel)
        ),
        relative=0.1,
        absolute=0.005,
    )


def attribution_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary plot data: each borrower's attributions with raw feature values and importance ranks."""
    scorecard = _load_default_scorecard(spark, sf_dir)
    raw_values = sql.array(
        f"double({sql.quote(feature)})" for feature in scorecard.features
    )
    explained_df = _explain_scorecard(
        scorecard,
        sql.with_columns(LOANS.load(spark, sf_dir), {"raw": raw_values}),
        "loan_id",
    )
    return summary.attribution_summary(
        explained_df, ["loan_id"], values="raw"
    ).withColumnRenamed("value", "raw_value")


def case_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose the score of each payment predicted as fraud into the base value and its largest contributions."""
    return summary.case_breakdown(
        _explain_payments(spark, sf_dir, POSITIVE_MARGIN), ["txn_id"]
    )


def refusal_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to three top contributing features per predicted default as reasons for refusing credit."""
    explained_df = _explain_scorecard(
        _load_default_scorecard(spark, sf_dir), LOANS.load(spark, sf_dir), "loan_id"
    )
    reasons_df = summary.top_reasons(
        explained_df.filter(POSITIVE_MARGIN), ["loan_id", "prediction"]
    )
    output_df = reasons_df.selectExpr(
        "loan_id", "reason_no", "feature", "phi", "prediction AS probability"
    )
    return write_table(output_df, get_work_dir(spark, "refusal-reasons"))
