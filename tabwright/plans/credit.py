"""Loan default prediction: preprocessing of borrower records and modelling of serious delinquency."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.functions.numeric import percent
from tabwright.models.boosting import BoostedClassifier
from tabwright.models.linear import LinearModel, Logistic
from tabwright.models.validation import Classification
from tabwright.operators.checks import (
    FLAG_RATE_AGGREGATES,
    range_check_aggregates,
    null_count_expr,
)
from tabwright.operators.clean import CapAndFlag, FlagRules
from tabwright.operators.encode import FeatureArray
from tabwright.operators.features import LogFeatures, RowTotal
from tabwright.operators.impute import (
    ImputeMedian,
    flag_sentinels,
    flagged,
    invalid_value_rule,
    missing_value_rules,
)
from tabwright.operators.profile import describe_columns
from tabwright.operators.scale import ScaleRobust, ScaleStandard
from tabwright.operators.split import train_rows
from tabwright.operators.steps import find_step
from tabwright.plans.experiment import Experiment, explain_prediction
from tabwright.plans.preparation import PreparedData, Recipe, fit_and_save
from tabwright.sources import documents
from tabwright.sources.schemas import LATE_COUNTERS, LOANS

LABEL = "serious_dlq"

# The source system uses these sentinel values when a late-payment count is missing.
SENTINEL_CODES = (96, 98)

FLAGS = (
    "income_missing",
    "dependents_missing",
    "utilization_inconsistent",
    "debt_inconsistent",
    "utilization_capped",
    "debt_capped",
    "late_suspect",
)
_CLEANING_METRICS = ("n", "percent", "lowest", "highest", "passed")
RATIOS = ("utilization", "debt_ratio")
ROBUST_SCALED_COLUMNS = ("age", "debt_ratio_log", "income_log")
COLUMNS = (*LOANS.columns[1:], *FLAGS, "debt_ratio_log", "income_log", "total_past_due")

FLAG_SENTINEL_CODES = flag_sentinels(LATE_COUNTERS, SENTINEL_CODES, "late_suspect")
FLAG_INCONSISTENCIES = FlagRules(
    {
        "utilization_inconsistent": "open_lines = 0 AND utilization > 0",
        "debt_inconsistent": "monthly_income = 0 AND debt_ratio > 1",
    }
)
CAP_RATIOS = (
    CapAndFlag("utilization", "utilization_capped"),
    CapAndFlag("debt_ratio", "debt_capped"),
)
LOG_FEATURES = LogFeatures(
    {"debt_ratio": "debt_ratio_log", "monthly_income": "income_log"}, floor_at_zero=True
)
TOTAL_PAST_DUE = RowTotal(LATE_COUNTERS, "total_past_due")

# Order matters: consistency checks use imputed income and uncapped ratios; the log feature uses the capped debt ratio.
_CLEAN_AND_DERIVE_STAGES = (
    FlagRules(
        {
            "income_missing": "monthly_income IS NULL",
            "dependents_missing": "dependents IS NULL",
        }
    ),
    FLAG_SENTINEL_CODES,
    ImputeMedian(
        [
            *missing_value_rules(["monthly_income", "dependents"]),
            invalid_value_rule("age", 0),
            *flagged(LATE_COUNTERS, "late_suspect"),
        ]
    ),
    FLAG_INCONSISTENCIES,
    *CAP_RATIOS,
    LOG_FEATURES,
    TOTAL_PAST_DUE,
)


def cleaning_report(prepared: PreparedData) -> DataFrame:
    """Report duplicates removed, flag rates, remaining nulls, and whether both ratios are within [0, 1]."""
    raw_count = prepared.raw.count()
    removed_expr = f"{raw_count} - count(1)"
    nulls_expr = null_count_expr(prepared.rows.columns)
    metrics_by_item = {
        "duplicates": {
            "n": removed_expr,
            "percent": percent(removed_expr, str(raw_count)),
        },
        **dict.fromkeys(FLAGS, FLAG_RATE_AGGREGATES),
        "nulls_left": {"n": nulls_expr, "passed": f"{nulls_expr} = 0"},
        **dict.fromkeys(RATIOS, range_check_aggregates(0.0, 1.0)),
    }
    rows_expr = sql.array(
        sql.struct(
            {
                "item": sql.literal(item),
                **{
                    name: metrics.get(name, "NULL").replace("{x}", item)
                    for name in _CLEANING_METRICS
                },
            }
        )
        for item, metrics in metrics_by_item.items()
    )
    return sql.aggregate(prepared.rows, [], {"lines": rows_expr}).selectExpr(
        "inline_outer(lines)"
    )


def scaling_report(prepared: PreparedData) -> DataFrame:
    """Report training set summary statistics for the scaled columns before and after robust scaling."""
    *cleaning_stages, scaler = prepared.model.stages
    expressions = {f"before {column}": column for column in ROBUST_SCALED_COLUMNS}
    expressions |= {
        f"after {column}": scaled_expr
        for column, scaled_expr in scaler.expressions().items()
    }
    comparison_df = (
        PipelineModel(cleaning_stages)
        .transform(train_rows(prepared.split))
        .select(*sql.to_aliased_columns(expressions))
    )
    quartiles = {}
    for column, fitted_quartiles in scaler.quartiles.items():
        centre, spread = scaler.centres[column], scaler.spreads[column] or 1.0
        quartiles[f"before {column}"] = fitted_quartiles
        quartiles[f"after {column}"] = [
            None if value is None else (value - centre) / spread
            for value in fitted_quartiles
        ]
    summary_df = describe_columns(comparison_df, comparison_df.columns, quartiles)
    return summary_df.selectExpr(
        "substring_index(column_name, ' ', -1) AS column_name",
        "substring_index(column_name, ' ', 1) AS stage",
        *summary_df.columns[1:],
    )


RECIPE = Recipe(
    table=LOANS,
    deduplicate=True,
    label=LABEL,
    required=[LABEL],
    stages=(*_CLEAN_AND_DERIVE_STAGES, ScaleRobust(ROBUST_SCALED_COLUMNS)),
    columns=COLUMNS,
    reports={"cleaning": cleaning_report, "scaling": scaling_report},
)

# The debt ratio would split feature attribution with its log transform; the other features say little about repayment.
_NON_FEATURE_COLUMNS = (
    LABEL,
    "debt_ratio",
    "real_estate_loans",
    "dependents",
    "dependents_missing",
)
FEATURE_STAGES = (
    ScaleStandard(("monthly_income", "total_past_due", "open_lines", *LATE_COUNTERS)),
    FeatureArray([column for column in COLUMNS if column not in _NON_FEATURE_COLUMNS]),
)
LOGISTIC = Logistic(LABEL)

EXPERIMENT = Experiment(
    id_column="loan_id",
    task=Classification(LABEL),
    shared=FEATURE_STAGES,
    candidates={
        "logistic": [LOGISTIC],
        "boosted": [BoostedClassifier(LABEL, trees=300, depth=6, rate=0.3)],
    },
    explainer=explain_prediction,
    explained_rows=1000,
)


def fit_default_model(
    df: DataFrame, preprocessing_model: PipelineModel, folder: str
) -> PipelineModel:
    """Fit and save the logistic regression model, and write its feature coefficients to ``coefficients.json``."""
    model = fit_and_save(df, preprocessing_model, [*FEATURE_STAGES, LOGISTIC], folder)
    documents.write_json(
        df.sparkSession,
        f"{folder}/coefficients.json",
        find_step(model, LinearModel).coefficients(),
    )
    return model
