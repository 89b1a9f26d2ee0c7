"""Chronic kidney disease screening: preprocessing of incomplete records, imputer selection and classification."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sql
from tabwright.functions.numeric import percent
from tabwright.models.boosting import BoostedClassifier
from tabwright.models.linear import Logistic
from tabwright.models.validation import Classification, cross_validate
from tabwright.operators.checks import null_count_expr
from tabwright.operators.clean import (
    CoerceNumeric,
    EncodeLabel,
    MapValues,
    NormalizeText,
    NanToNull,
    NullOutOfRange,
    flag_missing,
)
from tabwright.operators.encode import AssembleFeatures, FeatureArray
from tabwright.operators.evaluate import flag_best_model
from tabwright.operators.impute import ImputeMedian, ImputeMode, missing_value_rules
from tabwright.operators.neighbours import ImputeKnn
from tabwright.operators.rows import replace_nans_with_null
from tabwright.operators.scale import ScaleStandard
from tabwright.plans.experiment import Experiment, explain_prediction
from tabwright.plans.ingest import read_source
from tabwright.plans.preparation import PreparedData, Recipe, collect_report_rows
from tabwright.sources import documents
from tabwright.sources.schemas import (
    FINDINGS,
    MEASUREMENTS,
    NUMERIC_MEASUREMENTS,
    PATIENTS,
    TEXT_MEASUREMENTS,
)
from tabwright.sources.tables import write_table

LABEL = "is_ckd"
OBSERVATIONS = (*MEASUREMENTS, *FINDINGS)
FLAGS = ("implausible", *(f"{column}_missing" for column in OBSERVATIONS))

# Binary encoding for each categorical finding.
FINDING_CODES = {
    **dict.fromkeys(("rbc", "pc"), {"normal": 1, "abnormal": 0}),
    **dict.fromkeys(("pcc", "ba"), {"present": 1, "notpresent": 0}),
    **dict.fromkeys(("htn", "dm", "cad", "pe", "ane"), {"yes": 1, "no": 0}),
    "appet": {"good": 1, "poor": 0},
}

ENCODE_LABEL = EncodeLabel("classification", LABEL, positive="ckd", negative="notckd")

# Sodium, creatinine and potassium values outside these limits are data entry errors.
NULLIFY_IMPLAUSIBLE = NullOutOfRange(
    lowest={"sod": 100.0}, highest={"sc": 20.0, "pot": 15.0}, flag="implausible"
)

CLEANING = PipelineModel(
    [
        NanToNull(NUMERIC_MEASUREMENTS),
        CoerceNumeric(TEXT_MEASUREMENTS),
        NormalizeText(["dm", "cad"], missing_tokens=["nan"]),
        NULLIFY_IMPLAUSIBLE,
    ]
)


def labelled(patients: DataFrame) -> DataFrame:
    return ENCODE_LABEL.transform(patients).filter(f"{LABEL} IS NOT NULL")


def unlabelled(patients: DataFrame) -> DataFrame:
    return ENCODE_LABEL.transform(patients).filter(f"{LABEL} IS NULL").drop(LABEL)


def _build_report_rows(df: DataFrame, metrics: list[tuple[str, str, str]]) -> DataFrame:
    rows_expr = sql.array(
        sql.struct(
            {
                "section": sql.literal(section),
                "item": sql.literal(item),
                "n": count_expr,
            }
        )
        for section, item, count_expr in metrics
    )
    counts_df = sql.aggregate(
        df, [], {"lines": rows_expr, "total": "count(1)"}
    ).selectExpr("inline_outer(lines)", "total")
    return counts_df.selectExpr(
        "section",
        "item",
        "n",
        f"if(section = 'totals', NULL, {percent('n', 'total')}) percent",
    )


def cleaning_report(prepared: PreparedData) -> DataFrame:
    """Report flag rates, encoded category counts, class and split sizes, and null counts before and after cleaning."""
    prepared_metrics = [
        *(("flag", flag, f"count_if({flag} = 1)") for flag in FLAGS),
        *(
            ("level", f"{finding}={code}", f"count_if({finding} <=> {code})")
            for finding in FINDINGS
            for code in ("0", "1", "null")
        ),
        *(("class", label, f"count_if({LABEL} = {label})") for label in ("0", "1")),
        *(
            ("rows", split, f"count_if(split = '{split}')")
            for split in ("train", "test")
        ),
        ("totals", "nulls_after", null_count_expr(OBSERVATIONS)),
    ]
    raw_metrics = [
        ("totals", "raw_rows", "count(1)"),
        ("totals", "left_out", f"count_if({LABEL} IS NULL)"),
        ("totals", "nulls_before", null_count_expr(PATIENTS.columns)),
    ]
    raw_df = ENCODE_LABEL.transform(replace_nans_with_null(prepared.raw))
    prepared_report_df = _build_report_rows(prepared.rows, prepared_metrics).filter(
        "section <> 'level' OR n > 0"
    )
    return prepared_report_df.unionByName(_build_report_rows(raw_df, raw_metrics))


RECIPE = Recipe(
    table=PATIENTS,
    select=labelled,
    unusable=unlabelled,
    label=LABEL,
    stages=[
        *CLEANING.stages,
        flag_missing(OBSERVATIONS),
        ImputeMedian(missing_value_rules(MEASUREMENTS)),
        ImputeMode(FINDINGS),
        MapValues(FINDING_CODES),
    ],
    columns=[*OBSERVATIONS, LABEL, *FLAGS],
    reports={"cleaning": cleaning_report},
)

FEATURE_ARRAY = FeatureArray([*OBSERVATIONS, *FLAGS])
BOOSTED = BoostedClassifier(LABEL, trees=50, depth=3, rate=0.3)

EXPERIMENT = Experiment(
    id_column="patient_id",
    task=Classification(LABEL),
    shared=[ScaleStandard(MEASUREMENTS), FEATURE_ARRAY],
    candidates={"logistic": [Logistic(LABEL)], "boosted": [BOOSTED]},
    choose_by_folds=True,
    explainer=explain_prediction,
    explained_rows=None,
)

# Feature pipelines for cleaned records. They differ only in how missing measurements are imputed.
IMPUTATION_METHODS = {
    "median": [
        ImputeMode(FINDINGS),
        ImputeMedian(missing_value_rules(MEASUREMENTS)),
        ScaleStandard(MEASUREMENTS),
        AssembleFeatures(
            MEASUREMENTS, one_hot=FINDINGS, drop_binary=True, drop_empty_numbers=True
        ),
    ],
    "knn": [
        ImputeMode(FINDINGS),
        ScaleStandard(MEASUREMENTS),
        ImputeKnn(MEASUREMENTS, "patient_id"),
        AssembleFeatures(MEASUREMENTS, one_hot=FINDINGS, drop_binary=True),
    ],
}


def compare_imputers(patients: DataFrame) -> DataFrame:
    """Cross-validate the same classifier with each imputation method.

    Mean scores are rounded to four decimal places so the more expensive method is not selected for a negligible gain.
    """
    candidates = {
        method: [*stages, Logistic(LABEL)]
        for method, stages in IMPUTATION_METHODS.items()
    }
    fold_metrics_df = cross_validate(
        CLEANING.transform(labelled(patients)),
        "patient_id",
        Classification(LABEL),
        candidates,
    )
    rounded_df = fold_metrics_df.selectExpr(
        "model AS method",
        "fold",
        "n_rows",
        "average_precision",
        "bround(cv_mean, 4) AS cv_mean",
        "bround(cv_std, 4) AS cv_std",
    )
    return flag_best_model(rounded_df, "method", "cv_mean DESC", list(candidates))


def run_imputer_comparison(
    spark: SparkSession, source: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Write and return the ``comparison``, record the best method in ``report.json`` and quarantine unlabelled rows."""
    patients = read_source(spark, PATIENTS, source, source_format, output)
    with documents.producing(spark, output):
        write_table(unlabelled(patients), f"{output}/quarantine/rows")
        comparison_df = write_table(compare_imputers(patients), f"{output}/comparison")
        fold_metrics = sorted(
            collect_report_rows(comparison_df),
            key=lambda row: (row["method"], row["fold"]),
        )
        best_method = next(row["method"] for row in fold_metrics if row["is_best"])
        documents.write_json(
            spark,
            f"{output}/report.json",
            {"chosen_method": best_method, "folds": fold_metrics},
        )
    return comparison_df
