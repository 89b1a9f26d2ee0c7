"""External validation of a saved disease model on an independent cohort from the screening feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.operators.rows import union_all, replace_nans_with_null
from tabwright.operators.split import held_out_rows
from tabwright.operators.steps import load_model
from tabwright.plans import clinical
from tabwright.plans.ingest import Feed, ingest_feed, flag_duplicate_ids
from tabwright.plans.preparation import collect_report_rows
from tabwright.session import materialize
from tabwright.sources import documents
from tabwright.sources.tables import write_table

_METRIC_COLUMNS = (
    "n_rows",
    "positives",
    "tn",
    "fp",
    "fn",
    "tp",
    "precision",
    "recall",
    "f1",
    "average_precision",
)


def _with_rejection_reason(records_df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the reason a record is excluded from the cohort, or null if it is valid."""
    known_ids_df = patients_df.selectExpr("patient_id", "true AS is_known").distinct()
    joined_df = clinical.ENCODE_LABEL.transform(
        replace_nans_with_null(records_df)
    ).join(known_ids_df, "patient_id", "left")
    rejection_rules = [
        (f"{clinical.LABEL} IS NULL", "'unknown label'"),
        ("patient_id IS NULL", "'patient_id is missing'"),
        ("is_known", "'not a new patient'"),
    ]
    flagged_df = sql.with_columns(
        joined_df, {"problem": sql.case_when(rejection_rules)}
    ).drop("is_known")
    return materialize(flag_duplicate_ids(flagged_df, "patient_id"))


def validate_model(
    feed: Feed, patients_df: DataFrame, model_folder: str, output: str
) -> DataFrame:
    """Write and return a ``comparison`` of metrics for the test set, the full external cohort and each feed file.

    ``patients_df`` is the model's original dataset; nothing is refitted. Rejected lines are written to
    ``feed/quarantine``, invalid records to ``quarantine/records``, and the overall test and external metrics to
    ``report.json``.
    """
    spark = feed.spark
    with documents.producing(spark, output):
        records_df = _with_rejection_reason(
            ingest_feed(feed, f"{output}/feed").records, patients_df
        )
        write_table(
            records_df.filter("problem IS NOT NULL"), f"{output}/quarantine/records"
        )
        columns = [clinical.LABEL, *clinical.OBSERVATIONS]
        test_df = held_out_rows(
            clinical.RECIPE.split(patients_df, clinical.OBSERVATIONS)
        )
        cohorts = [
            sql.select(test_df, columns, "array('test') AS scopes"),
            sql.select(
                records_df.filter("problem IS NULL"),
                columns,
                "array('external', 'file:' || file_name) AS scopes",
            ),
        ]
        predictions_df = load_model(spark, model_folder).transform(union_all(cohorts))
        scoped_predictions_df = materialize(
            predictions_df.selectExpr(
                clinical.LABEL, "prediction", "explode(array_compact(scopes)) AS scope"
            )
        )
        metrics_df = clinical.EXPERIMENT.task.evaluate(
            scoped_predictions_df, ["scope"]
        ).select("scope", *_METRIC_COLUMNS)
        comparison_df = write_table(metrics_df, f"{output}/comparison")
        overall_metrics = collect_report_rows(
            comparison_df.filter("scope IN ('test', 'external')")
        )
        documents.write_json(
            spark,
            f"{output}/report.json",
            {row.pop("scope"): row for row in overall_metrics},
        )
    return comparison_df
