"""Resumable pipeline that ingests borrower files, then trains, saves and evaluates a credit default model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.operators.evaluate import average_precision
from tabwright.operators.rows import first_per_key
from tabwright.operators.split import held_out_rows, train_rows
from tabwright.plans import credit
from tabwright.plans.ingest import Feed, ingest_feed
from tabwright.plans.preparation import read_prepared, write_prepared
from tabwright.session import run_concurrently, create_local_df
from tabwright.sources import documents
from tabwright.sources.schemas import LOANS
from tabwright.sources.tables import write_table

_VALID_ROW_CONDITION = (
    f"coalesce(loan_id IS NOT NULL AND {credit.LABEL} IN (0, 1), false)"
)
_REPORT_SCHEMA = (
    "accepted bigint, borrowers bigint, train_rows bigint, test_rows bigint, test_positives bigint, "
    "average_precision double"
)


def run_files_to_model(feed: Feed, output: str) -> DataFrame:
    """Run the ``feed``, ``borrowers``, ``prepared``, ``fitted`` and ``report`` stages and return a one-row report.

    Each stage has its own directory and reads only upstream output. A stage is skipped if it already completed for the
    same input batches, so ingesting new files reruns every stage downstream of the feed.
    """
    spark = feed.spark
    loaded_feed = ingest_feed(feed, f"{output}/feed")

    def read_borrowers() -> DataFrame:
        return LOANS.read(spark, f"{output}/borrowers/table")

    def write_borrowers(stage_dir: str) -> None:
        deduped_df = first_per_key(
            loaded_feed.records.filter(_VALID_ROW_CONDITION),
            ["loan_id"],
            "struct(line_id, file_name)",
        )
        write_table(sql.select(deduped_df, LOANS.columns), f"{stage_dir}/table")
        write_table(
            loaded_feed.records.filter(f"NOT {_VALID_ROW_CONDITION}"),
            f"{stage_dir}/quarantine",
        )

    def prepare_borrowers(stage_dir: str) -> None:
        write_prepared(credit.RECIPE, read_borrowers(), stage_dir)

    def fit_model(stage_dir: str) -> None:
        df, preparation_model = read_prepared(spark, f"{output}/prepared")
        scored = credit.fit_default_model(
            df, preparation_model, f"{stage_dir}/model"
        ).transform(held_out_rows(df))
        write_table(
            scored.select("loan_id", credit.LABEL, "prediction"),
            f"{stage_dir}/predictions",
        )

    def write_report(stage_dir: str) -> None:
        df, _ = read_prepared(spark, f"{output}/prepared")
        predictions = spark.read.parquet(f"{output}/fitted/predictions")
        n_accepted, n_borrowers, n_train, test_metrics = run_concurrently(
            spark,
            [
                loaded_feed.records.count,
                read_borrowers().count,
                train_rows(df).count,
                lambda: average_precision(
                    predictions, credit.LABEL, "prediction"
                ).first(),
            ],
        )
        summary = {
            "accepted": n_accepted,
            "borrowers": n_borrowers,
            "train_rows": n_train,
            "test_rows": test_metrics.n_rows,
            "test_positives": test_metrics.positives,
            "average_precision": test_metrics.average_precision,
        }
        documents.write_json(spark, f"{stage_dir}/report.json", summary)

    stages: dict[str, Callable[[str], None]] = {
        "borrowers": write_borrowers,
        "prepared": prepare_borrowers,
        "fitted": fit_model,
        "report": write_report,
    }
    is_stale = False
    for name, run_stage in stages.items():
        stage_dir = f"{output}/{name}"
        is_stale = is_stale or not documents.is_finished(
            spark, stage_dir, loaded_feed.loads
        )
        if is_stale:
            with documents.producing(spark, stage_dir, loaded_feed.loads):
                run_stage(stage_dir)
    return create_local_df(
        spark,
        [documents.read_json(spark, f"{output}/report/report.json")],
        _REPORT_SCHEMA,
    )
