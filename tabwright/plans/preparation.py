"""Prepare train and test tables from raw data: filter, split, fit on the training set, transform all rows, report."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sql
from tabwright.models.validation import Stages
from tabwright.operators.rows import deduplicate_rows, replace_nans_with_null
from tabwright.operators.split import held_out_rows, split_rows, train_rows
from tabwright.operators.steps import chain_models, fit, load_model, save_model
from tabwright.plans.ingest import read_source
from tabwright.session import collect_bounded, materialize, run_concurrently
from tabwright.sources import documents
from tabwright.sources.tables import Table, safe_overwrite_writer, write_table

MAX_REPORT_ROWS = 10_000


@dataclass(frozen=True)
class PreparedData:
    """The ``raw`` table, its cleaned rows with their ``split``, the fitted ``model`` and the transformed ``rows``."""

    raw: DataFrame
    split: DataFrame
    model: PipelineModel
    rows: DataFrame


@dataclass(frozen=True)
class Recipe:
    """Data preparation configuration for a table whose first column is its ID.

    Steps run in order. ``deduplicate`` removes rows that differ only in their ID and ``other_ids``, so duplicates
    cannot leak between train and test. ``select`` derives the target and filters to valid rows; ``unusable`` selects
    the rows to quarantine. The split is stratified by ``label``, if set. The ``before_split`` stages are fitted on all
    cleaned rows, then ``stages`` are fitted on the training set only. CSV lines missing a ``required`` column are
    quarantined.
    """

    table: Table
    label: str | None
    stages: Stages
    columns: Sequence[str]
    reports: Mapping[str, Callable[[PreparedData], DataFrame]]
    required: Sequence[str] = ()
    deduplicate: bool = False
    other_ids: Sequence[str] = ()
    before_split: Stages = ()
    select: Callable[[DataFrame], DataFrame] | None = None
    unusable: Callable[[DataFrame], DataFrame] | None = None

    @property
    def id_column(self) -> str:
        return self.table.columns[0]

    def read(
        self, spark: SparkSession, source: str, source_format: str, output: str
    ) -> DataFrame:
        return read_source(
            spark, self.table, source, source_format, output, self.required
        )

    def split(self, raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the ID, label, ``split`` and untransformed ``columns`` of the cleaned rows, without fitting stages."""
        return self._split_kept(
            self._keep(raw_df, [self.id_column, *filter(None, [self.label]), *columns])
        )

    def prepare(self, raw_df: DataFrame) -> PreparedData:
        cleaned_df = self._keep(raw_df)
        split_df, pre_split_model = run_concurrently(
            raw_df.sparkSession,
            [
                partial(self._split_kept, cleaned_df),
                partial(fit, self.before_split, cleaned_df),
            ],
        )
        model = chain_models(
            pre_split_model,
            fit(self.stages, pre_split_model.transform(train_rows(split_df))),
        )
        return PreparedData(
            raw_df,
            split_df,
            model,
            sql.select(
                model.transform(split_df), [self.id_column, "split", *self.columns]
            ),
        )

    def _keep(
        self, raw_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        df = replace_nans_with_null(raw_df)
        if self.deduplicate:
            df = deduplicate_rows(df.drop(*self.other_ids), self.id_column)
        df = self.select(df) if self.select else df
        df = sql.select(df, columns) if columns else df
        return materialize(df) if self.deduplicate else df

    def _split_kept(self, cleaned_df: DataFrame) -> DataFrame:
        return split_rows(
            cleaned_df, self.id_column, self.label and sql.quote(self.label)
        )


def collect_report_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as JSON-serializable dicts."""
    return [
        row.asDict(recursive=True)
        for row in collect_bounded(df, MAX_REPORT_ROWS, "rows in a report")
    ]


def write_prepared(recipe: Recipe, raw_df: DataFrame, output: str) -> PreparedData:
    """Prepare a raw table and write the following, overwriting any previous output:

    - ``tables/split=train`` and ``tables/split=test``
    - ``preparation``, the fitted pipeline
    - ``report.json``
    - ``quarantine/rows``, if the recipe defines ``unusable``
    """
    spark = raw_df.sparkSession
    tables_dir = f"{output}/tables"
    with documents.producing(spark, output):
        prepared = recipe.prepare(raw_df)
        safe_overwrite_writer(prepared.rows, tables_dir).parquet(
            tables_dir, partitionBy="split"
        )
        written_df = spark.read.schema(prepared.rows.schema).parquet(tables_dir)
        prepared = replace(prepared, rows=sql.select(written_df, prepared.rows.columns))

        def write_report() -> None:
            jobs = [
                lambda report=report: collect_report_rows(report(prepared))
                for report in recipe.reports.values()
            ]
            documents.write_json(
                spark,
                f"{output}/report.json",
                dict(zip(recipe.reports, run_concurrently(spark, jobs))),
            )

        write_jobs = [
            write_report,
            partial(save_model, spark, prepared.model, f"{output}/preparation"),
        ]
        if recipe.unusable:
            write_jobs.append(
                partial(
                    write_table, recipe.unusable(raw_df), f"{output}/quarantine/rows"
                )
            )
        run_concurrently(spark, write_jobs)
    return prepared


def run_preparation(
    spark: SparkSession,
    recipe: Recipe,
    source: str,
    output: str,
    source_format: str = "parquet",
) -> DataFrame:
    """Run :func:`write_prepared` on a Parquet table or CSV files with a header and return the train and test rows."""
    return write_prepared(
        recipe, recipe.read(spark, source, source_format, output), output
    ).rows


def read_prepared(
    spark: SparkSession, prepared_dir: str
) -> tuple[DataFrame, PipelineModel]:
    """Load the rows and fitted preparation pipeline from a completed :func:`write_prepared` run."""
    documents.require_finished(spark, prepared_dir)
    return spark.read.parquet(f"{prepared_dir}/tables"), load_model(
        spark, f"{prepared_dir}/preparation"
    )


def fit_and_save(
    df: DataFrame, preparation_model: PipelineModel, stages: Stages, model_dir: str
) -> PipelineModel:
    """Fit a model on the training set and return it. The saved model includes preparation, so it can score raw rows."""
    model = fit(stages, train_rows(df))
    save_model(df.sparkSession, chain_models(preparation_model, model), model_dir)
    return model


def fit_and_score_held_out(
    recipe: Recipe, stages: Stages, raw_df: DataFrame, model_dir: str
) -> DataFrame:
    """Prepare a raw table, fit and save one model, and return the test rows with its ``margin`` and ``prediction``."""
    prepared = recipe.prepare(raw_df)
    return fit_and_save(prepared.rows, prepared.model, stages, model_dir).transform(
        held_out_rows(prepared.rows)
    )
