"""Ingest CSV files into typed tables, loading each file exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sql
from tabwright.session import (
    cached,
    materialize,
    run_concurrently,
    repartition_if_small,
)
from tabwright.sources import csv_lines, documents
from tabwright.sources.batch_tables import BatchTable
from tabwright.sources.schemas import CSV_LINES, FEEDS
from tabwright.sources.tables import Table, write_table

SOURCE_FORMATS = ("parquet", "csv")

_LINE_IDS_PER_LOAD = 2**44
_FILE_REJECTED_CONDITION = sql.is_in(
    "problem", [csv_lines.NO_HEADER, csv_lines.BAD_HEADER]
)


def flag_duplicate_ids(records: DataFrame, id_column: str) -> DataFrame:
    """Set ``problem`` on otherwise valid records that share an ID, except the one with the lowest ``line_id``."""
    first_line_ids = sql.aggregate(
        records.filter("problem IS NULL"), [id_column], {"line_id": "min(line_id)"}
    )
    joined_df = records.join(
        first_line_ids.selectExpr("line_id", "true AS _is_first"), "line_id", "left"
    )
    duplicate_expr = f"if(_is_first, NULL, {sql.literal(f'{id_column} is repeated')})"
    return sql.select(
        sql.with_columns(
            joined_df, {"problem": f"coalesce(problem, {duplicate_expr})"}
        ),
        records.columns,
    )


def read_source(
    spark: SparkSession,
    table: Table,
    source: str,
    source_format: str,
    output: str,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read a raw table with its declared schema, writing invalid CSV lines to ``quarantine/lines`` under ``output``.

    Fields are mapped by header name. Files may omit the table's leading ``*_id`` columns: the primary ID then defaults
    to the line's position, and the others to null. A line is also quarantined if its ID or a ``required`` column is
    null, or if it duplicates the ID of an earlier line.
    """
    if source_format == "parquet":
        return table.read(spark, source)
    id_columns = takewhile(lambda column: column.endswith("_id"), table.columns)
    defaults = {
        column: "NULL" if position else "line_id"
        for position, column in enumerate(id_columns)
    }
    parsed_df = csv_lines.parse_records(
        csv_lines.read_lines(spark, source), table, defaults
    )
    null_checks = [
        (f"{sql.quote(name)} IS NULL", sql.literal(f"{name} is missing"))
        for name in (table.columns[0], *required)
    ]
    null_checked_df = sql.with_columns(
        parsed_df, {"problem": f"coalesce(problem, {sql.case_when(null_checks)})"}
    )
    validated_df = materialize(flag_duplicate_ids(null_checked_df, table.columns[0]))
    quarantine = write_table(
        csv_lines.rejected(validated_df), f"{output}/quarantine/lines"
    )
    records = table.conform(csv_lines.accepted(validated_df))
    if records.isEmpty() and not quarantine.filter(_FILE_REJECTED_CONDITION).isEmpty():
        raise ValueError(
            f"the files' header does not have the {len(table.columns)} columns of table {table.name}"
        )
    return records


def load_by_header(
    spark: SparkSession, table: Table, source: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Parse a directory of CSV files without deduplicating; write and return the typed ``records`` and ``quarantine``.

    Each quarantined line has a ``problem`` and a file-level ``status``: the file's rejection reason, or 'loaded'.
    """
    parsed_df = csv_lines.parse_records(csv_lines.read_lines(spark, source), table)
    status_expr = f"if({_FILE_REJECTED_CONDITION}, problem, 'loaded') AS status"
    with documents.producing(spark, output), cached(parsed_df):
        records = write_table(csv_lines.accepted(parsed_df), f"{output}/records")
        return records, write_table(
            csv_lines.rejected(parsed_df).selectExpr("*", status_expr),
            f"{output}/quarantine",
        )


@dataclass(frozen=True)
class Feed:
    """The source of one of the ``FEEDS``: CSV files, or a Parquet landing table with the lines of all feeds."""

    spark: SparkSession
    name: str
    source: str
    source_format: str = "csv"

    def file_names(self) -> DataFrame:
        if self.source_format == "csv":
            return csv_lines.list_files(self.spark, self.source)
        return self.lines().select("file_name").distinct()

    def lines(self, files: DataFrame | None = None, batch_id: int = 0) -> DataFrame:
        """Read the lines of all files, or only of ``files``. CSV lines in later batches get higher line IDs."""
        if self.source_format == "csv":
            lines = csv_lines.read_lines(self.spark, self.source, files)
            return sql.with_columns(
                lines, {"line_id": f"line_id + {batch_id * _LINE_IDS_PER_LOAD}"}
            )
        lines = (
            CSV_LINES.read(self.spark, self.source)
            .filter(f"feed = {sql.literal(self.name)}")
            .drop("feed")
        )
        return lines if files is None else lines.join(files, "file_name", "left_semi")


@dataclass(frozen=True)
class LoadedFeed:
    """All records and quarantined lines ingested so far, with the committed batch IDs in ``loads``."""

    records: DataFrame
    quarantine: DataFrame
    loads: list[int]


def ingest_feed(feed: Feed, output: str) -> LoadedFeed:
    """Incrementally load new files, appending valid lines to ``records`` and rejected lines to ``quarantine``.

    A batch is committed once its file names are in the ``files`` manifest, which is written last. A run that fails
    before the commit leaves no visible data, and the next run rewrites the same batch.
    """
    spark = feed.spark
    records, quarantine, manifest = (
        BatchTable(spark, f"{output}/{name}")
        for name in ("records", "quarantine", "files")
    )
    batch_ids = manifest.batches()
    new_files = (
        materialize(
            feed.file_names().join(manifest.read(batch_ids), "file_name", "left_anti")
        )
        if batch_ids
        else None
    )
    if new_files is None or not new_files.isEmpty():
        batch_id = max(batch_ids, default=-1) + 1
        lines = repartition_if_small(feed.lines(new_files, batch_id), "line_id")
        with cached(csv_lines.parse_records(lines, FEEDS[feed.name])) as parsed_df:
            valid_df = csv_lines.accepted(parsed_df)
            rejected_df = csv_lines.rejected(parsed_df)
            run_concurrently(
                spark,
                [
                    lambda: records.write(valid_df, batch_id),
                    lambda: quarantine.write(rejected_df, batch_id),
                ],
            )
            manifest.write(parsed_df.select("file_name").distinct(), batch_id)
        batch_ids = [*batch_ids, batch_id]
    return LoadedFeed(
        *run_concurrently(
            spark, [lambda: records.read(batch_ids), lambda: quarantine.read(batch_ids)]
        ),
        batch_ids,
    )
