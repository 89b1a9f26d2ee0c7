"""Streaming ingestion of CSV lines from multiple feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.session import cached, run_concurrently, repartition_if_small
from tabwright.sources import csv_lines
from tabwright.sources.batch_tables import BatchTable
from tabwright.sources.csv_lines import IS_ACCEPTED, IS_REJECTED
from tabwright.sources.tables import Table
from tabwright.streaming.runner import run_stream

_NULL_FIELD_COUNT = (
    f"size(filter(fields, field -> {sql.is_in('field', csv_lines.MISSING_TOKENS)}))"
)
_FILE_COUNT_AGGREGATES = {
    "accepted": f"count_if({IS_ACCEPTED})",
    "rejected": f"count_if({IS_REJECTED})",
    "empty_lines": "count_if(line_no > 1 AND line_text = '')",
    "null_fields": f"sum(if({IS_ACCEPTED}, {_NULL_FIELD_COUNT}, 0))",
}


def ingest_deliveries(
    lines_df: DataFrame,
    feeds: Mapping[str, Table],
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Append well-formed lines to ``records/<feed>`` as string columns, and malformed lines to ``quarantine``.

    Returns cumulative counts per file. Each micro-batch writes its own counts, so the query is stateless.
    """
    spark = lines_df.sparkSession
    num_fields = sql.lookup(
        "feed", {feed: len(table.columns) for feed, table in feeds.items()}
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            csv_lines.validate_field_count(
                repartition_if_small(batch_df, "line_id"), num_fields
            )
        ) as validated_df:
            outputs = {
                "tally": sql.aggregate(
                    validated_df, ["file_name", "feed"], _FILE_COUNT_AGGREGATES
                ),
                "quarantine": csv_lines.rejected(validated_df),
            }
            for feed, table in feeds.items():
                column_exprs = {
                    column: csv_lines.field_value(position)
                    for position, column in enumerate(table.columns)
                }
                records_df = validated_df.filter(
                    f"{IS_ACCEPTED} AND feed = {sql.literal(feed)}"
                )
                outputs[f"records/{feed}"] = records_df.select(
                    "file_name", "line_no", *sql.to_aliased_columns(column_exprs)
                )
            tables = {
                name: BatchTable(spark, f"{output_dir}/{name}") for name in outputs
            }
            run_concurrently(
                spark,
                [
                    partial(tables[name].write, df, batch_id)
                    for name, df in outputs.items()
                ],
            )

    run_stream(lines_df, write_batch, output_dir, interval)
    counts_df = BatchTable(spark, f"{output_dir}/tally").read()
    return sql.aggregate(
        counts_df,
        ["file_name", "feed"],
        {name: f"sum({name})" for name in _FILE_COUNT_AGGREGATES},
    )
