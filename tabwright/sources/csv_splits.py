"""Export train and test sets as CSV folders and read them back losslessly."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.functions import sql
from tabwright.session import run_concurrently
from tabwright.sources import documents
from tabwright.sources.tables import safe_overwrite_writer

# Null is written as \N. Backslashes are escaped so that no string collides with this marker, and line breaks are
# escaped to keep files splittable.
_ESCAPES = (("\\", r"\x5C"), ("\n", r"\x0A"), ("\r", r"\x0D"), ("\0", r"\x00"))
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    replace_args = [
        f"{sql.literal(old)}, {sql.literal(new)}" for old, new in replacements
    ]
    return sql.with_columns(
        df,
        {
            name: reduce(
                lambda expr, args: f"replace({expr}, {args})",
                replace_args,
                sql.quote(name),
            )
            for name, data_type in df.dtypes
            if data_type == "string"
        },
    )


def write_csv_splits(train_df: DataFrame, test_df: DataFrame, folder: str) -> None:
    """Write the ``train`` and ``test`` folders and their schema, overwriting any previous run's output."""
    spark = train_df.sparkSession

    def write_split(name: str, df: DataFrame) -> None:
        path = f"{folder}/{name}"
        safe_overwrite_writer(_replace_in_string_columns(df, _ESCAPES), path).csv(
            path, **_CSV_OPTIONS
        )

    with documents.producing(spark, folder):
        run_concurrently(
            spark,
            [
                partial(write_split, "train", train_df),
                partial(write_split, "test", sql.select(test_df, train_df.columns)),
            ],
        )
        documents.write_json(
            spark, f"{folder}/schema.json", train_df.schema.jsonValue()
        )


def read_csv_splits(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the train and test sets written by :func:`write_csv_splits`, restoring their original types and values."""
    documents.require_finished(spark, folder)
    schema = StructType.fromJson(documents.read_json(spark, f"{folder}/schema.json"))

    def read_split(name: str) -> DataFrame:
        df = spark.read.csv(
            f"{folder}/{name}", schema=schema, mode="FAILFAST", **_CSV_OPTIONS
        )
        return _replace_in_string_columns(
            df, [(escaped, char) for char, escaped in reversed(_ESCAPES)]
        )

    return read_split("train"), read_split("test")
