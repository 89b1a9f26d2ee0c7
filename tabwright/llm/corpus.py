"""Shared DataFrame helpers for row keys, intermediate tables and skew-tolerant group aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    translate,
    when,
    xxhash64,
)

from tabwright.session import materialize, get_shuffle_partitions

ROW_KEY = "row_key"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. For pure ASCII text, ``lower`` is equivalent and much faster than ``translate``."""
    translated = translate(text, UPPER_CASE, UPPER_CASE.lower())
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def row_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    fields = {
        "unnamed": isnull("doc_id"),
        "doc_id": col("doc_id"),
        "text_hash": xxhash64(text_or_empty()),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        ROW_KEY
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    temp_column = temp_column_name(df)
    with_struct = df.withColumn(temp_column, struct)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def join_on_row_key(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join ``attributes``, which must have at most one row per ``ROW_KEY``. Unmatched documents get nulls."""
    base_df = docs.drop(*(column for column in attributes.columns if column != ROW_KEY))
    key = temp_column_name(base_df)
    return (
        base_df.withColumn(key, row_key())
        .join(attributes.withColumnRenamed(ROW_KEY, key), key, "left")
        .drop(key)
    )


def settle(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Materialize an intermediate table to shared storage and clean up its shuffle files on the executors."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, output_dir)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def salt(spark: SparkSession, *columns: str) -> Column:
    """Compute a salt by hashing ``columns`` modulo the number of shuffle partitions."""
    return pmod(xxhash64(*columns), lit(get_shuffle_partitions(spark)))


def with_group_aggregates(
    df: DataFrame,
    group_key: str,
    salt_expr: Column,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its sum, minimum or maximum over the row's group.

    A plain window would send an entire group to one task. To avoid that skew, only the partial aggregates per salt are
    merged, and the results are joined back on the group key and salt.
    """
    salt_column = temp_column_name(df)
    salted = df.withColumn(salt_column, salt_expr)
    partial = salted.groupBy(group_key, salt_column).agg(
        *(agg(column).alias(column) for column, agg in aggregates.items())
    )
    group_window = Window.partitionBy(group_key)
    merged = partial.withColumns(
        {column: agg(column).over(group_window) for column, agg in aggregates.items()}
    )
    return (
        salted.drop(*aggregates)
        .join(merged, [group_key, salt_column])
        .drop(salt_column)
    )
