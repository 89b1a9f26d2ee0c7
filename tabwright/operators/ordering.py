"""Distributed ranks and running totals for groups of any size.

A standard window processes each group in a single task. This module splits each group into ordered range buckets, runs
the window within each bucket and offsets the result by the totals of the preceding buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tabwright.functions import sql
from tabwright.session import checkpoint, get_shuffle_partitions

BUCKET = "_bucket"
BUCKETS_PER_PARTITION = 16
ROWS_PER_BUCKET = 50_000

# Cap the bucket count because the quantile sketch grows with the number of splits.
_MAX_VALUE_BUCKETS = 16_384


def over(by: Sequence[str], order_by: str | None = None) -> str:
    """Build an OVER clause partitioned on ``by``. The frame is cumulative if ordered, otherwise the whole partition."""
    partition = f"PARTITION BY {', '.join(map(sql.quote, by))}" if by else ""
    frame = (
        f" ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        if order_by
        else ""
    )
    return f"OVER ({partition}{frame})"


def with_value_buckets(
    df: DataFrame, column: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Assign rows to range buckets of roughly equal size, ordered by ``column``.

    Equal values share a bucket, so aggregate them first. This triggers actions on ``df``, which should be checkpointed.
    Numeric columns are split at approximate quantiles. Strings have no quantile sketch and require range partitioning.
    """
    max_buckets = min(
        BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        _MAX_VALUE_BUCKETS,
    )
    n_buckets = min(math.ceil(df.count() / rows_per_bucket), max_buckets)
    if n_buckets <= 1:
        return sql.with_columns(df, {BUCKET: "0"})
    if not isinstance(df.schema[column].dataType, NumericType):
        partitioned = df.repartitionByRange(n_buckets, sql.quote(column))
        return checkpoint(
            sql.with_columns(partitioned, {BUCKET: "spark_partition_id()"})
        )
    values = sql.with_columns(df, {"_value": f"double({sql.quote(column)})"})
    quantiles = values.approxQuantile(
        "_value", [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = [
        -math.inf,
        *sorted(set(filter(math.isfinite, quantiles)) or {0.0}),
        math.inf,
    ]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_value", outputCol=BUCKET, handleInvalid="keep"
    )
    return bucketizer.transform(values).drop("_value")


def running_totals(
    bucketed: DataFrame,
    by: Sequence[str],
    column: str,
    totals: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """Add a per-group cumulative sum of each expression in ``totals``, ordered by ``column``.

    The input must have a ``BUCKET`` column that is non-decreasing in ``column``. Summing ``1`` gives the row number.
    Each bucket's offsets are unioned in as one extra row, which avoids a join or broadcast.
    """
    direction = "DESC" if descending else "ASC"
    data_rows = sql.with_columns(bucketed, {**totals, "_is_row": "true"})
    bucket_totals = sql.aggregate(
        bucketed, [*by, BUCKET], {name: f"sum({expr})" for name, expr in totals.items()}
    )
    group_window = over(by, f"{BUCKET} {direction}")
    offsets = sql.with_columns(
        bucket_totals,
        {
            **{
                name: f"sum({sql.quote(name)}) {group_window} - {sql.quote(name)}"
                for name in totals
            },
            "_is_row": "false",
        },
    )
    bucket_window = over([*by, BUCKET], f"_is_row, {sql.quote(column)} {direction}")
    cumulative = sql.with_columns(
        data_rows.unionByName(offsets, allowMissingColumns=True),
        {name: f"sum({sql.quote(name)}) {bucket_window}" for name in totals},
    )
    return cumulative.filter("_is_row").drop("_is_row", BUCKET)
