"""Data profiling: missing values, duplicates, levels, summary statistics and correlations. NaN is treated as null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions import sql
from tabwright.functions.numeric import nan_to_null, percent
from tabwright.functions.sql import literal, quote
from tabwright.operators.ordering import (
    ROWS_PER_BUCKET,
    over,
    running_totals,
    with_value_buckets,
)
from tabwright.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    build_partial_sketches,
    quantiles_by_group,
    sketch_quantiles_expr,
)
from tabwright.operators.rows import replace_nans_with_null
from tabwright.session import checkpoint

_SUMMARY_AGGREGATES = {
    "n": "count(x)",
    "mean": "avg(x)",
    "std": "stddev_samp(x)",
    "lowest": "min(x)",
    "highest": "max(x)",
}
_QUARTILE_COLUMNS = (
    "double(quantiles[0]) AS q1",
    "double(quantiles[1]) AS median",
    "double(quantiles[2]) AS q3",
)
_SUMMARY_COLUMNS = ("n", "mean", "std", "lowest", *_QUARTILE_COLUMNS, "highest")

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 256


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``statistics`` per group and ``column_name`` in one aggregation. ``{x}`` is the column placeholder."""
    stats_array = sql.array(
        sql.struct(
            {
                "column_name": literal(column),
                **{
                    name: template.replace("{x}", quote(column))
                    for name, template in statistics.items()
                },
            }
        )
        for column in columns
    )
    return sql.select(
        sql.aggregate(replace_nans_with_null(df), by, {"_rows": stats_array}),
        by,
        "inline_outer(_rows)",
    )


def _column_index_rows(df: DataFrame, n_columns: int) -> DataFrame:
    """Return a placeholder row per column ``index``, so that aggregations report every column even on empty input."""
    return df.sparkSession.range(0, n_columns, 1, 1).selectExpr("int(id) AS index")


def aggregate_per_numeric_column(
    df: DataFrame, columns: Sequence[str], statistics: Mapping[str, str]
) -> DataFrame:
    """Numeric variant of :func:`aggregate_per_column`, where ``statistics`` aggregate a double column ``x``.

    The input is unpivoted because computing moments over dozens of columns generates more code than the JVM compiles.
    """
    numeric_array = sql.array(
        nan_to_null(f"double({quote(column)})") for column in columns
    )
    unpivoted = df.selectExpr(f"posexplode({numeric_array}) AS (index, x)")
    aggregated = sql.aggregate(
        unpivoted.unionByName(
            _column_index_rows(df, len(columns)), allowMissingColumns=True
        ),
        ["index"],
        statistics,
    )
    return aggregated.selectExpr(
        f"{literal(columns)}[index] AS column_name", *statistics
    )


def null_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` per group and column."""
    return aggregate_per_column(
        df, columns, {"n_rows": "count(1)", "n_missing": "count(1) - count({x})"}, by
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and null count, along with the table's total null count."""
    null_counts = sql.with_columns(
        null_profile(df, df.columns),
        {"position": f"int(array_position({literal(df.columns)}, column_name))"},
    )
    return null_counts.selectExpr(
        "column_name",
        "position",
        f"element_at({literal([data_type for _, data_type in df.dtypes])}, position) AS data_type",
        "n_rows",
        "n_missing",
        f"{percent('n_missing', 'n_rows')} AS missing_percent",
        "sum(n_missing) OVER () AS table_missing",
        "n_missing = 0 AS complete",
    )


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (``n_values``) and HyperLogLog ``distinct_estimate``.

    Partial sketches are merged in two stages so that no single task receives them all.
    """
    sketches = aggregate_per_column(
        sql.with_columns(
            df, {"_merger": f"spark_partition_id() % {_SKETCH_MERGE_GROUPS}"}
        ),
        df.columns,
        {
            "n": "count({x})",
            "sketch": f"hll_sketch_agg(if({{x}} IS NULL, NULL, xxhash64({{x}})), {_SKETCH_BITS})",
        },
        ["_merger"],
    )
    placeholders = _column_index_rows(df, len(df.columns)).selectExpr(
        f"{literal(df.columns)}[index] AS column_name", "0L AS n"
    )
    return sql.aggregate(
        sketches.unionByName(placeholders, allowMissingColumns=True),
        ["column_name"],
        {
            "n_values": "sum(n)",
            "distinct_estimate": "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n))",
        },
    )


def duplicate_profile(df: DataFrame, ignore_columns: Sequence[str]) -> DataFrame:
    """Count groups of identical rows by group size, with the percentage of rows that deduplication would remove."""
    key_columns = [column for column in df.columns if column not in ignore_columns]
    groups = sql.aggregate(
        replace_nans_with_null(df), key_columns, {"group_size": "count(1)"}
    )
    n_duplicates = "n_groups * (group_size - 1)"
    return sql.with_columns(
        sql.aggregate(groups, ["group_size"], {"n_groups": "count(1)"}),
        {
            "surplus_rows": n_duplicates,
            "surplus_percent": percent(
                n_duplicates, "sum(n_groups * group_size) OVER ()"
            ),
        },
    )


def level_counts(
    df: DataFrame, columns: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Return each column's non-null levels as strings, ranked by code point, with counts and percentages.

    Ranking is distributed across tasks because a column may contain high-cardinality free text.
    """
    levels = sql.array(f"string({quote(column)})" for column in columns)
    unpivoted = (
        replace_nans_with_null(df)
        .selectExpr(f"posexplode({levels}) AS (index, level)")
        .filter("level IS NOT NULL")
    )
    counts = checkpoint(
        sql.aggregate(unpivoted, ["index", "level"], {"n_rows": "count(1)"})
    )
    totals = dict(counts.groupBy("index").sum("n_rows").collect())
    ranked = running_totals(
        with_value_buckets(counts, "level", rows_per_bucket),
        ["index"],
        "level",
        {"place": "1L"},
    )
    return ranked.selectExpr(
        f"{literal(columns)}[index] AS column_name",
        "level",
        "int(place) AS position",
        "n_rows",
        f"{percent('n_rows', sql.lookup('index', totals))} AS percent",
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return the row count and percentage for each class of a low-cardinality label."""
    counts = sql.aggregate(
        df.filter(f"{quote(label)} IS NOT NULL"), [label], {"n_rows": "count(1)"}
    )
    return sql.with_columns(
        counts, {"percent": percent("n_rows", "sum(n_rows) OVER ()")}
    )


def describe_columns(
    df: DataFrame,
    columns: Sequence[str],
    quartiles: Mapping[str, Sequence[float | None]] | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per column; one pass given ``quartiles``."""
    quartiles = quartiles or exact_quantiles(
        df, {column: quote(column) for column in columns}, QUARTILES
    )
    moments = aggregate_per_numeric_column(df, columns, _SUMMARY_AGGREGATES)
    summary = sql.with_columns(
        moments, {"quantiles": sql.lookup("column_name", quartiles)}
    )
    return summary.selectExpr("column_name", *_SUMMARY_COLUMNS)


def describe_by_group(
    df: DataFrame, group: str, column: str, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute ``extra_aggs`` and one column's :func:`describe_columns` statistics for groups of any number or size."""
    extra_aggs = extra_aggs or {}
    values = sql.with_columns(df, {"_x": nan_to_null(f"double({quote(column)})")})
    stats = sql.aggregate(
        values,
        [group],
        extra_aggs
        | {
            name: expr.replace("(x)", "(_x)")
            for name, expr in _SUMMARY_AGGREGATES.items()
        },
    )
    quartiles = quantiles_by_group(df, [group], column, QUARTILES).withColumnRenamed(
        group, "_group"
    )
    joined = stats.join(quartiles, F.expr(f"{quote(group)} <=> _group"), "left")
    return sql.select(joined, [group, *extra_aggs], *_SUMMARY_COLUMNS)


def approx_describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact count, min and max plus approximate quartiles per group and column in one pass."""
    statistics = {
        "n": "coalesce(sum({x}.n), 0)",
        "lowest": "min({x}.lowest)",
        "highest": "max({x}.highest)",
    }
    sketches = build_partial_sketches(
        df, {column: quote(column) for column in columns}, by
    )
    estimates = aggregate_per_column(
        sketches,
        columns,
        {**statistics, "quantiles": sketch_quantiles_expr("{x}", QUARTILES)},
        by,
    )
    return sql.select(
        estimates, [*by, "column_name", "n", "lowest"], *_QUARTILE_COLUMNS, "highest"
    )


def target_rate(df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Return ``n_rows``, ``positives`` and ``positive_percent`` per group. Supports streaming."""
    positives = f"count_if({quote(label)} = 1)"
    return sql.aggregate(
        df,
        by,
        {
            "n_rows": "count(1)",
            "positives": positives,
            "positive_percent": percent(positives, "count(1)"),
        },
    )


def pearson(x: str, y: str) -> str:
    """Return a SQL aggregate for the Pearson correlation of two non-null expressions; null if either is constant."""
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"if({has_variance}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"


def target_correlation(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's correlation with the target over pairwise complete rows, ranked in descending order."""
    pairs = replace_nans_with_null(df).selectExpr(
        f"double({quote(target)}) AS target",
        sql.inline(
            {"feature": literal(name), "value": f"double({quote(name)})"}
            for name in features
        ),
    )
    masked = sql.with_columns(
        pairs,
        {
            "x": "if(target IS NULL, NULL, value)",
            "y": "if(value IS NULL, NULL, target)",
        },
    )
    correlations = sql.aggregate(
        masked, ["feature"], {"n_pairs": "count(x)", "correlation": pearson("x", "y")}
    )
    rank = f"row_number() {over([], 'round(correlation, 9) DESC NULLS LAST, feature')}"
    return sql.with_columns(
        correlations, {"signed_rank": f"if(correlation IS NULL, NULL, {rank})"}
    )


def top_correlations(correlations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` highest and lowest signed correlations from :func:`target_correlation`."""
    ranked = correlations.filter("correlation IS NOT NULL").selectExpr(
        "feature",
        "correlation",
        f"row_number() {over([], 'correlation DESC, feature')} AS positive",
        f"row_number() {over([], 'correlation, feature')} AS negative",
    )
    ranks = sql.inline(
        {"direction": literal(direction), "rank": direction}
        for direction in ("positive", "negative")
    )
    return ranked.selectExpr(ranks, "feature", "correlation").filter(f"rank <= {top_n}")


def missingness_signal(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Correlate each column's missingness with a 0/1 label and report positive rates for null and non-null rows."""
    is_positive = f"{quote(label)} = 1"
    counts = aggregate_per_column(
        df,
        columns,
        {
            "n_missing": "count(1) - count({x})",
            "n_observed": "count({x})",
            "hits_missing": f"count_if({{x}} IS NULL AND {is_positive})",
            "hits": f"count_if({is_positive})",
            "n": "double(count(1))",
        },
    )
    return counts.selectExpr(
        "column_name",
        "n_missing",
        "n_observed",
        f"{percent('hits_missing', 'n_missing')} AS positive_percent_missing",
        f"{percent('hits - hits_missing', 'n_observed')} AS positive_percent_observed",
        "try_divide(n * hits_missing - double(n_missing) * hits, sqrt((n - hits) * hits * n_missing * n_observed))"
        " AS correlation",
    )


def sample_skewness(value_expr: str) -> str:
    """Return a SQL aggregate for bias-corrected skewness: null for fewer than three values, 0 for constant input."""
    n = f"double(count({value_expr}))"
    corrected = f"skewness({value_expr}) * try_divide(sqrt({n} * ({n} - 1)), {n} - 2)"
    return sql.case_when(
        [(f"{n} < 3", "NULL"), (f"min({value_expr}) = max({value_expr})", "0D")],
        corrected,
    )
