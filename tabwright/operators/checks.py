"""Data quality checks for prepared tables. Failures are reported as result rows rather than raised as errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.functions.numeric import percent
from tabwright.functions.sql import literal, quote
from tabwright.operators.profile import aggregate_per_column, target_rate
from tabwright.operators.rows import replace_nans_with_null

FLAG_RATE_AGGREGATES = {
    "n": "count_if({x} = 1)",
    "percent": percent("count_if({x} = 1)", "count(1)"),
}


def null_count_expr(columns: Sequence[str]) -> str:
    """Build a SQL aggregate expression that counts null values across the given columns."""
    non_null_counts = sql.array(f"count({quote(column)})" for column in columns)
    return f"(count(1) * {len(columns)} - aggregate({non_null_counts}, 0L, (total, n) -> total + n))"


def count_removed_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the number and percentage of rows removed by a step."""
    tagged_df = before_df.selectExpr("true AS is_before").union(
        after_df.selectExpr("false")
    )
    removed_count = "count_if(is_before) - count_if(NOT is_before)"
    return sql.aggregate(
        tagged_df,
        [],
        {"n": removed_count, "percent": percent(removed_count, "count_if(is_before)")},
    )


def flag_rates(
    df: DataFrame, flag_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the number and percentage of rows where each binary flag is set."""
    return aggregate_per_column(df, flag_columns, FLAG_RATE_AGGREGATES, by)


def range_check_aggregates(lower_bound: float, upper_bound: float) -> dict[str, str]:
    """Build the aggregate expressions for :func:`range_check`, with ``{x}`` as the column placeholder."""
    n_invalid = f"count(1) - count_if({{x}} >= {literal(lower_bound)} AND {{x}} <= {literal(upper_bound)})"
    return {
        "n": n_invalid,
        "lowest": "double(min({x}))",
        "highest": "double(max({x}))",
        "passed": f"{n_invalid} = 0",
    }


def range_check(
    df: DataFrame, columns: Sequence[str], lower_bound: float, upper_bound: float
) -> DataFrame:
    """Count each column's missing or out-of-range values and report its min and max. Bounds are inclusive."""
    return aggregate_per_column(
        df, columns, range_check_aggregates(lower_bound, upper_bound)
    )


def completeness_check(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count null and NaN values across all columns. The check passes if there are none."""
    null_counts_df = sql.aggregate(
        replace_nans_with_null(df), by, {"n": null_count_expr(df.columns)}
    )
    return sql.with_columns(null_counts_df, {"passed": "n = 0"})


def split_summary(df: DataFrame, label: str) -> DataFrame:
    """Return each split's row count, positive rate and percentage of all rows."""
    return sql.with_columns(
        target_rate(df, ["split"], label),
        {"share_percent": percent("n_rows", "sum(n_rows) OVER ()")},
    )
