"""Scalable exact quantiles with linear interpolation, and single-pass approximate quantiles.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, so it is used only for groups that are
known to be small.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.functions.numeric import nan_to_null
from tabwright.operators.ordering import running_totals, with_value_buckets
from tabwright.operators.value_cells import ValueBin, count_bins, subdivide_bins
from tabwright.session import broadcast_if_small, checkpoint, coalesce_scan

QUARTILES = (0.25, 0.5, 0.75)
MAX_BUFFERED_VALUES = 100_000

_SKETCH_SIZE = 8192
_SKETCH_MERGE_GROUPS = 256
_LEADING_BITS = 6
_SUBBINS_PER_BIN = 4096


def _get_value_at_rank(bins: Sequence[ValueBin], rank: int) -> float | ValueBin:
    """Return the value at a zero-based rank, or the bin that must be subdivided to find it."""
    cumulative_counts = list(accumulate(value_bin.rows for value_bin in bins))
    index = bisect_right(cumulative_counts, rank)
    value_bin = bins[index]
    if (
        value_bin.low == value_bin.high
        or rank == cumulative_counts[index] - value_bin.rows
    ):
        return value_bin.low
    return value_bin.high if rank == cumulative_counts[index] - 1 else value_bin


def _get_interpolation_bounds(
    bins: Sequence[ValueBin], q: float
) -> tuple[float | ValueBin, float | ValueBin, float]:
    position = q * (sum(value_bin.rows for value_bin in bins) - 1)
    return (
        _get_value_at_rank(bins, math.floor(position)),
        _get_value_at_rank(bins, math.ceil(position)),
        position % 1,
    )


def _interpolate(lower: float, upper: float, weight: float) -> float:
    return lower if lower == upper else lower * (1 - weight) + upper * weight


def exact_quantiles(
    df: DataFrame, values: Mapping[str, str], shares: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each named SQL expression over the whole table, ignoring null and NaN.

    The table is never sorted. Each scan covers all expressions and narrows the bins containing the target ranks by a
    factor of about 4,000.
    """
    histograms = count_bins(df, values, _LEADING_BITS) if values else {}
    while True:
        bounds_by_name = {
            name: [_get_interpolation_bounds(bins, q) for q in shares]
            for name, bins in histograms.items()
            if bins
        }
        unresolved_bins = {
            name: {
                endpoint
                for *endpoints, _ in quantile_bounds
                for endpoint in endpoints
                if isinstance(endpoint, ValueBin)
            }
            for name, quantile_bounds in bounds_by_name.items()
        }
        if not any(unresolved_bins.values()):
            quantiles = {
                name: [_interpolate(*bounds) for bounds in quantile_bounds]
                for name, quantile_bounds in bounds_by_name.items()
            }
            return {name: quantiles.get(name, [None] * len(shares)) for name in values}
        histograms = subdivide_bins(
            df, values, histograms, unresolved_bins, _SUBBINS_PER_BIN
        )


def build_partial_sketches(
    df: DataFrame, values: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Build partial summaries (count, min, max, KLL sketch) of each expression, in a bounded number of rows per group.

    Each row merges the sketches from a subset of the scan tasks, so no single task has to merge them all.
    """

    def summary_expr(expr: str) -> str:
        x = nan_to_null(f"double({expr})")
        sketch = f"kll_sketch_agg_double({x}, {_SKETCH_SIZE})"
        return sql.struct(
            {
                "n": f"count({x})",
                "lowest": f"min({x})",
                "highest": f"max({x})",
                "sketch": sketch,
            }
        )

    salted_df = sql.with_columns(
        coalesce_scan(df), {"_part": f"spark_partition_id() % {_SKETCH_MERGE_GROUPS}"}
    )
    return sql.aggregate(
        salted_df,
        [*by, "_part"],
        {name: summary_expr(expr) for name, expr in values.items()},
    )


def sketch_quantiles_expr(summary_column: str, shares: Sequence[float]) -> str:
    """Build an aggregate expression that estimates quantiles from the output of :func:`build_partial_sketches`.

    The standard error of the rank is 0.014% of the row count.
    """
    sketch = f"kll_merge_agg_double({summary_column}.sketch, {_SKETCH_SIZE})"
    return f"if(sum({summary_column}.n) > 0, kll_sketch_get_quantile_double({sketch}, {sql.literal(shares)}), NULL)"


def estimated_quantiles(
    df: DataFrame, values: Mapping[str, str], shares: Sequence[float]
) -> dict[str, list[float | None]]:
    """Approximate :func:`exact_quantiles` in a single pass using KLL sketches."""
    row = (
        build_partial_sketches(df, values)
        .selectExpr(
            *(sketch_quantiles_expr(sql.quote(name), shares) for name in values)
        )
        .first()
    )
    return {
        name: estimates or [None] * len(shares) for name, estimates in zip(values, row)
    }


def _compute_quantiles_by_rank(
    counts_df: DataFrame, shares: Sequence[float], rows_per_bucket: int
) -> DataFrame:
    """Compute quantiles from (key, x, n, total) rows using a distributed ranking of each key's distinct values."""
    bucketed_df = with_value_buckets(checkpoint(counts_df), "x", rows_per_bucket)
    ranked_df = running_totals(bucketed_df, ["key"], "x", {"through": "n"})

    def quantile_expr(q: float) -> str:
        position = f"({sql.literal(q)} * (total - 1))"
        lower, upper = (
            f"min(if(through > {round_fn}({position}), x, NULL))"
            for round_fn in ("floor", "ceil")
        )
        weight = f"max({position} % 1)"
        return f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"

    return sql.aggregate(
        ranked_df, ["key"], {"quantiles": sql.array(map(quantile_expr, shares))}
    )


def quantiles_by_group(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    shares: Sequence[float],
    max_buffered: int = MAX_BUFFERED_VALUES,
) -> DataFrame:
    """Return the ``by`` columns and an array of exact ``quantiles`` for each group with a non-missing value.

    Scales to any number of groups. Rows are pre-aggregated into value counts. Groups with more than ``max_buffered``
    distinct values use distributed ranking; the rest use the built-in ``percentile`` aggregate.
    """
    values_df = df.select(
        *sql.to_aliased_columns(
            {
                "key": sql.struct({name: sql.quote(name) for name in by}),
                "x": nan_to_null(f"double({sql.quote(column)})"),
            }
        )
    )
    counts_df = checkpoint(
        sql.aggregate(
            values_df.filter("x IS NOT NULL"), ["key", "x"], {"n": "count(1)"}
        )
    )
    group_sizes_df = sql.aggregate(
        counts_df, ["key"], {"distinct_values": "count(1)", "total": "sum(n)"}
    )
    large_groups_df = group_sizes_df.filter(f"distinct_values > {max_buffered}").select(
        "key", "total"
    )
    percentile_agg = {"quantiles": f"percentile(x, {sql.literal(list(shares))}, n)"}
    if large_groups_df.isEmpty():
        return sql.aggregate(counts_df, ["key"], percentile_agg).select(
            "key.*", "quantiles"
        )
    large_groups_df = broadcast_if_small(checkpoint(large_groups_df))
    small_group_quantiles_df = sql.aggregate(
        counts_df.join(large_groups_df, "key", "left_anti"), ["key"], percentile_agg
    )
    large_group_quantiles_df = _compute_quantiles_by_rank(
        counts_df.join(large_groups_df, "key"), shares, max_buffered
    )
    return small_group_quantiles_df.unionByName(large_group_quantiles_df).select(
        "key.*", "quantiles"
    )
