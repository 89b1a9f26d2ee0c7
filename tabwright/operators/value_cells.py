"""Adaptive histograms with selective bin refinement.

A column is summarised as a sorted list of bins, each with its exact row count, minimum and maximum. The first pass uses
logarithmic bins, so the value range need not be known; later passes subdivide selected bins. Each pass scans all
columns once with map-side aggregation, and the data collected to the driver scales with the number of bins, not rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.session import coalesce_scan


class ValueBin(NamedTuple):
    low: float
    high: float
    rows: int
    marked: int


def _count_bins_by_key(
    df: DataFrame, expressions: Mapping[str, str], bin_key: str, mark_condition: str
) -> dict[str, list[ValueBin]]:
    """Build a histogram for each expression by grouping on ``bin_key``, excluding null keys.

    ``bin_key`` is a SQL expression over the value ``x`` and its ``index`` in ``expressions``. The values are unpivoted
    first to keep the generated code small regardless of the number of expressions.
    """
    array_expr = sql.array(f"double({expr})" for expr in expressions.values())
    values_df = coalesce_scan(
        df.selectExpr(f"{mark_condition} AS mark", f"{array_expr} AS numbers")
    )
    unpivoted_df = values_df.selectExpr(
        "mark", f"{sql.posexplode_outer('numbers')} AS (index, x)"
    )
    counts_df = sql.aggregate(
        unpivoted_df.selectExpr("*", f"{bin_key} AS cell").filter(
            "x IS NOT NULL AND NOT isnan(x) AND cell IS NOT NULL"
        ),
        ["index", "cell"],
        {
            "low": "min(x)",
            "high": "max(x)",
            "rows": "count(1)",
            "marked": "count_if(mark)",
        },
    )
    histograms = [[] for _ in expressions]
    for index, *bin_stats in zip(
        *counts_df.drop("cell").toArrow().to_pydict().values()
    ):
        histograms[index].append(ValueBin(*bin_stats))
    return dict(zip(expressions, map(sorted, histograms)))


def count_bins(
    df: DataFrame,
    expressions: Mapping[str, str],
    bits: int,
    mark_condition: str = "false",
) -> dict[str, list[ValueBin]]:
    """Bin each expression's values by their leading ``bits``. ``marked`` counts rows matching ``mark_condition``."""
    # Veltkamp splitting extracts the leading bits of a double. Clamp first so the multiplication cannot overflow.
    clamped = "least(greatest(x, -1e290D), 1e290D)"
    scaled = f"{clamped} * {sql.literal(2.0 ** (53 - bits) + 1)}"
    return _count_bins_by_key(
        df, expressions, f"{scaled} - ({scaled} - {clamped})", mark_condition
    )


def _subbin_width(value_bin: ValueBin, num_subbins: int) -> float:
    """Return the sub-bin width, or 0 to indicate one sub-bin per distinct value."""
    width = (value_bin.high - value_bin.low) / num_subbins
    return width if value_bin.rows > num_subbins and math.isfinite(width) else 0.0


def subdivide_bins(
    df: DataFrame,
    expressions: Mapping[str, str],
    histograms: Mapping[str, Sequence[ValueBin]],
    bins_to_split: Mapping[str, set[ValueBin]],
    num_subbins: int,
    mark_condition: str = "false",
) -> dict[str, list[ValueBin]]:
    """Replace each selected bin with about ``num_subbins`` narrower bins.

    A bin with at most ``num_subbins`` rows is split into one bin per distinct value.
    """
    ranges = {
        name: [
            (value_bin.low, value_bin.high, _subbin_width(value_bin, num_subbins))
            for value_bin in bins
        ]
        for name, bins in bins_to_split.items()
        if bins
    }
    branches = []
    for range_per_expr in zip_longest(*ranges.values(), fillvalue=(1.0, 0.0, 0.0)):
        low, high, width = (
            f"{sql.literal(bounds)}[index]" for bounds in zip(*range_per_expr)
        )
        subbin_key = f"if({width} = 0, x, least({low} + floor((x - {low}) / {width}) * {width}, {high}))"
        branches.append((f"x >= {low} AND x <= {high}", subbin_key))
    subbins = _count_bins_by_key(
        df,
        {name: expressions[name] for name in ranges},
        sql.case_when(branches),
        mark_condition,
    )
    return {
        name: sorted(
            set(histograms[name]) - bins_to_split.get(name, set())
            | set(subbins.get(name, ()))
        )
        for name in histograms
    }
