"""Per-class statistics for box plots and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tabwright.functions import sql
from tabwright.functions.numeric import nan_to_null
from tabwright.functions.sql import literal, quote
from tabwright.operators.quantiles import QUARTILES, quantiles_by_group
from tabwright.session import materialize_bounded

MAX_CLASSES = 10_000
WHISKER_IQR_MULTIPLIER = 1.5

_WHISKER_TOLERANCE = 1e-9


def _select_labelled_values(df: DataFrame, label: str, value_expr: str) -> DataFrame:
    return sql.select(
        df, [label], f"{nan_to_null(f'double({value_expr})')} AS x"
    ).filter(f"{quote(label)} IS NOT NULL")


def box_stats(
    df: DataFrame, label: str, column: str, quartiles: DataFrame | None = None
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per class.

    Whiskers extend to the furthest values within 1.5 IQR of the box. Pass ``quartiles`` to reuse precomputed ``q1``,
    ``median`` and ``q3`` values for each class.
    """
    values = _select_labelled_values(df, label, quote(column)).filter("x IS NOT NULL")
    if quartiles is None:
        by_class = quantiles_by_group(values, [label], "x", QUARTILES)
        quartiles = sql.select(
            by_class,
            [label],
            "quantiles[0] AS q1",
            "quantiles[1] AS median",
            "quantiles[2] AS q3",
        )
    fence_offset = f"({literal(WHISKER_IQR_MULTIPLIER)} * (q3 - q1) + {literal(_WHISKER_TOLERANCE)})"
    stats = sql.aggregate(
        values.join(
            broadcast(materialize_bounded(quartiles, MAX_CLASSES, "classes")), label
        ),
        [label, "q1", "median", "q3"],
        {
            "n": "count(1)",
            "whisker_low": f"least(min(if(x >= q1 - {fence_offset}, x, NULL)), q1)",
            "whisker_high": f"greatest(max(if(x <= q3 + {fence_offset}, x, NULL)), q3)",
            "outliers": f"count_if(x < q1 - {fence_offset} OR x > q3 + {fence_offset})",
        },
    )
    return sql.select(
        stats,
        [label, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"],
    )


def histogram(
    df: DataFrame, label: str, value_expr: str, bins: int, unit: float = 1.0
) -> DataFrame:
    """Compute an equal-width histogram of an expression over each class's min-max range, including empty bins.

    Edges (``low``, ``high``) and ``density`` are scaled to ``unit``. The last bin includes its upper edge, a class with
    one distinct value gets a range of one unit, and ``excluded`` counts the class's null and NaN values.
    """
    values = _select_labelled_values(df, label, value_expr)
    margin = f"if(min(x) = max(x), {literal(unit / 2)}, 0D)"
    ranges = sql.aggregate(
        values,
        [label],
        {
            "lo": f"min(x) - {margin}",
            "hi": f"max(x) + {margin}",
            "n": "count(x)",
            "excluded": "count(1) - count(x)",
        },
    )
    ranges = materialize_bounded(ranges.filter("n > 0"), MAX_CLASSES, "classes")
    binned = sql.select(
        values.filter("x IS NOT NULL").join(broadcast(ranges), label),
        [label],
        f"int(least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1})) AS bin",
        "1L AS weight",
    )
    all_bins = sql.select(
        ranges, [label], f"explode(sequence(0, {bins - 1})) AS bin", "0L AS weight"
    )
    counts = sql.aggregate(
        binned.unionByName(all_bins), [label, "bin"], {"n_rows": "sum(weight)"}
    )
    width = f"((hi - lo) / {bins})"
    return sql.select(
        counts.join(broadcast(ranges), label),
        [label, "bin"],
        f"(lo + bin * {width}) / {literal(unit)} AS low",
        f"(lo + (bin + 1) * {width}) / {literal(unit)} AS high",
        "n_rows",
        f"n_rows / (n * {width} / {literal(unit)}) AS density",
        "excluded",
    )
