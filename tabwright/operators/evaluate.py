"""Evaluation metrics and model selection. Where supported, ``by`` groups metrics by columns such as model or fold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.functions.numeric import ratio_or_zero
from tabwright.functions.sql import literal, quote
from tabwright.operators.ordering import (
    ROWS_PER_BUCKET,
    over,
    running_totals,
    with_value_buckets,
)
from tabwright.operators.value_cells import ValueBin, count_bins, subdivide_bins
from tabwright.session import checkpoint, create_local_df

RATES = {
    "accuracy": ratio_or_zero("tp + tn", "tp + tn + fp + fn"),
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}

_LEADING_SCORE_BITS = 8
_BINS_SUBDIVIDED_PER_PASS = 32
_SUBBINS_PER_BIN = 256


def classification_metrics(
    df: DataFrame, label: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and positive-class ``RATES``. ``predicted`` is a SQL condition. Supports streaming."""
    actual = quote(label)
    counts = {
        "tn": f"count_if({actual} = 0 AND NOT ({predicted}))",
        "fp": f"count_if({actual} = 0 AND ({predicted}))",
        "fn": f"count_if({actual} = 1 AND NOT ({predicted}))",
        "tp": f"count_if({actual} = 1 AND ({predicted}))",
    }
    return sql.with_columns(sql.aggregate(df, by, counts), RATES)


def confusion_matrix(
    df: DataFrame, label: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix as four (actual, predicted, n_rows) rows per group, including zero counts."""
    cells = sql.inline(
        {"actual": str(index // 2), "predicted": str(index % 2), "n_rows": count}
        for index, count in enumerate(("tn", "fp", "fn", "tp"))
    )
    return sql.select(classification_metrics(df, label, predicted, by), by, cells)


def _count_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    scored = sql.select(
        df, by, f"{score} AS threshold", f"{quote(label)} = 1 AS _positive"
    )
    return checkpoint(
        sql.aggregate(
            scored, [*by, "threshold"], {"n": "count(1)", "hits": "count_if(_positive)"}
        )
    )


def _steps(counts: DataFrame, by: Sequence[str], rows_per_bucket: int) -> DataFrame:
    bucketed = with_value_buckets(counts, "threshold", rows_per_bucket)
    return running_totals(
        bucketed,
        by,
        "threshold",
        {"step": "1L", "tp": "hits", "flagged": "n"},
        descending=True,
    )


def precision_recall_curve(
    df: DataFrame, label: str, score: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Compute precision and recall at each distinct value of the ``score`` expression, highest threshold first."""
    counts = _count_by_score(df, label, score, [])
    total_positives = counts.selectExpr("coalesce(sum(hits), 0)").first()[0]
    return _steps(counts, [], rows_per_bucket).selectExpr(
        "step",
        "threshold",
        "tp",
        "flagged - tp AS fp",
        "tp / flagged AS precision",
        f"{ratio_or_zero('tp', literal(total_positives))} AS recall",
    )


def average_precision(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Sum precision weighted by the increase in recall over descending thresholds; 0 if there are no positives.

    Tied scores share a threshold. Unlike MLlib's area under the PR curve, no interpolation is applied.
    """
    return sql.aggregate(
        _steps(_count_by_score(df, label, score, by), by, rows_per_bucket),
        by,
        {
            "n_rows": "coalesce(sum(n), 0)",
            "positives": "coalesce(sum(hits), 0)",
            "average_precision": ratio_or_zero(
                "sum(hits * (tp / flagged))", "sum(hits)"
            ),
        },
    )


def _precision_bounds(bins: Sequence[ValueBin]) -> dict[ValueBin, tuple[float, float]]:
    """Return lower and upper bounds on each bin's contribution to average precision, for any row order within it."""
    total_positives = sum(bin_.marked for bin_ in bins)
    bounds, cum_positives, cum_rows = {}, 0, 0
    for bin_ in reversed(bins):
        if bin_.marked:
            end_precision = (cum_positives + bin_.marked) / (cum_rows + bin_.rows)
            worst_case = (
                (cum_positives + 1) / (cum_rows + bin_.rows - bin_.marked + 1)
                + end_precision
            ) / 2
            best_case = (cum_positives + bin_.marked) / (cum_rows + bin_.marked)
            lower, upper = (
                (end_precision, end_precision)
                if bin_.low == bin_.high
                else (worst_case, best_case)
            )
            bounds[bin_] = (
                lower * bin_.marked / total_positives,
                upper * bin_.marked / total_positives,
            )
        cum_positives = cum_positives + bin_.marked
        cum_rows = cum_rows + bin_.rows
    return bounds


def _select_bins_to_refine(
    bounds: Mapping[ValueBin, tuple[float, float]], tolerance: float
) -> set[ValueBin]:
    uncertainty = {
        bin_: upper - lower for bin_, (lower, upper) in bounds.items() if upper > lower
    }
    if sum(uncertainty.values()) <= 2 * tolerance:
        return set()
    return set(sorted(uncertainty, key=uncertainty.get)[-_BINS_SUBDIVIDED_PER_PASS:])


def estimate_average_precision(
    df: DataFrame, label: str, scores: Mapping[str, str], tolerance: float
) -> DataFrame:
    """Estimate average precision for each named score expression within a guaranteed ``tolerance``.

    A score histogram gives lower and upper bounds on the metric without sorting rows. While the bounds are too wide,
    the bins with the most uncertainty are subdivided in another scan. One scan is usually enough.
    """
    is_positive = f"{quote(label)} = 1"
    histograms = count_bins(df, scores, _LEADING_SCORE_BITS, is_positive)
    while True:
        bounds = {name: _precision_bounds(bins) for name, bins in histograms.items()}
        bins_to_refine = {
            name: _select_bins_to_refine(bin_bounds, tolerance)
            for name, bin_bounds in bounds.items()
        }
        if not any(bins_to_refine.values()):
            break
        histograms = subdivide_bins(
            df, scores, histograms, bins_to_refine, _SUBBINS_PER_BIN, is_positive
        )
    estimates = [
        {
            "model_name": name,
            "n_rows": sum(bin_.rows for bin_ in bins),
            "positives": sum(bin_.marked for bin_ in bins),
            "average_precision": min(sum(map(sum, bounds[name].values())) / 2, 1.0),
        }
        for name, bins in histograms.items()
    ]
    schema = (
        "model_name string, n_rows bigint, positives bigint, average_precision double"
    )
    return create_local_df(df.sparkSession, estimates, schema)


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MAE and R-squared. R-squared is null for a constant target."""
    target = f"double({quote(actual)})"
    error = f"({quote(predicted)} - {target})"
    mse = f"avg({error} * {error})"
    return sql.aggregate(
        df,
        by,
        {
            "n_rows": "count(1)",
            "rmse": f"sqrt({mse})",
            "mae": f"avg(abs({error}))",
            "r2": f"if(min({target}) = max({target}), NULL, 1 - try_divide({mse}, var_pop({target})))",
        },
    )


def with_axis_range(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Add ``range_low`` and ``range_high``, the min and max across both columns, as scatter plot axis limits."""
    operands = f"double({quote(actual)}), {quote(predicted)}"
    low, high = df.selectExpr(
        f"min(least({operands}))", f"max(greatest({operands}))"
    ).first()
    return sql.with_columns(
        df,
        {
            "range_low": f"double({literal(low)})",
            "range_high": f"double({literal(high)})",
        },
    )


def flag_best_model(
    results: DataFrame, column: str, order_by: str, preference: Sequence[str]
) -> DataFrame:
    """Add an ``is_best`` flag for the model ranked first by ``order_by``, breaking ties in ``preference`` order."""
    ranking = f"{order_by} NULLS LAST, array_position({literal(list(preference))}, {quote(column)})"
    return sql.with_columns(
        results,
        {"is_best": f"{quote(column)} = first({quote(column)}) {over([], ranking)}"},
    )
