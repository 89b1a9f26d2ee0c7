"""Sample weights that compensate for class imbalance."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.operators.split import MAX_CLASSES
from tabwright.session import collect_bounded

Weighting = Callable[[Mapping[int, int]], dict[int, float]]


def count_by_class(df: DataFrame, label: str) -> dict[int, int]:
    return dict(
        collect_bounded(df.groupBy(sql.quote(label)).count(), MAX_CLASSES, "classes")
    )


def require_binary_labels(sizes: Mapping[int, int]) -> Mapping[int, int]:
    """Return the class counts after validating that they are non-empty and every label is 0 or 1."""
    if not sizes or not set(sizes) <= {0, 1}:
        raise ValueError(
            f"a classifier needs rows labelled 0 or 1, but got the labels {list(sizes)}"
        )
    return sizes


def balanced(sizes: Mapping[int, int]) -> dict[int, float]:
    """Return weights that give every class the same total weight, with a mean sample weight of 1."""
    return {
        label: sum(sizes.values()) / (len(sizes) * size)
        for label, size in sizes.items()
    }


def up_to_majority(sizes: Mapping[int, int]) -> dict[int, float]:
    """Return weights that make each class's total weight equal to the majority class's row count."""
    return {label: max(sizes.values()) / size for label, size in sizes.items()}


def positives_like_negatives(sizes: Mapping[int, int]) -> dict[int, float]:
    """Weight negatives by 1 and positives by ``n_negative / n_positive`` (below 1 if positives are the majority)."""
    return {
        label: sizes.get(0, 0) / size if label == 1 else 1.0
        for label, size in sizes.items()
    }


def with_class_weights(
    df: DataFrame, label: str, weightings: Mapping[str, Weighting]
) -> DataFrame:
    """Add one weight column per weighting scheme, computing the class counts only once."""
    sizes = count_by_class(df, label)
    return sql.with_columns(
        df,
        {
            name: f"double({sql.lookup(sql.quote(label), weighting(sizes))})"
            for name, weighting in weightings.items()
        },
    )
