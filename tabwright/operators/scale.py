"""In-place column centring and scaling. Nulls are ignored during fitting and preserved in the output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tabwright.functions.sql import literal, quote
from tabwright.operators.impute import FillConstant
from tabwright.operators.profile import aggregate_per_numeric_column
from tabwright.operators.quantiles import (
    QUARTILES,
    estimated_quantiles,
    exact_quantiles,
)
from tabwright.operators.steps import Learner, Projection


@dataclass
class Rescale(Projection):
    """Scale each column as (x - centre) / spread.

    A zero spread is treated as 1, and a column whose centre is ``None`` becomes null. Robust scaling also stores the
    fitted ``quartiles`` for reporting.
    """

    centres: Mapping[str, float | None]
    spreads: Mapping[str, float | None]
    quartiles: Mapping[str, Sequence[float | None]] = field(default_factory=dict)

    @classmethod
    def from_quartiles(cls, quartiles: Mapping[str, Sequence[float | None]]) -> Rescale:
        return cls(
            {column: median for column, (_, median, _) in quartiles.items()},
            {
                column: None if q1 is None else q3 - q1
                for column, (q1, _, q3) in quartiles.items()
            },
            quartiles,
        )

    def expressions(self):
        return {
            column: f"(double({quote(column)}) - {literal(centre)}) / {literal(self.spreads[column] or 1.0)}"
            for column, centre in self.centres.items()
        }


@dataclass
class ScaleRobust(Learner):
    """Scale columns using the median and interquartile range, which are robust to outliers."""

    columns: Sequence[str]
    exact: bool = True

    def _fit(self, dataset: DataFrame) -> Rescale:
        compute_quantiles = exact_quantiles if self.exact else estimated_quantiles
        return Rescale.from_quartiles(
            compute_quantiles(
                dataset, {column: quote(column) for column in self.columns}, QUARTILES
            )
        )


@dataclass
class ScaleStandard(Learner):
    """Standardise columns using the mean and population standard deviation."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> Rescale:
        # Floating-point error can give a constant column a stddev of 1e-17, so detect constants with min = max.
        statistics = {
            "mean": "if(min(x) = max(x), min(x), avg(x))",
            "deviation": "if(min(x) = max(x), 0D, stddev_pop(x))",
        }
        rows = aggregate_per_numeric_column(dataset, self.columns, statistics).collect()
        return Rescale(
            {row.column_name: row.mean for row in rows},
            {row.column_name: row.deviation for row in rows},
        )


@dataclass
class ImputeMean(Learner):
    """Impute missing values with the mean. Equivalent to standardising and zero-filling, but in the original units."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> FillConstant:
        return FillConstant(ScaleStandard(self.columns).fit(dataset).centres)
