"""Imputation of missing and invalid values using statistics fitted on training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod

from tabwright.functions import sql
from tabwright.functions.sql import literal, quote
from tabwright.operators.clean import FlagRules
from tabwright.operators.quantiles import exact_quantiles, quantiles_by_group
from tabwright.operators.rows import replace_nans_with_null
from tabwright.operators.steps import Learner, Projection, Step
from tabwright.session import materialize, run_concurrently, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20


@dataclass
class FillConstant(Projection):
    """Replace nulls with a fixed value per column."""

    values: Mapping[str, Any]

    def expressions(self):
        return {
            column: f"coalesce({quote(column)}, {literal(value)})"
            for column, value in self.values.items()
        }


@dataclass
class ReplaceWhere(Projection):
    """Set each column to its replacement value where its condition is true. Output columns are doubles."""

    conditions: Mapping[str, str]
    values: Mapping[str, float | None]

    def expressions(self):
        return {
            column: f"if({condition}, {literal(self.values[column])}, double({quote(column)}))"
            for column, condition in self.conditions.items()
        }


class ImputeRule(NamedTuple):
    """SQL conditions selecting the values to impute in a column and the rows used to compute its median."""

    column: str
    replace_where: str
    learn_where: str = "true"


def missing_value_rules(columns: Sequence[str]) -> list[ImputeRule]:
    return [
        ImputeRule(column, f"{quote(column)} IS NULL OR isnan({quote(column)})")
        for column in columns
    ]


def invalid_value_rule(column: str, value: float) -> ImputeRule:
    """Build a rule that replaces one invalid value. That value is still included when computing the median."""
    return ImputeRule(column, f"{quote(column)} = {literal(value)}")


def flag_sentinels(
    columns: Sequence[str], sentinels: Sequence[int], flag: str
) -> FlagRules:
    """Build a step that flags rows where any of the columns contains a sentinel value."""
    return FlagRules(
        {flag: sql.any_of(sql.is_in(quote(column), sentinels) for column in columns)}
    )


def flagged(columns: Sequence[str], flag: str) -> list[ImputeRule]:
    """Build rules that impute ``columns`` in flagged rows with the medians of the unflagged rows."""
    return [
        ImputeRule(column, f"{quote(flag)} = 1", f"{quote(flag)} = 0")
        for column in columns
    ]


@dataclass
class ImputeMedian(Learner):
    """Fit exact medians for a set of imputation rules in shared scans. Each column can have only one rule."""

    repairs: Sequence[ImputeRule]

    def _fit(self, dataset: DataFrame) -> ReplaceWhere:
        value_exprs = {
            rule.column: f"if({rule.learn_where}, {quote(rule.column)}, NULL)"
            for rule in self.repairs
        }
        if len(value_exprs) < len(self.repairs):
            raise ValueError("a column can have only one repair per stage")
        medians = {
            column: median
            for column, (median,) in exact_quantiles(
                dataset, value_exprs, [0.5]
            ).items()
        }
        return ReplaceWhere(
            {rule.column: rule.replace_where for rule in self.repairs}, medians
        )


@dataclass
class ImputeMode(Learner):
    """Impute each column with its mode, choosing the smallest value on ties. Columns must share a data type."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> FillConstant:
        cleaned = replace_nans_with_null(dataset, self.columns)
        unpivoted = cleaned.selectExpr(
            f"posexplode({sql.array(map(quote, self.columns))}) AS (index, level)"
        )
        counts = sql.aggregate(
            unpivoted.filter("level IS NOT NULL"), ["index", "level"], {"n": "count(1)"}
        )
        modes = dict(
            sql.aggregate(
                counts, ["index"], {"mode": "min_by(level, struct(-n, level))"}
            ).collect()
        )
        return FillConstant(
            {column: modes.get(index) for index, column in enumerate(self.columns)}
        )


@dataclass
class FillByGroup(Step):
    """Impute a column from a (group_key, group_median) lookup table, using ``fallback`` for unmatched groups.

    ``source`` names an optional provenance column containing 'observed', 'group' or 'overall'. The lookup table is
    broadcast if ``is_small`` is set. Otherwise, only rows with missing values are shuffled, and the join key is salted
    to mitigate skew.
    """

    column: str
    group: str
    medians: DataFrame
    fallback: float | None
    is_small: bool
    source: str | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dataset = replace_nans_with_null(dataset, [self.column])
        value = quote(self.column)
        group = quote(self.group)
        join_condition = expr(f"{group} = group_key")
        if self.is_small:
            joined = dataset.join(broadcast(self.medians), join_condition, "left")
        else:
            needs_lookup = f"({value} IS NULL AND {group} IS NOT NULL)"
            salt = pmod(
                F.hash(*map(quote, dataset.columns)),
                lit(get_shuffle_partitions(dataset.sparkSession)),
            )
            rows_to_impute = dataset.filter(needs_lookup).withColumn("_salt", salt)
            salted_medians = (
                rows_to_impute.select(group, "_salt")
                .distinct()
                .join(self.medians, join_condition)
            )
            with_medians = rows_to_impute.join(
                salted_medians, [self.group, "_salt"], "left"
            )
            with_medians = sql.select(
                with_medians, [*dataset.columns, *self.medians.columns]
            )
            joined = with_medians.unionByName(
                dataset.filter(f"NOT {needs_lookup}"), allowMissingColumns=True
            )
        outputs = {
            self.column: f"coalesce(double({value}), group_median, {literal(self.fallback)})"
        }
        if self.source:
            source_cases = [
                (f"{value} IS NOT NULL", "'observed'"),
                ("group_median IS NOT NULL", "'group'"),
            ]
            outputs[self.source] = sql.case_when(source_cases, "'overall'")
        return sql.with_columns(joined, outputs).drop("group_key", "group_median")


@dataclass
class ImputeGroupMedian(Learner):
    """Fit per-group medians, falling back to the overall median for null or unseen keys and groups with no values."""

    column: str
    group: str
    source: str | None = None
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    def _fit(self, dataset: DataFrame) -> FillByGroup:
        (medians, estimated_bytes), overall = run_concurrently(
            dataset.sparkSession,
            [
                lambda: self._group_medians(dataset),
                lambda: exact_quantiles(dataset, {"x": quote(self.column)}, [0.5]),
            ],
        )
        can_broadcast = estimated_bytes <= self.max_broadcast_bytes
        return FillByGroup(
            self.column,
            self.group,
            medians,
            overall["x"][0],
            can_broadcast,
            self.source,
        )

    def _group_medians(self, dataset: DataFrame) -> tuple[DataFrame, int]:
        keyed_rows = dataset.filter(f"{quote(self.group)} IS NOT NULL")
        quantiles = quantiles_by_group(keyed_rows, [self.group], self.column, [0.5])
        medians = materialize(
            quantiles.selectExpr(
                f"{quote(self.group)} AS group_key", "quantiles[0] AS group_median"
            )
        )
        return (
            medians,
            medians.selectExpr(
                "coalesce(sum(octet_length(string(group_key)) + 32), 0)"
            ).first()[0],
        )
