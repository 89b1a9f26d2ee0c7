"""Categorical encoding using levels fitted on training data, and feature array assembly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions import sql
from tabwright.functions.numeric import nan_to_null
from tabwright.functions.sql import literal, quote
from tabwright.operators.steps import Learner, Projection, Step
from tabwright.session import collect_bounded
from tabwright.sources.tables import require_columns

FEATURES = "features"
MAX_LEVELS = 20_000

# Whole-stage codegen fuses a projection into one method, which is too large for the JVM to compile on wide inputs.
# Including a lambda, even in this empty array expression, makes Spark generate many small methods instead.
_MAX_CODEGEN_COLUMNS = 16
_CODEGEN_BARRIER = "filter(array(0D), value -> false)"

Levels = Mapping[str, Sequence[str]]


def _cast_to_string(column: str) -> str:
    return f"string({quote(column)})"


def _level_index_expr(column: str, levels: Sequence[str]) -> str:
    """Return SQL for a value's 1-based index in ``levels``, with 0 for unseen values and null for nulls."""
    return f"int(array_position(cast({literal(levels)} AS array<string>), {_cast_to_string(column)}))"


def _one_hot_expr(column: str, levels: Sequence[str]) -> str:
    """Return SQL for a one-hot array. Slicing a constant array supports codegen, unlike a lambda per level."""
    size = len(levels)
    template = (
        f"concat(array_repeat(0D, {size - 1}), array(1D), array_repeat(0D, {size}))"
    )
    return f"slice({template}, {size + 1} - coalesce({_level_index_expr(column, levels)}, 0), {size})"


def fit_levels(
    df: DataFrame,
    columns: Sequence[str],
    skip: Sequence[str] = (),
    drop_binary: bool = False,
) -> Levels:
    """Collect each column's distinct non-null levels as strings, sorted by code point.

    Levels in ``skip`` are excluded. With ``drop_binary``, the first level is dropped from columns that have exactly
    two.
    """
    fitted = {column: [] for column in columns}
    if columns:
        unpivoted = df.selectExpr(
            f"posexplode({sql.array(map(_cast_to_string, columns))}) AS (index, level)"
        )
        distinct = unpivoted.filter(
            f"level IS NOT NULL AND NOT {sql.is_in('level', skip)}"
        ).distinct()
        for index, level in sorted(
            collect_bounded(
                distinct, MAX_LEVELS, "levels; is an identifier being encoded?"
            )
        ):
            fitted[columns[index]].append(level)
    return {
        column: levels[1:] if drop_binary and len(levels) == 2 else levels
        for column, levels in fitted.items()
    }


def build_indicator_names(
    levels: Levels, reserved: Sequence[str] = (), ignore_case: bool = False
) -> list[str]:
    """Build ``<column>_<level>`` names, adding a numeric suffix on collision with an earlier or ``reserved`` name."""
    normalize = str.lower if ignore_case else str
    used, names = set(map(normalize, reserved)), []
    for base_name in (
        f"{column}_{level}" for column, values in levels.items() for level in values
    ):
        name, suffix = base_name, 1
        while normalize(name) in used:
            suffix += 1
            name = f"{base_name}#{suffix}"
        used.add(normalize(name))
        names.append(name)
    return names


@dataclass
class IndicatorColumns(Step):
    """Replace categorical columns with one 0/1 column per level. Nulls and unseen levels encode as all zeros."""

    levels: Levels

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_columns = [
            column for column in dataset.columns if column not in self.levels
        ]
        conditions = [
            f"{_cast_to_string(column)} = {literal(level)}"
            for column, values in self.levels.items()
            for level in values
        ]
        names = build_indicator_names(
            self.levels, passthrough_columns, ignore_case=True
        )
        return sql.select(
            dataset, passthrough_columns, *map(sql.flag, conditions)
        ).toDF(*passthrough_columns, *names)


@dataclass
class SparseIndicators(Projection):
    """Sparse variant of :class:`IndicatorColumns` that adds ``width``, ``active`` indices and an ``unseen`` count."""

    levels: Levels
    names: Sequence[str]

    def expressions(self):
        indices = sql.array(
            _level_index_expr(column, values) for column, values in self.levels.items()
        )
        offsets = literal(
            list(accumulate(map(len, self.levels.values()), initial=0))[:-1]
        )
        return {
            "width": str(len(self.names)),
            "active": f"array_compact(zip_with({indices}, {offsets}, (p, start) -> if(p > 0, start + p - 1, NULL)))",
            "unseen": f"size(filter({indices}, p -> p = 0))",
        }


@dataclass
class OneHot(Learner):
    """Fit a one-hot encoder so that every transformed DataFrame has the same features as the training data."""

    columns: Sequence[str]
    drop_binary: bool = False
    sparse: bool = False

    def _fit(self, dataset: DataFrame) -> Step:
        levels = fit_levels(dataset, self.columns, drop_binary=self.drop_binary)
        if self.sparse:
            return SparseIndicators(
                levels, build_indicator_names(levels, ignore_case=True)
            )
        return IndicatorColumns(levels)


def with_features(
    df: DataFrame, expr: str, names: Sequence[str], arities: Sequence[int] | None = None
) -> DataFrame:
    """Add the ``features`` array, with each feature's name and arity (category count, 0 if numeric) as metadata."""
    metadata = {"names": list(names), "arities": list(arities or [0] * len(names))}
    return df.withColumn(FEATURES, F.expr(expr)).withMetadata(FEATURES, metadata)


def feature_names(df: DataFrame) -> list[str]:
    return df.schema[FEATURES].metadata["names"]


def feature_arities(df: DataFrame) -> list[int]:
    return df.schema[FEATURES].metadata["arities"]


@dataclass
class FeatureArray(Step):
    """Assemble model inputs into an array of doubles: numeric features, one-hot features, then category codes.

    Level names are never used as column names, so Spark's rules on case, punctuation and length do not apply. A
    category code is 0 for null, the 1-based index for a known level, or ``len(levels) + 1`` for an unseen level.
    """

    numbers: Sequence[str]
    one_hot: Levels = field(default_factory=dict)
    coded: Levels = field(default_factory=dict)
    null_as: float | None = 0.0

    @property
    def names(self) -> list[str]:
        return [
            *self.numbers,
            *build_indicator_names(self.one_hot, [*self.numbers, *self.coded]),
            *self.coded,
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.names:
            raise ValueError("the training rows gave no feature")
        require_columns(
            dataset, [*self.numbers, *self.one_hot, *self.coded], "the model"
        )
        values = (nan_to_null(f"double({quote(column)})") for column in self.numbers)
        numeric_array = sql.array(
            f"coalesce({value}, {literal(self.null_as)})" for value in values
        )
        indicators = [
            _one_hot_expr(column, levels)
            for column, levels in self.one_hot.items()
            if levels
        ]
        codes = sql.array(
            f"double(if({quote(column)} IS NULL, 0, pmod({_level_index_expr(column, levels)} - 1, {len(levels) + 1}) + 1))"
            for column, levels in self.coded.items()
        )
        parts = [
            part
            for part in (numeric_array, *indicators, codes)
            if part != sql.array([])
        ]
        if (
            len(self.numbers) + len(self.one_hot) + len(self.coded)
            > _MAX_CODEGEN_COLUMNS
        ):
            parts.append(_CODEGEN_BARRIER)
        arities = [0] * (len(self.names) - len(self.coded)) + [
            len(levels) + 2 for levels in self.coded.values()
        ]
        features_expr = parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"
        return with_features(dataset, features_expr, self.names, arities)


@dataclass
class AssembleFeatures(Learner):
    """Fit the categorical levels for a :class:`FeatureArray`."""

    numbers: Sequence[str]
    one_hot: Sequence[str] = ()
    coded: Sequence[str] = ()
    skip_levels: Sequence[str] = ()
    drop_binary: bool = False
    drop_empty_numbers: bool = False

    def _fit(self, dataset: DataFrame) -> FeatureArray:
        numeric_columns = list(self.numbers)
        if self.drop_empty_numbers:
            counts = dataset.selectExpr(
                *(f"count({quote(column)})" for column in numeric_columns)
            ).first()
            numeric_columns = [
                column for column, count in zip(numeric_columns, counts) if count
            ]
        one_hot = fit_levels(dataset, self.one_hot, self.skip_levels, self.drop_binary)
        return FeatureArray(numeric_columns, one_hot, fit_levels(dataset, self.coded))
