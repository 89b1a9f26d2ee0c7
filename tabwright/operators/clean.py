"""Stateless cleaning steps: text normalization, value mapping, quality flags and out-of-range handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from tabwright.functions import sql
from tabwright.functions.numeric import clip_upper, nan_to_null
from tabwright.functions.sql import literal, quote
from tabwright.functions.text import (
    WHITE_SPACE,
    nullify_missing_tokens,
    parse_decimal,
    strip,
)
from tabwright.operators.steps import Projection


@dataclass
class NormalizeText(Projection):
    """Trim whitespace, then replace ``missing_tokens`` with null."""

    columns: Sequence[str]
    missing_tokens: Sequence[str] = ()

    def expressions(self):
        return {
            column: nullify_missing_tokens(strip(quote(column)), self.missing_tokens)
            for column in self.columns
        }


@dataclass
class CoerceNumeric(Projection):
    """Parse strings as numbers after trimming ``padding``. Non-decimal strings become null."""

    columns: Sequence[str]
    padding: str = WHITE_SPACE

    def expressions(self):
        return {
            column: parse_decimal(strip(quote(column), self.padding))
            for column in self.columns
        }


@dataclass
class NanToNull(Projection):
    """Replace NaN with null."""

    columns: Sequence[str]

    def expressions(self):
        return {column: nan_to_null(quote(column)) for column in self.columns}


@dataclass
class MergeLevels(Projection):
    """Remap the levels in ``replacements``, leaving other values unchanged."""

    columns: Sequence[str]
    replacements: Mapping[str, str]

    def expressions(self):
        return {
            column: sql.lookup(quote(column), self.replacements, quote(column))
            for column in self.columns
        }


@dataclass
class MapValues(Projection):
    """Encode each column with its own mapping. Unmapped values become null."""

    codes: Mapping[str, Mapping[str, int]]

    def expressions(self):
        return {
            column: sql.lookup(quote(column), codes)
            for column, codes in self.codes.items()
        }


@dataclass
class EncodeLabel(Projection):
    """Encode a string label as 0 or 1.

    If ``negative`` is set, the label is trimmed and values matching neither class become null. Otherwise, an exact
    match on ``positive`` maps to 1 and everything else, including null, maps to 0.
    """

    column: str
    output: str
    positive: str
    negative: str | None = None

    def expressions(self):
        if self.negative is None:
            return {
                self.output: sql.flag(
                    f"{quote(self.column)} = {literal(self.positive)}"
                )
            }
        return {
            self.output: sql.lookup(
                strip(quote(self.column)), {self.positive: 1, self.negative: 0}
            )
        }


@dataclass
class CastCategorical(Projection):
    """Cast columns to string so they are treated as categorical, preserving nulls."""

    columns: Sequence[str]

    def expressions(self):
        return {column: f"string({quote(column)})" for column in self.columns}


@dataclass
class FlagRules(Projection):
    """Add one 0/1 flag per SQL condition. A condition that evaluates to null yields 0."""

    rules: Mapping[str, str]

    def expressions(self):
        return {name: sql.flag(condition) for name, condition in self.rules.items()}


def flag_missing(columns: Sequence[str]) -> FlagRules:
    """Build a step that adds ``<column>_missing`` flags. Run it before imputation, as missingness can be predictive."""
    return FlagRules(
        {f"{column}_missing": f"{quote(column)} IS NULL" for column in columns}
    )


@dataclass
class CapAndFlag(Projection):
    """Cap a column at ``limit`` and flag the rows that exceeded it."""

    column: str
    flag: str
    limit: float = 1.0

    def expressions(self):
        value = quote(self.column)
        return {
            self.column: clip_upper(value, self.limit),
            self.flag: sql.flag(f"{value} > {literal(self.limit)}"),
        }


@dataclass
class NullOutOfRange(Projection):
    """Set values outside their column's ``lowest`` and ``highest`` bounds to null and flag the affected rows."""

    lowest: Mapping[str, float]
    highest: Mapping[str, float]
    flag: str

    def expressions(self):
        out_of_range = {
            column: sql.any_of(
                f"{quote(column)} {comparison} {literal(limits[column])}"
                for comparison, limits in (("<", self.lowest), (">", self.highest))
                if column in limits
            )
            for column in {**self.lowest, **self.highest}
        }
        nullified = {
            column: f"if({condition}, NULL, {quote(column)})"
            for column, condition in out_of_range.items()
        }
        return {**nullified, self.flag: sql.flag(sql.any_of(out_of_range.values()))}


@dataclass
class FlagRelativeGap(Projection):
    """Flag values that deviate from the ``expected`` expression by more than ``percent``, unless it evaluates to 0."""

    column: str
    expected: str
    flag: str
    percent: float = 10.0

    def expressions(self):
        relative_error = f"try_divide(abs({quote(self.column)} - ({self.expected})), {self.expected})"
        return {
            self.flag: sql.flag(f"{relative_error} * 100 > {literal(self.percent)}")
        }
