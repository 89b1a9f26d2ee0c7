"""Helpers for building safely escaped SQL expressions and applying them to DataFrames."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Escape the dollar sign because the parser would otherwise substitute ${...} inside string literals.
_TEXT_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name so it is a valid identifier even with dots, hyphens or leading digits."""
    return "`" + name.replace("`", "``") + "`"


def extract_identifiers(expressions: Iterable[str]) -> set[str]:
    """Return the quoted and unquoted identifiers in the expressions, a superset of the columns they reference."""
    matches = re.findall(
        r"'(?:\\.|[^'\\])*'|`((?:``|[^`])+)`|(\w+)", " ".join(expressions)
    )
    return {quoted.replace("``", "`") or unquoted for quoted, unquoted in matches}


def literal(value: Any) -> str:
    """Convert a Python scalar or list to a SQL expression that evaluates to exactly that value."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_TEXT_ESCAPES)}'"
    if isinstance(value, (list, tuple)):
        return array(literal(item) for item in value)
    if isinstance(value, float):
        text = f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    elif isinstance(value, int):
        text = str(value)
    else:
        raise TypeError(f"no SQL literal for {type(value).__name__}")
    return f"({text})" if text.startswith("-") else text


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def inline(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that expands each input row into the given output rows."""
    return f"inline({array(struct(row) for row in rows)})"


def evaluate_once(value: str) -> str:
    """Wrap a value in a single-row generator so Catalyst does not inline it into downstream expressions."""
    return f"explode(array({value}))"


def posexplode_outer(values: str) -> str:
    """Explode an array, which must be non-empty, into (position, element) rows.

    With plain ``posexplode``, Catalyst infers a filter on the array's size and evaluates the array twice.
    """
    return f"posexplode_outer({values})"


def is_in(value: str, choices: Iterable[Any]) -> str:
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def flag(condition: str) -> str:
    """Build an indicator that is 1 when the condition is true and 0 when it is false or null."""
    return f"if({condition}, 1, 0)"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    cases = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {cases} ELSE {otherwise} END" if cases else otherwise


def lookup(value: str, mapping: Mapping[Any, Any], otherwise: str = "NULL") -> str:
    """Look up a value in a small dictionary, treating ``None`` as null."""
    return case_when(
        (
            (f"({value}) <=> {literal(key)}", literal(result))
            for key, result in mapping.items()
        ),
        otherwise,
    )


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [
        expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection, evaluating every expression against the input columns."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def select(df: DataFrame, columns: Iterable[str], *expressions: str) -> DataFrame:
    """Select the named columns followed by the given expressions."""
    return df.selectExpr(*map(quote, columns), *expressions)


def aggregate(
    df: DataFrame, group_by: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Compute named aggregates per group, or over the whole table if ``group_by`` is empty."""
    return df.groupBy(*map(quote, group_by)).agg(*to_aliased_columns(expressions))
