"""Arithmetic expressions that propagate nulls and never raise on division by zero."""

from tabwright.functions.sql import literal


def nan_to_null(value: str) -> str:
    """Replace NaN with null. Apply this before comparisons, because Spark orders NaN above every number."""
    return f"nanvl({value}, NULL)"


def clip_upper(value: str, limit: float) -> str:
    """Clip the value to at most ``limit``. Unlike least(), this preserves nulls."""
    return f"if({value} > {literal(limit)}, {literal(limit)}, {value})"


def clip_lower(value: str, limit: float) -> str:
    """Clip the value to at least ``limit``. Unlike greatest(), this preserves nulls."""
    return f"if({value} < {literal(limit)}, {literal(limit)}, {value})"


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage, or null when the denominator is zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def sigmoid(log_odds: str) -> str:
    return f"(1D / (1D + exp(-({log_odds}))))"
