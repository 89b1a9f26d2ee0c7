"""Generate PII candidate spans and their features using built-in Spark string functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat,
    forall,
    get,
    inline,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tabwright.llm.corpus import ROW_KEY, row_key, text_or_empty

KINDS = ("email", "ip", "card", "phone")

# Context keywords indicate a kind of PII; negative keywords indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "client"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
        "call",
        "mobile",
        "cell",
        "fax",
    ),
}
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "sku",
    "tracking",
    "ticket",
    "section",
    "build",
)

_CONTEXT_CHARS = 32
_CHAR_COUNT_PATTERNS = {
    "digits": "[0-9]",
    "spaces": " ",
    "dots": r"\.",
    "dashes": "[-/_]",
    "colons": ":",
    "brackets": r"[\[({<]",
}
_AT = r"(?: ?[\[({<]at[\])}>] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({<](?:dot|\.)[\])}>] ?| dot |\.)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]+"), 0)


def luhn_sum(value: Column) -> Column:
    """Return the Luhn checksum of the last 19 digits, which is 0 for a valid card number."""
    reversed_digits = regexp_extract_all(
        reverse(right(_extract_digits(value), lit(19))), lit("."), 0
    )
    weighted = transform(
        reversed_digits, lambda digit, index: digit.cast("int") * (index % 2 + 1)
    )
    return (
        aggregate(
            weighted,
            lit(0),
            lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
        )
        % 10
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(_extract_numbers(value), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & (luhn_sum(value) == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost non-overlapping matches are candidates. If set, ``check`` validates them instead of the model."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None


# Possessive quantifiers and lookbehinds keep matching time linear and stack depth constant on any input.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email", rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++"
    ),
    CandidateGenerator(
        "ip", rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"
    ),
    CandidateGenerator(
        "ip", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{4}(?:[ ./_-]?[0-9]{4}){3}(?![0-9])"),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidateGenerator("phone", r"(?<![0-9])[+(]?[0-9][0-9 ()./-]{5,18}[0-9](?![0-9])"),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` only once, even if ``func`` references it repeatedly inside lambdas."""
    return transform(array(value), func)[0]


def _find_matches(generator_index: int, pattern: str) -> Column:
    """Return the regex matches in ``text``, each with its context and offset from the end of the previous match."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(generator_index).alias("generator"),
                index.alias("index"),
                length(gaps[index]).alias("gap"),
                value.alias("value"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(2)).alias("after"),
            ),
        )

    def build_if_matched(values: Column) -> Column:
        return when(
            size(values) > 0,
            _evaluate_once(
                split("text", pattern), lambda gaps: build_match_structs(values, gaps)
            ),
        )

    return _evaluate_once(regexp_extract_all("text", lit(pattern), 0), build_if_matched)


def _select_by_index(column: str, choices: list[Column]) -> Column:
    return coalesce(
        *(when(col(column) == index, choice) for index, choice in enumerate(choices))
    )


def generate_candidates(docs: DataFrame) -> DataFrame:
    """Return candidate spans partitioned by row key. ``kind`` indexes ``KINDS``; ``certain`` flags a validated format."""
    texts = docs.select(row_key(), text_or_empty().alias("text")).withColumn(
        "has_digit", col("text").rlike("[0-9]")
    )
    match_arrays = [
        coalesce(
            when(
                col("has_digit") | lit(kind == "email"), _find_matches(index, pattern)
            ),
            array(),
        )
        for index, (kind, pattern, _) in enumerate(CANDIDATE_GENERATORS)
    ]
    matches = (
        texts.select(ROW_KEY, inline(concat(*match_arrays)))
        .distinct()
        .repartition(ROW_KEY)
    )
    cumulative_window = (
        Window.partitionBy(ROW_KEY, "generator")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + length("value")).over(cumulative_window)
    )
    checks = [
        check(col("value")) if check else lit(True)
        for _, _, check in CANDIDATE_GENERATORS
    ]
    return with_offsets.filter(_select_by_index("generator", checks)).select(
        ROW_KEY,
        lit([KINDS.index(kind) for kind, _, _ in CANDIDATE_GENERATORS])[
            col("generator")
        ].alias("kind"),
        lit([check is not None for _, _, check in CANDIDATE_GENERATORS])[
            col("generator")
        ].alias("certain"),
        (col("end") - length("value")).alias("start"),
        *("end", "value", "before", "after"),
    )


def _preceded_by_keyword(keywords: tuple[str, ...]) -> Column:
    """Check whether any keyword appears in the three words before the span."""
    return col("before").rlike(
        rf"(?iU)\b(?:{'|'.join(keywords)})\b(?:\W+\w+){{0,2}}\W*$"
    )


def features() -> dict[str, Column]:
    """Return format and context feature columns for the output of :func:`generate_candidates`."""
    value = col("value")
    digit_run_lengths = transform(
        _extract_numbers(value), lambda number: length(number)
    )
    feature_columns = {
        **{f"is_{kind}": col("kind") == index for index, kind in enumerate(KINDS)},
        **{
            name: regexp_count(value, lit(pattern))
            for name, pattern in _CHAR_COUNT_PATTERNS.items()
        },
        "length": length(value),
        "first_run": get(digit_run_lengths, 0),
        "last_run": try_element_at(digit_run_lengths, lit(-1)),
        "longest_run": array_max(digit_run_lengths),
        "dialling_prefix": value.rlike(r"^\(?[+0]"),
        "passes_luhn": length(_extract_digits(value)).between(13, 19)
        & (luhn_sum(value) == 0),
        "all_octets": (size(digit_run_lengths) == 4) & _has_valid_octets(value),
        "ends_in_letters": value.rlike("(?i)[^a-z0-9-][a-z]{2,}$"),
        "spelled_out": value.rlike(r"(?i)[@\[({<]| dot "),
        "glued_before": col("before").rlike(r"(?:[\w@$€£]|\w[./-])\z"),
        "glued_after": col("after").rlike(r"^(?:[\w@%]|[./:-]\w)"),
        "cue": _select_by_index(
            "kind", [_preceded_by_keyword(CONTEXT_KEYWORDS[kind]) for kind in KINDS]
        ),
        "counter_cue": _preceded_by_keyword(NEGATIVE_KEYWORDS),
    }
    return {
        name: coalesce(feature.cast("double"), lit(0.0))
        for name, feature in feature_columns.items()
    }
