"""SQL expressions for trimming strings and parsing numbers."""

from tabwright.functions.sql import is_in, literal

# Every character with the Unicode White_Space property. Spark's own trim() removes only the plain space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
SPACES_AND_TABS = " \t"

# A cast alone would also accept '4d', 'nan', 'Infinity' and whitespace-padded numbers.
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER = r"\A[+-]?+[0-9]++\z"


def strip(text: str, characters: str = WHITE_SPACE) -> str:
    return f"btrim({text}, {literal(characters)})"


def matches(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal(pattern)})"


def nullify_missing_tokens(text: str, tokens: tuple[str, ...] | list[str]) -> str:
    """Replace the text with null if it is one of the missing-value ``tokens``."""
    return f"if({is_in(text, tokens)}, NULL, {text})"


def parse_decimal(text: str) -> str:
    """Parse the text as a double, returning null if it is invalid or not finite."""
    number = f"try_cast({text} AS double)"
    return f"CASE WHEN {matches(text, _DECIMAL)} AND abs({number}) < double('inf') THEN {number} END"


def parse_as(text: str, data_type: str) -> str:
    """Parse the text as ``data_type``, returning null if it is not a valid value of that type."""
    if data_type == "string":
        return text
    if data_type == "double":
        return parse_decimal(text)
    if data_type in ("int", "bigint"):
        return f"CASE WHEN {matches(text, _INTEGER)} THEN try_cast({text} AS {data_type}) END"
    return f"try_cast({text} AS {data_type})"
