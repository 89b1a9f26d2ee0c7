"""Read delivered CSV files line by line, with strict parsing, type casting and schema inference.

Spark's CSV reader silently repairs bad quoting, supports only one null token and parses '4d' as a number.
Every delivered line must be either accepted as is or rejected with a reason, so files are read as text and validated
with built-in string functions. Records never span multiple lines, which keeps files of any size splittable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sql
from tabwright.functions.text import (
    SPACES_AND_TABS,
    matches,
    nullify_missing_tokens,
    parse_as,
    parse_decimal,
    strip,
)
from tabwright.session import materialize
from tabwright.sources.tables import Table

# Field values that are treated as null, whether quoted or not.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
NO_HEADER, BAD_HEADER = "no_header", "bad_header"
IS_ACCEPTED = "line_no > 1 AND line_text <> '' AND problem IS NULL"
IS_REJECTED = f"(line_no > 1 OR problem = '{NO_HEADER}') AND line_text <> '' AND problem IS NOT NULL"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_SHORT_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and ``modified`` timestamp of each non-empty file without reading its contents."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS modified",
    )


def read_lines(
    spark: SparkSession, path: str, files_df: DataFrame | None = None
) -> DataFrame:
    """Read text files as lines, numbered within each file (``line_no``) and globally (``line_id``).

    Line numbers are derived from split offsets, so only the per-split line counts are sorted. The scan is materialized
    first because Spark may split the files differently after executors are added or removed. ``file_name`` is the full
    path, so files with the same name in different folders stay distinct. ``files_df`` restricts the read to any subset
    of :func:`list_files`; files older than the oldest selected file are not opened.
    """
    text_df = spark.read.text(path)
    if files_df is not None:
        min_mtime = files_df.selectExpr("unix_micros(min(modified))").first()[0]
        text_df = text_df.filter(
            f"_metadata.file_modification_time >= timestamp_micros({sql.literal(min_mtime)})"
        )
    scanned_df = text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line_text",
    )
    lines_df = materialize(
        scanned_df
        if files_df is None
        else scanned_df.join(files_df, "file_name", "left_semi")
    )
    splits_df = sql.aggregate(
        lines_df,
        ["file_name", "split_start"],
        {"n": "count(1)", "first_read": "min(read_order)"},
    )
    offsets_df = splits_df.selectExpr(
        "file_name",
        "split_start",
        "sum(n) OVER (ORDER BY file_name, split_start) - n - first_read + 1 AS id_offset",
        "sum(n) OVER (PARTITION BY file_name ORDER BY split_start) - n - first_read + 1 AS no_offset",
    )
    return lines_df.join(
        materialize(offsets_df), ["file_name", "split_start"]
    ).selectExpr(
        "read_order + id_offset AS line_id",
        "file_name",
        "read_order + no_offset AS line_no",
        "line_text",
    )


def split_fields(line: str) -> str:
    """Return a SQL expression that splits a line into an array of unquoted fields, or null if quoting is malformed."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {sql.literal(f'({_FIELD_PATTERN}),')}, 1)"
    unquoted = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"CASE WHEN {matches(line, _LINE_PATTERN)} THEN transform({raw_fields}, field -> {unquoted}) END"


def read_header(lines_df: DataFrame) -> list[str]:
    """Return the column names from the header line, assuming all files have the same header."""
    header = (
        lines_df.filter("line_no = 1")
        .selectExpr(split_fields("min(line_text)"))
        .first()[0]
    )
    if header is None:
        raise ValueError("the files have no readable header")
    return header


def field_value(position: int | str) -> str:
    """Return a SQL expression for ``fields`` at a zero-based position, mapping missing-value tokens to null."""
    return nullify_missing_tokens(f"get(fields, {position})", MISSING_TOKENS)


def validate_field_count(lines_df: DataFrame, num_fields: str) -> DataFrame:
    """Add ``fields`` to each line and set ``problem`` unless it has exactly ``num_fields`` correctly quoted fields."""
    fields_df = lines_df.selectExpr(
        "*", f"{sql.evaluate_once(split_fields('line_text'))} AS fields"
    )
    checks = [
        ("fields IS NULL", "'bad quoting'"),
        (f"NOT size(fields) <=> {num_fields}", "'wrong number of fields'"),
    ]
    return sql.with_columns(fields_df, {"problem": sql.case_when(checks)})


def _parse_headers(
    lines_df: DataFrame, table: Table, optional_columns: Sequence[str]
) -> DataFrame:
    """Return each file's field count, one-based column positions (0 if absent) and rejection reason, if any."""
    headers_df = lines_df.filter("line_no = 1").selectExpr(
        "file_name", f"{sql.evaluate_once(split_fields('line_text'))} AS names"
    )
    expected_columns = sql.literal(table.columns)
    # Files exported with a row index have an unnamed first column.
    first_column = sql.literal(table.columns[0])
    is_index = f"place = 0 AND name = '' AND NOT array_contains(names, {first_column})"
    resolved_df = sql.with_columns(
        headers_df,
        {
            "bound": f"transform(names, (name, place) -> if({is_index}, {first_column}, name))"
        },
    )
    occurrences = "size(filter(bound, name -> name = wanted))"
    checks = [
        (
            f"NOT coalesce(arrays_overlap(names, {expected_columns}), false)",
            sql.literal(NO_HEADER),
        ),
        (
            f"exists({expected_columns}, wanted -> {occurrences} > 1 OR {occurrences} = 0 AND NOT {sql.is_in('wanted', optional_columns)})",
            sql.literal(BAD_HEADER),
        ),
    ]
    return resolved_df.selectExpr(
        "file_name",
        "size(names) AS width",
        f"transform({expected_columns}, wanted -> int(array_position(bound, wanted))) AS places",
        f"{sql.case_when(checks)} AS refusal",
    ).dropDuplicates(["file_name"])


def parse_records(
    lines_df: DataFrame, table: Table, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each line into typed columns using its file's header; ``problem`` holds any validation error.

    Columns may appear in any order, and unknown columns are ignored. If a file's first line contains no declared
    column, all its lines are flagged ``NO_HEADER``. If the header repeats a declared column, or omits one that has no
    SQL expression in ``defaults``, they are flagged ``BAD_HEADER``.
    """
    defaults = defaults or {}
    validated_df = validate_field_count(
        lines_df.join(
            materialize(_parse_headers(lines_df, table, list(defaults))),
            "file_name",
            "left",
        ),
        "width",
    )
    raw_columns = {
        column: f"field_{position}" for position, column in enumerate(table.types)
    }
    column_exprs = {"problem": "coalesce(refusal, problem)"}
    for position, (column, raw_column) in enumerate(raw_columns.items()):
        field_pos = f"places[{position}]"
        column_exprs[raw_column] = (
            f"if({field_pos} = 0, string({defaults.get(column, 'NULL')}), {field_value(f'{field_pos} - 1')})"
        )
    raw_df = sql.with_columns(validated_df, column_exprs)
    typed_df = sql.with_columns(
        raw_df,
        {
            column: parse_as(raw_columns[column], data_type)
            for column, data_type in table.types.items()
        },
    )
    cast_error = sql.case_when(
        (
            f"{raw_columns[column]} IS NOT NULL AND {sql.quote(column)} IS NULL",
            sql.literal(f"{column} is no {data_type}"),
        )
        for column, data_type in table.types.items()
        if data_type != "string"
    )
    return sql.select(
        typed_df,
        [*LINE_COLUMNS, *table.columns],
        f"coalesce(problem, {cast_error}) AS problem",
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation, excluding headers and empty lines."""
    return parsed_df.filter(IS_ACCEPTED).drop("line_text", "problem")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, excluding headers and empty lines."""
    return parsed_df.filter(IS_REJECTED).select(*LINE_COLUMNS, "problem")


def infer_types(lines_df: DataFrame, field_counts: Mapping[str, int]) -> DataFrame:
    """Infer the column names and types of each ``feed`` from all its well-formed lines in a single pass.

    A column is a string if it has any non-numeric value, a bigint if it has only integers and no nulls, and a double
    otherwise.
    """
    cells_df = (
        validate_field_count(lines_df, sql.lookup("feed", field_counts))
        .filter("problem IS NULL")
        .selectExpr(
            "feed", "line_no = 1 AS is_header", "posexplode(fields) AS (index, content)"
        )
    )
    value_expr = strip(
        nullify_missing_tokens("content", MISSING_TOKENS), SPACES_AND_TABS
    )
    counts_df = sql.aggregate(
        sql.with_columns(
            cells_df,
            {"position": "index + 1", "value": f"if(is_header, NULL, {value_expr})"},
        ),
        ["feed", "position"],
        {
            "n_values": "count(value)",
            "n_nulls": "count_if(value IS NULL AND NOT is_header)",
            "n_text": f"count(value) - count({parse_decimal('value')})",
            "n_whole": f"count_if({matches('value', _SHORT_INTEGER_PATTERN)})",
        },
    )
    headers_df = sql.aggregate(
        lines_df.filter("line_no = 1"),
        ["feed"],
        {"names": split_fields("min(line_text)")},
    )
    type_expr = sql.case_when(
        [
            ("n_text > 0", "'string'"),
            ("n_values > 0 AND n_nulls = 0 AND n_whole = n_values", "'bigint'"),
        ],
        "'double'",
    )
    return counts_df.join(headers_df, "feed", "left").selectExpr(
        "feed",
        "position",
        "get(names, position - 1) AS column_name",
        f"{type_expr} AS inferred_type",
        "n_values",
        "n_nulls",
        "n_text",
    )


def parse_with_inferred_schema(
    lines_df: DataFrame, index_column: str | None = None
) -> DataFrame:
    """Parse lines with a common header using an inferred schema; ``index_column`` renames the first column.

    Column names come from the header and types from :func:`infer_types`. Lines with malformed quoting or a different
    field count than the header are dropped.
    """
    header = read_header(lines_df)
    names = [name or f"unnamed_{position}" for position, name in enumerate(header)]
    names[0] = index_column or names[0]
    inferred_df = infer_types(
        sql.with_columns(lines_df, {"feed": "''"}), {"": len(header)}
    )
    types_by_position = dict(inferred_df.select("position", "inferred_type").collect())
    column_exprs = {}
    for position, name in enumerate(names):
        data_type = types_by_position[position + 1]
        value_expr = field_value(position)
        column_exprs[name] = (
            value_expr
            if data_type == "string"
            else parse_as(strip(value_expr, SPACES_AND_TABS), data_type)
        )
    return (
        validate_field_count(lines_df, str(len(header)))
        .filter(IS_ACCEPTED)
        .select(*sql.to_aliased_columns(column_exprs))
    )
