"""DuckDB SQL for the CSV ingestion and schema inference queries."""

from tabwright.queries.common_sql import parse_number, trim_padding
from tabwright.sources.csv_lines import MISSING_TOKENS
from tabwright.sources.schemas import FEEDS

_FIELD = '("(?:[^"]|"")*"|[^,"]*),'

SPLIT_LINES = f"""
    WITH split AS (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '{_FIELD}', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        ) AS contents
        FROM csv_lines
    ),
    lines AS (
        SELECT *, list_transform(contents, lambda field: if(field IN {MISSING_TOKENS}, NULL, field)) AS fields,
            regexp_full_match(line_text || ',', '({_FIELD})*')
                AND len(contents) = CASE feed WHEN 'credit' THEN 12 WHEN 'clinical' THEN 26 ELSE 21 END AS well_formed
        FROM split
    )"""


def _accepted_records_sql(feed: str) -> str:
    select_exprs, type_checks = [], []
    for position, (column, dtype) in enumerate(FEEDS[feed].types.items(), start=1):
        field = f"fields[{position}]"
        integer_expr = f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {dtype}) END"
        select_exprs.append(
            f"{dict(string=field, double=parse_number(field)).get(dtype, integer_expr)} AS {column}"
        )
        type_checks.append(f"({field} IS NULL) = ({column} IS NULL)")
    return f"""{SPLIT_LINES}
        SELECT * EXCLUDE fields
        FROM (SELECT file_name, fields, {", ".join(select_exprs)}
            FROM lines WHERE feed = '{feed}' AND line_no > 1 AND well_formed)
        WHERE {" AND ".join(type_checks)}"""


INGEST_CREDIT_CSV = _accepted_records_sql("credit")
INGEST_CLINICAL_CSV = _accepted_records_sql("clinical")
INGEST_CHURN_CSV = _accepted_records_sql("churn")

INFER_CSV_TYPES = f"""{SPLIT_LINES},
    names AS (
        SELECT DISTINCT feed, generate_subscripts(contents, 1) AS place, unnest(contents) AS column_name
        FROM lines WHERE line_no = 1
    ),
    cells AS (
        SELECT feed, line_id, generate_subscripts(fields, 1) AS place, {trim_padding("unnest(fields)")} AS x
        FROM lines WHERE line_no > 1 AND well_formed
    ),
    counts AS (
        SELECT feed, place, column_name, count(x) AS n_values, count(line_id) - count(x) AS n_nulls,
            count(x) - count({parse_number("x")}) AS n_text, bool_and(regexp_full_match(x, '[+-]?[0-9]{{1,18}}')) AS whole
        FROM names LEFT JOIN cells USING (feed, place) GROUP BY ALL
    )
    SELECT feed, place::INTEGER AS position, column_name,
        CASE WHEN n_text > 0 THEN 'string' WHEN whole AND n_nulls = 0 THEN 'bigint' ELSE 'double' END AS inferred_type,
        n_values, n_nulls, n_text
    FROM counts"""
