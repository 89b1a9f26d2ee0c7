"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

from tabwright.sources.tables import Table

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

SUMMARY_STATISTICS = """count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS lowest, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS highest"""

DAY_HOUR = "((floor(time_s / 3600)::BIGINT % 24 + 24) % 24)::INTEGER"
FRAUD_RATE = "count(*) AS n_rows, sum(is_fraud)::BIGINT AS frauds, 100 * avg(is_fraud) AS fraud_percent"

RATES = """coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``#`` with the column name, and join the results."""
    return separator.join(template.replace("#", column) for column in columns)


def union_per_column(template: str, columns: Iterable[str]) -> str:
    return render_per_column(template, columns, " UNION ALL ")


def strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def trim_padding(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9))"


def parse_number(expr: str) -> str:
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def flag(condition: str) -> str:
    return f"coalesce({condition}, false)::INTEGER"


def mode_of(column: str, relation: str) -> str:
    return f"(SELECT {column} FROM {relation} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def robust_scale(column: str, train_relation: str) -> str:
    iqr = f"quantile_cont({column}, 0.75) - quantile_cont({column}, 0.25)"
    return f"""
        ({column} - (SELECT median({column}) FROM {train_relation})) / (SELECT coalesce(nullif({iqr}, 0), 1) FROM {train_relation})"""


def skewness(column: str) -> str:
    return f"""
        CASE WHEN count({column}) < 3 THEN NULL WHEN min({column}) = max({column}) THEN 0 ELSE skewness({column}) END"""


def deduplicate(table: Table) -> str:
    id_column, *dedup_columns = table.columns
    return f"SELECT min({id_column}) AS {id_column}, {', '.join(dedup_columns)} FROM {table.name} GROUP BY ALL"


def with_split(relation: str, id_column: str, label: str = "0") -> str:
    """Build SQL for a stratified 80/20 train/test split, allocating test rows to classes by largest remainder."""
    return f"""
        WITH classed AS (SELECT *, {label} AS class FROM {relation}),
        sizes AS (SELECT class, count(*) AS size, sum(count(*)) OVER () AS n FROM classed GROUP BY class),
        shares AS (
            SELECT class, (n + 4) // 5 AS seats, size * seats // n AS whole, size * seats % n AS remainder FROM sizes
        ),
        quotas AS (
            SELECT class, whole
                + (row_number() OVER (ORDER BY remainder DESC, class) <= seats - sum(whole) OVER ())::INTEGER AS quota
            FROM shares
        )
        SELECT * EXCLUDE (class, quota),
            if(row_number() OVER (PARTITION BY class ORDER BY md5('42:split:' || {id_column})) <= quota, 'test',
                'train')
                AS split
        FROM classed JOIN quotas USING (class)"""


def confusion_counts(label: str) -> str:
    outcomes = {"tn": (0, "<="), "fp": (0, ">"), "fn": (1, "<="), "tp": (1, ">")}
    return ", ".join(
        f"count(*) FILTER ({label} = {actual} AND margin {op} 0) AS {name}"
        for name, (actual, op) in outcomes.items()
    )


def average_precision(relation: str, group_by: str, label: str, score: str) -> str:
    """Build SQL for average precision per group, using each positive row's score as an inclusive threshold."""
    return f"""
        SELECT {group_by}, count(*) AS n_rows, sum({label})::BIGINT AS positives,
            coalesce(avg(reached) FILTER ({label} = 1), 0) AS average_precision
        FROM (SELECT *, avg({label}) OVER (PARTITION BY {group_by} ORDER BY {score} DESC) AS reached FROM {relation})
        GROUP BY {group_by}"""
