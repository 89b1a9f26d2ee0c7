"""DuckDB SQL for the data profiling queries."""

from tabwright.plans.clinical import OBSERVATIONS
from tabwright.queries import churn_sql, clinical_sql, credit_sql, fraud_sql
from tabwright.queries.common_sql import (
    DAY_HOUR,
    SUMMARY_STATISTICS,
    FRAUD_RATE,
    flag,
    skewness,
    union_per_column,
    with_split,
)
from tabwright.sources import schemas

_SOURCES = (
    schemas.CARD_TXNS,
    schemas.LOANS,
    schemas.PATIENTS,
    schemas.HOMES,
    schemas.SUBSCRIBERS,
)
_SOURCE_RELATIONS = {table.name: table.name for table in _SOURCES} | {
    "patients": clinical_sql.PATIENTS_NAN_TO_NULL
}

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}', '{column}', {position}, '{data_type}', count(*), count(*) - count({column}) "
    f"FROM {_SOURCE_RELATIONS[table.name]}"
    for table in _SOURCES
    for position, (column, data_type) in enumerate(table.types.items(), start=1)
)

TABLE_PROFILE = f"""
    WITH gaps(table_name, column_name, position, data_type, n_rows, n_missing) AS ({_NULL_COUNTS})
    SELECT *, 100 * n_missing / nullif(n_rows, 0) AS missing_percent,
        (sum(n_missing) OVER (PARTITION BY table_name))::BIGINT AS table_missing, n_missing = 0 AS complete
    FROM gaps"""

COMPLETENESS_CHECK = f"""
    SELECT DISTINCT table_name, table_missing AS n, table_missing = 0 AS passed FROM ({TABLE_PROFILE})"""

_DUPLICATE_GROUP_SIZES = " UNION ALL ".join(
    f"SELECT '{table.name}', count(*) FROM {_SOURCE_RELATIONS[table.name]} "
    f"GROUP BY {', '.join(table.without('customer_code').columns[1:])}"
    for table in _SOURCES
)

DUPLICATE_PROFILE = f"""
    WITH copies(table_name, group_size) AS ({_DUPLICATE_GROUP_SIZES})
    SELECT table_name, group_size, count(*) AS n_groups, count(*) * (group_size - 1) AS surplus_rows,
        100 * surplus_rows / sum(sum(group_size)) OVER (PARTITION BY table_name) AS surplus_percent
    FROM copies GROUP BY table_name, group_size"""

LEVEL_COUNTS = f"""
    WITH cells(table_name, column_name, level) AS (
        {union_per_column("SELECT 'patients', '#', # FROM patients", [*schemas.FINDINGS, "classification"])}
        UNION ALL {union_per_column("SELECT 'homes', '#', # FROM homes", schemas.TEXT_PREDICTORS)}
        UNION ALL {union_per_column("SELECT 'subscribers', '#', #::VARCHAR FROM subscribers", [*schemas.CATEGORIES, "churn"])}
    )
    SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY level)::INTEGER AS position,
        count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS percent
    FROM cells WHERE level IS NOT NULL GROUP BY table_name, column_name, level"""

DESCRIBE_COLUMNS = f"""
    SELECT column_name, {SUMMARY_STATISTICS}
    FROM ({union_per_column("SELECT '#' AS column_name, # AS x FROM card_txns", schemas.PAYMENT_NUMERIC_COLUMNS)})
    GROUP BY column_name"""

DESCRIBE_BY_MERCHANT = f"""
    SELECT merchant_id, count(*) AS n_rows, 100 * avg(is_fraud) AS fraud_percent, {SUMMARY_STATISTICS}
    FROM (SELECT *, amount AS x FROM card_txns) WHERE merchant_id IS NOT NULL GROUP BY merchant_id"""

DESCRIBE_BY_GROUP = f"SELECT serious_dlq, {SUMMARY_STATISTICS} FROM (SELECT *, monthly_income AS x FROM loans) GROUP BY 1"

_PRICE_CORRELATIONS = union_per_column(
    "SELECT '#' AS feature, count(#) AS n_pairs, nullif(corr(#, sale_price), 'NaN'::DOUBLE) AS correlation FROM homes",
    schemas.NUMERIC_PREDICTORS,
)

TARGET_CORRELATION = f"""
    SELECT *, if(correlation IS NULL, NULL, row_number() OVER (ORDER BY round(correlation, 9) DESC, feature))::INTEGER
        AS signed_rank
    FROM ({_PRICE_CORRELATIONS})"""

TOP_CORRELATIONS = fraud_sql.RANKED_COMPONENTS

PREVIEW_ROWS = """
    SELECT loan_id, debt_ratio, monthly_income, late_30_59, late_60_89, late_90 FROM loans ORDER BY 1 LIMIT 5"""

NULL_PROFILE = f"""
    WITH labelled AS (SELECT *, {clinical_sql.IS_CKD} AS is_ckd
        FROM {clinical_sql.PATIENTS_NAN_TO_NULL} WHERE is_ckd IS NOT NULL),
    sided AS ({with_split("labelled", "patient_id", "is_ckd")})
    SELECT split, column_name, count(*) AS n_rows, count(*) FILTER (gap) AS n_missing
    FROM ({union_per_column("SELECT split, '#' AS column_name, # IS NULL AS gap FROM sided", OBSERVATIONS)}) GROUP BY ALL"""

CLASS_DISTRIBUTION = """
    SELECT is_fraud, count(*) AS n_rows, 100 * n_rows / sum(n_rows) OVER () AS percent FROM card_txns GROUP BY 1"""

TARGET_RATE_BY_GROUP = f"SELECT {DAY_HOUR} AS hour_of_day, {FRAUD_RATE} FROM card_txns WHERE time_s NOT NULL GROUP BY 1"

_CENTRED_VALUES = union_per_column(
    "SELECT '#' AS column_name, # - avg(#) OVER () AS x FROM homes",
    [*schemas.NUMERIC_PREDICTORS, "sale_price"],
)

SKEWNESS_REPORT = f"SELECT column_name, {skewness('x')} AS skewness FROM ({_CENTRED_VALUES}) GROUP BY column_name"

DISTINCT_LEVELS = f"""
    WITH merged AS (SELECT {churn_sql.MERGED_SERVICES} FROM subscribers)
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level)::INTEGER AS position
    FROM ({union_per_column("SELECT DISTINCT '#' AS column_name, # AS level FROM merged WHERE # NOT NULL", schemas.SERVICES)})"""

FLAG_RATES = f"""
    WITH flags AS (
        SELECT serious_dlq, {credit_sql.HAS_SENTINEL_CODE} AS late_suspect,
            {flag("open_lines = 0 AND utilization > 0")} AS utilization_inconsistent,
            {flag("monthly_income = 0 AND debt_ratio > 1")} AS debt_inconsistent
        FROM loans
    )
    SELECT serious_dlq, name AS column_name, sum(value)::BIGINT AS n, 100 * avg(value) AS percent
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE serious_dlq)) GROUP BY ALL"""

RANGE_CHECK = union_per_column(
    """SELECT '#' AS column_name, count(*) FILTER (# IS NULL OR # < 0 OR # > 1) AS n, min(#) AS lowest,
        max(#) AS highest, n = 0 AS passed
    FROM loans""",
    ["utilization", "debt_ratio"],
)

SPLIT_SUMMARY = f"""{churn_sql.SPLIT_SUBSCRIBERS}
    SELECT split, count(*) AS n_rows, sum(churn)::BIGINT AS positives, 100 * avg(churn) AS positive_percent,
        100 * n_rows / sum(n_rows) OVER () AS share_percent
    FROM sided GROUP BY split"""

CLEANING_AUDIT = f"""{churn_sql.SPLIT_SUBSCRIBERS}
    SELECT split, item AS column_name, sum(x)::BIGINT AS n, 100 * avg(x) AS percent FROM rewritten GROUP BY ALL"""
