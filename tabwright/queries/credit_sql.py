"""DuckDB SQL for the loan default queries."""

from tabwright.plans.credit import FLAGS, RATIOS, ROBUST_SCALED_COLUMNS
from tabwright.queries.common_sql import (
    SUMMARY_STATISTICS,
    render_per_column,
    flag,
    robust_scale,
    union_per_column,
    with_split,
    deduplicate,
)
from tabwright.sources.schemas import LATE_COUNTERS, LOANS

HAS_SENTINEL_CODE = flag(render_per_column("# IN (96, 98)", LATE_COUNTERS, " OR "))

_PREPARED_CTE = f"""
    WITH kept AS ({deduplicate(LOANS)}),
    sided AS (SELECT *, {HAS_SENTINEL_CODE} AS late_suspect FROM ({with_split("kept", "loan_id", "serious_dlq")})),
    train AS (FROM sided WHERE split = 'train'),
    trusted AS (FROM train WHERE late_suspect = 0),
    filled AS (
        SELECT * REPLACE (
                {render_per_column("coalesce(#, (SELECT median(#) FROM train)) AS #", ["monthly_income", "dependents"])},
                if(age = 0, (SELECT median(age) FROM train), age) AS age,
                {render_per_column("if(late_suspect = 1, (SELECT median(#) FROM trusted), #) AS #", LATE_COUNTERS)}
            ),
            (monthly_income IS NULL)::INTEGER AS income_missing, (dependents IS NULL)::INTEGER AS dependents_missing
        FROM sided
    ),
    capped AS (
        SELECT * REPLACE ({render_per_column("if(# > 1, 1, #) AS #", RATIOS)}),
            {flag("open_lines = 0 AND utilization > 0")} AS utilization_inconsistent,
            {flag("monthly_income = 0 AND debt_ratio > 1")} AS debt_inconsistent,
            {flag("utilization > 1")} AS utilization_capped, {flag("debt_ratio > 1")} AS debt_capped
        FROM filled
    ),
    derived AS (
        SELECT loan_id, split, {", ".join([*LOANS.columns[1:], *FLAGS])},
            ln(1 + if(debt_ratio < 0, 0, debt_ratio)) AS debt_ratio_log,
            ln(1 + if(monthly_income < 0, 0, monthly_income)) AS income_log,
            late_30_59 + late_60_89 + late_90 AS total_past_due
        FROM capped
    ),
    prepared AS (
        SELECT * REPLACE ({render_per_column(robust_scale("#", "derived WHERE split = 'train'") + " AS #", ROBUST_SCALED_COLUMNS)})
        FROM derived
    )"""

PREPARE_CREDIT = f"{_PREPARED_CTE} SELECT * FROM prepared"

AUDIT_CREDIT_CLEANING = f"""{_PREPARED_CTE},
    flags AS ({union_per_column("SELECT '#' AS item, # AS x FROM prepared", FLAGS)}),
    ratios AS ({union_per_column("SELECT '#' AS item, # AS x FROM prepared", RATIOS)})
    SELECT 'duplicates' AS item, count(*) - (SELECT count(*) FROM kept) AS n,
        100 * (count(*) - (SELECT count(*) FROM kept)) / count(*) AS percent
    FROM loans
    UNION ALL BY NAME SELECT item, sum(x)::BIGINT AS n, 100 * avg(x) AS percent FROM flags GROUP BY item
    UNION ALL BY NAME
    SELECT item, count(*) FILTER (x IS NULL OR x < 0 OR x > 1) AS n, min(x) AS lowest, max(x) AS highest,
        n = 0 AS passed
    FROM ratios GROUP BY item
    UNION ALL BY NAME
    SELECT 'nulls_left' AS item, sum(value)::BIGINT AS n, n = 0 AS passed
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM prepared) ON COLUMNS(*))"""

AUDIT_CREDIT_SCALING = f"""{_PREPARED_CTE},
    stages AS (SELECT 'before' AS stage, * FROM derived UNION ALL SELECT 'after', * FROM prepared),
    cells AS ({union_per_column("SELECT '#' AS column_name, stage, # AS x FROM stages WHERE split = 'train'", ROBUST_SCALED_COLUMNS)})
    SELECT column_name, stage, {SUMMARY_STATISTICS} FROM cells GROUP BY ALL"""

CLASS_WEIGHTS = """
    WITH sizes AS (SELECT serious_dlq, count(*) AS size FROM loans GROUP BY ALL)
    SELECT loan_id, serious_dlq, (SELECT avg(size) FROM sizes) / size AS balanced_weight,
        (SELECT max(size) FROM sizes) / size AS majority_weight,
        (SELECT count(*) FROM loans WHERE serious_dlq = 0) / size AS positive_weight
    FROM loans JOIN sizes USING (serious_dlq)"""
