"""DuckDB SQL for the individual preprocessing steps."""

from tabwright.queries import (
    churn_sql,
    clinical_sql,
    credit_sql,
    fraud_sql,
    housing_sql,
)
from tabwright.queries.common_sql import (
    DAY_HOUR,
    render_per_column,
    flag,
    mode_of,
    parse_number,
    robust_scale,
    strip_whitespace,
    with_split,
    deduplicate,
)
from tabwright.sources import schemas
from tabwright.sources.schemas import CATEGORIES, FINDINGS, LATE_COUNTERS

_NULLABLE_LOAN_COLUMNS = ("monthly_income", "dependents")

SELECT_FEATURES = f"""
    SELECT subscriber_id, {', '.join(CATEGORIES)}, tenure, monthly_charges, total_charges, churn FROM subscribers"""

DROP_COLUMNS = "SELECT * EXCLUDE (merchant_id, time_s, is_fraud) FROM card_txns"

SELECT_BY_SCHEMA = "SELECT home_id, bsmt_fin_sf1, bsmt_fin_sf2, bsmt_unf_sf, bsmt_full_bath, bsmt_half_bath FROM homes"

FILTER_ROWS = f"SELECT * FROM loans WHERE {credit_sql.HAS_SENTINEL_CODE} = 0"

EXCLUDE_KEYS = "SELECT * FROM homes WHERE home_id NOT IN (524, 1299)"

DEDUP_EXACT = deduplicate(schemas.LOANS)

DEDUP_KEEP_FIRST = f"""
    SELECT * FROM subscribers
    QUALIFY row_number() OVER (PARTITION BY {", ".join(schemas.SUBSCRIBERS.columns[2:])} ORDER BY subscriber_id) = 1"""

NORMALIZE_TEXT = f"""
    SELECT patient_id, {render_per_column("nullif(nullif(" + strip_whitespace("#") + ", '?'), 'nan') AS #", FINDINGS)} FROM patients"""

COERCE_NUMERIC = f"""
    SELECT patient_id, {render_per_column(parse_number(strip_whitespace("#")) + " AS #", schemas.TEXT_MEASUREMENTS)} FROM patients"""

MERGE_CATEGORIES = f"SELECT subscriber_id, {churn_sql.MERGED_SERVICES} FROM subscribers"

MAP_VALUES = f"SELECT patient_id, {clinical_sql.ENCODED_FINDINGS} FROM patients"

ENCODE_LABEL = (
    f"SELECT patient_id, classification, {clinical_sql.IS_CKD} AS is_ckd FROM patients"
)

CAST_CATEGORICAL = f"""SELECT subscriber_id, {render_per_column("#::VARCHAR AS #", CATEGORIES)} FROM subscribers"""

FLAG_MISSING = f"""SELECT loan_id, {render_per_column("(# IS NULL)::INTEGER AS #_missing", _NULLABLE_LOAN_COLUMNS)} FROM loans"""

FLAG_RULES = f"""
    SELECT loan_id, {flag("open_lines = 0 AND utilization > 0")} AS utilization_inconsistent,
        {flag("monthly_income = 0 AND debt_ratio > 1")} AS debt_inconsistent
    FROM loans"""

CAP_AND_FLAG = f"""
    SELECT loan_id, {render_per_column("if(# > 1, 1, #) AS #", ["utilization", "debt_ratio"])},
        {flag("loans.utilization > 1")} AS utilization_capped, {flag("loans.debt_ratio > 1")} AS debt_capped
    FROM loans"""

NULL_OUT_OF_RANGE = f"""
    SELECT patient_id, {clinical_sql.PLAUSIBLE_MEASUREMENTS}, {clinical_sql.IMPLAUSIBLE_FLAG} AS implausible
    FROM {clinical_sql.PATIENTS_NAN_TO_NULL}"""

FLAG_RELATIVE_GAP = f"""
    SELECT subscriber_id, total_charges, {churn_sql.INCONSISTENT_CHARGES_FLAG} AS charges_inconsistent
    FROM (SELECT * REPLACE (coalesce({churn_sql.PARSED_TOTAL_CHARGES}, 0) AS total_charges) FROM subscribers)"""

IMPUTE_CONSTANT = f"SELECT home_id, {housing_sql.CONSTANT_FILLS} FROM homes"

IMPUTE_MEDIAN = f"""
    SELECT patient_id, {render_per_column("coalesce(#, median(#) OVER ()) AS #", schemas.NUMERIC_MEASUREMENTS)}
    FROM {clinical_sql.PATIENTS_NAN_TO_NULL}"""

IMPUTE_MODE = f"""
    SELECT patient_id, {render_per_column("coalesce(#, " + mode_of("#", "patients") + ") AS #", FINDINGS)} FROM patients"""

REPLACE_INVALID = (
    "SELECT loan_id, if(age = 0, median(age) OVER (), age) AS age FROM loans"
)

REPAIR_SENTINELS = f"""
    SELECT loan_id, {render_per_column("if(late_suspect = 1, median(#) FILTER (late_suspect = 0) OVER (), #) AS #", LATE_COUNTERS)},
        late_suspect
    FROM (SELECT *, {credit_sql.HAS_SENTINEL_CODE} AS late_suspect FROM loans)"""

LOG_FEATURES = """
    SELECT loan_id, ln(1 + if(debt_ratio < 0, 0, debt_ratio)) AS debt_ratio_log,
        ln(1 + if(monthly_income < 0, 0, monthly_income)) AS income_log
    FROM loans"""

LOG_TARGET = (
    "SELECT home_id, sale_price, ln(1 + sale_price) AS sale_price_log FROM homes"
)

ROW_TOTAL = (
    "SELECT loan_id, late_30_59 + late_60_89 + late_90 AS total_past_due FROM loans"
)

CYCLIC_TIME = f"""
    SELECT txn_id, sin({fraud_sql.TIME_OF_DAY_ANGLE}) AS hour_sin, cos({fraud_sql.TIME_OF_DAY_ANGLE}) AS hour_cos FROM card_txns"""

HOUR_OF_DAY = f"SELECT txn_id, floor(time_s / 3600)::BIGINT AS elapsed_hour, {DAY_HOUR} AS hour_of_day FROM card_txns"

SCALE_ROBUST = (
    f"SELECT txn_id, {robust_scale('amount', 'card_txns')} AS amount FROM card_txns"
)

SPLIT_RANDOM = f"SELECT home_id, split FROM ({with_split('homes', 'home_id')})"

SPLIT_STRATIFIED = f"SELECT txn_id, is_fraud, split FROM ({with_split('card_txns', 'txn_id', 'is_fraud')})"

UNION_SPLITS = f"""
    SELECT loan_id, split, {render_per_column("coalesce(#, median(#) FILTER (split = 'train') OVER ()) AS #", _NULLABLE_LOAN_COLUMNS)}
    FROM ({with_split("loans", "loan_id", "serious_dlq")})"""

BALANCED_WEIGHTS = """
    SELECT txn_id, is_fraud,
        count(*) OVER () / (count(DISTINCT is_fraud) OVER () * count(*) OVER (PARTITION BY is_fraud)) AS weight
    FROM card_txns"""

POSITIVE_WEIGHT = f"""
    SELECT *, sum(1 - is_ckd) OVER () / count(*) OVER (PARTITION BY is_ckd) AS weight
    FROM (SELECT patient_id, {clinical_sql.IS_CKD} AS is_ckd FROM patients) WHERE is_ckd IS NOT NULL"""
