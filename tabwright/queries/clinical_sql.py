"""DuckDB SQL for the clinical screening queries."""

from tabwright.plans.clinical import FINDING_CODES, FLAGS, OBSERVATIONS
from tabwright.queries.common_sql import (
    render_per_column,
    flag,
    mode_of,
    parse_number,
    union_per_column,
    strip_whitespace,
    with_split,
)
from tabwright.sources.schemas import (
    FINDINGS,
    MEASUREMENTS,
    NUMERIC_MEASUREMENTS,
    PATIENTS,
    TEXT_MEASUREMENTS,
)

IS_CKD = f"CASE {strip_whitespace('classification')} WHEN 'ckd' THEN 1 WHEN 'notckd' THEN 0 END"
PATIENTS_NAN_TO_NULL = f"""(SELECT * REPLACE ({render_per_column("if(isnan(#), NULL, #) AS #", NUMERIC_MEASUREMENTS)}) FROM patients)"""
PLAUSIBLE_MEASUREMENTS = "if(sc > 20, NULL, sc) AS sc, if(sod < 100, NULL, sod) AS sod, if(pot > 15, NULL, pot) AS pot"
IMPLAUSIBLE_FLAG = flag("sc > 20 OR sod < 100 OR pot > 15")
ENCODED_FINDINGS = ", ".join(
    "CASE {0} WHEN '{1}' THEN 1 WHEN '{2}' THEN 0 END AS {0}".format(
        finding, *FINDING_CODES[finding]
    )
    for finding in FINDINGS
)

_CLEANED_CTE = f"""
    WITH cleaned AS (
        SELECT * REPLACE (
                {render_per_column(parse_number(strip_whitespace("#")) + " AS #", TEXT_MEASUREMENTS)}, {PLAUSIBLE_MEASUREMENTS},
                {render_per_column("nullif(" + strip_whitespace("#") + ", 'nan') AS #", ["dm", "cad"])}
            ),
            {IS_CKD} AS is_ckd, {IMPLAUSIBLE_FLAG} AS implausible
        FROM {PATIENTS_NAN_TO_NULL}
    ),
    labelled AS (FROM cleaned WHERE is_ckd IS NOT NULL)"""

_PREPARED_CTE = f"""{_CLEANED_CTE},
    sided AS ({with_split("labelled", "patient_id", "is_ckd")}),
    train AS (FROM sided WHERE split = 'train'),
    filled AS (
        SELECT patient_id, split, {render_per_column("coalesce(#, (SELECT median(#) FROM train)) AS #", MEASUREMENTS)},
            {render_per_column("coalesce(#, " + mode_of("#", "train") + ") AS #", FINDINGS)},
            is_ckd, implausible, {render_per_column("(sided.# IS NULL)::INTEGER AS #_missing", OBSERVATIONS)}
        FROM sided
    ),
    prepared AS (SELECT * REPLACE ({ENCODED_FINDINGS}) FROM filled)"""

PREPARE_CLINICAL = f"{_PREPARED_CTE} SELECT * FROM prepared"

AUDIT_CLINICAL_CLEANING = f"""{_PREPARED_CTE},
    counted(section, item, n) AS (
        {union_per_column("SELECT 'flag', '#', sum(#) FROM prepared", FLAGS)}
        UNION ALL
        {union_per_column("SELECT 'level', '#=' || coalesce(#::VARCHAR, 'null'), count(*) FROM prepared GROUP BY 2", FINDINGS)}
        UNION ALL {union_per_column("SELECT 'class', '#', count(*) FROM prepared WHERE is_ckd = #", ["0", "1"])}
        UNION ALL {union_per_column("SELECT 'rows', '#', count(*) FROM prepared WHERE split = '#'", ["train", "test"])}
        UNION ALL SELECT 'totals', 'raw_rows', count(*) FROM patients
        UNION ALL SELECT 'totals', 'left_out', count(*) FROM cleaned WHERE is_ckd IS NULL
        UNION ALL SELECT 'totals', 'nulls_before', {render_per_column("count_if(# IS NULL)", PATIENTS.columns, " + ")}
            FROM {PATIENTS_NAN_TO_NULL}
        UNION ALL SELECT 'totals', 'nulls_after', {render_per_column("count_if(# IS NULL)", OBSERVATIONS, " + ")} FROM prepared
    )
    SELECT section, item, n::BIGINT AS n,
        if(section = 'totals', NULL, 100 * n / (SELECT count(*) FROM prepared)) AS percent
    FROM counted"""

_OVERALL_MODE = mode_of("#", "cleaned")

ASSEMBLE_CLINICAL_FEATURES = f"""{_CLEANED_CTE},
    numbers AS (
        {union_per_column("SELECT patient_id, '#' AS source, coalesce(#, median(#) OVER ()) AS x FROM cleaned", MEASUREMENTS)}
    ),
    texts AS (
        {union_per_column(f"SELECT patient_id, '#' AS source, coalesce(#, {_OVERALL_MODE}) AS x FROM cleaned", FINDINGS)}
    ),
    levels AS (
        SELECT source, x AS level FROM texts WHERE x IS NOT NULL GROUP BY source, x
        QUALIFY count(*) OVER (PARTITION BY source) <> 2 OR x = max(x) OVER (PARTITION BY source)
    ),
    cells AS (
        SELECT patient_id, source, source AS feature,
            (x - avg(x) OVER same) / coalesce(nullif(stddev_pop(x) OVER same, 0), 1) AS value
        FROM numbers WHERE x IS NOT NULL WINDOW same AS (PARTITION BY source)
        UNION ALL SELECT patient_id, source, source || '_' || level, (x = level)::DOUBLE
            FROM texts JOIN levels USING (source)
    )
    SELECT patient_id, (dense_rank() OVER (ORDER BY list_position({list(OBSERVATIONS)}, source), feature) - 1)::INTEGER
        AS position, feature, value
    FROM cells"""

IMPUTE_KNN = f"""{_CLEANED_CTE},
    cells AS ({union_per_column("SELECT patient_id, '#' AS measurement, # AS x FROM cleaned", MEASUREMENTS)}),
    points AS (
        SELECT patient_id,
            {render_per_column("(# - avg(#) OVER ()) / coalesce(nullif(stddev_pop(#) OVER (), 0), 1) AS #", MEASUREMENTS)}
        FROM cleaned
    ),
    pairs AS (
        SELECT a.patient_id, b.patient_id AS donor_id,
            {render_per_column("(a.# - b.# IS NOT NULL)::INTEGER", MEASUREMENTS, " + ")} AS shared,
            {render_per_column("coalesce((a.# - b.#) * (a.# - b.#), 0)", MEASUREMENTS, " + ")} AS squares
        FROM points a, points b
    ),
    found AS (
        SELECT gap.patient_id, gap.measurement,
            min_by(donor.x, (round(sqrt(14 / shared * squares), 9), donor_id), 5) AS given
        FROM cells gap JOIN pairs USING (patient_id)
        JOIN cells donor ON donor.patient_id = donor_id AND donor.measurement = gap.measurement
        WHERE gap.x IS NULL AND donor.x IS NOT NULL AND shared > 0 GROUP BY ALL
    )
    SELECT patient_id, measurement, coalesce(list_avg(given), mean) AS filled_value,
        coalesce(len(given), 0)::INTEGER AS donors
    FROM (SELECT *, avg(x) OVER (PARTITION BY measurement) AS mean FROM cells)
    LEFT JOIN found USING (patient_id, measurement) WHERE x IS NULL"""

MISSINGNESS_SIGNAL = f"""{_CLEANED_CTE}
    SELECT column_name, count(*) FILTER (gap) AS n_missing, count(*) FILTER (NOT gap) AS n_observed,
        100 * avg(is_ckd) FILTER (gap) AS ckd_percent_missing,
            100 * avg(is_ckd) FILTER (NOT gap) AS ckd_percent_observed,
        nullif(corr(gap::INTEGER, is_ckd), 'NaN'::DOUBLE) AS correlation
    FROM ({union_per_column("SELECT '#' AS column_name, # IS NULL AS gap, is_ckd FROM labelled", OBSERVATIONS)})
    GROUP BY column_name"""
