"""DuckDB SQL for the housing queries."""

from tabwright.plans.housing import ABSENCE_COLUMNS
from tabwright.queries.common_sql import (
    render_per_column,
    mode_of,
    skewness,
    union_per_column,
    with_split,
)
from tabwright.sources.schemas import NUMERIC_PREDICTORS, PREDICTORS, TEXT_PREDICTORS

CONSTANT_FILLS = f"""{render_per_column("coalesce(#, 'None') AS #", ABSENCE_COLUMNS)},
    {render_per_column("coalesce(#, 0) AS #", ["garage_yr_blt", "mas_vnr_area"])}"""


def impute_missing(relation: str, train_relation: str) -> str:
    return f"""
        SELECT * REPLACE (
            {CONSTANT_FILLS}, coalesce(electrical, {mode_of("electrical", train_relation)}) AS electrical,
            coalesce(
                lot_frontage,
                (SELECT median(lot_frontage) FROM {train_relation} WHERE neighborhood = house.neighborhood),
                (SELECT median(lot_frontage) FROM {train_relation})
            ) AS lot_frontage
        )
        FROM {relation} AS house"""


_PREPARED_CTE = f"""
    WITH kept AS (FROM homes WHERE home_id NOT IN (524, 1299)),
    sided AS ({with_split("kept", "home_id")}),
    train AS (FROM sided WHERE split = 'train'),
    prepared AS (
        SELECT home_id, split, {", ".join(PREDICTORS)}, sale_price, ln(1 + sale_price) AS sale_price_log
        FROM ({impute_missing("sided", "train")})
    )"""

PREPARE_HOUSING = f"{_PREPARED_CTE} SELECT * FROM prepared"


def _null_counts_sql(relation: str, count_column: str) -> str:
    null_counts = render_per_column("count(*) - count(#) AS #", PREDICTORS)
    return f"""(
        UNPIVOT (SELECT split, {null_counts} FROM {relation} GROUP BY split)
        ON COLUMNS(* EXCLUDE split) INTO NAME column_name VALUE {count_column}
    )"""


AUDIT_HOUSING_IMPUTATION = f"""{_PREPARED_CTE},
    gaps AS (
        SELECT split, column_name,
            CASE WHEN column_name IN ('lot_frontage', 'mas_vnr_type', 'mas_vnr_area', 'electrical') THEN 'unknown'
                WHEN column_name IN {(*ABSENCE_COLUMNS, "garage_yr_blt")} THEN 'absent'
                    ELSE 'untreated' END AS gap_group,
            nulls_before, nulls_after
        FROM {_null_counts_sql("sided", "nulls_before")} JOIN {_null_counts_sql("prepared", "nulls_after")} USING (split, column_name)
    )
    SELECT *, (sum(nulls_before - nulls_after) OVER (PARTITION BY split, gap_group))::BIGINT AS group_filled,
        bool_and(nulls_after = 0) OVER (PARTITION BY split) AS split_complete
    FROM gaps"""

HOUSING_FILL_VALUES = f"""{_PREPARED_CTE}
    SELECT neighborhood, count(*) AS train_rows, count(lot_frontage) AS known_frontages,
        median(lot_frontage) AS frontage_median, known_frontages = 0 AS uses_fallback,
        (SELECT median(lot_frontage) FROM train) AS fallback_median, {mode_of("electrical", "train")} AS electrical_mode
    FROM train WHERE neighborhood IS NOT NULL GROUP BY neighborhood"""

IMPUTER_SUMMARY = f"""
    SELECT count(frontage_median) AS groups_with_median, count(*) FILTER (uses_fallback) AS groups_without_median,
        any_value(fallback_median) AS fallback_median, any_value(electrical_mode) AS electrical_mode
    FROM ({HOUSING_FILL_VALUES})"""

TARGET_SKEWNESS = f"""{_PREPARED_CTE}
    SELECT split, count(*) AS n_rows, {skewness("sale_price")} AS price_skewness,
        {skewness("sale_price_log - 12")} AS log_skewness
    FROM prepared GROUP BY split"""

KFOLD = """
    SELECT home_id, ((row_number() OVER (ORDER BY md5('42:fold:' || home_id)) - 1) % 5)::INTEGER AS fold FROM homes"""

SCALE_STANDARD = union_per_column(
    """SELECT DISTINCT listing_id, '#' AS feature,
        (# - (SELECT avg(#) FROM homes)) / (SELECT coalesce(nullif(stddev_pop(#), 0), 1) FROM homes) AS scaled_value
    FROM listings""",
    NUMERIC_PREDICTORS,
)

ONE_HOT_ALIGNED = f"""
    WITH vocabulary AS (
        SELECT *, (row_number() OVER (ORDER BY list_position({list(TEXT_PREDICTORS)}, source), level) - 1)::INTEGER
            AS place
        FROM ({union_per_column("SELECT DISTINCT '#' AS source, # AS level FROM homes WHERE # IS NOT NULL", TEXT_PREDICTORS)})
    ),
    cells AS ({union_per_column("SELECT DISTINCT listing_id, '#' AS source, # AS level FROM listings", TEXT_PREDICTORS)})
    SELECT listing_id, (SELECT count(*) FROM vocabulary)::INTEGER AS width,
        coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS active,
        (count(cells.level) - count(place))::INTEGER AS unseen
    FROM cells LEFT JOIN vocabulary USING (source, level) GROUP BY listing_id"""
