"""DuckDB reference SQL for the subscriber churn queries."""

from tabwright.queries.common_sql import (
    render_per_column,
    flag,
    parse_number,
    union_per_column,
    trim_padding,
    with_split,
    deduplicate,
)
from tabwright.sources.schemas import SERVICES, SUBSCRIBERS

_TABLE = SUBSCRIBERS.without("customer_code")
_CHURNED = flag("churn = 'Yes'")
_IS_REDUNDANT_LEVEL = "# IN ('No internet service', 'No phone service')"

PARSED_TOTAL_CHARGES = parse_number(trim_padding("total_charges"))
MERGED_SERVICES = render_per_column(
    f"if({_IS_REDUNDANT_LEVEL}, 'No', #) AS #", SERVICES
)
INCONSISTENT_CHARGES_FLAG = flag(
    "abs(total_charges - tenure * monthly_charges) / nullif(tenure * monthly_charges, 0) * 100 > 10"
)

SPLIT_SUBSCRIBERS = f"""
    WITH kept AS (SELECT * REPLACE ({_CHURNED} AS churn) FROM ({deduplicate(_TABLE)})),
    sided AS ({with_split("kept", "subscriber_id", "churn")}),
    rewritten AS (
        SELECT split, 'total_charges' AS item, ({PARSED_TOTAL_CHARGES} IS NULL)::INTEGER AS x FROM sided
        UNION ALL {union_per_column(f"SELECT split, '#', {flag(_IS_REDUNDANT_LEVEL)} FROM sided", SERVICES)}
    )"""

_PREPARED_CTE = f"""{SPLIT_SUBSCRIBERS},
    prepared AS (
        SELECT subscriber_id, split, {", ".join(_TABLE.columns[1:])}, {INCONSISTENT_CHARGES_FLAG} AS charges_inconsistent
        FROM (SELECT * REPLACE (coalesce({PARSED_TOTAL_CHARGES}, 0) AS total_charges, {MERGED_SERVICES}) FROM sided)
    )"""

PREPARE_CHURN = f"{_PREPARED_CTE} SELECT * FROM prepared"

AUDIT_CHURN_CLEANING = f"""{_PREPARED_CTE},
    cells AS (
        FROM rewritten
        UNION ALL SELECT split, 'rows', 1 FROM prepared
        UNION ALL {union_per_column("SELECT split, '#', # FROM prepared", ["charges_inconsistent", "churn"])}
        UNION ALL SELECT split, 'nulls_left', {render_per_column("(# IS NULL)::INTEGER", _TABLE.columns, " + ")} FROM prepared
    )
    SELECT split, item, sum(x)::BIGINT AS n, if(item = 'nulls_left', NULL, 100 * avg(x)) AS percent
    FROM cells GROUP BY split, item"""

WRITE_READ_SPLITS = f"""
    SELECT subscriber_id, split, {", ".join(SUBSCRIBERS.columns[1:])}
    FROM ({with_split("subscribers", "subscriber_id", _CHURNED)})"""
