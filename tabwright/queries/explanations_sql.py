"""DuckDB SQL for the feature attributions of the saved linear models."""

from tabwright.queries.saved_models_sql import PROBABILITY, terms
from tabwright.sources.schemas import HOMES, LOANS
from tabwright.sources.tables import Table


def _attributions_cte(table: Table, model_name: str) -> str:
    id_column = table.columns[0]
    return f"""
        WITH terms AS ({terms(table, f"model_name = '{model_name}'")}),
        background AS (SELECT {id_column} FROM {table.name} ORDER BY md5('42:background:' || {id_column}) LIMIT 100),
        means AS (SELECT feature, avg(value) AS mean FROM terms JOIN background USING ({id_column}) GROUP BY feature),
        attributions AS (
            SELECT {id_column}, feature, raw_value, value, weight * (value - mean) AS phi,
                sum(weight * mean) OVER own AS base_value, sum(weight * value) OVER own AS margin
            FROM terms JOIN means USING (feature)
            WINDOW own AS (PARTITION BY {id_column}) QUALIFY feature <> 'intercept'
        )"""


EXPLAIN_LINEAR = f"""
    {_attributions_cte(HOMES, 'price_full')} SELECT home_id, feature, value, phi, base_value FROM attributions"""

ATTRIBUTION_SUMMARY = f"""{_attributions_cte(LOANS, "default_full")},
    ranked AS (
        SELECT feature, avg(abs(phi)) AS importance,
            row_number() OVER (ORDER BY importance DESC, feature)::INTEGER AS importance_rank
        FROM attributions GROUP BY feature
    )
    SELECT loan_id, feature, raw_value, phi, importance, importance_rank
    FROM attributions JOIN ranked USING (feature)"""

REFUSAL_REASONS = f"""{_attributions_cte(LOANS, "default_full")}
    SELECT loan_id, row_number() OVER (PARTITION BY loan_id ORDER BY round(phi, 9) DESC, feature)::INTEGER AS reason_no,
        feature, phi, {PROBABILITY} AS probability
    FROM attributions WHERE margin > 0 AND phi > 0 QUALIFY reason_no <= 3"""
