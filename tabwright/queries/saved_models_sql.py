"""DuckDB SQL for the scoring and evaluation queries."""

from tabwright.queries.common_sql import (
    DAY_HOUR,
    RATES,
    average_precision,
    confusion_counts,
    render_per_column,
)
from tabwright.queries.fraud_sql import SAMPLE_N
from tabwright.sources.schemas import CARD_TXNS, HOMES, LISTINGS, LOANS
from tabwright.sources.tables import Table

PROBABILITY = "1 / (1 + exp(-margin))"


def raw_value(table: Table) -> str:
    """Build a CASE expression that selects the numeric column named by ``feature``."""
    numeric_columns = [
        column
        for column, data_type in table.types.items()
        if data_type in ("int", "bigint", "double")
    ]
    return (
        "CASE feature "
        + render_per_column("WHEN '#' THEN #::DOUBLE", numeric_columns, " ")
        + " END"
    )


def terms(table: Table, model_filter: str) -> str:
    """Build a query that cross joins the table's distinct rows with the terms of the selected linear models."""
    return f"""
        SELECT *, {raw_value(table)} AS raw_value,
            if(feature = 'intercept', 1, least(greatest(coalesce(raw_value, fill_value), lowest), highest)) AS value
        FROM (SELECT DISTINCT * FROM {table.name}), linear_models WHERE {model_filter}"""


def build_linear_margins_sql(
    table: Table, model_filter: str, group_columns: str
) -> str:
    return f"""
        SELECT {group_columns}, model_name, sum(weight * value ORDER BY term_id) AS margin
        FROM ({terms(table, model_filter)}) GROUP BY ALL"""


_SCORED_LOANS = build_linear_margins_sql(
    LOANS, "task = 'default'", "loan_id, serious_dlq"
)
_SCORED_HOMES = f"""
    SELECT *, exp(margin) - 1 AS predicted_price, abs(predicted_price - sale_price) AS abs_error
    FROM ({build_linear_margins_sql(HOMES, "task = 'price'", "home_id, sale_price")})"""
_MODEL_ORDER = "(SELECT min(term_id) FROM linear_models listed WHERE listed.model_name = results.model_name)"

SCORED_PAYMENTS = f"""
    WITH RECURSIVE walk(txn_id, node_id) AS (
        SELECT txn_id, node_id FROM card_txns, fraud_trees WHERE node_depth = 0
        UNION ALL
        SELECT txn_id, if(coalesce({raw_value(CARD_TXNS)} < threshold, null_left), left_id, right_id)
        FROM walk JOIN fraud_trees USING (node_id) JOIN card_txns USING (txn_id) WHERE feature <> 'leaf'
    )
    FROM card_txns
    JOIN (SELECT txn_id, sum(leaf_value) AS margin FROM walk JOIN fraud_trees USING (node_id) GROUP BY 1)
        USING (txn_id)"""

SCORE_LOANS = f"""
    SELECT loan_id, model_name, {PROBABILITY} AS probability, (margin > 0)::INTEGER AS predicted FROM ({_SCORED_LOANS})"""

SCORE_TRANSACTIONS = f"""
    SELECT txn_id, margin, {PROBABILITY} AS probability, (margin > 0)::INTEGER AS predicted FROM ({SCORED_PAYMENTS})"""

SCORE_TABLE = f"""
    SELECT listing_id, model_name, exp(margin) - 1 AS predicted_price
    FROM ({build_linear_margins_sql(LISTINGS, "task = 'price'", "listing_id")})"""

CLASSIFICATION_METRICS = f"""
    SELECT model_name, {confusion_counts("serious_dlq")}, (tp + tn) / count(*) AS accuracy, {RATES}
    FROM ({_SCORED_LOANS}) GROUP BY model_name"""

CONFUSION_MATRIX = f"""
    SELECT actual, predicted, count(txn_id) AS n_rows
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
    LEFT JOIN ({SCORED_PAYMENTS}) ON is_fraud = actual AND (margin > 0)::INTEGER = predicted GROUP BY ALL"""

AVERAGE_PRECISION = f"""
    WITH scoped AS (
        FROM (SELECT is_fraud, margin, unnest(['all', {DAY_HOUR}::VARCHAR]) AS scope FROM ({SCORED_PAYMENTS}))
        WHERE scope IS NOT NULL
    )
    {average_precision("scoped", "scope", "is_fraud", "margin")}"""

PRECISION_RECALL_CURVE = f"""
    WITH steps AS (
        SELECT DISTINCT round({PROBABILITY}, 6) AS threshold, (sum(serious_dlq) OVER above)::BIGINT AS tp,
            (sum(1 - serious_dlq) OVER above)::BIGINT AS fp
        FROM ({_SCORED_LOANS}) WHERE model_name = 'default_full' WINDOW above AS (ORDER BY round({PROBABILITY}, 6) DESC)
    )
    SELECT row_number() OVER (ORDER BY threshold DESC) AS step, *, tp / (tp + fp) AS "precision",
        coalesce(tp / nullif(max(tp) OVER (), 0), 0) AS recall
    FROM steps"""

SELECT_BEST_MODEL = f"""
    WITH scored AS ({_SCORED_LOANS}),
    results AS (
        FROM ({CLASSIFICATION_METRICS})
        JOIN ({average_precision("scored", "model_name", "serious_dlq", f"round({PROBABILITY}, 6)")}) USING (model_name)
    )
    SELECT model_name, accuracy, "precision", recall, f1, average_precision,
        row_number() OVER (ORDER BY average_precision DESC, {_MODEL_ORDER}) = 1 AS is_best
    FROM results"""

METRICS_REPORT = f"""
    WITH compared AS ({SELECT_BEST_MODEL})
    SELECT 'results.' || model_name || '.' || name AS path, value AS number_value, NULL::VARCHAR AS text_value
    FROM (UNPIVOT compared ON COLUMNS(* EXCLUDE (model_name, is_best)))
    UNION ALL SELECT 'best_model', NULL, model_name FROM compared WHERE is_best
    UNION ALL SELECT 'features_used.' || row_number() OVER (ORDER BY term_id), NULL, feature
        FROM linear_models JOIN compared USING (model_name) WHERE is_best AND feature <> 'intercept'
    UNION ALL SELECT 'rows', count(*), NULL FROM loans"""

REGRESSION_METRICS = f"""
    WITH results AS (
        SELECT model_name, count(*) AS n_rows, sqrt(avg(abs_error ^ 2)) AS rmse, avg(abs_error) AS mae,
            1 - avg(abs_error ^ 2) / nullif(var_pop(sale_price), 0) AS r2
        FROM ({_SCORED_HOMES}) GROUP BY model_name
    )
    SELECT *, row_number() OVER (ORDER BY rmse, {_MODEL_ORDER}) = 1 AS is_best FROM results"""

PREDICTED_VS_ACTUAL = f"""
    SELECT home_id, sale_price, predicted_price, min(least(sale_price, predicted_price)) OVER () AS range_low,
        max(greatest(sale_price, predicted_price)) OVER () AS range_high
    FROM ({_SCORED_HOMES}) WHERE model_name = 'price_full'"""

RESIDUAL_CASES = f"""
    SELECT model_name, case_name, home_id, sale_price, predicted_price, abs_error
    FROM ({_SCORED_HOMES}), (VALUES ('best', 1), ('worst', -1)) AS cases(case_name, sign)
    QUALIFY row_number() OVER (PARTITION BY model_name, case_name ORDER BY sign * round(abs_error, 4), home_id) = 1"""

RISK_CASES = f"""
    SELECT model_name, case_name, loan_id, {PROBABILITY} AS probability
    FROM ({_SCORED_LOANS}), (VALUES ('high_risk'), ('borderline')) AS cases(case_name)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, case_name
        ORDER BY round(if(case_name = 'high_risk', -probability, abs(probability - 0.5)), 9), loan_id
    ) = 1"""

FIRST_POSITIVE_CASES = f"""
    SELECT row_number() OVER (ORDER BY position)::INTEGER AS case_no, txn_id, position, {PROBABILITY} AS probability
    FROM ({SAMPLE_N}) JOIN ({SCORED_PAYMENTS}) USING (txn_id) WHERE margin > 0 QUALIFY case_no <= 2"""
