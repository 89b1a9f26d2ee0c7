"""DuckDB SQL for the payment fraud queries."""

from tabwright.queries.common_sql import (
    DAY_HOUR,
    SUMMARY_STATISTICS,
    FRAUD_RATE,
    render_per_column,
    robust_scale,
    union_per_column,
    with_split,
    deduplicate,
)
from tabwright.sources.schemas import CARD_TXNS, COMPONENTS, PAYMENT_NUMERIC_COLUMNS

_SPLIT_CTE = f"WITH kept AS ({deduplicate(CARD_TXNS)}), sided AS ({with_split('kept', 'txn_id', 'is_fraud')})"

TIME_OF_DAY_ANGLE = "2 * pi() * fmod(time_s, 86400) / 86400"
COMPONENT_CORRELATIONS = union_per_column(
    "SELECT '#' AS feature, nullif(corr(#, is_fraud), 'NaN'::DOUBLE) AS correlation FROM card_txns",
    COMPONENTS,
)
RANKED_COMPONENTS = f"""
    SELECT direction, row_number() OVER (PARTITION BY direction ORDER BY sign * correlation, feature)::INTEGER AS rank,
        feature, correlation
    FROM ({COMPONENT_CORRELATIONS}), (VALUES ('positive', -1), ('negative', 1)) AS ends(direction, sign)
    WHERE correlation IS NOT NULL QUALIFY rank <= 5"""

PREPARE_FRAUD = f"""{_SPLIT_CTE},
    filled AS (
        SELECT txn_id, split, merchant_id, {render_per_column("coalesce(#, median(#) OVER ()) AS #", PAYMENT_NUMERIC_COLUMNS)}, is_fraud
        FROM sided
    ),
    derived AS (
        SELECT *, sin({TIME_OF_DAY_ANGLE}) AS hour_sin, cos({TIME_OF_DAY_ANGLE}) AS hour_cos,
            ln(if(amount > -1, 1 + amount, NULL)) AS amount_log
        FROM filled
    )
    SELECT * REPLACE ({render_per_column(robust_scale("#", "derived WHERE split = 'train'") + " AS #", ["amount", "amount_log"])})
    FROM derived"""

AUDIT_FRAUD_SPLIT = f"""{_SPLIT_CTE},
    stages AS (
        SELECT 'raw' AS stage, {FRAUD_RATE} FROM card_txns
        UNION ALL SELECT 'removed', {FRAUD_RATE} FROM card_txns ANTI JOIN kept USING (txn_id)
        UNION ALL SELECT 'kept', {FRAUD_RATE} FROM kept
        UNION ALL {union_per_column(f"SELECT '#', {FRAUD_RATE} FROM sided WHERE split = '#'", ["train", "test"])}
    )
    SELECT stage, n_rows, coalesce(frauds, 0) AS frauds, fraud_percent,
        100 * n_rows / if(stage IN ('train', 'test'), (SELECT count(*) FROM kept), (SELECT count(*) FROM card_txns))
            AS share_percent
    FROM stages"""

TRAINING_FRAUD_RATE_BY_HOUR = f"""{_SPLIT_CTE}
    SELECT {DAY_HOUR} AS hour_of_day, {FRAUD_RATE} FROM sided WHERE split = 'train' AND time_s IS NOT NULL GROUP BY 1"""

_STATISTICS = ("count", "mean", "std", "min", "q1", "median", "q3", "max")

EXPLORE_TRANSACTIONS = f"""
    WITH size AS (
        SELECT count(*)::DOUBLE AS "rows", "rows" - (SELECT count(*) FROM ({deduplicate(CARD_TXNS)})) AS duplicates
        FROM card_txns
    ),
    classes AS (SELECT is_fraud, count(*) AS n, 100 * n / sum(n) OVER () AS share FROM card_txns GROUP BY is_fraud),
    amounts(is_fraud, count, mean, std, min, q1, median, q3, max) AS (
        SELECT is_fraud, {SUMMARY_STATISTICS} FROM (SELECT is_fraud, amount AS x FROM card_txns) GROUP BY is_fraud
    )
    SELECT 'table' AS section, 'all' AS item, 'rows' AS statistic, "rows" AS value FROM size
    UNION ALL SELECT 'table', 'all', 'duplicates', duplicates FROM size
    UNION ALL SELECT 'table', 'all', 'duplicate_percent', 100 * duplicates / "rows" FROM size
    UNION ALL {union_per_column("SELECT 'nulls', '#', 'count', count(*) - count(#) FROM card_txns", CARD_TXNS.columns[1:])}
    UNION ALL SELECT 'class', is_fraud::VARCHAR, 'count', n FROM classes
    UNION ALL SELECT 'class', is_fraud::VARCHAR, 'percent', share FROM classes
    UNION ALL {union_per_column("SELECT 'amount', is_fraud::VARCHAR, '#', # FROM amounts", _STATISTICS)}
    UNION ALL SELECT 'hour', {DAY_HOUR}::VARCHAR, 'fraud_percent', 100 * avg(is_fraud)
        FROM card_txns WHERE time_s IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'correlation', feature, 'pearson', correlation FROM ({COMPONENT_CORRELATIONS})
    UNION ALL SELECT 'top_' || direction, feature, 'rank', rank FROM ({RANKED_COMPONENTS})"""

BOX_STATS = f"""
    WITH amounts AS (SELECT is_fraud, amount AS x FROM card_txns WHERE amount IS NOT NULL),
    boxes AS (SELECT is_fraud, {SUMMARY_STATISTICS} FROM amounts GROUP BY is_fraud),
    whiskers AS (
        SELECT is_fraud, n, q1, median, q3,
            least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1) - 1e-9)) AS whisker_low,
            greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1) + 1e-9)) AS whisker_high
        FROM amounts JOIN boxes USING (is_fraud) GROUP BY is_fraud, n, q1, median, q3
    )
    SELECT whiskers.*, count(*) FILTER (x < whisker_low OR x > whisker_high) AS outliers
    FROM amounts JOIN whiskers USING (is_fraud) GROUP BY ALL"""


def _histogram_bins_sql(expr: str, num_bins: int, padding: float) -> str:
    return f"""
        WITH cells AS (SELECT is_fraud, {expr} AS x FROM card_txns),
        ranges AS (
            SELECT is_fraud, count(x) AS n, count(*) - count(x) AS excluded,
                min(x) - if(min(x) = max(x), {padding}, 0) AS lo, max(x) + if(min(x) = max(x), {padding}, 0) AS hi
            FROM cells GROUP BY is_fraud HAVING n > 0
        ),
        counts AS (
            SELECT is_fraud, least(floor({num_bins} * (x - lo) / (hi - lo)), {num_bins - 1})::INTEGER AS bin, count(*) AS found
            FROM cells JOIN ranges USING (is_fraud) WHERE x IS NOT NULL GROUP BY ALL
        )
        SELECT *, coalesce(found, 0) AS n_rows, (hi - lo) / {num_bins} AS width
        FROM (SELECT *, unnest(range({num_bins}))::INTEGER AS bin FROM ranges) LEFT JOIN counts USING (is_fraud, bin)"""


HISTOGRAM_BY_CLASS = f"""
    SELECT is_fraud, bin, (lo + bin * width) / 3600 AS from_hour, (lo + (bin + 1) * width) / 3600 AS to_hour, n_rows,
        n_rows / (n * width / 3600) AS density
    FROM ({_histogram_bins_sql("time_s", 48, 1800)})"""

HISTOGRAM_LOG = f"""
    SELECT is_fraud, bin, pow(10, lo + bin * width) AS from_amount, pow(10, lo + (bin + 1) * width) AS to_amount,
        n_rows,
        n_rows / (n * width) AS density, excluded
    FROM ({_histogram_bins_sql("log10(if(amount > 0, amount, NULL))", 50, 0.5)})"""

KFOLD_STRATIFIED = """
    SELECT txn_id, is_fraud,
        ((row_number() OVER (ORDER BY is_fraud, md5('42:fold:' || txn_id)) - 1) % 5)::INTEGER AS fold
    FROM card_txns"""

SAMPLE_N = """
    SELECT txn_id, row_number() OVER (ORDER BY md5('42:sample:' || txn_id))::INTEGER AS position, amount, is_fraud
    FROM card_txns QUALIFY position <= 1000"""

IMPUTE_GROUP_MEDIAN = """
    WITH train AS (FROM card_txns WHERE time_s < 86400),
    merchants AS (SELECT merchant_id, median(amount) AS typical FROM train GROUP BY merchant_id)
    SELECT txn_id, merchant_id, coalesce(amount, typical, (SELECT median(amount) FROM train)) AS amount,
        CASE WHEN amount IS NOT NULL THEN 'observed' WHEN typical IS NOT NULL THEN 'merchant'
            ELSE 'overall' END AS source
    FROM card_txns LEFT JOIN merchants USING (merchant_id)"""
