"""DuckDB SQL for the final results of the streaming jobs."""

from tabwright.queries.common_sql import (
    DAY_HOUR,
    FRAUD_RATE,
    RATES,
    confusion_counts,
    deduplicate,
)
from tabwright.queries.deliveries_sql import SPLIT_LINES
from tabwright.queries.housing_sql import impute_missing
from tabwright.queries.saved_models_sql import (
    PROBABILITY,
    SCORED_PAYMENTS,
    build_linear_margins_sql,
)
from tabwright.sources.schemas import CARD_TXNS, LISTINGS
from tabwright.streaming.listings import CLEANED_COLUMNS

STREAM_INGEST_FILES = f"""{SPLIT_LINES}
    SELECT file_name, feed, count(*) FILTER (line_no > 1 AND well_formed) AS accepted,
        count(*) FILTER (line_no > 1 AND line_text <> '' AND NOT well_formed) AS rejected,
        count(*) FILTER (line_no > 1 AND line_text = '') AS empty_lines,
        coalesce(sum(len(fields) - list_count(fields)) FILTER (line_no > 1 AND well_formed), 0)::BIGINT AS null_fields
    FROM lines GROUP BY ALL"""

# The stream keeps the lowest ID among duplicates in the same micro-batch. Here, all duplicates arrive in one batch.
STREAM_DEDUP_TRANSACTIONS = deduplicate(CARD_TXNS)

STREAM_FRAUD_RATE = f"""
    SELECT floor(time_s / 3600)::BIGINT AS elapsed_hour, {DAY_HOUR} AS hour_of_day, {FRAUD_RATE}
    FROM card_txns WHERE time_s IS NOT NULL GROUP BY 1, 2"""

STREAM_FRAUD_ALERTS = f"""
    SELECT txn_id, merchant_id, time_s, amount, {PROBABILITY} AS probability
    FROM ({SCORED_PAYMENTS}) WHERE margin > 0"""

STREAM_MODEL_QUALITY = f"""
    SELECT floor(time_s / 3600)::BIGINT AS elapsed_hour, {confusion_counts("is_fraud")}, {RATES}
    FROM ({SCORED_PAYMENTS}) WHERE time_s IS NOT NULL GROUP BY 1"""

STREAM_CLEAN_LISTINGS = f"SELECT DISTINCT {', '.join(CLEANED_COLUMNS)} FROM ({impute_missing('listings', 'homes')})"

STREAM_LISTING_PRICES = f"""
    SELECT property_id, listing_id, exp(margin) - 1 AS predicted_price
    FROM ({build_linear_margins_sql(LISTINGS, "model_name = 'price_full'", "property_id, listing_id, listed_at")})
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY listed_at DESC, listing_id DESC) = 1"""
