"""Streaming jobs for house listings, which are delivered at least once and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.models.scorecards import Scorecard
from tabwright.operators.steps import fit, load_model, save_model
from tabwright.plans import housing
from tabwright.sources import documents
from tabwright.streaming.runner import (
    append_to_table,
    deduplicate_by_key,
    upsert_to_table,
)

CLEANED_COLUMNS = (
    "listing_id",
    "neighborhood",
    "lot_frontage",
    "garage_yr_blt",
    "mas_vnr_area",
    "electrical",
    *housing.ABSENCE_COLUMNS,
)


def clean_listings(
    listings_df: DataFrame,
    homes_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Append deduplicated listings, imputing missing values from the sold homes in ``homes_df``.

    The imputation model is fitted only on the first run and saved to ``fills``, so a restarted stream reuses it.
    """
    spark = listings_df.sparkSession
    imputer_path = f"{output_dir}/fills"
    if not documents.is_finished(spark, imputer_path):
        save_model(spark, fit(housing.IMPUTATION_STAGES, homes_df), imputer_path)
    cleaned_df = sql.select(
        load_model(spark, imputer_path).transform(listings_df), CLEANED_COLUMNS
    )
    return append_to_table(
        deduplicate_by_key(cleaned_df, "listing_id"), output_dir, interval
    )


def track_prices(
    listings_df: DataFrame,
    model: Scorecard,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the predicted price of each property's latest listing, breaking ties by highest ``listing_id``."""
    latest_df = sql.aggregate(
        model.score(listings_df),
        ["property_id"],
        {"latest": "max(struct(listed_at, listing_id, prediction))"},
    )
    prices_df = latest_df.selectExpr(
        "property_id", "latest.listing_id", "latest.prediction AS predicted_price"
    )
    return upsert_to_table(prices_df, ["property_id"], output_dir, interval)
