"""Streaming jobs that process all available data in the stored tables. Each returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.queries.saved_models import load_saved_fraud_model, load_saved_scorecards
from tabwright.session import get_work_dir
from tabwright.sources.schemas import CARD_TXNS, CSV_LINES, FEEDS, HOMES, LISTINGS
from tabwright.sources.tables import Table
from tabwright.streaming import deliveries, listings, payments
from tabwright.streaming.runner import read_stream


def _stream(spark: SparkSession, sf_dir: str, table: Table) -> DataFrame:
    return read_stream(spark, table, table.path_in(sf_dir))


def stream_ingest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest delivered files and count the accepted, rejected and empty lines in each."""
    return deliveries.ingest_deliveries(
        _stream(spark, sf_dir, CSV_LINES), FEEDS, get_work_dir(spark, "deliveries")
    )


def stream_dedup_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the card payment stream."""
    return payments.deduplicate(
        _stream(spark, sf_dir, CARD_TXNS), get_work_dir(spark, "distinct-payments")
    )


def stream_fraud_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute payment counts and the fraud rate per elapsed hour."""
    return payments.track_fraud_rate(
        _stream(spark, sf_dir, CARD_TXNS), get_work_dir(spark, "fraud-rate")
    )


def stream_fraud_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert for each payment that the saved tree ensemble classifies as fraud."""
    model = load_saved_fraud_model(spark, sf_dir)
    output_dir = get_work_dir(spark, "fraud-alerts")
    return payments.emit_fraud_alerts(
        _stream(spark, sf_dir, CARD_TXNS), model, output_dir
    )


def stream_model_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved fraud model's confusion counts, precision, recall and F1 per elapsed hour."""
    model = load_saved_fraud_model(spark, sf_dir)
    output_dir = get_work_dir(spark, "model-quality")
    return payments.track_model_quality(
        _stream(spark, sf_dir, CARD_TXNS), model, output_dir
    )


def stream_clean_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate listings and impute missing values using statistics from the sold homes."""
    homes = HOMES.load(spark, sf_dir)
    output_dir = get_work_dir(spark, "clean-listings")
    return listings.clean_listings(_stream(spark, sf_dir, LISTINGS), homes, output_dir)


def stream_listing_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each property's price from its latest listing."""
    model = load_saved_scorecards(spark, sf_dir, "price")["price_full"]
    output_dir = get_work_dir(spark, "current-prices")
    return listings.track_prices(_stream(spark, sf_dir, LISTINGS), model, output_dir)
