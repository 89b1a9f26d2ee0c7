"""Streaming jobs for card payments."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.functions.clock import elapsed_hour
from tabwright.models.base import POSITIVE_MARGIN
from tabwright.operators.evaluate import classification_metrics
from tabwright.plans.fraud import LABEL, fraud_rate
from tabwright.streaming.runner import (
    append_to_table,
    deduplicate_rows,
    upsert_to_table,
)


def _with_elapsed_hour(payments_df: DataFrame) -> DataFrame:
    return sql.with_columns(
        payments_df.filter("time_s IS NOT NULL"),
        {"elapsed_hour": elapsed_hour("time_s")},
    )


def deduplicate(
    payments_df: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append deduplicated payments; rows that differ only in ``txn_id`` count as duplicates."""
    return append_to_table(
        deduplicate_rows(payments_df, "txn_id"), output_dir, interval
    )


def track_fraud_rate(
    payments_df: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert payment count, fraud count and fraud rate per elapsed hour; late payments update their event-time hour."""
    rates_df = fraud_rate(_with_elapsed_hour(payments_df), "elapsed_hour")
    hourly_df = rates_df.selectExpr(
        "elapsed_hour",
        "int(pmod(elapsed_hour, 24)) AS hour_of_day",
        *rates_df.columns[1:],
    )
    return upsert_to_table(hourly_df, ["elapsed_hour"], output_dir, interval)


def emit_fraud_alerts(
    payments_df: DataFrame,
    model: PipelineModel,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Score payments with a log-odds model and append an alert for each one with a fraud probability above 0.5."""
    flagged_df = model.transform(payments_df).filter(POSITIVE_MARGIN)
    alerts_df = flagged_df.selectExpr(
        "txn_id", "merchant_id", "time_s", "amount", "prediction AS probability"
    )
    return append_to_table(alerts_df, output_dir, interval)


def track_model_quality(
    payments_df: DataFrame,
    model: PipelineModel,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert a log-odds model's confusion matrix counts, precision, recall and F1 per elapsed hour."""
    scored_df = model.transform(_with_elapsed_hour(payments_df))
    hourly_df = classification_metrics(
        scored_df, LABEL, POSITIVE_MARGIN, ["elapsed_hour"]
    ).drop("accuracy")
    return upsert_to_table(hourly_df, ["elapsed_hour"], output_dir, interval)
