"""Data profiling and quality checks for the raw tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import checks, profile
from tabwright.operators.rows import find_columns, preview, union_with_source
from tabwright.plans import churn, clinical, credit, fraud
from tabwright.session import run_concurrently, repartition_if_small
from tabwright.sources import schemas
from tabwright.sources.schemas import CARD_TXNS, HOMES, LOANS, PATIENTS, SUBSCRIBERS
from tabwright.sources.tables import Table

_SOURCES = (CARD_TXNS, LOANS, PATIENTS, HOMES, SUBSCRIBERS)
_CATEGORICAL = {
    PATIENTS.name: (*schemas.FINDINGS, "classification"),
    HOMES.name: schemas.TEXT_PREDICTORS,
    SUBSCRIBERS.name: (*schemas.CATEGORIES, "churn"),
}


def _report_per_source(
    spark: SparkSession,
    sf_dir: str,
    report_fn: Callable[[DataFrame, Table], DataFrame],
    tables=_SOURCES,
) -> DataFrame:
    reports = run_concurrently(
        spark,
        [
            lambda table=table: report_fn(table.load(spark, sf_dir), table)
            for table in tables
        ],
    )
    return union_with_source(
        {table.name: df for table, df in zip(tables, reports)}, "table_name"
    )


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the data type, missing values and completeness of each column in the five source tables."""
    return _report_per_source(spark, sf_dir, lambda df, _: profile.table_profile(df))


def duplicate_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate records in each source table by group size, ignoring ID columns."""
    return _report_per_source(
        spark,
        sf_dir,
        lambda df, _: profile.duplicate_profile(df, [df.columns[0], "customer_code"]),
    )


def approx_distinct_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each source column's cardinality to distinguish categorical columns from identifiers."""
    return _report_per_source(spark, sf_dir, lambda df, _: profile.distinct_profile(df))


def level_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per level of each categorical column and label to reveal imbalance and misspellings."""
    tables = [table for table in _SOURCES if table.name in _CATEGORICAL]
    return _report_per_source(
        spark,
        sf_dir,
        lambda df, table: profile.level_counts(df, _CATEGORICAL[table.name]),
        tables,
    )


def describe_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact summary statistics for the continuous payment columns."""
    payments_df = repartition_if_small(
        CARD_TXNS.load(spark, sf_dir), "txn_id", reused=True
    )
    return profile.describe_columns(payments_df, schemas.PAYMENT_NUMERIC_COLUMNS)


def approx_describe_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-class quartiles of the continuous payment columns in a single pass."""
    return profile.approx_describe(
        CARD_TXNS.load(spark, sf_dir), schemas.PAYMENT_NUMERIC_COLUMNS, [fraud.LABEL]
    )


def describe_by_merchant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the payment count, fraud rate and exact amount statistics for each merchant."""
    payments_df = CARD_TXNS.load(spark, sf_dir).filter("merchant_id IS NOT NULL")
    extra_aggs = {"n_rows": "count(1)", "fraud_percent": f"100D * avg({fraud.LABEL})"}
    return profile.describe_by_group(payments_df, "merchant_id", "amount", extra_aggs)


def describe_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact income statistics for borrowers who did and did not default."""
    return profile.describe_by_group(
        LOANS.load(spark, sf_dir), credit.LABEL, "monthly_income"
    )


def target_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the numeric housing predictors by their correlation with the sale price."""
    homes_df = HOMES.load(spark, sf_dir)
    feature_columns = find_columns(
        homes_df, numeric=True, exclude=["home_id", "sale_price"]
    )
    return profile.target_correlation(homes_df, feature_columns, "sale_price")


def top_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the payment components with the five highest and five lowest correlations with the fraud label."""
    payments_df = CARD_TXNS.load(spark, sf_dir)
    return profile.top_correlations(
        profile.target_correlation(payments_df, schemas.COMPONENTS, fraud.LABEL)
    )


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five loans with the columns used to derive features."""
    loans_df = LOANS.load(spark, sf_dir).select(
        "loan_id", "debt_ratio", "monthly_income", *schemas.LATE_COUNTERS
    )
    return preview(loans_df, "loan_id")


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values in each raw measurement and finding column, per split."""
    split_df = clinical.RECIPE.split(
        PATIENTS.load(spark, sf_dir), clinical.OBSERVATIONS
    )
    return profile.null_profile(split_df, clinical.OBSERVATIONS, ["split"])


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of legitimate and fraudulent payments."""
    return profile.class_distribution(CARD_TXNS.load(spark, sf_dir), fraud.LABEL)


def target_rate_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraud rate by hour of day across all raw payments."""
    return fraud.fraud_rate_by_hour(CARD_TXNS.load(spark, sf_dir))


def skewness_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the skewness of each numeric housing column to identify candidates for a log transform."""
    columns = [*schemas.NUMERIC_PREDICTORS, "sale_price"]
    return profile.aggregate_per_numeric_column(
        HOMES.load(spark, sf_dir), columns, {"skewness": profile.sample_skewness("x")}
    )


def distinct_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the distinct levels of each service column after merging redundant levels."""
    merged_df = churn.MERGE_SERVICES.transform(SUBSCRIBERS.load(spark, sf_dir))
    return profile.level_counts(merged_df, schemas.SERVICES).select(
        "column_name", "level", "position"
    )


def flag_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class rates of inconsistent values and sentinel codes in the raw loans."""
    loans_df = LOANS.load(spark, sf_dir)
    flagged_df = credit.FLAG_SENTINEL_CODES.transform(
        credit.FLAG_INCONSISTENCIES.transform(loans_df)
    )
    return checks.flag_rates(
        flagged_df, find_columns(flagged_df, exclude=loans_df.columns), [credit.LABEL]
    )


def range_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the raw loan ratios lie in [0, 1]."""
    return checks.range_check(LOANS.load(spark, sf_dir), credit.RATIOS, 0.0, 1.0)


def completeness_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each source table for missing values."""
    return _report_per_source(
        spark, sf_dir, lambda df, _: checks.completeness_check(df)
    )


def split_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and churn rate for each split of the deduplicated subscribers."""
    return checks.split_summary(
        churn.RECIPE.split(SUBSCRIBERS.load(spark, sf_dir), []), churn.LABEL
    )


def cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count unparseable ``total_charges`` values and merged service levels in each subscriber split."""
    split_df = churn.RECIPE.split(
        SUBSCRIBERS.load(spark, sf_dir), ["total_charges", *schemas.SERVICES]
    )
    return churn.rewritten_cells(split_df)
