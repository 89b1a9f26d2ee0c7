"""Individual preprocessing steps run on the raw tables, to check their effect on dirty data before use in a pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import clock, sql
from tabwright.models import weights
from tabwright.models.validation import Stages
from tabwright.operators import clean, impute, rows
from tabwright.operators.encode import OneHot
from tabwright.operators.features import CyclicTime
from tabwright.operators.scale import ScaleRobust
from tabwright.operators.split import held_out_rows, split_rows, train_rows
from tabwright.operators.steps import fit
from tabwright.plans import churn, clinical, credit, fraud, housing
from tabwright.sources import schemas
from tabwright.sources.schemas import (
    CARD_TXNS,
    FINDINGS,
    HOMES,
    LATE_COUNTERS,
    LOANS,
    PATIENTS,
    SUBSCRIBERS,
)


def _apply_stages(
    df: DataFrame, stages: Stages, columns: Sequence[str] = ()
) -> DataFrame:
    """Fit and apply ``stages``, then select the ID (first column), ``columns`` and any newly added columns."""
    result = fit(stages, df).transform(df)
    return sql.select(
        result,
        [df.columns[0], *columns, *rows.find_columns(result, exclude=df.columns)],
    )


def select_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the subscriber ID, feature columns and label in a fixed order."""
    columns = [
        "subscriber_id",
        *schemas.CATEGORIES,
        *schemas.SUBSCRIBER_NUMERIC_COLUMNS,
        churn.LABEL,
    ]
    return rows.select_features(SUBSCRIBERS.load(spark, sf_dir), columns)


def drop_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the payment columns that must not be used as features."""
    return CARD_TXNS.load(spark, sf_dir).drop("merchant_id", "time_s", fraud.LABEL)


def select_by_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the home ID and the numeric basement columns, matched by data type and name prefix."""
    homes = HOMES.load(spark, sf_dir)
    return sql.select(
        homes, ["home_id", *rows.find_columns(homes, numeric=True, prefix="bsmt_")]
    )


def filter_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter out loans with a sentinel code in any late-payment counter."""
    return (
        credit.FLAG_SENTINEL_CODES.transform(LOANS.load(spark, sf_dir))
        .filter("late_suspect = 0")
        .drop("late_suspect")
    )


def exclude_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exclude known bad home records by ID."""
    return rows.exclude_keys(
        HOMES.load(spark, sf_dir), "home_id", housing.EXCLUDED_HOME_IDS
    )


def dedup_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate loans, keeping the lowest ID in each group of duplicates."""
    return rows.deduplicate_rows(LOANS.load(spark, sf_dir), "loan_id")


def dedup_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate subscribers on their non-ID columns, keeping the first row in the file and its customer code."""
    return rows.deduplicate_rows(
        SUBSCRIBERS.load(spark, sf_dir), "subscriber_id", ignore=["customer_code"]
    )


def normalize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim whitespace from the clinical findings and replace '?' and 'nan' with null."""
    return _apply_stages(
        PATIENTS.load(spark, sf_dir),
        [clean.NormalizeText(FINDINGS, ["?", "nan"])],
        FINDINGS,
    )


def coerce_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert measurements stored as strings to numbers."""
    columns = schemas.TEXT_MEASUREMENTS
    return _apply_stages(
        PATIENTS.load(spark, sf_dir), [clean.CoerceNumeric(columns)], columns
    )


def merge_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge redundant levels of the service columns into 'No'."""
    return _apply_stages(
        SUBSCRIBERS.load(spark, sf_dir), [churn.MERGE_SERVICES], schemas.SERVICES
    )


def map_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the clinical findings as 0 or 1, mapping unknown levels to null."""
    return _apply_stages(
        PATIENTS.load(spark, sf_dir),
        [clean.MapValues(clinical.FINDING_CODES)],
        FINDINGS,
    )


def encode_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the patient label as 0 or 1, keeping the raw label column."""
    return _apply_stages(
        PATIENTS.load(spark, sf_dir), [clinical.ENCODE_LABEL], ["classification"]
    )


def cast_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the subscribers' categorical columns, including integer codes, to strings."""
    return _apply_stages(
        SUBSCRIBERS.load(spark, sf_dir),
        [clean.CastCategorical(schemas.CATEGORIES)],
        schemas.CATEGORIES,
    )


def flag_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag loans with a missing monthly income or number of dependents."""
    return _apply_stages(
        LOANS.load(spark, sf_dir),
        [clean.flag_missing(["monthly_income", "dependents"])],
    )


def flag_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag loans that fail cross-column consistency checks."""
    return _apply_stages(LOANS.load(spark, sf_dir), [credit.FLAG_INCONSISTENCIES])


def cap_and_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cap the loan ratios at 1 and flag the values that exceeded the cap."""
    return _apply_stages(LOANS.load(spark, sf_dir), credit.CAP_RATIOS, credit.RATIOS)


def null_out_of_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace implausible blood test values with null and flag the affected rows."""
    patients = rows.replace_nans_with_null(PATIENTS.load(spark, sf_dir))
    return _apply_stages(patients, [clinical.NULLIFY_IMPLAUSIBLE], ["sc", "sod", "pot"])


def flag_relative_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag subscribers whose total charges differ from ``tenure * monthly_charges`` by more than 10%."""
    stages = [churn.PARSE_TOTAL, churn.UNBILLED_AS_ZERO, churn.FLAG_BILLING]
    return _apply_stages(SUBSCRIBERS.load(spark, sf_dir), stages, ["total_charges"])


def impute_constant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute constants in the housing columns where null means the home lacks that amenity."""
    return _apply_stages(
        HOMES.load(spark, sf_dir),
        [housing.FILL_ABSENT],
        list(housing.FILL_ABSENT.values),
    )


def impute_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing numeric measurements with each column's exact median."""
    columns = schemas.NUMERIC_MEASUREMENTS
    return _apply_stages(
        PATIENTS.load(spark, sf_dir),
        [impute.ImputeMedian(impute.missing_value_rules(columns))],
        columns,
    )


def impute_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing clinical findings with each column's mode."""
    return _apply_stages(
        PATIENTS.load(spark, sf_dir), [impute.ImputeMode(FINDINGS)], FINDINGS
    )


def replace_invalid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace borrower ages of 0 with the median age."""
    return _apply_stages(
        LOANS.load(spark, sf_dir),
        [impute.ImputeMedian([impute.invalid_value_rule("age", 0)])],
        ["age"],
    )


def repair_sentinels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace all late-payment counters with their medians in rows where any contains a sentinel code."""
    stages = [
        credit.FLAG_SENTINEL_CODES,
        impute.ImputeMedian(impute.flagged(LATE_COUNTERS, "late_suspect")),
    ]
    return _apply_stages(LOANS.load(spark, sf_dir), stages, LATE_COUNTERS)


def log_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-transform each loan's debt ratio and monthly income."""
    return _apply_stages(LOANS.load(spark, sf_dir), [credit.LOG_FEATURES])


def log_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sale price with the log-transformed target used to train the price models."""
    return _apply_stages(
        HOMES.load(spark, sf_dir), [housing.LOG_TARGET], [housing.PRICE]
    )


def row_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the late-payment counters for each borrower."""
    return _apply_stages(LOANS.load(spark, sf_dir), [credit.TOTAL_PAST_DUE])


def cyclic_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each payment's time of day as cyclical sine and cosine features."""
    return _apply_stages(CARD_TXNS.load(spark, sf_dir), [CyclicTime("time_s")])


def hour_of_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each payment's elapsed hour and hour of day."""
    hour_exprs = {
        "elapsed_hour": clock.elapsed_hour("time_s"),
        "hour_of_day": clock.hour_of_day("time_s"),
    }
    return CARD_TXNS.load(spark, sf_dir).select(
        "txn_id", *sql.to_aliased_columns(hour_exprs)
    )


def scale_robust(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale payment amounts using the exact median and interquartile range."""
    return _apply_stages(
        CARD_TXNS.load(spark, sf_dir), [ScaleRobust(["amount"])], ["amount"]
    )


def one_hot_drop_binary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode the subscribers' categorical columns, using a single indicator for binary columns."""
    return _apply_stages(
        SUBSCRIBERS.load(spark, sf_dir), [OneHot(schemas.CATEGORIES, drop_binary=True)]
    )


def split_random(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign homes to an exact 80/20 train/test split."""
    return split_rows(HOMES.load(spark, sf_dir).select("home_id"), "home_id")


def split_stratified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign payments to an exact 80/20 train/test split, stratified by label."""
    return split_rows(
        CARD_TXNS.load(spark, sf_dir).select("txn_id", fraud.LABEL),
        "txn_id",
        fraud.LABEL,
    )


def union_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the train and test loans with the training set medians, then union them by column name."""
    split = split_rows(LOANS.load(spark, sf_dir), "loan_id", credit.LABEL)
    columns = ["monthly_income", "dependents"]
    train = train_rows(split)
    test = held_out_rows(split)
    imputer = impute.ImputeMedian(impute.missing_value_rules(columns)).fit(train)
    return rows.union_all([imputer.transform(train), imputer.transform(test)]).select(
        "loan_id", "split", *columns
    )


def balanced_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute class weights that give the minority fraud class the same total weight as legitimate payments."""
    payments = CARD_TXNS.load(spark, sf_dir).select("txn_id", fraud.LABEL)
    return weights.with_class_weights(
        payments, fraud.LABEL, {"weight": weights.balanced}
    )


def positive_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downweight the majority positive (CKD) class to match the total weight of the negative class."""
    patients = clinical.labelled(PATIENTS.load(spark, sf_dir)).select(
        "patient_id", clinical.LABEL
    )
    return weights.with_class_weights(
        patients, clinical.LABEL, {"weight": weights.positives_like_negatives}
    )
