"""House prices: sales data preparation and price regression. A null often means that an amenity is absent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.functions import sql
from tabwright.models.boosting import BoostedRegressor
from tabwright.models.linear import Ridge
from tabwright.models.validation import Regression
from tabwright.operators.cases import residual_cases
from tabwright.operators.encode import AssembleFeatures
from tabwright.operators.features import LogFeatures
from tabwright.operators.impute import (
    FillByGroup,
    FillConstant,
    ImputeGroupMedian,
    ImputeMode,
)
from tabwright.operators.ordering import over
from tabwright.operators.profile import null_profile, sample_skewness
from tabwright.operators.rows import exclude_keys, union_all, union_with_source
from tabwright.operators.scale import ImputeMean, ScaleStandard
from tabwright.operators.split import train_rows
from tabwright.operators.steps import find_step
from tabwright.plans.experiment import Experiment, explain_margin
from tabwright.plans.preparation import PreparedData, Recipe
from tabwright.sources.schemas import (
    HOMES,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    TEXT_PREDICTORS,
)

PRICE = "sale_price"
LOG_PRICE = "sale_price_log"

# Two known outliers whose recorded sale prices are inconsistent with the properties.
EXCLUDED_HOME_IDS = (524, 1299)

# In these columns, null means that the house does not have the amenity.
ABSENT_LEVEL = "None"
ABSENCE_COLUMNS = tuple(
    """alley mas_vnr_type bsmt_qual bsmt_cond bsmt_exposure bsmt_fin_type1 bsmt_fin_type2 fireplace_qu garage_type
    garage_finish garage_qual garage_cond pool_qc fence misc_feature""".split()
)
_UNKNOWN_COLUMNS = ("lot_frontage", "mas_vnr_type", "mas_vnr_area", "electrical")

FILL_ABSENT = FillConstant(
    {
        **dict.fromkeys(ABSENCE_COLUMNS, ABSENT_LEVEL),
        "garage_yr_blt": 0.0,
        "mas_vnr_area": 0.0,
    }
)
IMPUTATION_STAGES = (
    FILL_ABSENT,
    ImputeMode(["electrical"]),
    ImputeGroupMedian("lot_frontage", "neighborhood"),
)
LOG_TARGET = LogFeatures({PRICE: LOG_PRICE})


def size_report(prepared: PreparedData) -> DataFrame:
    """Count the rows in the raw table and in each split."""
    stages = union_all(
        [
            prepared.raw.selectExpr("'raw' AS stage"),
            prepared.rows.selectExpr("split AS stage"),
        ]
    )
    return sql.aggregate(stages, ["stage"], {"n_rows": "count(1)"})


def imputation_report(prepared: PreparedData) -> DataFrame:
    """Count nulls per predictor and split before and after imputation, by whether null means 'absent' or 'unknown'."""
    states = {"before": prepared.split, "after": prepared.rows}
    combined_df = union_with_source(
        {state: df.select("split", *PREDICTORS) for state, df in states.items()},
        "state",
    )
    null_counts = sql.aggregate(
        null_profile(combined_df, PREDICTORS, ["state", "split"]),
        ["split", "column_name"],
        {
            f"nulls_{state}": f"sum(if(state = '{state}', n_missing, 0))"
            for state in states
        },
    )
    null_kinds = {
        **dict.fromkeys([*ABSENCE_COLUMNS, "garage_yr_blt"], "absent"),
        **dict.fromkeys(_UNKNOWN_COLUMNS, "unknown"),
    }
    return sql.with_columns(
        null_counts, {"gap_group": sql.lookup("column_name", null_kinds, "'untreated'")}
    ).selectExpr(
        "split",
        "column_name",
        "gap_group",
        "nulls_before",
        "nulls_after",
        f"sum(nulls_before - nulls_after) {over(['split', 'gap_group'])} AS group_filled",
        f"sum(nulls_after) {over(['split'])} = 0 AS split_complete",
    )


def fill_values(prepared: PreparedData) -> DataFrame:
    """Return each training neighborhood's median frontage and fallback flag, plus the fallback and electrical mode."""
    frontage_imputer = find_step(prepared.model, FillByGroup)
    electrical_mode = find_step(prepared.model, FillConstant).values["electrical"]
    group_counts = sql.aggregate(
        train_rows(prepared.split).filter("neighborhood IS NOT NULL"),
        ["neighborhood"],
        {"train_rows": "count(1)", "known_frontages": "count(lot_frontage)"},
    )
    return group_counts.join(
        frontage_imputer.medians, expr("neighborhood = group_key"), "left"
    ).selectExpr(
        *group_counts.columns,
        "group_median AS frontage_median",
        "group_median IS NULL AS uses_fallback",
        f"double({sql.literal(frontage_imputer.fallback)}) AS fallback_median",
        f"string({sql.literal(electrical_mode)}) AS electrical_mode",
    )


def fill_summary(prepared: PreparedData) -> DataFrame:
    """Summarize :func:`fill_values` in a single row."""
    return fill_values(prepared).selectExpr(
        "count_if(NOT uses_fallback) AS groups_with_median",
        "count_if(uses_fallback) AS groups_without_median",
        "max(fallback_median) AS fallback_median",
        "max(electrical_mode) AS electrical_mode",
    )


def skewness_report(split_df: DataFrame) -> DataFrame:
    """Compute the skewness of the price and log price for each split."""
    skewness_exprs = {
        "price_skewness": sample_skewness(PRICE),
        "log_skewness": sample_skewness(LOG_PRICE),
    }
    return sql.aggregate(split_df, ["split"], {"n_rows": "count(1)", **skewness_exprs})


# The target is log-transformed outside the stages so that the saved pipeline also accepts houses without a price.
RECIPE = Recipe(
    table=HOMES,
    select=lambda raw_df: LOG_TARGET.transform(
        exclude_keys(raw_df, "home_id", EXCLUDED_HOME_IDS)
    ),
    label=None,
    required=[PRICE],
    stages=IMPUTATION_STAGES,
    columns=[*PREDICTORS, PRICE, LOG_PRICE],
    reports={
        "rows": size_report,
        "imputation": imputation_report,
        "fill_values": fill_summary,
        "skewness": lambda prepared: skewness_report(prepared.rows),
    },
)

_ENCODE = AssembleFeatures(
    NUMERIC_PREDICTORS, one_hot=TEXT_PREDICTORS, skip_levels=[ABSENT_LEVEL]
)
RIDGE = (
    ScaleStandard(NUMERIC_PREDICTORS),
    _ENCODE,
    Ridge(LOG_PRICE, alpha=10.0, link="log1p"),
)
BOOSTED = (
    ImputeMean(NUMERIC_PREDICTORS),
    _ENCODE,
    BoostedRegressor(LOG_PRICE, trees=300, depth=4, rate=0.05, link="log1p"),
)

EXPERIMENT = Experiment(
    id_column="home_id",
    task=Regression(PRICE),
    candidates={"ridge": RIDGE, "boosted": BOOSTED},
    cross_validated=True,
    explainer=explain_margin,
    explained_rows=300,
    cases=partial(
        residual_cases, id_column="home_id", actual=PRICE, predicted="prediction"
    ),
)
