"""Card fraud: payment data preparation and classification under severe class imbalance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.functions.clock import hour_of_day
from tabwright.functions.numeric import percent
from tabwright.models.boosting import BoostedClassifier
from tabwright.models.forest import RandomForest
from tabwright.models.validation import Classification
from tabwright.operators.encode import FeatureArray
from tabwright.operators.features import CyclicTime, LogFeatures
from tabwright.operators.impute import ImputeMedian, missing_value_rules
from tabwright.operators.profile import target_rate
from tabwright.operators.rows import union_all
from tabwright.operators.scale import ScaleRobust
from tabwright.plans.experiment import Experiment, explain_margin
from tabwright.plans.preparation import Recipe
from tabwright.sources.schemas import CARD_TXNS, COMPONENTS, PAYMENT_NUMERIC_COLUMNS

LABEL = "is_fraud"


def fraud_rate(payments: DataFrame, group_column: str) -> DataFrame:
    """Return ``n_rows``, ``frauds`` and ``fraud_percent`` for each non-null value of ``group_column``."""
    rates = target_rate(
        payments.filter(f"{sql.quote(group_column)} IS NOT NULL"), [group_column], LABEL
    )
    return rates.withColumnsRenamed(
        {"positives": "frauds", "positive_percent": "fraud_percent"}
    )


def fraud_rate_by_hour(payments: DataFrame) -> DataFrame:
    return fraud_rate(
        sql.with_columns(payments, {"hour_of_day": hour_of_day("time_s")}),
        "hour_of_day",
    )


def split_report(raw_df: DataFrame, split_df: DataFrame) -> DataFrame:
    """Report row and fraud counts for the raw table, the rows removed and kept by deduplication, and each split."""
    combined_df = union_all(
        [raw_df.selectExpr("'raw' AS split", LABEL), split_df.select("split", LABEL)]
    )

    def build_count_exprs(condition: str) -> dict[str, str]:
        total, train, test = (
            f"count_if(split = '{name}' AND {condition})"
            for name in ("raw", "train", "test")
        )
        deduped = f"({train} + {test})"
        return {
            "raw": total,
            "removed": f"({total} - {deduped})",
            "kept": deduped,
            "train": train,
            "test": test,
        }

    row_counts = build_count_exprs("true")
    fraud_counts = build_count_exprs(f"{LABEL} = 1")
    stages_expr = sql.array(
        sql.struct(
            {
                "stage": sql.literal(stage),
                "n_rows": row_counts[stage],
                "frauds": fraud_counts[stage],
                "fraud_percent": percent(fraud_counts[stage], row_counts[stage]),
                "share_percent": percent(
                    row_counts[stage],
                    row_counts["kept" if stage in ("train", "test") else "raw"],
                ),
            }
        )
        for stage in row_counts
    )
    return sql.aggregate(combined_df, [], {"stages": stages_expr}).selectExpr(
        "inline_outer(stages)"
    )


RECIPE = Recipe(
    table=CARD_TXNS,
    deduplicate=True,
    label=LABEL,
    required=[LABEL],
    before_split=[ImputeMedian(missing_value_rules(PAYMENT_NUMERIC_COLUMNS))],
    stages=[
        CyclicTime("time_s"),
        LogFeatures({"amount": "amount_log"}),
        ScaleRobust(["amount", "amount_log"]),
    ],
    columns=[*CARD_TXNS.columns[1:], "hour_sin", "hour_cos", "amount_log"],
    reports={"split": lambda prepared: split_report(prepared.raw, prepared.rows)},
)

# Exclude elapsed time, which would overfit to the dataset's two days, and merchant ID, which is not ordinal.
FEATURE_ARRAY = FeatureArray(
    [*COMPONENTS, "amount", "amount_log", "hour_sin", "hour_cos"]
)
FOREST = RandomForest(LABEL, trees=200)
BOOSTED = BoostedClassifier(LABEL, trees=300, depth=5, rate=0.1)

EXPERIMENT = Experiment(
    id_column="txn_id",
    task=Classification(LABEL),
    shared=[FEATURE_ARRAY],
    candidates={"forest": [FOREST], "boosted": [BOOSTED]},
    explainer=explain_margin,
    explained_rows=1000,
)
