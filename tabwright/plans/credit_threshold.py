"""Cost-sensitive tuning of the default probability threshold above which a loan is rejected."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.models.validation import out_of_fold_predictions
from tabwright.operators.encode import FEATURES
from tabwright.operators.split import assign_folds, held_out_rows, train_rows
from tabwright.plans import credit
from tabwright.session import materialize, run_concurrently, create_local_df
from tabwright.sources import documents
from tabwright.sources.tables import write_table

COST_RATIOS = (1, 2, 5, 10, 20)
THRESHOLDS = [step / 100 for step in range(101)]

_COSTS_SCHEMA = "cost_ratio int, threshold double, train_cost bigint"
_TEST_METRICS = (
    "test_rows",
    "test_positives",
    "tn",
    "fp",
    "fn",
    "tp",
    "test_cost",
    "test_cost_at_half",
)


def _confusion_by_threshold(scored: DataFrame) -> dict[float, dict[str, int]]:
    """Compute the confusion matrix at every threshold.

    Uses a single aggregation, grouped by label and the number of thresholds each prediction exceeds.
    """
    nearest_index_expr = "rint(prediction * 100)"
    bucketed_df = scored.selectExpr(
        credit.LABEL,
        f"int({nearest_index_expr}) + int(prediction > {nearest_index_expr} / 100) AS exceeded",
    )
    bucket_counts = bucketed_df.groupBy(credit.LABEL, "exceeded").count().collect()
    confusion_matrices = {
        threshold: dict.fromkeys(("tn", "fp", "fn", "tp"), 0)
        for threshold in THRESHOLDS
    }
    for index, threshold in enumerate(THRESHOLDS):
        for label, num_exceeded, count in bucket_counts:
            confusion_matrices[threshold][
                (("tn", "fp"), ("fn", "tp"))[label][num_exceeded > index]
            ] += count
    return confusion_matrices


def _misclassification_cost(confusion: dict[str, int], cost_ratio: int) -> int:
    return confusion["fp"] + cost_ratio * confusion["fn"]


def choose_thresholds(
    loans_df: DataFrame, output: str, cost_ratios: Sequence[int] = COST_RATIOS
) -> DataFrame:
    """Select the minimum-cost threshold for each cost ratio and evaluate it on the test set.

    A cost ratio is the cost of a false negative (an approved loan that defaults) relative to a false positive (a
    rejected good loan). Selection uses only out-of-fold predictions on the training set, and ties go to the highest
    threshold. Writes the ``costs`` of all thresholds, and the ``model`` with its preprocessing stages and
    ``thresholds.json``.
    """
    spark = loans_df.sparkSession
    prepared = credit.RECIPE.prepare(loans_df)
    with documents.producing(spark, output):
        model = credit.fit_default_model(
            prepared.rows, prepared.model, f"{output}/model"
        )
        train_df = model.transform(train_rows(prepared.rows)).select(
            "loan_id", credit.LABEL, FEATURES
        )
        folds_df = materialize(
            assign_folds(train_df, "loan_id", credit.EXPERIMENT.task.stratum)
        )
        prediction_dfs = (
            out_of_fold_predictions(folds_df, [credit.LOGISTIC], credit.LABEL),
            model.transform(held_out_rows(prepared.rows)),
        )
        train_matrices, test_matrices = run_concurrently(
            spark, [partial(_confusion_by_threshold, df) for df in prediction_dfs]
        )

        costs, results = [], []
        for ratio in cost_ratios:
            candidates = [
                {
                    "cost_ratio": ratio,
                    "threshold": threshold,
                    "train_cost": _misclassification_cost(
                        train_matrices[threshold], ratio
                    ),
                }
                for threshold in THRESHOLDS
            ]
            best = min(
                reversed(candidates), key=lambda candidate: candidate["train_cost"]
            )
            confusion = test_matrices[best["threshold"]]
            test_counts = {
                "test_rows": sum(confusion.values()),
                "test_positives": confusion["fn"] + confusion["tp"],
            }
            test_costs = {
                "test_cost": _misclassification_cost(confusion, ratio),
                "test_cost_at_half": _misclassification_cost(test_matrices[0.5], ratio),
            }
            costs += candidates
            results.append({**best, **test_counts, **confusion, **test_costs})
        write_table(create_local_df(spark, costs, _COSTS_SCHEMA), f"{output}/costs")
        best_thresholds = {
            result["cost_ratio"]: result["threshold"] for result in results
        }
        documents.write_json(spark, f"{output}/model/thresholds.json", best_thresholds)
    return create_local_df(
        spark,
        results,
        ", ".join([_COSTS_SCHEMA, *(f"{name} bigint" for name in _TEST_METRICS)]),
    )
