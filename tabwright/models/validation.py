"""Model evaluation on held-out data and with k-fold cross-validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when

from tabwright.functions import sql
from tabwright.models.base import LINKS, PREDICTED_POSITIVE
from tabwright.models.boosting import BoostedClassifier, BoostedRegressor
from tabwright.models.linear import Logistic, Ridge
from tabwright.models.ridge_folds import out_of_fold_margins
from tabwright.operators.encode import AssembleFeatures
from tabwright.operators.evaluate import (
    average_precision,
    classification_metrics,
    regression_metrics,
)
from tabwright.operators.ordering import over
from tabwright.operators.rows import union_all, union_with_source
from tabwright.operators.scale import ScaleStandard
from tabwright.operators.split import FOLDS, assign_folds
from tabwright.operators.steps import Learner, Step, fit
from tabwright.session import checkpoint, materialize, run_concurrently

Stages = Sequence[Step | Learner]


@dataclass(frozen=True)
class Classification:
    """A binary classification task, scored by average precision because accuracy is misleading on imbalanced data."""

    label: str
    metric: ClassVar[str] = "average_precision"
    best_first: ClassVar[str] = "DESC"

    @property
    def stratum(self) -> str | None:
        return sql.quote(self.label)

    def score(self, scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
        return average_precision(scored_df, self.label, "prediction", by)

    def evaluate(self, scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
        metrics_df = classification_metrics(
            scored_df, self.label, PREDICTED_POSITIVE, by
        )
        return metrics_df.join(self.score(scored_df, by), list(by))


@dataclass(frozen=True)
class Regression:
    """A regression task, scored by root mean squared error in the target's original units."""

    label: str
    metric: ClassVar[str] = "rmse"
    best_first: ClassVar[str] = "ASC"
    stratum: ClassVar[None] = None

    def score(self, scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
        return regression_metrics(scored_df, self.label, "prediction", by)

    evaluate = score


Task = Classification | Regression


def fit_without_fold(
    folded: DataFrame, stages: Stages, fold: int
) -> tuple[Step, DataFrame]:
    """Fit the stages with ``fold`` held out. Return the fitted final stage and the preprocessed held-out rows.

    Preprocessing is applied to all folds together, so an expensive stage, such as a neighbour search, runs only once.
    """
    df, train_filter = folded, f"fold <> {fold}"
    *preprocessing_stages, final_stage = stages
    for stage in preprocessing_stages:
        df = fit([stage], df.filter(train_filter)).transform(df)
    if isinstance(final_stage, BoostedClassifier | BoostedRegressor):
        final_stage = replace(final_stage, side_by_side=FOLDS)
    return fit([final_stage], df.filter(train_filter)).stages[0], df.filter(
        f"fold = {fold}"
    )


def out_of_fold_predictions(
    folded: DataFrame, stages: Stages, label: str, folds: int = FOLDS
) -> DataFrame:
    """Compute each row's out-of-fold ``prediction``. Linear models share passes over the data across folds."""

    def margins_to_predictions(margins_df: DataFrame, link: str) -> DataFrame:
        return sql.select(
            margins_df, ["fold", label], f"{LINKS[link].expression} AS prediction"
        )

    def predict_fold(fold: int) -> DataFrame:
        model, held_out_df = fit_without_fold(folded, stages, fold)
        return checkpoint(
            sql.select(model.transform(held_out_df), ["fold", label, "prediction"])
        )

    match stages:
        case [Logistic() as logistic]:
            models = enumerate(logistic.fit_without_each_fold(folded, folds))
            margin = coalesce(
                *(
                    when(folded.fold == fold, model.margin_column())
                    for fold, model in models
                )
            )
            return margins_to_predictions(
                folded.withColumn("margin", margin), "log_odds"
            )
        case [
            ScaleStandard(scaled_columns),
            AssembleFeatures(coded=[], drop_binary=False) as assembler,
            Ridge() as ridge,
        ] if (
            scaled_columns == assembler.numbers
        ):
            margins_df = out_of_fold_margins(
                folded, assembler, ridge.label, [ridge.alpha], folds, keep=label
            )
            return margins_to_predictions(margins_df, ridge.link)
    return union_all(
        run_concurrently(
            folded.sparkSession, [partial(predict_fold, fold) for fold in range(folds)]
        )
    )


def compute_fold_scores(predictions_df: DataFrame, task: Task) -> DataFrame:
    """Compute the task's metric per ``model`` and non-empty ``fold``, with each model's ``cv_mean`` and ``cv_std``."""
    model_window = over(["model"])
    summary = {
        "cv_mean": f"avg({task.metric}) {model_window}",
        "cv_std": f"stddev_pop({task.metric}) {model_window}",
    }
    return sql.with_columns(task.score(predictions_df, ["model", "fold"]), summary)


def cross_validate(
    df: DataFrame,
    id_column: str,
    task: Task,
    candidates: Mapping[str, Stages],
    folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate the candidate pipelines and return their scores from :func:`compute_fold_scores`.

    All candidates use the same folds, and every stage is refitted with the validation fold held out. The fits run
    concurrently, and the predictions for all folds are evaluated in a single query.
    """
    folded = materialize(assign_folds(df, id_column, task.stratum, folds))
    jobs = [
        partial(out_of_fold_predictions, folded, stages, task.label, folds)
        for stages in candidates.values()
    ]
    predictions_df = union_with_source(
        dict(zip(candidates, run_concurrently(df.sparkSession, jobs))), "model"
    )
    return compute_fold_scores(predictions_df, task)
