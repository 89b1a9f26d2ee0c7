"""Train candidate models on prepared data, then select, explain, save and report on the best one."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabwright.explain.background import BACKGROUND_ROWS, background_matrix
from tabwright.explain.linear import explain_linear
from tabwright.explain.sampling import explain_function
from tabwright.explain.summary import (
    attribution_summary,
    case_breakdown,
    feature_importance,
)
from tabwright.explain.trees import explain_trees
from tabwright.functions import sql
from tabwright.models.base import PREDICTED_POSITIVE, Predictor
from tabwright.models.ensemble import TreePredictor
from tabwright.models.validation import Regression, Stages, Task, cross_validate
from tabwright.operators.cases import first_positive_cases
from tabwright.operators.encode import FEATURES, FeatureArray
from tabwright.operators.evaluate import RATES, flag_best_model, with_axis_range
from tabwright.operators.rows import union_with_source
from tabwright.operators.split import held_out_rows, sample_rows, train_rows
from tabwright.operators.steps import chain_models, find_step, fit, save_model
from tabwright.plans.preparation import (
    Recipe,
    read_prepared,
    collect_report_rows,
    write_prepared,
)
from tabwright.session import (
    materialize_bounded,
    checkpoint,
    run_concurrently,
    repartition_if_small,
)
from tabwright.sources import documents
from tabwright.sources.tables import write_table

TOP_FEATURES = 10
CLASSIFIER_SUMMARY = (
    *("train_rows", "test_rows", "test_positives", "tn", "fp", "fn", "tp"),
    *(*RATES, "average_precision", "is_best", "top_features"),
)

# (rows to explain, model, training rows with the same features, ID column) -> rows with feature attributions.
Explainer = Callable[[DataFrame, Predictor, DataFrame, str], DataFrame]


def explain_margin(
    rows: DataFrame, model: Predictor, train: DataFrame, id_column: str
) -> DataFrame:
    """Compute exact feature attributions for the model's raw margin."""
    if isinstance(model, TreePredictor):
        return explain_trees(rows, model)
    return explain_linear(rows, model, background_matrix(train, id_column))


def explain_prediction(
    rows: DataFrame, model: Predictor, train: DataFrame, id_column: str
) -> DataFrame:
    """Estimate attributions for the predicted probability, sampling one pair of permutations per background row."""
    return explain_function(
        rows,
        model.prediction_function(),
        background_matrix(train, id_column),
        2 * BACKGROUND_ROWS,
    )


def first_predicted_positives(explained: DataFrame) -> DataFrame:
    cases = first_positive_cases(explained, "position", PREDICTED_POSITIVE)
    return sql.with_columns(cases, {"case_name": "concat('positive_', case_no)"}).drop(
        "case_no"
    )


@dataclass(frozen=True)
class Experiment:
    """Configuration for training candidate models on a prepared table and selecting and explaining the best one.

    ``shared`` stages are fitted once, upstream of all candidates. The best model is selected by test metric, or by mean
    cross-validation metric if ``choose_by_folds`` is set; ties go to the candidate listed first. ``explained_rows`` is
    the size of the test sample to explain (``None`` for all rows), and ``cases`` selects and names the rows that get a
    contribution breakdown.
    """

    id_column: str
    task: Task
    candidates: Mapping[str, Stages]
    explainer: Explainer
    explained_rows: int | None
    cases: Callable[[DataFrame], DataFrame] = first_predicted_positives
    shared: Stages = ()
    cross_validated: bool = False
    choose_by_folds: bool = False


def _fit_candidates(
    experiment: Experiment, train: DataFrame
) -> tuple[dict[str, PipelineModel], DataFrame | None]:
    """Fit each candidate on the full training set and optionally compute its cross-validation mean and stddev."""
    shared_model = fit(experiment.shared, train)
    transformed_df = shared_model.transform(train)

    def run_cross_validation() -> DataFrame | None:
        if not (experiment.cross_validated or experiment.choose_by_folds):
            return None
        fold_metrics = cross_validate(
            transformed_df, experiment.id_column, experiment.task, experiment.candidates
        )
        return fold_metrics.select("model", "cv_mean", "cv_std").distinct()

    fit_jobs = [
        partial(fit, stages, transformed_df)
        for stages in experiment.candidates.values()
    ]
    cv_summary, *models = run_concurrently(
        train.sparkSession, [run_cross_validation, *fit_jobs]
    )
    return {
        name: chain_models(shared_model, model)
        for name, model in zip(experiment.candidates, models)
    }, cv_summary


def _compare_candidates(
    experiment: Experiment, predictions: DataFrame, cv_summary: DataFrame | None
) -> DataFrame:
    task = experiment.task
    model_names = list(experiment.candidates)
    results = task.evaluate(predictions, ["model"])
    if cv_summary is not None:
        results = results.join(cv_summary, "model")
    order_by = (
        f"{'cv_mean' if experiment.choose_by_folds else task.metric} {task.best_first}"
    )
    renamed_df = results.withColumnsRenamed(
        {"n_rows": "test_rows", "positives": "test_positives"}
    )
    return materialize_bounded(
        flag_best_model(renamed_df, "model", order_by, model_names),
        len(model_names),
        "models",
    )


def _explain_best_model(
    experiment: Experiment,
    model: PipelineModel,
    train: DataFrame,
    test: DataFrame,
    output: str,
) -> tuple[list[str], list[dict]]:
    """Write the best model's attributions and case breakdowns; return its top features and the cases."""
    spark = test.sparkSession
    id_column = experiment.id_column
    predictor = find_step(model, Predictor)
    if experiment.explained_rows is None:
        input_df = sql.with_columns(
            repartition_if_small(test, id_column), {"position": sql.quote(id_column)}
        )
    else:
        sample_df = sample_rows(test, id_column, experiment.explained_rows)
        input_df = sample_df.repartition(spark.sparkContext.defaultParallelism)
    scored = sql.select(
        model.transform(input_df),
        [id_column, "position", experiment.task.label, "prediction", FEATURES],
    )
    explained = checkpoint(
        experiment.explainer(scored, predictor, model.transform(train), id_column)
    )

    def get_top_features() -> list[str]:
        top_rows = (
            feature_importance(explained)
            .filter(f"importance_rank <= {TOP_FEATURES}")
            .collect()
        )
        return [
            row.feature for row in sorted(top_rows, key=lambda row: row.importance_rank)
        ]

    def write_cases() -> list[dict]:
        cases = checkpoint(experiment.cases(explained))
        write_table(case_breakdown(cases, ["case_name", id_column]), f"{output}/cases")
        return collect_report_rows(cases.drop("position", FEATURES, "phi"))

    def write_attributions() -> None:
        write_table(
            attribution_summary(explained, [id_column, "base_value"]),
            f"{output}/attributions",
        )

    top_features, cases, _ = run_concurrently(
        spark, [get_top_features, write_cases, write_attributions]
    )
    return top_features, cases


def run_experiment(
    spark: SparkSession, experiment: Experiment, prepared_dir: str, output: str
) -> DataFrame:
    """Train on a preparation job's output in ``prepared_dir``, return one row per model, and write:

    - ``models/<name>`` and ``models/best``, each including the fitted preparation pipeline
    - ``predictions`` of every model on the test set and, for regression, the best model's ``predicted_vs_actual``
    - ``attributions`` of the explained rows, with feature values and feature importance
    - ``cases``, the contribution breakdowns of a few individual rows
    - ``report.json``
    """
    prepared_df, preparation_model = read_prepared(spark, prepared_dir)
    train = train_rows(prepared_df)
    test = held_out_rows(prepared_df)
    label = experiment.task.label
    with documents.producing(spark, output):
        models, cv_summary = _fit_candidates(experiment, train)
        predictions_by_model = {
            name: sql.select(
                model.transform(test), [experiment.id_column, label, "prediction"]
            )
            for name, model in models.items()
        }
        predictions = write_table(
            union_with_source(predictions_by_model, "model"), f"{output}/predictions"
        )
        results = _compare_candidates(experiment, predictions, cv_summary)
        metrics = {row.pop("model"): row for row in collect_report_rows(results)}
        best_name = next(name for name, row in metrics.items() if row["is_best"])

        jobs = [
            partial(
                _explain_best_model, experiment, models[best_name], train, test, output
            ),
            train.count,
        ]
        for name, model in {**models, "best": models[best_name]}.items():
            jobs.append(
                partial(
                    save_model,
                    spark,
                    chain_models(preparation_model, model),
                    f"{output}/models/{name}",
                )
            )
        if isinstance(experiment.task, Regression):
            plot_df = with_axis_range(
                predictions.filter(f"model = {sql.literal(best_name)}"),
                label,
                "prediction",
            )
            jobs.append(partial(write_table, plot_df, f"{output}/predicted_vs_actual"))
        (top_features, cases), n_train, *_ = run_concurrently(spark, jobs)

        features_by_model = {
            name: find_step(model, FeatureArray).names for name, model in models.items()
        }
        report = {
            "results": {name: metrics[name] for name in models},
            "best_model": best_name,
            "top_features": top_features,
            "cases": {case.pop("case_name"): case for case in cases},
            "n_features": len(features_by_model[best_name]),
            "features_used": features_by_model[best_name],
            "train_rows": n_train,
            "test_rows": metrics[best_name]["test_rows"],
        }
        documents.write_json(spark, f"{output}/report.json", report)
    return sql.with_columns(
        results,
        {
            "n_features": sql.lookup(
                "model",
                {name: len(features) for name, features in features_by_model.items()},
            ),
            "train_rows": f"bigint({n_train})",
            "top_features": f"if(is_best, {sql.literal(top_features)}, NULL)",
        },
    )


def prepare_and_train(
    recipe: Recipe, experiment: Experiment, raw_df: DataFrame, output: str
) -> DataFrame:
    """Run preparation and then training, writing to ``prepared`` and ``trained`` under ``output``."""
    write_prepared(recipe, raw_df, f"{output}/prepared")
    return run_experiment(
        raw_df.sparkSession, experiment, f"{output}/prepared", f"{output}/trained"
    )
