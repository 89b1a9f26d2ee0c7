"""Base classes for pipeline stages, and persistence of fitted pipelines as human-readable JSON.

A :class:`Step` transforms rows. A :class:`Learner` is fitted on training data and returns a step holding the fitted
state, so data transformed later cannot leak into the fit. Both are ``pyspark.ml`` stages.
"""

from __future__ import annotations

import importlib
import uuid
from abc import abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields
from typing import Any, TypeVar

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.sql import extract_identifiers, with_columns
from tabwright.operators.rows import replace_nans_with_null
from tabwright.sources import documents
from tabwright.sources.tables import write_table

S = TypeVar("S", bound="Step")


@dataclass
class Step(Transformer):
    """A transformer whose state is stored entirely in its dataclass fields."""

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def state(self, spark: SparkSession) -> dict[str, Any]:
        """Return the state to persist: JSON values, DataFrames and MLlib models.

        For MLlib models, :meth:`restore` receives the saved path instead of the model.
        """
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @classmethod
    def restore(cls, state: dict[str, Any]) -> Step:
        return cls(**state)


class Projection(Step):
    """A row-wise step that adds or replaces columns. It requires no shuffle and supports streaming DataFrames.

    NaN is replaced with null in the referenced input columns before the expressions are evaluated.
    """

    @abstractmethod
    def expressions(self) -> Mapping[str, str]:
        """Return the SQL expression for each output column, in terms of the input columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        expressions = self.expressions()
        if not expressions:
            return dataset
        return with_columns(
            replace_nans_with_null(dataset, extract_identifiers(expressions.values())),
            expressions,
        )


@dataclass
class Learner(Estimator):
    """An estimator that fits a :class:`Step` to training data."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


def fit(stages: Iterable[Step | Learner], train: DataFrame) -> PipelineModel:
    """Fit stages in order, each on the output of the preceding stages."""
    return Pipeline(stages=list(stages)).fit(train)


def chain_models(*models: PipelineModel) -> PipelineModel:
    return PipelineModel([step for model in models for step in model.stages])


def find_step(model: PipelineModel, step_class: type[S]) -> S:
    """Return the last step that is an instance of ``step_class``."""
    return [step for step in model.stages if isinstance(step, step_class)][-1]


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save a fitted pipeline as ``model.json``, with DataFrame state stored alongside it as Parquet."""
    entries = []
    with documents.producing(spark, folder):
        for index, step in enumerate(model.stages):
            class_path = f"{type(step).__module__}.{type(step).__name__}"
            entry = {"step": class_path, "settings": {}, "tables": {}, "mllib": {}}
            for name, value in step.state(spark).items():
                if isinstance(value, DataFrame):
                    entry["tables"][name] = f"step{index}_{name}"
                    write_table(value, f"{folder}/{entry['tables'][name]}")
                elif isinstance(value, MLWritable):
                    entry["mllib"][name] = f"step{index}_{name}_{uuid.uuid4().hex}"
                    value.write().save(f"{folder}/{entry['mllib'][name]}")
                else:
                    entry["settings"][name] = value
            entries.append(entry)
        documents.write_json(spark, f"{folder}/model.json", entries)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`. The training data is not required."""
    documents.require_finished(spark, folder)
    steps = []
    for entry in documents.read_json(spark, f"{folder}/model.json"):
        module_name, _, class_name = entry["step"].rpartition(".")
        step_class = getattr(importlib.import_module(module_name), class_name)
        if not (isinstance(step_class, type) and issubclass(step_class, Step)):
            raise ValueError(f"{entry['step']} is not a pipeline step")
        tables = {
            field: spark.read.parquet(f"{folder}/{table_dir}")
            for field, table_dir in entry["tables"].items()
        }
        mllib_paths = {
            field: f"{folder}/{model_dir}"
            for field, model_dir in entry.get("mllib", {}).items()
        }
        steps.append(step_class.restore({**entry["settings"], **tables, **mllib_paths}))
    return PipelineModel(steps)
