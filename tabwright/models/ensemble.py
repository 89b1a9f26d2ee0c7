"""Tree ensembles represented as a node table, for both imported and locally trained models.

A row goes to the left child if its value is below ``threshold`` or, for a categorical split, if its category code is in
``left_levels``. Nulls go left if ``null_left`` is set. The margin is the sum of the row's ``leaf_value`` in each tree.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.matrices import chunk_slices, map_matrix
from tabwright.models.base import MatrixFunction, Predictor
from tabwright.operators.encode import FEATURES, FeatureArray

LEAF = "leaf"

# Each node takes about 50 bytes in the arrays sent to every task.
MAX_NODES = 20_000_000

_TRAVERSALS_PER_CHUNK = 2**15


@dataclass(frozen=True)
class Ensemble:
    """A node table stored as parallel arrays.

    Leaves have ``feature`` -1 and reference themselves as children. Each categorical node has its own row in
    ``level_sets`` and a threshold of -inf; all other nodes use the empty row 0.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    null_left: np.ndarray
    level_set: np.ndarray
    level_sets: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: pa.Table, names: Sequence[str]) -> Ensemble:
        nodes = nodes.sort_by("node_id")
        arrays = {
            name: nodes[name].to_numpy()
            for name in nodes.column_names
            if name not in ("feature", "left_levels")
        }
        feature = (
            pc.index_in(nodes["feature"], pa.array(names, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        child_ids = np.column_stack([arrays["left_id"], arrays["right_id"]])
        if not np.isin(child_ids, arrays["node_id"]).all():
            raise ValueError("a tree node points to a child that does not exist")
        level_set = np.zeros(len(nodes), np.int32)
        level_sets = np.zeros((1, 1), bool)
        if "left_levels" in nodes.column_names and nodes[
            "left_levels"
        ].null_count < len(nodes):
            left_levels = nodes["left_levels"].combine_chunks()
            node_indices = pc.list_parent_indices(left_levels).to_numpy()
            codes = left_levels.flatten().to_numpy()
            level_set[np.unique(node_indices)] = (
                np.arange(len(np.unique(node_indices))) + 1
            )
            level_sets = np.zeros((level_set.max() + 1, codes.max() + 2), bool)
            level_sets[level_set[node_indices], codes] = True
        return cls(
            roots=np.flatnonzero(arrays["node_depth"] == 0),
            feature=feature,
            threshold=np.where(level_set > 0, -np.inf, arrays["threshold"]),
            null_left=arrays["null_left"],
            level_set=level_set,
            level_sets=level_sets,
            children=np.searchsorted(arrays["node_id"], child_ids),
            value=arrays["leaf_value"],
            cover=arrays["cover"],
            depth=int(arrays["node_depth"].max(initial=0)),
        )

    def goes_left(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Evaluate each node's split condition on the corresponding value."""
        left_mask = values < self.threshold.take(nodes)
        if len(self.level_sets) > 1:
            n_codes = self.level_sets.shape[1]
            codes = np.fmin(np.fmax(values, 0), n_codes - 1).astype(np.intp)
            left_mask |= self.level_sets.take(
                self.level_set.take(nodes) * n_codes + codes
            )
        is_missing = np.isnan(values)
        return (
            np.where(is_missing, self.null_left.take(nodes), left_mask)
            if is_missing.any()
            else left_mask
        )

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in each tree, with shape (n_rows, n_trees)."""
        return np.vstack([leaves.astype(np.int32) for leaves in self._walk(matrix)])

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [self.value[leaves].sum(axis=1) for leaves in self._walk(matrix)]
        )

    def _walk(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse all trees together, level by level, and yield the leaf indices for each chunk of rows."""
        for chunk in chunk_slices(
            len(matrix), _TRAVERSALS_PER_CHUNK // max(len(self.roots), 1)
        ):
            rows = np.ascontiguousarray(matrix[chunk])
            row_offsets = np.arange(len(rows))[:, None] * rows.shape[1]
            nodes = np.tile(self.roots, (len(rows), 1))
            for _ in range(self.depth):
                left_mask = self.goes_left(
                    nodes, rows.take(row_offsets + self.feature.take(nodes))
                )
                nodes = self.children.take(2 * nodes + ~left_mask)
            yield nodes


def collect_nodes(nodes: DataFrame) -> pa.Table:
    """Collect a node table to the driver, raising an error if it is too large to send to every task."""
    table = nodes.limit(MAX_NODES + 1).toArrow()
    if len(table) > MAX_NODES:
        raise ValueError(f"a tree model can have at most {MAX_NODES:,} nodes")
    return table


class TreePredictor(Predictor):
    """A model whose margin is the sum of its trees' outputs."""

    @abstractmethod
    def parts(self, spark: SparkSession) -> Iterator[Ensemble]:
        """Yield the model's trees in batches small enough to send to every task."""


@dataclass
class TreeModel(TreePredictor):
    """A size-limited tree ensemble over the features listed in ``names``."""

    names: Sequence[str]
    nodes: pa.Table
    link: str

    def __post_init__(self) -> None:
        super().__post_init__()
        self.ensemble = Ensemble.from_nodes(self.nodes, self.names)

    def with_margin(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "margin", map_matrix(self.ensemble.margins, FEATURES, "double")
        )

    def parts(self, spark: SparkSession) -> Iterator[Ensemble]:
        yield self.ensemble

    def first_trees(self, trees: int) -> TreeModel:
        """Return the model truncated to ``tree_id <= trees``, equivalent to stopping boosting at that iteration."""
        return TreeModel(
            self.names,
            self.nodes.filter(self.nodes["tree_id"].to_numpy() <= trees),
            self.link,
        )

    def margin_function(self) -> MatrixFunction:
        return self.ensemble.margins

    def state(self, spark: SparkSession) -> dict[str, Any]:
        return {**super().state(spark), "nodes": spark.createDataFrame(self.nodes)}

    @classmethod
    def restore(cls, state: dict[str, Any]) -> TreeModel:
        return cls(**{**state, "nodes": collect_nodes(state["nodes"])})


def load_ensemble(nodes: DataFrame, link: str = "log_odds") -> PipelineModel:
    """Load a node table as a pipeline that scores raw columns, including null values."""
    table = collect_nodes(nodes)
    names = sorted(set(table["feature"].unique().to_pylist()) - {LEAF})
    return PipelineModel(
        [FeatureArray(names, null_as=None), TreeModel(names, table, link)]
    )
