"""Gradient boosting (Friedman 2001) on histograms aggregated by Spark, with the model stored as a node table.

Trees are fitted sequentially to the gradient, without row or feature subsampling. A leaf's full step is the weighted
mean of its residuals; for log-loss, this is divided by the Hessian at p = 0.5. As in MLlib, the first tree takes the
full step and later trees scale it by the learning rate, ``rate``. The model has at most ``trees * 2^(depth + 1)``
nodes, regardless of the dataset size.

Each pass over the data builds a histogram only for the smaller child of a split; its sibling's is obtained by
subtraction from the parent. A pass also prefetches histograms for splits that recent trees chose at similar nodes.
This saves a pass when those splits are chosen again, and never affects split selection. Prefetching is almost entirely
disabled when it costs more than it saves.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tabwright.functions import sql
from tabwright.models.bins import (
    MAX_DEPTH,
    Bins,
    best_splits,
    quantize_weights,
    training_rows,
)
from tabwright.models.ensemble import TreeModel
from tabwright.models.residuals import FeatureBundles, NodeSplit, Residuals
from tabwright.models.weights import (
    Weighting,
    count_by_class,
    positives_like_negatives,
    require_binary_labels,
)
from tabwright.operators.split import SEED
from tabwright.operators.steps import Learner

_CURVATURE_AT_EVEN_ODDS = 0.25
_FEW_BINS = 8
_RECENT_SPLITS = 4
_LEAST_CHANCE = 0.02
# The prefetch budget per pass and the cost per histogram bin, both measured in codes processed by a task.
_WORK_AHEAD = 6_000_000
_WORK_PER_BIN = 100
# Prefetching spends credit, measured in passes. Saved passes earn credit, and a small refill per tree allows retries.
_MOST_CREDIT = 16
_CREDIT_PER_TREE = 0.05


class _Split(NamedTuple):
    feature: int
    left_bins: bytes

    @property
    def left(self) -> np.ndarray:
        return np.frombuffer(self.left_bins, bool)


# A node is identified by the (split, side) pairs on its path from the root, where side 0 is left.
_Path = tuple[tuple[_Split, int], ...]


def _node_key(path: _Path) -> tuple:
    """Return a key for matching similar nodes across trees: the sorted (feature, side) pairs on the path."""
    return tuple(sorted((split.feature, side) for split, side in path))


class _Booster:
    """Builds trees sequentially, selecting splits from the histograms of ``residuals``."""

    def __init__(
        self,
        residuals: Residuals,
        columns: FeatureBundles,
        depth: int,
        class_weights: Sequence[float],
    ) -> None:
        self.residuals = residuals
        self.columns = columns
        self.bins = columns.bins
        self.depth = depth
        self.class_weights = np.array(class_weights)
        self.first_bin = np.cumsum([0, *self.bins.sizes])
        self.recent: dict[tuple, list[tuple[_Split, int, float]]] = {}
        self.offered, self.won = Counter(), Counter()
        self.credit = _MOST_CREDIT

    def _cuts(self, paths: Iterable[_Path]) -> tuple[list[NodeSplit], list[int]]:
        """Return the deduplicated splits along ``paths`` and the index of the node each path ends at."""
        split_indices, nodes = {}, []
        for path in paths:
            node = 0
            for split, side in path:
                node = (
                    2 * split_indices.setdefault((node, split), len(split_indices))
                    + 1
                    + side
                )
            nodes.append(node)
        return [
            self.columns.cut(node, split.feature, split.left)
            for node, split in split_indices
        ], nodes

    def _ahead(self, pending: Iterable[_Path]) -> list[_Path]:
        """Select nodes to prefetch within budget: the smaller children of the most likely splits below ``pending``."""
        queue = sorted((-1.0, path, None) for path in pending)
        paths = []
        total_cost = 0
        while queue and total_cost < _WORK_AHEAD and self.credit > 0:
            priority, path, cost = heapq.heappop(queue)
            if cost:
                paths.append(path)
                total_cost += cost
                self.credit -= cost / _WORK_AHEAD
            if len(path) + 1 == self.depth:
                continue
            for rank, (split, smaller_side, rows) in enumerate(
                self.recent.get(_node_key(path), ())
            ):
                hit_prob = (
                    -priority
                    * self.won[len(path), rank]
                    / (self.offered[len(path), rank] + 1)
                )
                cost = (
                    rows / self.residuals.n_blocks * len(self.columns.spans)
                    + self.first_bin[-1] * _WORK_PER_BIN
                )
                if hit_prob >= max(_LEAST_CHANCE, cost / _WORK_AHEAD):
                    for side in (0, 1):
                        heapq.heappush(
                            queue,
                            (
                                -hit_prob,
                                (*path, (split, side)),
                                cost if side == smaller_side else 0,
                            ),
                        )
        return paths

    def _count(
        self, paths: Sequence[_Path], histograms: dict[_Path, np.ndarray]
    ) -> None:
        """Add the histograms for ``paths`` to ``histograms``, deriving those of their siblings by subtraction."""
        paths = sorted(paths, key=len)
        for path, histogram in zip(
            paths, self.residuals.histograms(*self._cuts(paths))
        ):
            if not path:
                histograms[path] = histogram
            elif path[:-1] in histograms:
                split, side = path[-1]
                sibling_hist = histograms[path[:-1]] - histogram
                sibling_hist[0] *= sibling_hist[1:].any(axis=0)
                histograms.update(
                    {path: histogram, (*path[:-1], (split, 1 - side)): sibling_hist}
                )

    def _choose(self, histograms: np.ndarray) -> list[_Split | None]:
        """Find the best split for each node. Features with few bins are searched separately to reduce padding."""
        padded = np.pad(histograms, ((0, 0), (0, 0), (0, 1)))
        sizes = self.bins.sizes
        weight = self.class_weights @ padded[:, 1:]
        total = padded[:, 0]
        best_gain = np.zeros(len(padded))
        splits = [None] * len(padded)
        for features in filter(
            len, map(np.flatnonzero, (sizes > _FEW_BINS, sizes <= _FEW_BINS))
        ):
            bin_offsets = np.arange(max(sizes[features].max(), 2))
            indices = np.where(
                bin_offsets < sizes[features, None],
                self.first_bin[features, None] + bin_offsets,
                -1,
            )
            is_category = np.tile(self.bins.is_category[features], (len(padded), 1))
            gain, best_idx, left = best_splits(
                weight.take(indices, axis=1), total.take(indices, axis=1), is_category
            )
            for node in np.flatnonzero(gain > best_gain):
                splits[node] = _Split(
                    int(features[best_idx[node]]),
                    left[node].tobytes().ljust(self.bins.width, b"\0"),
                )
            best_gain = np.maximum(best_gain, gain)
        return splits

    def _remember(
        self, path: _Path, split: _Split, smaller_side: int, rows: float
    ) -> None:
        history = self.recent.get(_node_key(path), [])
        for rank, (previous_split, *_) in enumerate(history):
            self.offered[len(path), rank] += 1
            self.won[len(path), rank] += previous_split == split
        other_entries = [entry for entry in history if entry[0] != split]
        self.recent[_node_key(path)] = [(split, smaller_side, rows), *other_entries][
            :_RECENT_SPLITS
        ]

    def _grow(self) -> tuple[dict[_Path, _Split], dict[_Path, np.ndarray]]:
        """Grow the next tree and return its splits, plus each node's residual sum and per-class row counts."""
        histograms, splits, n_passes = {}, {}, 1
        pending = [()] if self.depth else []
        self._count([(), *self._ahead(pending)], histograms)
        stats = {(): histograms[()][:, : self.first_bin[1]].sum(axis=1)}
        smaller_children = set()
        while pending:
            ready = [path for path in pending if path in histograms]
            if not ready:
                required = [path for path in pending if path in smaller_children]
                self._count(required + self._ahead(pending), histograms)
                n_passes += 1
                continue
            pending = [path for path in pending if path not in histograms]
            for path, split in zip(
                ready, self._choose(np.array([histograms[path] for path in ready]))
            ):
                if split is None:
                    continue
                splits[path] = split
                feature_hist = histograms[path][
                    :, self.first_bin[split.feature] : self.first_bin[split.feature + 1]
                ]
                left, children = split.left[: feature_hist.shape[1]], [
                    (*path, (split, side)) for side in (0, 1)
                ]
                stats.update(
                    zip(
                        children,
                        (
                            feature_hist[:, left].sum(axis=1),
                            feature_hist[:, ~left].sum(axis=1),
                        ),
                    )
                )
                if len(path) + 1 < self.depth:
                    n_rows, smaller_side = min(
                        (stats[child][1:].sum(), side)
                        for side, child in enumerate(children)
                    )
                    self._remember(path, split, smaller_side, n_rows)
                    smaller_children.add(children[smaller_side])
                    pending += children
        n_levels = min(max(map(len, stats)) + 1, self.depth)
        self.credit = min(
            self.credit + n_levels - n_passes + _CREDIT_PER_TREE, _MOST_CREDIT
        )
        return splits, stats

    def add_tree(self, tree_index: int, step: float) -> pa.Table:
        """Fit the next tree and return its node table. Each leaf value is ``step`` times the leaf's mean residual."""
        splits, stats = self._grow()
        ids = {
            path: (tree_index << 32) + node_index
            for node_index, path in enumerate(sorted(stats))
        }
        cover = {path: self.class_weights @ stats[path][1:] for path in ids}
        leaf_values = {
            path: float(step * stats[path][0] / cover[path])
            for path in ids
            if path not in splits
        }
        path_splits, leaves = self._cuts(leaf_values)
        self.residuals.add_tree(path_splits, dict(zip(leaves, leaf_values.values())))

        def get_child_ids(side: int) -> list[int]:
            return [
                ids[(*path, (splits[path], side)) if path in splits else path]
                for path in ids
            ]

        node_splits = [
            splits.get(path, _Split(-1, bytes(self.bins.width))) for path in ids
        ]
        return pa.table(
            {
                "node_id": list(ids.values()),
                "tree_id": [tree_index + 1] * len(ids),
                "node_depth": pa.array(map(len, ids), pa.int32()),
                **self.bins.tests(
                    np.array([s.feature for s in node_splits]),
                    np.array([s.left for s in node_splits]),
                ),
                "left_id": get_child_ids(0),
                "right_id": get_child_ids(1),
                "leaf_value": [leaf_values.get(path, 0.0) for path in ids],
                "cover": list(cover.values()),
            }
        )


@dataclass
class _BoostingEstimator(Learner):
    """Base class for gradient-boosted tree estimators.

    ``side_by_side`` is the number of concurrent fits sharing the cores. Higher values give each fit fewer tasks.
    """

    label: str
    trees: int
    depth: int
    rate: float
    seed: int = SEED
    side_by_side: int = field(default=1, kw_only=True)

    def _boost(
        self,
        dataset: DataFrame,
        class_weights: Sequence[float] | None,
        n_rows: int,
        link: str,
    ) -> TreeModel:
        if not (self.trees > 0 and 0 <= self.depth <= MAX_DEPTH and 0 < self.rate <= 2):
            raise ValueError(
                f"boosting needs a tree, a depth from 0 to {MAX_DEPTH} and a rate above 0 and up to 2"
            )
        train_df = training_rows(dataset, self.label)
        bundles = FeatureBundles(Bins.learn(train_df, n_rows, self.seed, class_weights))
        full_step = 1 / _CURVATURE_AT_EVEN_ODDS if class_weights else 1
        with closing(
            Residuals(train_df, bundles, n_rows, class_weights, self.side_by_side)
        ) as residuals:
            booster = _Booster(residuals, bundles, self.depth, class_weights or [1.0])
            trees = [
                booster.add_tree(i, full_step * (self.rate if i else 1))
                for i in range(self.trees)
            ]
        return TreeModel(
            bundles.bins.names, pa.concat_tables(trees).combine_chunks(), link
        )


@dataclass
class BoostedClassifier(_BoostingEstimator):
    """Gradient boosting with weighted log-loss. Categories are split as unordered sets, without one-hot encoding."""

    weighting: Weighting = positives_like_negatives

    def _fit(self, dataset: DataFrame) -> TreeModel:
        class_counts = require_binary_labels(count_by_class(dataset, self.label))
        weights = (
            quantize_weights(self.weighting(class_counts), class_counts)
            if len(class_counts) == 2
            else [1.0, 1.0]
        )
        return self._boost(dataset, weights, sum(class_counts.values()), "log_odds")


@dataclass
class BoostedRegressor(_BoostingEstimator):
    """Gradient boosting with squared error. ``link`` is the scale the label is already on: 'identity' or 'log1p'."""

    link: str = "identity"

    def _fit(self, dataset: DataFrame) -> TreeModel:
        n_rows, n_labelled = dataset.select(
            count("*"), count(sql.quote(self.label))
        ).first()
        if not 0 < n_labelled == n_rows:
            raise ValueError(f"a regression needs rows that all have a {self.label}")
        return self._boost(dataset, None, n_rows, self.link)
