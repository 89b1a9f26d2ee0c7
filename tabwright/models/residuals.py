"""Distributed residual histograms for gradient boosting, computed from cached blocks of binned rows and margins."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import cache, partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from tabwright.functions.matrices import chunk_slices
from tabwright.models.base import logistic
from tabwright.models.bins import (
    BINS,
    Bins,
    Block,
    unpack_class_counts,
    partition_into_blocks,
    pack_class_counts,
)
from tabwright.session import get_shared_dir

_CODES_PER_COLUMN = 256
_ROWS_PER_CHUNK = 2**15
_ROWS_PER_MERGED_CODE = 30
_MAX_MERGED_CODES = 2**13
_ROWS_FOR_ONE_TASK = 8000
# Task startup cost recurs over thousands of passes, so beyond this many tasks, fill blocks before adding more.
_FEW_TASKS = 12
_SUMS_PER_GROUP = 32
_REPLAYED_ROWS = 150_000
_MIN_REPLAYED_TREES = 3
_MAX_REPLAYED_TREES = 5
_UPDATES_PER_CHECKPOINT = 25
# Up to this many comparisons per row, evaluating every split on all rows is faster than tracking row indices per node.
_MAX_COMPARISONS = 100
_COMPARISONS_PER_LOOKUP = 5
_KEPT_BYTES = 2**24


class NodeSplit(NamedTuple):
    """A split of ``node``. Node 0 is the root, and the i-th split in a list creates nodes 2i + 1 and 2i + 2."""

    node: int
    column: int
    goes_left: bytes


class FeatureBundles:
    """Packs low-cardinality features into mixed-radix codes, so eight binary features are counted in one step."""

    def __init__(self, bins: Bins) -> None:
        self.bins = bins
        self.spans, self.digits = [], []
        for n_bins in bins.sizes.tolist():
            candidates = (
                column
                for column, span in enumerate(self.spans)
                if span * n_bins <= _CODES_PER_COLUMN
            )
            column = next(candidates, len(self.spans))
            if column == len(self.spans):
                self.spans.append(1)
            self.digits.append((column, self.spans[column], n_bins))
            self.spans[column] *= n_bins

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        codes = np.zeros((len(self.spans), len(matrix)), np.int32)
        for (column, stride, _), binned in zip(self.digits, self.bins.encode(matrix)):
            codes[column] += binned.astype(np.int32) * stride
        return codes.astype(np.min_scalar_type(max(self.spans) - 1))

    def bin_of_code(self, feature: int) -> np.ndarray:
        column, stride, n_bins = self.digits[feature]
        return np.arange(self.spans[column]) // stride % n_bins

    def cut(self, node: int, feature: int, left_mask: np.ndarray) -> NodeSplit:
        return NodeSplit(
            node,
            self.digits[feature][0],
            left_mask[self.bin_of_code(feature)].tobytes(),
        )

    def layout(self) -> tuple[np.ndarray, ...]:
        """Return the flattened code layout: column offsets, codes ordered by bin, and bin offsets."""
        offsets = np.cumsum([0, *self.spans])
        codes, lengths = [], [0]
        for feature, (column, _, n_bins) in enumerate(self.digits):
            codes.append(
                offsets[column] + np.argsort(self.bin_of_code(feature), kind="stable")
            )
            lengths += [self.spans[column] // n_bins] * n_bins
        return offsets, np.concatenate(codes).astype(np.int32), np.cumsum(lengths[:-1])


def _merge_columns(codes: np.ndarray, max_codes: int) -> tuple[np.ndarray, list[int]]:
    """Greedily merge and dictionary-encode columns while their distinct combinations do not exceed ``max_codes``.

    Return the merged columns and, for each input column, the index of its merged column.
    """
    merged, spans, merged_indices = [], [], []
    for column in codes:
        span = int(column.max()) + 1
        for target in [
            *(
                target
                for target, n_codes in enumerate(spans)
                if 2 * n_codes <= max_codes
            ),
            len(merged),
        ]:
            combined = (
                merged[target].astype(np.intp) * span + column
                if target < len(merged)
                else column
            )
            ranks = (np.bincount(combined) > 0).cumsum()
            if ranks[-1] <= max_codes:
                break
        # If most combinations occur, encode the unused ones too, so a numeric feature's bin stays in the low bits.
        if span == BINS and len(ranks) <= min(max_codes, 2 * ranks[-1]):
            ranks = np.arange(len(ranks)) + 1
        merged[target : target + 1] = [
            (ranks - 1).astype(np.min_scalar_type(ranks[-1] - 1)).take(combined)
        ]
        spans[target : target + 1] = [ranks[-1]]
        merged_indices.append(target)
    return np.array(merged), merged_indices


class _SplitPredicate(NamedTuple):
    """A :class:`NodeSplit` on a merged column, with its cost in comparisons per row."""

    node: int
    column: int
    sent_left: Callable[[np.ndarray], np.ndarray]
    cost: int

    @classmethod
    def of(
        cls, node: int, column: int, left_mask: np.ndarray, span: int
    ) -> _SplitPredicate:
        """Build a predicate, avoiding a lookup if the mask is a threshold on ``code`` or ``code & (span - 1)``."""
        n_left = int(np.count_nonzero(left_mask))
        if left_mask[:n_left].all():
            return cls(node, column, lambda codes: codes < n_left, 1)
        n_left = int(np.count_nonzero(left_mask[:span]))
        if np.array_equal(
            left_mask, (np.arange(len(left_mask)) & (span - 1)) < n_left
        ) and span < len(left_mask):
            return cls(node, column, lambda codes: (codes & (span - 1)) < n_left, 1)
        return cls(
            node, column, partial(left_mask.take, mode="clip"), _COMPARISONS_PER_LOOKUP
        )


class _Codebook(NamedTuple):
    """Maps a block's merged codes back to the original codes. ``starts`` holds each merged column's offset.

    ``sources`` holds, per original column: its merged column index, the merged-to-original code lookup, the merged
    codes sorted by original code, and each original code's offset in that order. ``layout`` maps original codes to
    bins, as in :meth:`FeatureBundles.layout`.
    """

    starts: np.ndarray
    sources: list[tuple]
    layout: tuple[np.ndarray, ...]

    @classmethod
    def of(
        cls,
        columns: FeatureBundles,
        codes: np.ndarray,
        merged: np.ndarray,
        merged_indices: Sequence[int],
    ) -> _Codebook:
        offsets, codes_by_bin, bin_offsets = columns.layout()
        spans = merged.max(axis=1).astype(int) + 1
        sources = []
        is_used = np.full(offsets[-1], codes.shape[1] < _ROWS_FOR_ONE_TASK)
        for column, merged_index in enumerate(merged_indices):
            original = np.zeros(spans[merged_index], codes.dtype)
            original[merged[merged_index]] = codes[column]
            order = np.argsort(original, kind="stable").astype(merged.dtype)
            sources.append(
                (
                    merged_index,
                    original,
                    order,
                    np.unique(original[order], return_index=True)[1],
                )
            )
            is_used[offsets[column] :][original] = True
        keep_mask = is_used[codes_by_bin]
        keep_mask[bin_offsets] = True
        return cls(
            np.cumsum([0, *spans]),
            sources,
            (offsets, codes_by_bin[keep_mask], keep_mask.cumsum()[bin_offsets] - 1),
        )

    def translate(self, cuts: Sequence[NodeSplit]) -> list[_SplitPredicate]:
        """Convert splits to equivalent predicates on the merged columns."""
        predicates = []
        for node, column, goes_left in cuts:
            merged_index, original, *_ = self.sources[column]
            predicates.append(
                _SplitPredicate.of(
                    node,
                    merged_index,
                    np.frombuffer(goes_left, bool).take(original),
                    len(goes_left),
                )
            )
        return predicates

    def histograms(self, sums: np.ndarray, n_classes: int) -> np.ndarray:
        """Aggregate the (n_nodes, n_codes) sums from :func:`_accumulate_histograms` by bin.

        The result has shape (n_nodes, 1 + n_classes, n_bins): residual sums followed by per-class row counts.
        """
        offsets, codes_by_bin, bin_offsets = self.layout
        sums_by_code, codes_by_bin = np.zeros(
            (len(sums), offsets[-1]), complex
        ), codes_by_bin.astype(np.intp)
        for offset, (merged_index, original, order, group_offsets) in zip(
            offsets, self.sources
        ):
            sorted_sums = sums.take(
                self.starts[merged_index] + order.astype(np.intp), axis=1
            )
            sums_by_code[:, offset:][:, original[order[group_offsets]]] = (
                np.add.reduceat(sorted_sums, group_offsets, axis=1)
            )
        residual_sums, packed_counts = (
            np.array(
                [
                    np.add.reduceat(node_sums.take(codes_by_bin), bin_offsets)
                    for node_sums in component
                ]
            )
            for component in (sums_by_code.real, sums_by_code.imag)
        )
        return np.concatenate(
            [residual_sums[:, None], unpack_class_counts(packed_counts)[:, :n_classes]],
            axis=1,
        )


class _Rows(NamedTuple):
    codes: np.ndarray
    labels: np.ndarray
    margins: np.ndarray

    def take(self, rows: np.ndarray) -> _Rows:
        return _Rows(*(array.take(rows, axis=-1, mode="clip") for array in self))

    def between(self, start: int, stop: int) -> _Rows:
        return _Rows(*(array[..., start:stop] for array in self))


# A cached block is a codebook followed by row chunks small enough to fit in the CPU cache. They are stored as plain
# tuples because a class from this package would be pickled with every chunk and rebuilt on every pass.
_CachedBlocks = Iterable[tuple]


def _residuals(
    labels: np.ndarray, margins: np.ndarray, class_weights: Sequence[float] | None
) -> np.ndarray:
    return (
        np.take(class_weights, labels) * (labels - logistic(margins))
        if class_weights
        else labels - margins
    )


def _init_cached_block(
    row: Row, columns: FeatureBundles, class_weights: Sequence[float] | None
) -> _CachedBlocks:
    block = Block.unpack(row)
    max_codes = min(
        (len(block.labels) - _ROWS_FOR_ONE_TASK) // _ROWS_PER_MERGED_CODE,
        _MAX_MERGED_CODES,
    )
    merged, merged_indices = _merge_columns(block.codes, max_codes)
    yield _Codebook.of(columns, block.codes, merged, merged_indices)
    for chunk in chunk_slices(len(block.labels), _ROWS_PER_CHUNK):
        labels = block.labels[chunk].astype(np.uint8 if class_weights else float)
        yield _Rows(merged[:, chunk].copy(), labels, np.zeros(len(labels)))


def _within_comparison_limit(predicates: Sequence[_SplitPredicate]) -> bool:
    return sum(predicate.cost for predicate in predicates) <= _MAX_COMPARISONS


def _compute_node_masks(
    codes: np.ndarray, predicates: Sequence[_SplitPredicate]
) -> list[np.ndarray]:
    """Return a boolean mask per node, selecting the rows that reach it."""
    masks = [np.ones(codes.shape[1], bool)]
    for node, column, goes_left, _ in predicates:
        left_mask = goes_left(codes[column])
        left_mask &= masks[node]
        masks += left_mask, masks[node] ^ left_mask
    return masks


def _get_node_rows(
    codes: np.ndarray, predicates: Sequence[_SplitPredicate], nodes: Collection[int]
) -> list[np.ndarray]:
    """Return the indices of the rows that reach each of the given nodes."""
    if _within_comparison_limit(predicates):
        masks = _compute_node_masks(codes, predicates)
        return [masks[node].nonzero()[0] for node in nodes]
    rows_by_node = {0: np.arange(codes.shape[1])}
    required_nodes = {*nodes, *(predicate.node for predicate in predicates)}
    for split_index, (node, column, goes_left, _) in enumerate(predicates):
        left_mask = goes_left(
            codes[column].take(rows_by_node[node]) if node else codes[column]
        )
        for child, child_mask in enumerate(
            (left_mask, ~left_mask), 2 * split_index + 1
        ):
            if child in required_nodes:
                rows_by_node[child] = (
                    rows_by_node[node].compress(child_mask)
                    if node
                    else np.flatnonzero(child_mask)
                )
    return [rows_by_node[node] for node in nodes]


def _steps(
    codes: np.ndarray, predicates: Sequence[_SplitPredicate], leaves: dict[int, float]
) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    if _within_comparison_limit(predicates):
        masks = _compute_node_masks(codes, predicates)
        leaf_indices = np.zeros(codes.shape[1], np.uint8)
        for leaf_index, leaf in enumerate(leaves):
            leaf_indices += masks[leaf].view(np.uint8) * leaf_index
        return np.take(list(leaves.values()), leaf_indices, mode="clip")
    leaf_values = np.empty(codes.shape[1])
    for row_indices, value in zip(
        _get_node_rows(codes, predicates, leaves), leaves.values()
    ):
        leaf_values[row_indices] = value
    return leaf_values


def _update_margins(rows: _Rows, trees: Sequence[tuple]) -> _Rows:
    return rows._replace(
        margins=sum((_steps(rows.codes, *tree) for tree in trees), rows.margins)
    )


@cache
def _configure_worker() -> None:
    """Reduce the garbage collection and allocation overhead that would recur in every short task.

    Workers run GC after each task, so freeze existing objects to avoid scanning all loaded modules. The allocator also
    returns each chunk's pages to the OS, causing repeated page faults, until it has freed a larger buffer once.
    """
    gc.freeze()
    np.empty(_KEPT_BYTES, np.uint8)


def _apply_trees_to_block(
    block: _CachedBlocks, trees: Sequence[tuple]
) -> _CachedBlocks:
    _configure_worker()
    for index, item in enumerate(block):
        if index:
            yield _update_margins(_Rows(*item), trees)
        else:
            trees = [
                (_Codebook(*item).translate(splits), leaves) for splits, leaves in trees
            ]
            yield item


def _concat_rows(chunks: Sequence[_Rows]) -> _Rows:
    return (
        chunks[0]
        if len(chunks) == 1
        else _Rows(*(np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)))
    )


def _iter_node_batches(
    block: Iterable[_Rows], predicates: Sequence[_SplitPredicate], nodes: Sequence[int]
) -> Iterator[tuple]:
    """Yield row batches with their index into ``nodes``: one per batch, or one per row for the remaining rows.

    Rows are buffered per node until they fill a chunk, so the node's histogram stays in the CPU cache for many rows.
    """
    buffers = [[] for _ in nodes]
    sizes = [0] * len(nodes)
    for rows in block:
        for node_index, row_indices in enumerate(
            _get_node_rows(rows.codes, predicates, nodes)
        ):
            if len(row_indices):
                buffers[node_index].append(
                    rows
                    if len(row_indices) == len(rows.labels)
                    else rows.take(row_indices)
                )
                sizes[node_index] += len(row_indices)
            if sizes[node_index] >= _ROWS_PER_CHUNK:
                yield _concat_rows(buffers[node_index]), node_index
                buffers[node_index], sizes[node_index] = [], 0
    if any(sizes):
        remaining = _concat_rows([chunk for buffer in buffers for chunk in buffer])
        node_indices = np.repeat(np.arange(len(nodes)), sizes)
        for chunk in chunk_slices(len(node_indices), _ROWS_PER_CHUNK):
            yield remaining.between(chunk.start, chunk.stop), node_indices[chunk]


def _accumulate_histograms(
    sums: np.ndarray,
    offsets: np.ndarray,
    rows: _Rows,
    place: int | np.ndarray,
    weights: Sequence[float] | None,
) -> None:
    """Add rows to ``sums`` by node and code, with residuals in the real part and counts in the imaginary part."""
    values = np.empty(len(rows.labels), complex)
    node_offset = place * offsets[-1]
    values.real, values.imag = _residuals(rows.labels, rows.margins, weights), (
        pack_class_counts(rows.labels) if weights else 1
    )
    for column_offset, codes in zip(offsets, rows.codes):
        indices, base_offset = (
            (node_offset + codes, 0)
            if np.ndim(node_offset)
            else (codes.astype(np.intp), node_offset)
        )
        np.add.at(sums.reshape(-1)[base_offset + column_offset :], indices, values)


def _build_histograms(
    block: _CachedBlocks,
    trees: Sequence[tuple],
    cuts: Sequence[NodeSplit],
    nodes: Sequence[int],
    weights: Sequence[float] | None,
) -> list[np.ndarray]:
    """Build histograms for ``nodes``, applying the ``trees`` not yet in the cached margins only to those nodes' rows."""
    _configure_worker()
    block = iter(block)
    if (header := next(block, None)) is None:
        return []
    codebook, block = _Codebook(*header), map(_Rows._make, block)
    trees = [(codebook.translate(splits), leaves) for splits, leaves in trees]
    block_trees, batch_trees = (trees, []) if 0 in nodes else ([], trees)
    sums = np.zeros((len(nodes), codebook.starts[-1]), complex)
    for rows, node_index in _iter_node_batches(
        (_update_margins(rows, block_trees) for rows in block),
        codebook.translate(cuts),
        nodes,
    ):
        _accumulate_histograms(
            sums,
            codebook.starts,
            _update_margins(rows, batch_trees),
            node_index,
            weights,
        )
    return [codebook.histograms(sums, 2 if weights else 1)]


def _key_by_block_group(
    size: int, block: int, sums: Iterable[np.ndarray]
) -> list[tuple]:
    return [(block // size, (block, block_sums)) for block_sums in sums]


def _sum_in_order(numbered: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(sums for _, sums in sorted(numbered, key=itemgetter(0)))


class Residuals:
    """Tracks training residuals as trees are added. Uses log-loss if ``class_weights`` is given."""

    def __init__(
        self,
        rows: DataFrame,
        columns: FeatureBundles,
        n_rows: int,
        class_weights: Sequence[float] | None,
        concurrent_fits: int = 1,
    ) -> None:
        get_shared_dir(rows.sparkSession)
        n_tasks = min(
            math.sqrt(n_rows / _ROWS_FOR_ONE_TASK / concurrent_fits), _FEW_TASKS
        )
        blocks = partition_into_blocks(rows, columns.encode, n_rows, n_tasks)
        self._class_weights = class_weights
        self._trees = []
        self._cached = []
        self._updates = 0
        self._keep(
            blocks.rdd.flatMap(
                partial(
                    _init_cached_block, columns=columns, class_weights=class_weights
                )
            )
        )
        self.n_blocks = self._cached[-1].getNumPartitions()
        n_replayed_trees = _REPLAYED_ROWS * self.n_blocks // n_rows
        self._trees_per_update = min(
            max(n_replayed_trees, _MIN_REPLAYED_TREES), _MAX_REPLAYED_TREES
        )

    def _keep(self, blocks: RDD) -> None:
        blocks = blocks.map(tuple)
        # Serialized storage levels would compress the blocks after every tree and decompress them on every pass.
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        self._updates += 1

    def add_tree(self, cuts: Sequence[NodeSplit], leaves: dict[int, float]) -> None:
        """Add a tree's leaf values to the margins. Pending trees are replayed on each pass until the next cache update."""
        self._trees = [*self._trees, (cuts, leaves)]
        if len(self._trees) >= self._trees_per_update:
            self._keep(
                self._cached[-1].mapPartitions(
                    partial(_apply_trees_to_block, trees=self._trees)
                )
            )
            self._trees = []

    def histograms(self, cuts: Sequence[NodeSplit], nodes: Sequence[int]) -> np.ndarray:
        """Compute the weighted residual sum and per-class row counts for each node and bin in a single pass.

        Block histograms are summed in a fixed order, so the result is bitwise reproducible on any cluster.
        """
        build_histograms = partial(
            _build_histograms,
            trees=self._trees,
            cuts=cuts,
            nodes=nodes,
            weights=self._class_weights,
        )
        sums = self._cached[-1].mapPartitions(build_histograms)
        if self.n_blocks <= _SUMS_PER_GROUP:
            total = sum(sums.collect())
        else:
            keyed_sums = sums.mapPartitionsWithIndex(
                partial(_key_by_block_group, _SUMS_PER_GROUP)
            )
            groups = keyed_sums.groupByKey(math.ceil(self.n_blocks / _SUMS_PER_GROUP))
            total = _sum_in_order(groups.mapValues(_sum_in_order).collect())
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return total

    def close(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()
