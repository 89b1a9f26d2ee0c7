"""Shared utilities for tree learners: feature binning, packing rows into blocks, and histogram-based split finding."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tabwright.functions import sql
from tabwright.functions.matrices import chunk_slices, to_matrix
from tabwright.models.ensemble import LEAF
from tabwright.operators.encode import FEATURES, feature_arities, feature_names

BINS = 64
MAX_DEPTH = 30

_ROWS_FOR_EDGES = 10_000
_MAX_CODES_PER_BLOCK = 2**26
_MAX_ROWS_PER_BLOCK = 2_000_000
_CELLS_PER_CHUNK = 2**15
_ROUNDING_NOISE = 1e-12
# Wide enough for a task's row or sample count, yet narrow enough to pack two counts into a double.
_BITS_PER_CLASS = 26


def quantize_weights(
    weights: Mapping[int, float], class_counts: Mapping[int, int]
) -> list[float]:
    """Round off the low bits of the weights of classes 0 and 1 so that their sums are exact in any order."""
    total = sum(weights[label] * count for label, count in class_counts.items())
    unit = 2.0 ** (math.ceil(total).bit_length() - 50)
    return [round(weights.get(label, 1.0) / unit) * unit for label in (0, 1)]


def training_rows(df: DataFrame, label: str) -> DataFrame:
    """Select (features, label, place), where ``place`` is a hash of the whole row, including its ID."""
    row_hash = f"xxhash64({', '.join(map(sql.quote, sorted(df.columns)))})"
    return df.select(
        FEATURES,
        *sql.to_aliased_columns(
            {
                "label": f"double({sql.quote(label)})",
                "place": sql.evaluate_once(row_hash),
            }
        ),
    )


def _sample_distinct_rows(rows: DataFrame, n_rows: int, seed: int) -> pa.Table:
    """Sample about ``_ROWS_FOR_EDGES`` distinct rows, with the ``count`` of each.

    Retries with a larger sampling fraction if duplicates leave too few distinct rows.
    """
    fraction = _ROWS_FOR_EDGES / n_rows
    while True:
        is_sampled = pmod(xxhash64(lit(seed), "place"), lit(2**52)) < fraction * 2**52
        sample = (
            rows.filter(is_sampled)
            .groupBy(*rows.columns)
            .count()
            .toArrow()
            .sort_by("place")
        )
        if fraction >= 1 or 2 * len(sample) >= _ROWS_FOR_EDGES:
            return sample
        fraction *= _ROWS_FOR_EDGES / (len(sample) + 10)


def _edges(values: np.ndarray, weights: np.ndarray, n_bins: int) -> np.ndarray:
    """Return edges for bins of roughly equal weight, placed midway between adjacent distinct values."""
    is_valid = ~np.isnan(values)
    distinct, inverse = np.unique(values[is_valid], return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= n_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights[is_valid]).cumsum()
    targets = np.full(n_bins - 1, cum_weights[-1] / n_bins).cumsum()
    edge_indices = np.arange(n_bins - 1)
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2, targets, side="right"
    )
    selected = np.maximum.accumulate(nearest - edge_indices) + edge_indices
    return midpoints[selected[selected < len(midpoints)]]


class Bins:
    """Per-feature bins: one per code for categorical features, and up to ``BINS`` ranges for numeric features."""

    def __init__(
        self, names: Sequence[str], arities: Sequence[int], edges: Sequence[np.ndarray]
    ) -> None:
        self.names = list(names)
        self.is_category = np.array(arities) > 0
        self.sizes = np.array(
            [
                arity or len(feature_edges) + 1
                for arity, feature_edges in zip(arities, edges)
            ]
        )
        self.width = max(int(self.sizes.max()), 2)
        self._edges = np.concatenate([*edges, [0.0]])
        self._first_edge = np.cumsum([0, *map(len, edges)])

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        n_rows: int,
        seed: int,
        class_weights: Sequence[float] | None,
    ) -> Bins:
        """Fit bin edges on a bounded, hash-based sample of :func:`training_rows`."""
        sample = _sample_distinct_rows(rows, n_rows, seed)
        counts = weights = sample["count"].to_numpy()
        if class_weights:
            weights = counts * np.take(
                class_weights, sample["label"].to_numpy().astype(int)
            )
        arities = feature_arities(rows)
        n_bins = min(max(BINS, *arities), counts.sum())
        columns = zip(to_matrix(sample[FEATURES]).T, arities)
        edges = [
            np.empty(0) if arity else _edges(values, weights, n_bins)
            for values, arity in columns
        ]
        return cls(feature_names(rows), arities, edges)

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, with shape (n_features, n_rows). Nulls map to bin 0."""
        codes = np.empty(matrix.shape[::-1], np.min_scalar_type(self.width - 1))
        for feature, values in enumerate(np.ascontiguousarray(matrix.T)):
            edges = self._edges[
                self._first_edge[feature] : self._first_edge[feature + 1]
            ]
            bin_indices = (
                values if self.is_category[feature] else np.searchsorted(edges, values)
            )
            codes[feature] = np.where(np.isnan(values), 0, bin_indices)
        return codes

    def tests(self, feature: np.ndarray, left_mask: np.ndarray) -> dict[str, pa.Array]:
        """Build the split columns of a node table. ``left_mask`` flags the bins that go left; feature -1 is a leaf."""
        is_internal = feature >= 0
        n_left = left_mask.sum(axis=1)
        is_categorical = is_internal & self.is_category[feature]
        is_numeric = is_internal & ~is_categorical
        edge = self._edges[
            np.where(is_numeric, self._first_edge[feature] + n_left - 1, -1)
        ]
        offsets = pa.array(np.append(0, np.cumsum(n_left * is_categorical)), pa.int32())
        levels = pa.array(np.nonzero(left_mask[is_categorical])[1], pa.int32())
        return {
            "feature": pa.array([LEAF, *self.names]).take(feature + 1),
            # A value equal to an edge is in the lower bin, but a node table sends a value equal to the threshold right.
            "threshold": pa.array(np.where(is_numeric, np.nextafter(edge, np.inf), 0)),
            "left_levels": pa.ListArray.from_arrays(
                offsets, levels, mask=pa.array(~is_categorical)
            ),
            "null_left": pa.array(np.ones(len(feature), bool)),
        }


class Block(NamedTuple):
    """One partition of training rows: a unique ``key``, ``codes`` of shape (n_columns, n_rows), and ``labels``."""

    key: int
    codes: np.ndarray
    labels: np.ndarray

    @classmethod
    def unpack(cls, row: Mapping) -> Block:
        labels = np.frombuffer(row["labels"])
        codes = np.frombuffer(row["codes"], row["code_type"]).reshape(-1, len(labels))
        return cls(row["key"] % 2**64, codes, labels)


def partition_into_blocks(
    rows: DataFrame,
    encode: Callable[[np.ndarray], np.ndarray],
    n_rows: int,
    min_blocks: float,
) -> DataFrame:
    """Pack :func:`training_rows` into one serialized :class:`Block` per partition.

    Uses ``min_blocks`` partitions, or more if the block size limits require it. The blocks and their order depend on
    the row contents, not on the input partitioning, the core count or the number of shuffle partitions.
    """
    template = encode(np.zeros((1, len(feature_names(rows)))))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            data = pa.py_buffer(encode(to_matrix(batch[FEATURES])).T.tobytes())
            codes = pa.Array.from_buffers(
                pa.binary(template.nbytes), len(batch), [None, data]
            )
            yield batch.select(["place", "label"]).append_column(
                "codes", codes.cast(pa.binary())
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if nonempty_batches := list(filter(len, batches)):
            table = pa.Table.from_batches(nonempty_batches)
            data = b"".join(
                b"".join(batch["codes"].to_numpy(zero_copy_only=False))
                for batch in nonempty_batches
            )
            block = {
                "key": table["place"][0].as_py(),
                "code_type": template.dtype.str,
                "codes": np.frombuffer(data, template.dtype)
                .reshape(len(table), -1)
                .T.tobytes(),
                "labels": table["label"].to_numpy().tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block])

    n_blocks = math.ceil(
        max(
            min_blocks,
            n_rows / _MAX_ROWS_PER_BLOCK,
            n_rows * template.size / _MAX_CODES_PER_BLOCK,
        )
    )
    encoded_df = rows.mapInArrow(
        encode_batches, "place bigint, label double, codes binary"
    ).repartition(n_blocks, "place")
    sorted_df = encoded_df.sortWithinPartitions("place", "label", "codes")
    return sorted_df.mapInArrow(
        pack_partition, "key bigint, code_type string, codes binary, labels binary"
    )


def pack_class_counts(labels: np.ndarray) -> np.ndarray:
    """Encode labels as bit-packed increments so that a single sum counts both classes."""
    return labels.astype(np.uint32) * (2**_BITS_PER_CLASS - 1) + 1


def unpack_class_counts(sums: np.ndarray) -> np.ndarray:
    """Unpack per-bin sums of :func:`pack_class_counts` values into counts per class and bin."""
    packed = sums.astype(np.int64)
    counts = np.empty((*sums.shape[:-1], 2, sums.shape[-1]))
    counts[..., 0, :], counts[..., 1, :] = (
        packed & (2**_BITS_PER_CLASS - 1),
        packed >> _BITS_PER_CLASS,
    )
    return counts


def left_split_mask(left_bins: bytes, codes: np.ndarray) -> np.ndarray:
    """Return a mask of the codes that go left.

    If only the lowest bins go left, this uses a comparison, which is much faster than a lookup.
    """
    n_left = left_bins.count(1)
    return (
        codes < n_left
        if left_bins.rfind(1) < n_left
        else np.frombuffer(left_bins, bool).take(codes)
    )


def split_gains(
    weight: np.ndarray, total: np.ndarray, is_category: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain of every candidate split and the bin order for each node. See :func:`best_splits`."""
    order = np.broadcast_to(np.arange(weight.shape[2]), weight.shape)
    with np.errstate(divide="ignore", invalid="ignore"):
        if is_category.any():
            means = np.where(weight > 0, total / weight, np.inf)
            order = np.argsort(
                np.where(is_category[..., None], means, 0), kind="stable"
            )
            weight, total = np.take_along_axis(weight, order, 2), np.take_along_axis(
                total, order, 2
            )
        w_left = weight[..., :-1].cumsum(2)
        w_right = weight[..., :0:-1].cumsum(2)[..., ::-1]
        sq_diff = (
            total[..., :-1].cumsum(2) / w_left
            - total[..., :0:-1].cumsum(2)[..., ::-1] / w_right
        ) ** 2
        w_prod = w_left * w_right
        return (
            np.where(
                (w_prod > 0) & (sq_diff > _ROUNDING_NOISE**2), w_prod * sq_diff, 0
            ).reshape(len(weight), -1),
            order,
        )


def _best_splits(
    weight: np.ndarray, total: np.ndarray, is_category: np.ndarray
) -> tuple[np.ndarray, ...]:
    gains, order = split_gains(weight, total, is_category)
    feature, last_left_rank = np.divmod(
        argmax_with_tolerance(gains), weight.shape[2] - 1
    )
    return (
        gains.max(axis=1),
        feature,
        np.argsort(order[np.arange(len(weight)), feature]) <= last_left_rank[:, None],
    )


def argmax_with_tolerance(gains: np.ndarray) -> np.ndarray:
    """Return, for each node, the index of the first gain within floating-point tolerance of the maximum."""
    return (gains >= gains.max(axis=1, keepdims=True) * (1 - _ROUNDING_NOISE)).argmax(
        axis=1
    )


def best_splits(
    weight: np.ndarray, total: np.ndarray, is_category: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the split that minimizes squared error at each node. For a 0/1 target, this also minimizes Gini impurity.

    ``weight`` and ``total`` (the weighted target sum) have shape (n_nodes, n_features, n_bins). Returns the gain (0 if
    there is no split), the feature index, and a mask of the bins that go left. Categories are ordered by mean target.
    """
    chunks = chunk_slices(len(weight), _CELLS_PER_CHUNK // weight[0].size)
    results = (
        _best_splits(weight[chunk], total[chunk], is_category[chunk])
        for chunk in chunks
    )
    return tuple(map(np.concatenate, zip(*results)))
