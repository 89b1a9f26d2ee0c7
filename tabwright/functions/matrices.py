"""Helpers for applying a NumPy function to an array column, one Arrow batch at a time."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(batch: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty batch of equal-length arrays to a (rows, width) matrix of doubles, with nulls as NaN."""
    combined = batch.combine_chunks() if isinstance(batch, pa.ChunkedArray) else batch
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow array of consecutive lists with the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def chunk_slices(n_rows: int, chunk_size: int) -> list[slice]:
    return [
        slice(start, start + max(chunk_size, 1))
        for start in range(0, n_rows, max(chunk_size, 1))
    ]


def map_matrix(
    function: Callable[[np.ndarray], np.ndarray], column: Column | str, data_type: str
) -> Column:
    """Apply ``function`` to batches of an array column, returning a 'double' or an 'array<double>' per row."""

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        result = function(to_matrix(batch))
        return (
            pa.array(result)
            if result.ndim == 1
            else to_list_array(result.ravel(), np.full(*result.shape))
        )

    return arrow_udf(apply_to_batch, data_type)(column)
