"""Distributed element-wise summation of an array of statistics."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.functions import sql


def sum_over_rows(
    df: DataFrame, compute_stats: Callable[[pa.Table], np.ndarray], length: int
) -> np.ndarray:
    """Apply ``compute_stats`` to each Arrow batch and sum the resulting arrays of size ``length``.

    Each task sums its own batches. The partial sums are then aggregated by array index, so no task receives them all.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (compute_stats(pa.table(batch)) for batch in batches), np.zeros(length)
        )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch({"slot": nonzero_indices, "part": sums[nonzero_indices]})

    partial_sums_df = df.mapInArrow(sum_partition, "slot bigint, part double")
    totals_table = sql.aggregate(
        partial_sums_df, ["slot"], {"total": "sum(part)"}
    ).toArrow()
    totals = np.zeros(length)
    totals[totals_table["slot"].to_numpy()] = totals_table["total"].to_numpy()
    return totals
