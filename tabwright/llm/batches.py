"""Shared executor-side helpers for processing Arrow strings as NumPy bytes in memory-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPACE = 0x20
CHUNK_BYTES = 2**20

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Added to each row's text size so that chunks of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 256


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices totalling about ``limit``; any excess is less than the slice's last item."""
    offsets = np.cumsum(sizes) - sizes
    split_points = np.flatnonzero(np.diff(offsets // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES, limit
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def map_texts(
    function: Callable[..., pa.Array],
    return_type: str,
    texts: Column,
    *extra_columns: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF to chunks of ``texts`` and any extra columns. Texts must be non-null."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = []
        for chunk in text_slices(columns[0], chunk_bytes):
            results.append(function(*(column[chunk] for column in columns)))
            release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)(texts, *extra_columns)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key into batches of about ``limit`` rows without splitting any group."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        bounds = np.append(np.flatnonzero(run_starts(rows[key].to_numpy())), len(rows))
        *complete, last = (
            rows[bounds[chunk.start] : bounds[chunk.stop]]
            for chunk in slice_by_size(np.diff(bounds), limit)
        )
        yield from complete
        pending = [last]
    yield from pending


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each one."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of :func:`flatten_texts`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.empty(len(values), bool)
    is_start[:1] = True
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent (start, exclusive end) spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that the high bits depend on every input bit."""
    return (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table for :func:`split_words` that lowercases A-Z and maps separators to spaces."""
    separator_bytes = bytes(separators)
    return bytes.maketrans(separator_bytes, b" " * len(separator_bytes)).lower()


class Words(NamedTuple):
    """A batch of texts split into words. Word i is ``data[starts[i]:starts[i + 1]]``, including one trailing space.

    Text t contains the words from ``firsts[t]`` up to but not including ``firsts[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    firsts: np.ndarray

    def phrases(self, start: np.ndarray, stop: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined words for each ``[start, stop)`` range of word indices."""
        return map(
            self.data.__getitem__,
            map(slice, self.starts[start].tolist(), (self.starts[stop] - 1).tolist()),
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    space, empty = pa.array([b" ", b""], pa.large_binary())
    padded, offsets = flatten_texts(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), space, empty)
    )
    normalized = np.frombuffer(padded.tobytes().translate(translation_table), np.uint8)
    keep_mask = normalized != SPACE
    starts, ends = find_true_runs(keep_mask)
    keep_mask[ends] = True
    return Words(
        normalized[keep_mask].tobytes(),
        sizes_to_offsets(ends - starts + 1),
        np.searchsorted(starts, offsets),
    )
