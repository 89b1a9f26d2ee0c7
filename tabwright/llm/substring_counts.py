"""Count how many of a host's pages contain each substring when the host is split into parts across tasks.

Each part emits its partial counts by hash range. One task sums each range, and each total is routed back only to the
parts that contain the substring.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.llm import batches
from tabwright.llm.corpus import settle
from tabwright.llm.suffixes import sort_suffixes

_PARTS_PER_RANGE = 4
_PACKED_COUNTS_TYPE = pa.struct(
    {"size": pa.int64(), "gaps": pa.binary(), "pages": pa.binary()}
)
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "part": pa.int64(),
        "range": pa.int64(),
        "counts": _PACKED_COUNTS_TYPE,
    }
)

MESSAGE_SCHEMA = from_arrow_schema(_ARROW_MESSAGE_SCHEMA)


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Serialize values as byte planes (all first bytes, then all second bytes, etc.) for better shuffle compression."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    return downcast.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_byte_planes(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(-1, size)
    return np.stack(planes, axis=1).view(f"u{len(planes)}").ravel()


class Counts(NamedTuple):
    """Substring hashes and their page counts."""

    hashes: np.ndarray = np.empty(0, np.uint64)
    pages: np.ndarray = np.empty(0, np.int64)

    @classmethod
    def unpack(cls, packed: Iterable[Mapping]) -> Counts:
        chunks = [cls()]
        for chunk in packed:
            deltas, page_counts = (
                _from_byte_planes(chunk[name], chunk["size"])
                for name in ("gaps", "pages")
            )
            chunks.append(
                cls(deltas.cumsum(dtype=np.uint64), page_counts.astype(np.int64))
            )
        return cls(*map(np.concatenate, zip(*chunks)))

    def pack(self, selection: slice | np.ndarray) -> dict:
        """Serialize entries with delta-encoded hashes. The selection must be non-empty and in ascending hash order."""
        deltas = np.diff(self.hashes[selection], prepend=np.uint64(0))
        return {
            "size": len(deltas),
            "gaps": _to_byte_planes(deltas),
            "pages": _to_byte_planes(self.pages[selection]),
        }

    def messages(self, host: str, part: int, n_parts: int, bits: int = 64) -> pa.Table:
        """Build one row per hash range for :func:`aggregate_host_counts`. Hashes must be sorted and ``bits`` wide."""
        ranges = (self.hashes >> (bits - 24)) * math.ceil(
            n_parts / _PARTS_PER_RANGE
        ) >> 24
        rows = [
            {
                "host": host,
                "part": part,
                "range": int(ranges[start]),
                "counts": self.pack(slice(start, end)),
            }
            for start, end in pairwise(
                [*np.flatnonzero(batches.run_starts(ranges)), len(ranges)]
            )
        ]
        return pa.Table.from_pylist(rows, _ARROW_MESSAGE_SCHEMA)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the page count for each hash, defaulting to 0."""
        indices = (
            pc.index_in(hashes, value_set=pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(self.pages, 0)[indices]


class Substrings:
    """The ``starts``, ``pages`` and ``hashes`` of all ``length``-token substrings within concatenated pages."""

    def __init__(self, tokens: np.ndarray, page_sizes: np.ndarray, length: int) -> None:
        self._tokens = tokens.astype(np.uint64, copy=False)
        self._length = length
        self._n_pages = len(page_sizes)
        page_idx = batches.parent_indices(page_sizes)
        self.starts = np.flatnonzero(
            np.arange(len(tokens)) + length <= np.cumsum(page_sizes)[page_idx]
        )
        self.pages = page_idx[self.starts]
        hashes = np.zeros(max(len(tokens) - length + 1, 0), np.uint64)
        for offset in range(length):
            hashes = batches.mix_hash(
                hashes + self._tokens[offset : offset + len(hashes)]
            )
        self.hashes = hashes[self.starts]

    def upper_bounds(self, bits: int) -> Counts:
        """Count distinct pages by the leading ``bits`` of each hash. Prefix collisions can only increase a count."""
        page_bits = self._n_pages.bit_length()
        prefixes = (
            batches.distinct(
                self.hashes >> (64 - bits) << page_bits | self.pages.view(np.uint64)
            )
            >> page_bits
        )
        group_starts = np.flatnonzero(batches.run_starts(prefixes))
        return Counts(
            prefixes[group_starts], np.diff(group_starts, append=len(prefixes))
        )

    def count(
        self,
        selection: np.ndarray | slice = slice(None),
        page_mask: np.ndarray | None = None,
    ) -> Counts:
        """Count distinct pages in each selected substring's suffix array interval, including single-page substrings.

        Pages excluded by ``page_mask`` still have their substrings listed, but do not contribute to the counts.
        """
        starts = self.starts[selection]
        if not len(starts):
            return Counts()
        token_mask = np.zeros(len(self._tokens), bool)
        for offset in range(self._length):
            token_mask[starts + offset] = True
        _, rank = sort_suffixes(self._tokens[token_mask], self._length)
        intervals = rank[np.cumsum(token_mask)[starts] - 1]
        interval_idx, page_idx = np.divmod(
            batches.distinct(intervals * self._n_pages + self.pages[selection]),
            self._n_pages,
        )
        page_counts = np.bincount(
            interval_idx if page_mask is None else interval_idx[page_mask[page_idx]],
            minlength=len(rank),
        )
        hashes, first_idx = np.unique(self.hashes[selection], return_index=True)
        return Counts(hashes, page_counts[intervals[first_idx]])

    def by_start(self, counts: Counts) -> np.ndarray:
        """Return the page count of the substring starting at each token position, defaulting to 0."""
        page_counts = np.zeros(len(self._tokens), np.int64)
        page_counts[self.starts] = counts.of(self.hashes)
        return page_counts


def aggregate_host_counts(
    messages: DataFrame, min_pages: int, n_partitions: int
) -> DataFrame:
    """Sum partial page counts across each host and return them by host and part.

    ``totals`` holds the packed host-wide counts of the part's substrings that occur in at least ``min_pages`` pages.
    """

    def sum_counts(table: pa.Table) -> pa.Table:
        input_rows = table.to_pylist()
        counts = Counts.unpack(row["counts"] for row in input_rows)
        order = np.argsort(counts.hashes, kind="stable")
        group_starts = np.flatnonzero(batches.run_starts(counts.hashes[order]))
        counts.pages[order] = np.add.reduceat(counts.pages[order], group_starts).repeat(
            np.diff(group_starts, append=len(order))
        )
        offsets = batches.sizes_to_offsets(
            [row["counts"]["size"] for row in input_rows]
        )
        output_rows = []
        for row, (start, end) in zip(input_rows, pairwise(offsets)):
            if len(
                frequent_idx := start
                + np.flatnonzero(counts.pages[start:end] >= min_pages)
            ):
                output_rows.append({**row, "counts": counts.pack(frequent_idx)})
        return pa.Table.from_pylist(output_rows, _ARROW_MESSAGE_SCHEMA)

    totals = settle(
        messages.groupBy("host", "range").applyInArrow(sum_counts, MESSAGE_SCHEMA)
    ).repartition(n_partitions, "host", "part")
    return totals.groupBy("host", "part").agg(collect_list("counts").alias("totals"))
