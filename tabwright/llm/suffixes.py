"""Suffix arrays, Burrows-Wheeler transforms (BWT) and BWT merging for a corpus partition that fits in one task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tabwright.llm.batches import sizes_to_offsets, run_starts

# Four symbols fit in one sort key.
SYMBOL_BITS = 15
_SYMBOLS_PER_KEY = 4


def sort_suffixes(
    keys: np.ndarray, depth: int, prefix_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` symbols using prefix doubling (Manber and Myers 1993).

    ``keys`` must order the suffixes by their first ``prefix_length`` symbols. Returns the suffix array and each suffix's
    rank, which is the sorted position of the first suffix with the same ``depth`` symbols. Each iteration re-sorts only
    the suffixes that are still tied.
    """
    size = len(keys)
    suffix_array = np.arange(size)
    rank = np.full(size + 1, -1)
    positions = np.arange(size)
    suffixes = np.arange(size)
    while True:
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_run_start = run_starts(keys[key_order])
        suffix_array[positions] = suffixes
        rank[suffixes] = np.maximum.accumulate(positions * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        if prefix_length >= depth or not len(tied):
            return suffix_array, rank[:-1]
        positions = positions[tied]
        suffixes = suffixes[tied]
        step = min(prefix_length, depth - prefix_length)
        keys = rank[suffixes] * (size + 1) + rank.take(suffixes + step, mode="clip")
        prefix_length += step


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix in a shard, in sorted suffix order."""

    preceding: np.ndarray
    positions: np.ndarray


def burrows_wheeler(symbols: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of ``SYMBOL_BITS``-bit symbols, which must end with a unique sentinel that sorts first."""
    padded = np.concatenate([symbols, np.zeros(_SYMBOLS_PER_KEY, np.int64)])
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= SYMBOL_BITS
        keys |= padded[offset : offset + len(symbols)]
    positions, _ = sort_suffixes(keys, len(symbols), _SYMBOLS_PER_KEY)
    return BurrowsWheelerTransform(symbols[positions - 1], positions)


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Compute the LF mapping from each BWT row to the row of the suffix that starts one symbol earlier."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return lf_mapping


def merge_transforms(
    shards: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge Burrows-Wheeler transforms by refining their interleave (Holt and McMillan 2014).

    Only the transforms are read, and each must have a distinct sentinel. Rows are numbered consecutively across shards.
    Returns the interleave, which lists the rows sorted by their first ``depth`` symbols, and the longest common prefix
    (LCP) array, which holds the prefix length each entry shares with the previous one, capped at ``depth``.

    Before iteration h, the interleave is partitioned into blocks of rows that share their first h symbols. Each
    iteration stably sorts the rows by their preceding symbol, which orders the suffixes that are one symbol longer. A
    block boundary that first appears in iteration h marks an LCP of h (Egidi and Manzini 2017). Only blocks that were
    just split can cause further splits, so all others are skipped.
    """
    bwt = np.concatenate(shards)
    shard_offsets = sizes_to_offsets([len(shard) for shard in shards])
    lf_mapping = np.concatenate(
        [_last_to_first(shard) + offset for shard, offset in zip(shards, shard_offsets)]
    )
    all_indices = np.arange(len(bwt))

    symbol_order = np.argsort(bwt, kind="stable")
    is_boundary = run_starts(bwt[symbol_order])
    interleave = lf_mapping[symbol_order]
    lcp = np.where(is_boundary, 0, depth)
    block_ids = np.empty_like(all_indices)
    block_ids[interleave] = np.maximum.accumulate(all_indices * is_boundary)

    # Most iterations process few rows, so prefer array methods, which have less call overhead than NumPy functions.
    rows = interleave.copy()
    source_blocks = block_ids.take(interleave)
    for prefix_length in range(1, depth):
        order = bwt.take(rows).argsort(kind="stable")
        target_rows = lf_mapping.take(rows.take(order))
        target_blocks = block_ids.take(target_rows)
        is_target_start = run_starts(target_blocks)
        is_source_start = run_starts(source_blocks.take(order))
        (splits,) = (is_source_start > is_target_start).nonzero()
        if not len(splits):
            break
        indices = all_indices[: len(rows)]
        block_starts = np.maximum.accumulate(indices * is_target_start)
        positions = indices - block_starts + target_blocks
        lcp[positions.take(splits)] = prefix_length

        was_split = np.zeros(len(rows), bool)
        was_split[block_starts.take(splits)] = True
        (active,) = was_split.take(block_starts).nonzero()
        rows = target_rows.take(active)
        positions = positions.take(active)
        interleave[positions] = rows
        block_ids[rows] = source_blocks = np.maximum.accumulate(
            positions * (is_target_start | is_source_start).take(active)
        )
    return interleave, lcp
