"""Word-level multi-pattern search (Wu and Manber 1994), vectorized over cursors that each scan a segment of text."""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np

from tabwright.llm import batches
from tabwright.llm.batches import Words

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 64
_SLOTS_PER_BLOCK = 8
_MAX_TABLE_BITS = 24


def word_symbols(words: Words) -> np.ndarray:
    """Hash each word's length and first and last eight bytes into a 64-bit symbol. Collisions are possible."""
    uint64_view = np.ndarray(
        len(words.data) + 1, "<u8", words.data + bytes(8), strides=1
    )
    starts = words.starts[:-1]
    sizes = np.diff(words.starts)
    head = uint64_view[starts] << (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    tail = uint64_view[starts + np.maximum(sizes - 8, 0)] * (sizes > 8)
    return batches.mix_hash(batches.mix_hash(head) + tail + sizes.astype(np.uint64))


def _block_hashes(
    symbols: np.ndarray, starts: np.ndarray, block_size: int
) -> np.ndarray:
    hashes = symbols[starts]
    for offset in range(1, block_size):
        hashes = batches.mix_hash(hashes) + symbols[starts + offset]
    return hashes


@dataclass(frozen=True)
class Matcher:
    """Wu-Manber lookup tables for patterns of ``length`` words each.

    ``shifts`` maps the hash of a block of words to how far a window ending in that block can advance without missing a
    match. ``bucket_keys`` is sorted: the high bits hash a pattern's last block and identify its bucket, and the low
    bits hash its first block to narrow down large buckets. ``firsts`` holds each pattern's word offset in ``source``.
    """

    source: Words
    length: int
    shifts: np.ndarray
    bucket_keys: np.ndarray
    firsts: np.ndarray

    @classmethod
    def build(cls, source: Words, starts: np.ndarray, length: int) -> Matcher:
        symbols = word_symbols(source)
        block_size = min(_BLOCK_WORDS, length)
        max_offset = length - block_size
        bits = min(
            (_SLOTS_PER_BLOCK * len(starts) * (max_offset + 1)).bit_length(),
            _MAX_TABLE_BITS,
        )
        shifts = np.full(2**bits, max_offset + 1, np.min_scalar_type(max_offset + 1))
        for offset in range(max_offset + 1):
            shifts[
                _block_hashes(symbols, starts + offset, block_size)
                >> np.uint64(64 - bits)
            ] = (max_offset - offset)
        keys = cls._bucket_keys(symbols, starts, length)
        order = np.argsort(keys)
        return cls(source, length, shifts, keys[order], starts[order])

    @staticmethod
    def _bucket_keys(
        symbols: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        block_size = min(_BLOCK_WORDS, length)
        half_bits = np.uint64(32)
        suffix, prefix = (
            _block_hashes(symbols, starts + i, block_size) >> half_bits
            for i in (length - block_size, 0)
        )
        return suffix << half_bits | prefix

    def _stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate match positions that the shift table cannot rule out."""
        block_size = min(_BLOCK_WORDS, self.length)
        drop_bits = np.uint64(65 - len(self.shifts).bit_length())
        n_positions = len(symbols) - self.length + 1
        cursors = np.arange(0, n_positions, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _block_hashes(symbols, cursors + (self.length - block_size), block_size)
                >> drop_bits
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def search(
        self, words: Words, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offsets of every match in ``words`` and of its pattern in ``source``.

        Matches never cross text boundaries.
        """
        candidates = self._stops(symbols)
        candidates = candidates[
            candidates + self.length
            <= words.firsts[np.searchsorted(words.firsts, candidates, "right")]
        ]
        keys = self._bucket_keys(symbols, candidates, self.length)
        low, high = (
            np.searchsorted(self.bucket_keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(candidates, high - low)
        src_starts = self.firsts[batches.concat_ranges(low, high - low)]
        pairs = words.phrases(starts, starts + self.length), self.source.phrases(
            src_starts, src_starts + self.length
        )
        is_match = np.fromiter(map(operator.eq, *pairs), bool, len(starts))
        return starts[is_match], src_starts[is_match]
