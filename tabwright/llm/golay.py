"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code (Berkovich and El-Qawasmeh 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of the code's 4,096 codewords. A word's *indices* identify
the codewords within distance 4 of it, of which there are either one or six. Two words at most two bits apart share an
index: that of the codeword nearest to their midpoint.

A fingerprint is split into three segments, each zero-padded to 23 bits. If two fingerprints differ in at most four
bits, then by the pigeonhole principle some segment differs in at most two bits, and either

- one of the other two segments matches exactly, or
- both differ in one bit, so one half of each matches exactly.

A key combines an index of that segment with the exact-match bits. Keys have at least 33 bits, so about one in ten
million pairs of unrelated fingerprints collides by chance.
"""

from __future__ import annotations

from itertools import combinations, pairwise, product

import numpy as np

MAX_DISTANCE = 4
LENGTH = 23

_CHECK_BITS = 11
_INDEX_BITS = LENGTH - _CHECK_BITS
_MAX_INDICES = 6
_NONE = -1
_SEGMENT_EDGES = (0, 22, 43, 64)
_HALF_BITS = 11
_KEY_BITS = 2 * _HALF_BITS + _INDEX_BITS

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    for bit in range(LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of at most four bits."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(LENGTH), weight)
    ]
    by_syndrome = [[] for _ in range(2**_CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _syndromes(np.array(patterns))):
        by_syndrome[syndrome].append(pattern)
    return np.array([row + [_NONE] * (_MAX_INDICES - len(row)) for row in by_syndrome])


_ERROR_PATTERNS = _error_patterns()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices (data bits) of the codewords within four bits of each word, shape (n, 6), padded with -1."""
    errors = _ERROR_PATTERNS[_syndromes(words)]
    return np.where(errors == _NONE, _NONE, (words[:, None] ^ errors) >> _CHECK_BITS)


def _split_segment(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return segment >> _HALF_BITS, segment & (2**_HALF_BITS - 1)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of input positions and keys, with about 96 keys per signed 64-bit fingerprint."""
    segments = [
        (fingerprints >> low) & (2 ** (high - low) - 1)
        for low, high in pairwise(_SEGMENT_EDGES)
    ]
    key_families = []
    for i, indices in enumerate(map(nearby_indices, segments)):
        others = segments[:i] + segments[i + 1 :]
        exact_bits = [
            *others,
            *(
                left << _HALF_BITS | right
                for left, right in product(*map(_split_segment, others))
            ),
        ]
        key_families += [bits[:, None] << _INDEX_BITS | indices for bits in exact_bits]
    keys = np.hstack(
        [
            family_id << _KEY_BITS | family_keys
            for family_id, family_keys in enumerate(key_families)
        ]
    )
    return np.nonzero(keys >= 0)[0], keys[keys >= 0]
