"""Tokenization and extraction of word and character n-gram features for a recurrent network."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm import batches

UNKNOWN = 0

_PREFIXES = range(2, 10)
_SUFFIXES = range(3, 7)
_ANYWHERE = range(2, 7)
_FOLDING = batches.build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)
_WIDE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_POSITIVES_PER_COMMON_WORD = 40
_MAX_INFORMATIVE_PER_COLUMN = 4096
_MAX_VOTES_PER_TEXT = 4
_MIN_POSITIVE_TEXTS = 2
_VOTES_PER_CHUNK = 2**20


class Tokens(NamedTuple):
    """Texts as a flat array of indices into the distinct ``words``. Text t is ``numbers[firsts[t]:firsts[t + 1]]``."""

    words: pa.Array
    numbers: np.ndarray
    firsts: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    chunks, word_counts = [], []
    for text_slice in batches.text_slices(texts):
        words = batches.split_words(
            pc.replace_substring_regex(texts[text_slice], _WIDE_PUNCTUATION, " "),
            _FOLDING,
        )
        chunks.append(
            batches.binary_array(words.data, words.starts).dictionary_encode()
        )
        word_counts.append(np.diff(words.firsts))
    encoded = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        batches.sizes_to_offsets(np.concatenate(word_counts)),
    )


def _additive_hashes(values: np.ndarray) -> np.ndarray:
    """Return hashes that can be summed into an order-independent hash of a set of values."""
    return batches.mix_hash(
        batches.mix_hash(batches.mix_hash(values.astype(np.uint64)))
    )


def feature_hashes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (sorted word IDs, hashes) for each feature column. A word may have zero or more hashes per column.

    The first column is the whole lowercased word, followed by one per prefix length, suffix length and n-gram length.
    """
    lowercased = str(batches.flatten_texts(words)[0], "utf-8", "replace").lower()
    code_points = np.frombuffer(lowercased.encode("utf-32-le"), "<u4")
    is_word_char = code_points != batches.SPACE
    starts, ends = batches.find_true_runs(is_word_char)
    sizes = ends - starts
    word_ids = np.arange(len(sizes))
    parent_ids = batches.parent_indices(sizes)
    positions = np.flatnonzero(is_word_char)

    def hash_ngrams(
        ids: np.ndarray, cursors: np.ndarray, direction: int, lengths: range
    ) -> Iterator[tuple]:
        hashes = np.ones(len(ids), np.uint64)
        for length in range(1, lengths.stop):
            in_word = is_word_char[cursors]
            ids, cursors = ids[in_word], cursors[in_word]
            hashes = batches.mix_hash(hashes[in_word] + code_points[cursors])
            cursors += direction
            if length in lengths:
                yield ids, hashes

    char_hashes = _additive_hashes(
        (positions - starts[parent_ids]) << 32 | code_points[positions]
    )
    yield word_ids, np.add.reduceat(char_hashes, batches.sizes_to_offsets(sizes)[:-1])
    yield from hash_ngrams(word_ids, starts, 1, _PREFIXES)
    yield from hash_ngrams(word_ids, ends - 1, -1, _SUFFIXES)
    yield from hash_ngrams(parent_ids, positions, 1, _ANYWHERE)


def _count_votes(
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    labels: np.ndarray,
    feature_ids: np.ndarray,
    feature_counts: np.ndarray,
) -> np.ndarray:
    """Count votes, positive votes and positive texts per feature, from (text, word) pairs sorted by text."""
    n_features = feature_ids.max(initial=-1) + 1
    feature_offsets = batches.sizes_to_offsets(feature_counts)
    pair_offsets = np.searchsorted(text_ids, np.arange(len(labels) + 1))
    sums = np.zeros((3, n_features))
    for chunk in batches.slice_by_size(
        np.bincount(text_ids, feature_counts[word_ids], len(labels)), _VOTES_PER_CHUNK
    ):
        pair_slice = slice(pair_offsets[chunk.start], pair_offsets[chunk.stop])
        sizes = feature_counts[word_ids[pair_slice]]
        chunk_features = feature_ids[
            batches.concat_ranges(feature_offsets[word_ids[pair_slice]], sizes)
        ]
        keys, votes = np.unique(
            chunk_features * len(labels) + text_ids[pair_slice].repeat(sizes),
            return_counts=True,
        )
        np.minimum(votes, _MAX_VOTES_PER_TEXT, out=votes)
        key_features = keys // len(labels)
        is_positive = labels[keys % len(labels)]
        for total, weights in zip(sums, (votes, votes * is_positive, is_positive)):
            total += np.bincount(key_features, weights, n_features)
    return sums


def _g_statistic(positives: np.ndarray, totals: np.ndarray, prior: float) -> np.ndarray:
    """Return the one-sided G statistic for each feature's positive vote rate, or 0 if it does not exceed ``prior``."""
    rate = np.clip(positives / totals, prior, 1 - 1e-12)
    return (
        2
        * totals
        * (rate * np.log(rate / prior) + (1 - rate) * np.log((1 - rate) / (1 - prior)))
    )


class Vocabulary(NamedTuple):
    """The features that have an embedding, for each column of :func:`feature_hashes`. Feature IDs start at 1."""

    columns: list[np.ndarray]

    @classmethod
    def choose(cls, tokens: Tokens, labels: np.ndarray) -> Vocabulary:
        """Select features significantly associated with label 1, plus frequent words for context.

        The number of frequent words scales with the number of positive texts. Dropping all other features prevents
        overfitting to rare words. A text gives a feature one vote per distinct word that has it, up to a cap. A stem
        with many inflections can therefore be selected from a small sample, but no single text can make it significant.
        """
        n_words = max(len(tokens.words), 1)
        pairs = batches.distinct(
            batches.parent_indices(np.diff(tokens.firsts)) * n_words + tokens.numbers
        )
        text_ids = (pairs // n_words).astype(np.int32)
        word_ids = (pairs % n_words).astype(np.int32)
        prior = (labels[text_ids].sum() + 1) / (len(text_ids) + 2)
        columns = []
        for parent_ids, hashes in feature_hashes(tokens.words):
            features, ids = np.unique(hashes, return_inverse=True)
            parent_ids, ids = np.divmod(
                batches.distinct(parent_ids * len(features) + ids), len(features)
            )
            totals, positives, n_texts = _count_votes(
                text_ids,
                word_ids,
                labels,
                ids,
                np.bincount(parent_ids, minlength=n_words),
            )
            scores = _g_statistic(positives, totals, prior) * (
                n_texts >= _MIN_POSITIVE_TEXTS
            )
            top_ids = np.argsort(-scores, kind="stable")[:_MAX_INFORMATIVE_PER_COLUMN]
            selected_ids = top_ids[scores[top_ids] > 2 * math.log(n_words)]
            if not columns:
                frequent_ids = np.argsort(-totals, kind="stable")[
                    : labels.sum() // _POSITIVES_PER_COMMON_WORD
                ]
                selected_ids = np.union1d(selected_ids, frequent_ids)
            columns.append(features[selected_ids])
        return cls(columns)

    @property
    def size(self) -> int:
        return 1 + sum(map(len, self.columns))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the in-vocabulary features of ``words`` and the row index of each word.

        Words with identical features share a row, which is the common case. Each feature is listed once per row as
        (row index, kind, feature ID), where kind is 0 for a whole word and 1 for an n-gram.
        """
        offsets = batches.sizes_to_offsets(list(map(len, self.columns))) + 1
        matches = []
        for (word_ids, hashes), vocab_hashes, offset in zip(
            feature_hashes(words), self.columns, offsets
        ):
            indices = (
                pc.index_in(hashes, value_set=pa.array(vocab_hashes))
                .fill_null(-1)
                .to_numpy()
            )
            matches.append(
                word_ids[indices >= 0] * self.size + indices[indices >= 0] + offset
            )
        word_ids, ids = np.divmod(batches.distinct(np.concatenate(matches)), self.size)
        signatures = np.zeros(len(words), np.uint64)
        np.add.at(signatures, word_ids, _additive_hashes(ids))
        encoded = pa.array(signatures).dictionary_encode()
        rows = encoded.indices.to_numpy()
        row_to_word = np.zeros(len(encoded.dictionary), np.intp)
        row_to_word[rows] = np.arange(len(words))
        return (
            np.stack([rows[word_ids], ids >= offsets[1], ids])[
                :, row_to_word[rows[word_ids]] == word_ids
            ],
            rows,
        )
