"""Score documents for toxicity with a bidirectional recurrent network over words and their character n-grams.

Each text is split into overlapping windows and takes the maximum window score, so an abusive passage is not diluted in
a long document. Labels are document-level, so training likewise backpropagates through each document's highest-scoring
window. The network is trained in NumPy on a bounded sample, and scoring takes a single scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from tabwright.functions.matrices import chunk_slices
from tabwright.llm import batches, recurrent
from tabwright.llm.corpus import settle, text_or_empty
from tabwright.llm.word_inputs import UNKNOWN, Tokens, Vocabulary, tokenize

THRESHOLD = 0.7
WINDOW_WORDS = 32
STRIDE_WORDS = 24

_WINDOWS_PER_BATCH = 1024
_SCORE_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each class is sampled up to ``documents_per_class`` texts and ``bytes_per_class`` bytes."""

    documents_per_class: int = 4000
    bytes_per_class: int = 2**23
    embedding_width: int = 8
    hidden: int = 12
    steps: int = 300
    clean_per_step: int = 48
    toxic_per_step: int = 16
    rate: float = 0.03
    decay: float = 0.01
    seed: int = 42


class _ModelInputs(NamedTuple):
    """Texts encoded as one lookup table row index per word, along with the ``features`` of those rows."""

    features: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, tokens: Tokens, vocabulary: Vocabulary) -> _ModelInputs:
        features, row_idx = vocabulary.look_up(tokens.words)
        return cls(
            features,
            row_idx[tokens.numbers],
            tokens.firsts,
            row_idx.max(initial=-1) + 1,
        )

    def windows(self, text_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build sliding windows over the selected texts, each of which must contain at least one word.

        Returns row indices of shape (steps, windows), padded with -1, and the index of each text's first window.
        """
        starts = self.firsts[text_idx]
        stops = self.firsts[text_idx + 1]
        counts = 1 + np.ceil(
            np.maximum(stops - starts - WINDOW_WORDS, 0) / STRIDE_WORDS
        ).astype(np.int64)
        positions = (
            np.repeat(starts, counts)
            + STRIDE_WORDS * batches.concat_ranges(0, counts)
            + np.arange(WINDOW_WORDS)[:, None]
        )
        rows = np.where(
            positions < np.repeat(stops, counts),
            self.rows.take(positions, mode="clip"),
            -1,
        )
        return rows, batches.sizes_to_offsets(counts)[:-1]

    def embedded(self, embedding: np.ndarray) -> np.ndarray:
        """Concatenate each row's word embedding with its summed n-gram embeddings, and append a zero row for padding."""
        row_idx, feature_types, feature_ids = self.features
        sums = [
            np.bincount(
                2 * row_idx + feature_types, values[feature_ids], 2 * (self.n_rows + 1)
            )
            for values in embedding.T
        ]
        return (
            np.stack(sums, axis=1).astype(embedding.dtype).reshape(self.n_rows + 1, -1)
        )


def _window_logits(
    weights: recurrent.Weights, table: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    window_batches = (
        windows[:, chunk]
        for chunk in chunk_slices(windows.shape[1], _WINDOWS_PER_BATCH)
    )
    return np.concatenate(
        [
            recurrent.logits(weights, table.take(rows, axis=0), rows >= 0)
            for rows in window_batches
        ]
    )


def _gradient(
    weights: recurrent.Weights,
    inputs: _ModelInputs,
    text_idx: np.ndarray,
    labels: np.ndarray,
) -> recurrent.Weights:
    """Compute the gradient of the mean log loss over the selected texts."""
    table = inputs.embedded(weights["embedding"])
    windows, window_offsets = inputs.windows(text_idx)
    logits_by_text = np.split(
        _window_logits(weights, table, windows), window_offsets[1:]
    )
    top_windows = windows[
        :, window_offsets + [logits.argmax() for logits in logits_by_text]
    ]
    mask = top_windows >= 0
    logits, backward = recurrent.logits_with_gradient(weights, table[top_windows], mask)
    gradient, d_inputs = backward((recurrent.sigmoid(logits) - labels) / len(text_idx))
    d_table = np.zeros_like(table)
    np.add.at(d_table, top_windows[mask], d_inputs[mask])
    row_idx, feature_types, feature_ids = inputs.features[
        :, d_table.any(axis=1)[inputs.features[0]]
    ]
    d_embedding = np.zeros_like(weights["embedding"])
    np.add.at(
        d_embedding,
        feature_ids,
        d_table.reshape(len(table), 2, -1)[row_idx, feature_types],
    )
    return {**gradient, "embedding": d_embedding}


def _training_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample the distinct, untruncated texts with the lowest hashes in each class.

    Selection shuffles only ids and sizes. The selected ids are then broadcast to retrieve their texts.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .filter("toxic IN (0, 1)")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "place", xxhash64("text")
    )
    labeled_sizes = texts.select(
        "doc_id", "place", octet_length("text").alias("size")
    ).join(valid_labels, "doc_id")
    grouped_by_hash = labeled_sizes.filter(
        col("size") <= config.bytes_per_class
    ).groupBy("place", "size")
    deduplicated = settle(
        grouped_by_hash.agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )
    clean, toxic = (
        deduplicated.filter(col("toxic") == label)
        .orderBy("place")
        .limit(config.documents_per_class)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("place"))
    selected = (
        clean.union(toxic)
        .withColumn("spent", cumulative_bytes)
        .filter(col("spent") <= config.bytes_per_class)
    )
    sample = (
        texts.join(broadcast(selected), ["doc_id", "place"])
        .select("place", "toxic", "text")
        .distinct()
    )
    return sample.toArrow().sort_by("place")


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: recurrent.Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on documents with a (doc_id, toxic) label of 0 or 1, independently of partitioning and row order.

        A text with both labels is treated as toxic. If either class has no words, training is skipped and the model
        predicts the smoothed fraction of toxic examples, which is 0.5 when there are no examples.
        """
        sample = _training_sample(docs, labels, config)
        return cls.fit_texts(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config
        )

    @classmethod
    def fit_texts(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        rng = np.random.default_rng(config.seed)
        tokens = tokenize(texts)
        vocabulary = Vocabulary.choose(tokens, labels)
        weights = recurrent.initial_weights(
            2 * config.embedding_width, config.hidden, rng
        )
        weights["embedding"] = rng.normal(
            0, 0.1, (vocabulary.size, config.embedding_width)
        )
        weights["embedding"][UNKNOWN] = 0
        weights = {name: value.astype(np.float32) for name, value in weights.items()}

        clean, toxic = (
            np.flatnonzero((labels == label) & (np.diff(tokens.firsts) > 0))
            for label in (0, 1)
        )
        if not (len(clean) and len(toxic)):
            weights["offset"] += math.log((len(toxic) + 1) / (len(clean) + 1))
            return cls(vocabulary, weights)
        inputs = _ModelInputs.of(tokens, vocabulary)
        optimizer = recurrent.Adam(weights, config.decay)
        for step in range(config.steps):
            class_samples = rng.choice(clean, config.clean_per_step), rng.choice(
                toxic, config.toxic_per_step
            )
            batch = np.concatenate(class_samples)
            gradient = _gradient(
                weights, inputs, batch, labels[batch].astype(np.float32)
            )
            optimizer.step(gradient, config.rate * (1 - step / config.steps))
        return cls(vocabulary, weights)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        inputs = _ModelInputs.of(tokenize(texts), self.vocabulary)
        scores = np.zeros(len(texts))
        if len(nonempty_idx := np.flatnonzero(np.diff(inputs.firsts))):
            windows, window_offsets = inputs.windows(nonempty_idx)
            logits = _window_logits(
                self.weights, inputs.embedded(self.weights["embedding"]), windows
            )
            scores[nonempty_idx] = recurrent.sigmoid(
                np.maximum.reduceat(logits, window_offsets).astype(float)
            )
        return pa.array(scores)

    def score(self, text: Column) -> Column:
        """Return a toxicity score from 0 to 1 based only on the text. Texts that are null, empty or have no words score 0."""
        return batches.map_texts(
            self.score_texts,
            "double",
            coalesce(text, lit("")),
            chunk_bytes=_SCORE_CHUNK_BYTES,
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return docs.filter(self.score(text_or_empty()) < threshold)
