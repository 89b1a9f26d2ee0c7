"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) bucketed by Golay-code keys.

Fingerprints are deduplicated first. Candidates that share a fuzzy key are then verified by Hamming distance within each
task, which emits a spanning forest instead of every matching pair. Skewed keys are split into blocks that are compared
pairwise, which bounds the work per task without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tabwright.llm import batches, golay
from tabwright.llm.components import connected_components
from tabwright.llm.corpus import (
    ROW_KEY,
    row_key,
    salt,
    settle,
    text_or_empty,
    with_group_aggregates,
)
from tabwright.session import get_shuffle_partitions

SHINGLE_WORDS = 4
BLOCK_SIZE = 1024

_SEED = 42
_TRANSLATION_TABLE = batches.build_translation_table(b" \t\n\v\f\r")
_ROWS_PER_SEARCH = 2**17
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = batches.split_words(texts, _TRANSLATION_TABLE)
    n_words = np.diff(words.firsts)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx = batches.parent_indices(n_shingles)
    starts = batches.concat_ranges(words.firsts[:-1], n_shingles)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.firsts[1:][text_idx])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )
    byte_planes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_idx * 256 + plane, minlength=256 * len(texts))
        for plane in byte_planes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the signed 64-bit SimHash of a text's word shingles, after lowercasing A-Z.

    A text shorter than ``shingle_words`` is one shingle. A text with no words has fingerprint 0. Tied bits resolve to 0.
    """
    return batches.map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        coalesce(text, lit("")),
    )


def _explode_fuzzy_keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        fingerprints = batch["fingerprint"].to_numpy()
        parent_idx, keys = golay.fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[parent_idx]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components of a fully compressed union-find forest along the given edges, then recompress its paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the matches in each cell, found by comparing rows at offsets 1, 2, and so on."""
    cells = np.cumsum(batches.run_starts(batch["cell"].to_numpy()))
    has_candidates = np.bincount(cells)[cells] > 1
    cells = np.append(cells[has_candidates], 0)
    fingerprints = batch["fingerprint"].to_numpy()[has_candidates]
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(fingerprints))
    for offset in count(1):
        rows = rows[cells[rows] == cells[rows + offset]]
        if not len(rows):
            break
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        roots = _union_components(roots, node_idx[matches], node_idx[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"fingerprint": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges that yield the same connected components as linking every pair within ``max_distance`` bits.

    The input's ``fingerprint`` values must be distinct.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys find every link only up to {golay.MAX_DISTANCE} bits"
        )
    # Each fingerprint explodes into about 100 rows, so Spark must not size these tasks by their input. Partition by a
    # hash, because after a distinct Spark would optimize away a repartition on the column itself.
    partitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), xxhash64("fingerprint")
    )
    keyed = partitioned.mapInArrow(_explode_fuzzy_keys, "key long, fingerprint long")
    skewed_keys = settle(
        keyed.groupBy("key")
        .agg(ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 2")
    )
    block = pmod(xxhash64("fingerprint"), col("blocks"))
    other_block = explode_outer(
        array_remove(sequence(lit(0), col("blocks") - 1), block)
    )
    block_pairs = keyed.join(skewed_keys, "key", "left").select(
        "*", block.alias("block"), other_block.alias("partner")
    )
    cell = xxhash64("key", least("block", "partner"), greatest("block", "partner"))
    cells = block_pairs.select(cell.alias("cell"), "fingerprint").repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "cell"
    )

    def verify_candidates(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_forest(batch, max_distance)
            for batch in batches.rebatch_by_key(rows, "cell", _ROWS_PER_SEARCH)
        )

    return cells.sortWithinPartitions("cell").mapInArrow(
        verify_candidates, "fingerprint long, other long"
    )


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's doc_id, fingerprint and ``leader``, the minimum row key in its connected component."""
    spark = docs.sparkSession
    salt_col = salt(spark, "doc_id").alias("share")
    fingerprints = settle(
        docs.select(
            row_key(),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
            salt_col,
        )
    )
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    partial_mins = fingerprints.groupBy("fingerprint", "share").agg(
        F.min(ROW_KEY).alias("leader")
    )
    with_roots = settle(
        partial_mins.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    component_mins = with_group_aggregates(
        with_roots, "root", salt(spark, "fingerprint", "share"), {"leader": F.min}
    )
    return fingerprints.join(component_mins, ["fingerprint", "share"]).select(
        f"{ROW_KEY}.doc_id", "fingerprint", "leader"
    )


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, fingerprint and ``component_id``, the minimum doc_id in its connected component.

    Fingerprints match if they differ in at most ``max_distance`` bits. Null and empty texts have fingerprint 0 and are
    matched like any other. Matching depends only on the text, not on doc_id. ``component_id`` is null only if every
    doc_id in the component is null.
    """
    components = _with_component_roots(docs, shingle_words, max_distance)
    return components.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, with all its columns, choosing the lowest doc_id (nulls last)."""
    canonical_keys = settle(
        _with_component_roots(docs, shingle_words, max_distance)
        .select(col("leader").alias(ROW_KEY))
        .distinct()
    )
    # The materialized key has nullable fields. Matching its exact type avoids a cast in the join and an extra shuffle.
    join_key = row_key().cast(canonical_keys.schema[ROW_KEY].dataType).alias(ROW_KEY)
    deduplicated = docs.select(join_key, struct("*").alias("row")).dropDuplicates(
        [ROW_KEY]
    )
    return deduplicated.join(canonical_keys, ROW_KEY).select("row.*")
