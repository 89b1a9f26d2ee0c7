"""Detect benchmark passages in a corpus with a single scan and no shuffle.

The search index is sent to every task, so its size is capped. Larger benchmarks are searched in multiple passes, each
merging its matches with those of the previous pass.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from tabwright.llm import batches
from tabwright.llm.corpus import settle, text_or_empty, with_struct_fields
from tabwright.llm.wu_manber import Matcher, word_symbols

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_PASS = 2**23

_TRANSLATION_TABLE = batches.build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)
_ITEM_OVERHEAD_BYTES = 64
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCH_RESULT_TYPE = (
    f"struct<n_words: long, hits: {_SPANS_TYPE}, item_ids: array<string>>"
)
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class _BenchmarkIndex:
    """An index of benchmark n-grams, with one matcher per n-gram length.

    ``holders[i]`` lists the items containing the pattern that starts at benchmark word i.
    """

    matchers: list[Matcher]
    holders: pa.ListArray
    item_ids: pa.Array

    @classmethod
    def build(cls, items: pa.Table, ngram_size: int) -> _BenchmarkIndex:
        words = batches.split_words(items["text"].combine_chunks(), _TRANSLATION_TABLE)
        word_counts = np.diff(words.firsts)
        ngram_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
        item_indices, starts = batches.parent_indices(
            ngram_counts
        ), batches.concat_ranges(words.firsts[:-1], ngram_counts)
        lengths = np.minimum(word_counts, ngram_size)[item_indices]
        # Deduplicate n-grams into patterns, each identified by the position of its first occurrence.
        ngrams = pa.array(
            words.phrases(starts, starts + lengths), pa.large_binary(), size=len(starts)
        )
        codes = ngrams.dictionary_encode().indices.to_numpy()
        _, unique_indices, inverse = np.unique(
            codes, return_index=True, return_inverse=True
        )
        pattern_ids = starts[unique_indices][inverse]
        offsets = batches.sizes_to_offsets(
            np.bincount(pattern_ids, minlength=len(words.starts))
        )
        postings = pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            item_indices[np.argsort(pattern_ids)].astype(np.int32),
        )
        starts, lengths = starts[unique_indices], lengths[unique_indices]
        matchers = [
            Matcher.build(words, starts[lengths == length], length)
            for length in set(lengths.tolist())
        ]
        return cls(matchers, postings, items["item_id"].combine_chunks())

    def search(
        self, texts: pa.Array, previous_hits: pa.Array, previous_item_ids: pa.Array
    ) -> pa.Array:
        words = batches.split_words(texts, _TRANSLATION_TABLE)
        symbols = word_symbols(words)
        hits = [
            [(span["start"], span["end"]) for span in spans]
            for spans in previous_hits.to_pylist()
        ]
        item_ids = previous_item_ids.to_pylist()
        patterns_by_doc = defaultdict(set)
        for matcher in self.matchers:
            positions, pattern_ids = matcher.search(words, symbols)
            doc_indices = np.searchsorted(words.firsts, positions, "right") - 1
            for doc_index, start, pattern_id in zip(
                doc_indices.tolist(),
                (positions - words.firsts[doc_indices]).tolist(),
                pattern_ids.tolist(),
            ):
                hits[doc_index].append((start, start + matcher.length))
                patterns_by_doc[doc_index].add(pattern_id)
        for doc_index, pattern_ids in patterns_by_doc.items():
            matched_item_ids = self.item_ids.take(
                self.holders.take(list(pattern_ids)).flatten().unique()
            )
            item_ids[doc_index] = sorted(
                {*item_ids[doc_index], *matched_item_ids.drop_null().to_pylist()}
            )
            hits[doc_index] = batches.merge_spans(hits[doc_index])
        columns = (
            np.diff(words.firsts),
            pa.array(hits, _ARROW_SPANS_TYPE),
            pa.array(item_ids, pa.list_(pa.string())),
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "hits", "item_ids"])


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Find all word n-grams that the documents share with the benchmark's (item_id, text) rows.

    Items shorter than ``ngram_size`` words must match in full. A word is a run of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased.

    Adds ``n_words``, ``hits`` (merged (start, exclusive end) spans of matched words) and ``item_ids`` (distinct ids of
    the matched items, as sorted strings). Null and empty texts never match. Items with a null id contribute to ``hits``
    but not ``item_ids``, and items that share an id are reported once.
    """
    if ngram_size < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    n_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    n_passes = math.ceil(n_bytes / bytes_per_pass)
    annotated = docs.withColumns(
        {"hits": array().cast(_SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for pass_index in range(n_passes):
        pass_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_passes)) == pass_index
        )
        index = _BenchmarkIndex.build(pass_items.toArrow(), ngram_size)
        matches = batches.map_texts(
            index.search,
            _MATCH_RESULT_TYPE,
            text_or_empty(),
            col("hits"),
            col("item_ids"),
        )
        annotated = with_struct_fields(
            settle(annotated) if pass_index else annotated, matches
        )
    return annotated


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_passages` and return the rest unchanged."""
    packed = docs.select(struct("*").alias("row"), "text")
    return (
        find_benchmark_passages(packed, benchmark, ngram_size)
        .filter(size("hits") == 0)
        .select("row.*")
    )
