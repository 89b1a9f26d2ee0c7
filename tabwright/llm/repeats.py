"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus (Lee et al. 2022).

A *window* is a substring of the minimum repeat length. Repeated windows are the intervals of a merged Burrows-Wheeler
transform (BWT) whose longest common prefix (LCP) reaches that length. The BWT of a whole corpus would not fit in one
task, so it is built in parts:

1. A window's *anchor* is its minimizer (smallest n-gram hash), so equal windows have equal anchors. Texts are split
   into *pieces*: runs of windows with the same anchor. A piece whose anchor occurs only once cannot contain a repeat.
2. Pieces are deduplicated, keeping a count of their copies, and partitioned by anchor.
3. Each task shards its pieces, computes each shard's BWT, merges the transforms and extracts the LCP intervals.
4. Skewed anchors with too many distinct pieces, such as those of a common line or passage, are not sent to one task.
   Their pieces are split recursively with longer, more selective n-grams, up to the full window length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tabwright.llm import batches
from tabwright.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    settle,
    text_or_empty,
    with_struct_fields,
)
from tabwright.llm.suffixes import SYMBOL_BITS, burrows_wheeler, merge_transforms
from tabwright.session import get_shuffle_partitions

MIN_REPEAT_BYTES = 400
MAX_PIECES_PER_ANCHOR = 48

_WINDOWS_PER_CHUNK = 2**16
_MAX_WINDOWS_PER_PIECE = 1024
_PIECES_PER_MERGE = 192
_SHARDS = 4
_SLACK_DIVISOR = 20

# Symbols below the separator are shard terminators. From 256 up, each block of 256 symbols is a separate byte alphabet.
_SEPARATOR = _SHARDS
_ALPHABETS = 2**SYMBOL_BITS // 256 - 1

_PIECE_SCHEMA = (
    "copies long, anchor long, digest binary, start long, size long, recurs boolean"
)
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class _TextSplitter:
    """Splits texts into pieces using n-grams that are ``slack`` bytes shorter than the window."""

    def __init__(self, window_size: int, slack: int) -> None:
        self.window, self.slack = window_size, slack
        size = _WINDOWS_PER_CHUNK + window_size
        self.powers = np.cumprod(np.full(size, batches.GOLDEN_RATIO_64))
        self.inverse_powers = np.cumprod(
            np.full(size, pow(int(batches.GOLDEN_RATIO_64), -1, 2**64), np.uint64)
        )

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        ngram_size = self.window - self.slack
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        return batches.mix_hash(
            (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size])
            * self.inverse_powers[: len(prefix_sums) - ngram_size]
        )

    def _runs(
        self, data: np.ndarray, offsets: np.ndarray, chunk_start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each run of windows in a chunk, return its start offset, its anchor and whether the anchor recurs in it."""
        hashes = self._gram_hashes(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + self.window - 1]
        )
        anchors = _sliding_minimum(hashes, self.slack + 1)
        is_run_start = batches.run_starts(anchors)
        low, high = np.searchsorted(offsets, [chunk_start, chunk_start + len(anchors)])
        is_run_start[offsets[low:high] - chunk_start] = True
        # If the anchor is unchanged after its n-gram leaves the window, the run contains that n-gram more than once.
        recurrences = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
        )
        # Only these runs can grow without bound. Splitting them loses no repeats because the parts share an anchor.
        is_run_start[
            recurrences[batches.run_starts(recurrences // _MAX_WINDOWS_PER_PIECE)] + 1
        ] = True
        starts = np.flatnonzero(is_run_start)
        recurs = np.zeros(len(starts), bool)
        recurs[np.searchsorted(starts, recurrences, "right") - 1] = True
        return starts + chunk_start, anchors[starts].view(np.int64), recurs

    def pieces(self, texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = batches.flatten_texts(texts["data"])
        n_windows = len(data) - self.window + 1
        if n_windows <= 0:
            return
        chunks = [
            self._runs(data, offsets, chunk_start)
            for chunk_start in range(0, n_windows, _WINDOWS_PER_CHUNK)
        ]
        starts, anchors, recurs = map(np.concatenate, zip(*chunks))
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], n_windows) + self.window - 1,
            offsets[text_indices + 1],
        )
        has_full_window = ends - starts >= self.window
        starts, ends, text_indices = (
            starts[has_full_window],
            ends[has_full_window],
            text_indices[has_full_window],
        )
        view = memoryview(data)
        digests = [
            hashlib.sha256(view[start:end]).digest()[:16]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "owner": texts["owner"].take(text_indices),
                "copies": texts["copies"].take(text_indices),
                "anchor": anchors[has_full_window],
                "digest": pa.array(digests, pa.binary()),
                "start": starts - offsets[text_indices],
                "size": ends - starts,
                "recurs": recurs[has_full_window],
            }
        )


def _split_texts(texts: DataFrame, window_size: int, slack: int) -> DataFrame:
    def split_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _TextSplitter(window_size, slack)
        for batch in rows:
            for row_slice in batches.text_slices(batch["data"]):
                yield from splitter.pieces(batch[row_slice])

    return texts.mapInArrow(
        split_partition,
        StructType([texts.schema["owner"], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def _find_repeats_in_batch(pieces: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the spans of each piece covered by windows whose LCP interval has more than one occurrence."""
    data, offsets = batches.flatten_texts(pieces["data"])
    # Pieces with different anchors share no window. Encoding them in different alphabets separates them in the first round.
    alphabet_ids = (
        np.cumsum(batches.run_starts(pieces["anchor"].to_numpy())) % _ALPHABETS + 1
    )
    symbols = np.insert(
        data + np.repeat(256 * alphabet_ids.astype(np.uint16), np.diff(offsets)),
        offsets[1:],
        _SEPARATOR,
    )
    offsets = offsets + np.arange(len(offsets))
    piece_indices = batches.parent_indices(np.diff(offsets))

    # Adjacent pieces are similar. Round-robin sharding keeps each shard fast to sort and defers their repeats to the merge.
    shard_ids = np.repeat(np.arange(len(pieces)) % _SHARDS, np.diff(offsets))
    transforms, positions = [], []
    for shard_id in range(min(_SHARDS, len(pieces))):
        shard_positions = np.flatnonzero(shard_ids == shard_id)
        symbols[shard_positions[-1]] = shard_id
        transform = burrows_wheeler(symbols[shard_positions])
        transforms.append(transform.preceding)
        positions.append(shard_positions[transform.positions])
    interleave, lcp = merge_transforms(transforms, window_size)

    suffixes = np.concatenate(positions)[interleave]
    interval_ids = np.cumsum(lcp < window_size) - 1
    occurrences = np.bincount(
        interval_ids, pieces["copies"].to_numpy()[piece_indices[suffixes]]
    )
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffixes] = occurrences[interval_ids] > 1
    is_repeated[
        batches.concat_ranges(
            offsets[1:] - window_size, np.full(len(pieces), window_size)
        )
    ] = False
    starts, stops = batches.find_true_runs(is_repeated)
    piece_offsets = offsets[piece_indices[starts]]
    spans = {
        "start": starts - piece_offsets,
        "end": stops - piece_offsets + window_size - 1,
    }
    return pa.record_batch(
        {"owner": pieces["owner"].take(piece_indices[starts]), **spans}
    )


def _find_repeats_in_pieces(pieces: DataFrame, window_size: int) -> DataFrame:
    def find_repeats_in_partition(
        rows: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeats_in_batch(group, window_size)
            for group in batches.rebatch_by_key(rows, "anchor", _PIECES_PER_MERGE)
        )

    partitioned = pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        find_repeats_in_partition, "owner binary, start long, end long"
    )


def _extract_piece_bytes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for row_slice in batches.text_slices(batch["data"]):
            data, offsets = batches.flatten_texts(batch["data"][row_slice])
            piece_metadata = pa.RecordBatch.from_struct_array(
                batch["wanted"][row_slice].flatten()
            )
            starts = (
                np.repeat(offsets[:-1], batch["wanted"][row_slice].value_lengths())
                + piece_metadata["start"].to_numpy()
            )
            byte_ranges = zip(
                starts.tolist(), piece_metadata["size"].to_numpy().tolist()
            )
            pieces = pa.array(
                [data[start : start + size].tobytes() for start, size in byte_ranges],
                pa.binary(),
            )
            yield piece_metadata.drop_columns(["start", "size"]).append_column(
                "data", pieces
            )


def _deduplicate_pieces(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct piece with its bytes. Its digest becomes its ``owner``, so it can be processed as a text."""
    first_occurrence = F.min(
        struct("owner", "start", "size", "anchor", "variants")
    ).alias("first")
    distinct_pieces = candidates.groupBy("digest").agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    piece_metadata = struct(
        "anchor", "variants", col("digest").alias("owner"), "copies", "start", "size"
    )
    pieces_by_text = (
        distinct_pieces.select("*", "first.*")
        .groupBy("owner")
        .agg(collect_list(piece_metadata).alias("wanted"))
    )
    source_texts = (
        texts.select("owner", "data")
        .join(pieces_by_text, "owner")
        .dropDuplicates(["owner"])
        .drop("owner")
    )
    return source_texts.mapInArrow(
        _extract_piece_bytes,
        "anchor long, variants long, owner binary, copies long, data binary",
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each piece's overlapping spans before they are joined back to all of its copies."""
    owner_window = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = count_if("opens").over(owner_window)
    with_run_ids = spans.withColumn("opens", col("start") > prev_max_end).withColumn(
        "run", run_id
    )
    return (
        with_run_ids.groupBy("owner", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, slack: int, max_pieces: int
) -> DataFrame:
    """Find repeats in (owner, copies, data) texts and return them as (owner, start, end) spans, which may overlap."""
    pieces = settle(_split_texts(texts, window_size, slack))
    is_shared = (F.sum("copies") > 1) | bool_or("recurs")
    anchors = pieces.groupBy("anchor").agg(
        is_shared.alias("shared"), count_distinct("digest").alias("variants")
    )
    candidates = settle(
        pieces.join(settle(anchors.filter("shared").drop("shared")), "anchor")
    )
    distinct_pieces = settle(_deduplicate_pieces(candidates, texts))
    is_skewed = (col("variants") > max_pieces) & lit(slack > 0)
    piece_spans = _find_repeats_in_pieces(
        distinct_pieces.filter(~is_skewed).drop("variants"), window_size
    )
    skewed_pieces = distinct_pieces.filter(is_skewed).select("owner", "copies", "data")
    if not skewed_pieces.isEmpty():
        piece_spans = piece_spans.unionByName(
            _merge_overlapping_spans(
                _find_repeated_spans(
                    skewed_pieces, window_size, slack // _SLACK_DIVISOR, max_pieces
                )
            )
        )
    piece_offsets = candidates.select("owner", "digest", col("start").alias("base"))
    spans = piece_offsets.join(
        piece_spans.withColumnRenamed("owner", "digest"), "digest"
    )
    return spans.select(
        "owner",
        *(
            (col("base") + col(endpoint)).alias(endpoint)
            for endpoint in ("start", "end")
        ),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    flat_spans = list(
        zip(*(field.to_numpy().tolist() for field in spans.flatten().flatten()))
    )
    offsets = batches.sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    removed_spans, cleaned_texts = [], []
    for text, low, high in zip(texts.to_pylist(), offsets, offsets[1:]):
        merged_spans = batches.merge_spans(flat_spans[low:high])
        boundaries = [
            0,
            *(endpoint for span in merged_spans for endpoint in span),
            len(text),
        ]
        removed_spans.append(merged_spans)
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return pa.StructArray.from_arrays(
        [
            pa.array(removed_spans, _ARROW_SPANS_TYPE),
            pa.array(cleaned_texts, pa.binary()),
        ],
        ["removed", "kept"],
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_pieces_per_anchor: int = MAX_PIECES_PER_ANCHOR,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Adds ``removed``, the maximal (start, exclusive end) spans of those bytes, and ``kept``, the remaining bytes. Span
    boundaries may split a multibyte character. All occurrences are removed, including the first. They may overlap or
    be in the same document, but never cross document boundaries. Duplicate rows count as repeats; null, empty and
    short texts are unaffected. ``max_pieces_per_anchor`` limits memory use per task and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    data = text_or_empty().cast("binary")
    texts = docs.select(
        row_key().alias("owner"),
        lit(1).cast("long").alias("copies"),
        data.alias("data"),
    )
    spans = _find_repeated_spans(
        texts, min_bytes, min_bytes * 3 // 4, max_pieces_per_anchor
    )
    spans_agg = collect_set(struct("start", "end")).alias("removed")
    docs_with_spans = join_on_row_key(
        docs, settle(spans.groupBy(col("owner").alias(ROW_KEY)).agg(spans_agg))
    )
    return_type = "struct<removed: array<struct<start: long, end: long>>, kept: binary>"
    return with_struct_fields(
        docs_with_spans,
        batches.map_texts(_remove_spans, return_type, data, col("removed")),
    )
