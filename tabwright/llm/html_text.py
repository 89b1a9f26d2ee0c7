"""Extract the main text of web pages by detecting and removing each host's template.

A host's pages are concatenated into one stream of tags and words. In its suffix array, occurrences of long substrings
shared by many distinct pages are adjacent. Blocks covered by those substrings form the host's template and are dropped;
unique blocks are kept. Boilerplate that varies between pages, such as ads and reader comments, is detected from its
markup.

Pages are parsed before the shuffle, so only their compressed visible text is shuffled. Large hosts are hash-partitioned
into parts of bounded size. The parts only limit task size: their counts are summed, and every page is classified using
host-wide totals. Most substrings occur on a single page, so a first pass over short hashes computes upper bounds on the
counts and prunes infrequent substrings before the rest are counted exactly. The text is shuffled once; after that, only
counts and classification results are shuffled to its partitions.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, groupby, pairwise, zip_longest
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructType

from tabwright.llm import batches
from tabwright.llm.corpus import settle, text_or_empty
from tabwright.llm.html_blocks import Region, extract_text_blocks
from tabwright.llm.substring_counts import (
    MESSAGE_SCHEMA,
    Counts,
    Substrings,
    aggregate_host_counts,
)
from tabwright.llm.urls import with_host_and_path
from tabwright.session import get_shuffle_partitions

PAGES_PER_PART = 256
BYTES_PER_PART = 2**23

_FOLDING = batches.build_translation_table(b" ")
_PART = ["host", "part"]
_VERDICT = pa.schema(
    {
        "host": pa.string(),
        "page": pa.binary(),
        "folder": pa.string(),
        "kept": pa.binary(),
        "kept_of_version": pa.binary(),
        "n_marked": pa.int64(),
        "n_common": pa.int64(),
    }
)


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for classifying text as part of a host's template.

    A substring of ``min_tokens`` tags and words must occur on at least ``min_pages`` distinct pages and ``min_share``
    of the host's pages. Higher thresholds apply inside an article or main element, since a few articles may share a
    stock sentence. A block is dropped if such substrings cover ``min_cover`` of its words; otherwise it is kept intact.

    Section- or language-specific templates need not reach the host-wide share. A passage of ``passage_tokens`` tokens
    qualifies if all its substrings reach the minimum page count. That minimum doubles for each token the passage falls
    short, since short phrases recur by chance. Inside an article, frequency alone is not enough: a substring must reach
    the minimum share of the pages under one of the URL's folders, at any depth. In both cases, versions of a page
    (near-duplicates) count once. If all but ``min_own`` of a page's words, or half of those in its article or main
    element, occur on n pages, it is treated as one of n versions and the minimum page count is multiplied by n.
    """

    min_tokens: int = 5
    min_pages: int = 3
    min_share: float = 0.25
    min_pages_in_article: int = 10
    min_share_in_article: float = 0.8
    min_cover: float = 0.8
    passage_tokens: int = 10
    min_own: float = 0.2


def _pack_pages(pages: pa.Array) -> pa.Array:
    columns = (
        list(zip(*extract_text_blocks(html))) or [(), (), ()]
        for html in pages.to_pylist()
    )
    encoded = (
        json.dumps(page, ensure_ascii=False, separators=(",", ":")).encode()
        for page in columns
    )
    return pa.array(map(zlib.compress, encoded), pa.binary())


def _unpack_page(page: bytes) -> list[list]:
    """Deserialize a packed page into the regions, tags and texts of its blocks."""
    return json.loads(zlib.decompress(page))


def _assemble_main_text(rows: pa.Table, verdicts: pa.Table) -> pa.Table:
    key = itemgetter("page", "folder")
    keep_masks = {key(result): result["kept"] for result in verdicts.to_pylist()}
    texts = [
        " ".join(compress(_unpack_page(row["blocks"])[2], keep_masks[key(row)]))
        for row in rows.to_pylist()
    ]
    return rows.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


class _TokenStream:
    """Packed pages concatenated into one ``tokens`` array. Tokens are hashes, so they are consistent across parts."""

    def __init__(self, packed_pages: list[bytes]) -> None:
        pages = [list(zip(*_unpack_page(page))) for page in packed_pages]
        blocks = [block for page in pages for block in page]
        words = batches.split_words(
            pa.array([f"{tags} {text}" for _, tags, text in blocks], pa.string()),
            _FOLDING,
        )
        encoded = batches.binary_array(words.data, words.starts).dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        self.tokens = np.fromiter(hashes, np.uint64)[encoded.indices.to_numpy()]
        self.first_blocks = batches.sizes_to_offsets(list(map(len, pages)))
        self.page = batches.parent_indices(np.diff(self.first_blocks))
        self.page_sizes = np.diff(words.firsts[self.first_blocks])
        self.region = np.array([region for region, _, _ in blocks], np.int64)
        self.n_words = np.array(
            [text.count(" ") + 1 for _, _, text in blocks], np.int64
        )
        self.first_words = words.firsts[1:] - self.n_words

    def substrings(self, length: int) -> Substrings:
        return Substrings(self.tokens, self.page_sizes, length)

    def levels(
        self, own: list[dict], length: int
    ) -> Iterator[tuple[Substrings, np.ndarray, np.ndarray]]:
        """Yield, for the host and then each folder depth, the substrings salted by section, each page's section size
        (0 if it has no section), and whether each page is counted in its section."""
        empty_section = {"section": "", "n_pages": 0, "counted": False}
        for sections in zip_longest(
            *(page["sections"] for page in own), fillvalue=empty_section
        ):
            names, n_pages, counted = zip(*map(itemgetter(*empty_section), sections))
            salts = np.fromiter(
                map(xxhash.xxh3_64_intdigest, map(str.encode, names)), np.uint64
            )
            tokens = self.tokens + salts.repeat(self.page_sizes)
            yield Substrings(tokens, self.page_sizes, length), np.array(
                n_pages
            ), np.array(counted)


def count_sharing_pages(
    tokens: np.ndarray,
    page_sizes: np.ndarray,
    length: int,
    counts_by_start: np.ndarray | None = None,
) -> np.ndarray:
    """Return, for each token, the maximum page count of any substring of ``length`` tokens that covers it.

    If these pages are a subset, ``counts_by_start`` gives the overall count of the substring starting at each token.
    """
    if counts_by_start is None:
        substrings = Substrings(tokens, page_sizes, length)
        counts_by_start = substrings.by_start(substrings.count())
    max_counts = counts_by_start.copy()
    for offset in range(1, length):
        np.maximum(
            max_counts[offset:], counts_by_start[:-offset], out=max_counts[offset:]
        )
    return max_counts


def _passage_page_counts(
    counts_by_start: np.ndarray, config: TemplateConfig
) -> np.ndarray:
    """Return the maximum page count of any passage covering each token, halved per token below ``passage_tokens``."""
    rolling_mins = [counts_by_start.astype(np.float32)]
    for _ in range(config.min_tokens, config.passage_tokens):
        rolling_mins.append(np.minimum(rolling_mins[-1][:-1], rolling_mins[-1][1:]))
    max_counts, max_by_start = np.zeros((2, len(counts_by_start)), np.float32)
    for n_missing, offset in enumerate(
        reversed(range(config.min_tokens + len(rolling_mins) - 1))
    ):
        if rolling_mins:
            page_counts = rolling_mins.pop() / 2**n_missing
            np.maximum(
                max_by_start[: len(page_counts)],
                page_counts,
                out=max_by_start[: len(page_counts)],
            )
        shifted = max_counts[offset:]
        np.maximum(shifted, max_by_start[: len(shifted)], out=shifted)
    return max_counts


def _quantiles(
    values: np.ndarray, sizes: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Return the nearest-rank quantile of each contiguous group of values, or 0 for an empty group."""
    groups = np.split(values, np.cumsum(sizes)[:-1])
    ranks = np.maximum(np.ceil(probabilities * sizes).astype(np.int64) - 1, 0)
    return np.array(
        [
            np.sort(group)[rank] if len(group) else 0
            for group, rank in zip(groups, ranks)
        ]
    )


def _count_page_versions(
    stream: _TokenStream,
    passage_counts: np.ndarray,
    region: np.ndarray,
    config: TemplateConfig,
) -> np.ndarray:
    """Estimate the number of versions of each block's page from the per-word passage page counts."""
    best_region = np.full(len(stream.page_sizes), Region.BODY)
    np.maximum.at(best_region, stream.page, region)
    is_text = region == best_region[stream.page]
    sizes = np.bincount(stream.page, stream.n_words * is_text, len(best_region)).astype(
        np.int64
    )
    probabilities = np.where(best_region > Region.BODY, 0.5, config.min_own)
    return np.maximum(
        _quantiles(
            passage_counts[is_text.repeat(stream.n_words)], sizes, probabilities
        ),
        1,
    )[stream.page]


def _classify_blocks(
    stream: _TokenStream, own: list[dict], totals: Counts, config: TemplateConfig
) -> Iterator[dict]:
    """Yield each page's mask of blocks to keep, plus a fallback mask for hosts with only versions of one article."""
    if not own:
        return
    region, n_words = stream.region, stream.n_words
    word_indices = batches.concat_ranges(stream.first_words, n_words)
    block_indices = batches.parent_indices(n_words)
    in_content = region > Region.BODY
    min_pages = np.where(in_content, config.min_pages_in_article, config.min_pages)
    min_share = np.where(in_content, config.min_share_in_article, config.min_share)

    def apply_thresholds(
        counts_by_start: np.ndarray, n_pages: np.ndarray
    ) -> np.ndarray:
        counts = count_sharing_pages(
            stream.tokens, stream.page_sizes, config.min_tokens, counts_by_start
        )[word_indices]
        size = n_pages[stream.page]
        return counts * (
            counts
            >= np.where(size, np.maximum(min_pages, min_share * size), np.inf).repeat(
                n_words
            )
        )

    def meets_min_coverage(is_covered: np.ndarray) -> np.ndarray:
        return (
            np.bincount(block_indices[is_covered], minlength=len(n_words))
            >= config.min_cover * n_words
        )

    levels = (
        (ngrams.by_start(totals), n_pages)
        for ngrams, n_pages, _ in stream.levels(own, config.min_tokens)
    )
    counts_by_start, n_pages = next(levels)
    is_host_template = apply_thresholds(counts_by_start, n_pages) > 0
    passage_counts = _passage_page_counts(counts_by_start, config)[word_indices]
    n_versions = _count_page_versions(
        stream,
        passage_counts,
        np.where(meets_min_coverage(is_host_template), Region.FURNITURE, region),
        config,
    )
    section_counts = passage_counts * (region != Region.ARTICLE).repeat(n_words)
    for level in levels:
        section_counts = np.maximum(
            section_counts, apply_thresholds(*level) * in_content.repeat(n_words)
        )
    is_template = meets_min_coverage(
        is_host_template | (section_counts >= (min_pages * n_versions).repeat(n_words))
    )

    ranks_by_mask = {
        "kept": np.where(is_template, Region.FURNITURE, region),
        "kept_of_version": np.where(
            is_template & ~in_content, Region.FURNITURE, region
        ),
    }
    sizes = {
        "n_marked": n_words * in_content,
        "n_common": n_words * (in_content & is_template),
    }
    for page, (start, end) in zip(own, pairwise(stream.first_blocks)):
        result = {
            name: int(size[start:end].sum()) * page["sections"][0]["counted"]
            for name, size in sizes.items()
        }
        for name, ranks in ranks_by_mask.items():
            result[name] = (
                ranks[start:end] == ranks[start:end].max(initial=Region.BODY)
            ).tobytes()
        yield dict(result, page=page["page"], folder=page["folder"])


def _partition_pages(
    pages: DataFrame, pages_per_part: int, bytes_per_part: int, num_partitions: int
) -> DataFrame:
    """Parse the pages, then partition and sort them by host and part. ``page`` is 128 bits of the blocks' SHA-256.

    The result is cached because, unlike a stored table, a cached one keeps its partitioning. Partitions that do not fit
    in memory are reread from the shuffle files, which are the only copy on disk.
    """
    with_host = with_host_and_path(
        pages.select("page_id", "url", text_or_empty("html").alias("html"))
    )
    n_parts = ceil(
        greatest(
            count("*") / pages_per_part, F.sum(octet_length("html")) / bytes_per_part
        )
    )
    large_hosts = settle(
        with_host.groupBy("host").agg(n_parts.alias("n_parts")).where("n_parts > 1")
    )
    blocks = batches.map_texts(_pack_pages, "binary", col("html"))
    folder = regexp_replace("path", "/[^/]*+$", "")
    parsed = with_host.withColumns({"blocks": blocks, "folder": folder}).drop(
        "html", "path"
    )
    with_n_parts = parsed.join(large_hosts, "host", "left").fillna({"n_parts": 1})
    with_part = with_n_parts.withColumn(
        "part", pmod(xxhash64("page_id", "url", "blocks"), col("n_parts"))
    )
    digest = unhex(substring(sha2("blocks", 256), 1, 32))
    partitioned = with_part.repartition(num_partitions, *_PART)
    return (
        partitioned.sortWithinPartitions(*_PART)
        .withColumn("page", digest)
        .persist(StorageLevel.MEMORY_ONLY)
    )


def _select_representative_pages(
    partitioned: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Deduplicate pages within each folder and list the representatives that each part classifies.

    A page's ``sections`` are its host followed by the ancestor folders with enough pages for template detection. Only
    one of its duplicates in each section is ``counted``.
    """
    deduplicated = settle(
        partitioned.groupBy("host", "page", "folder").agg(F.min("part").alias("part"))
    )
    with_depth = deduplicated.withColumn(
        "depth", explode(sequence(lit(1), F.size(split("folder", "/"))))
    )
    members = with_depth.withColumn(
        "section", expr("substring_index(folder, '/', depth)")
    )
    first_folders = members.groupBy("host", "section", "page").agg(
        F.min("folder").alias("first")
    )
    sizes = first_folders.groupBy("host", "section").agg(count("*").alias("n_pages"))
    sizes = settle(
        sizes.where(
            (col("section") == "") | (col("n_pages") >= config.min_pages_in_article)
        )
    )
    joined = (
        members.join(first_folders, ["host", "section", "page"])
        .join(sizes, ["host", "section"])
        .repartition(*_PART)
    )
    section = struct(
        "section", "n_pages", (col("folder") == col("first")).alias("counted")
    )
    pages = joined.groupBy(*_PART, "page", "folder").agg(
        sort_array(collect_list(section)).alias("sections")
    )
    return settle(
        pages.groupBy(*_PART).agg(
            collect_list(struct("page", "folder", "sections")).alias("own")
        )
    )


def _short_hash_bits(n_parts: int) -> int:
    """Return a hash width that keeps collisions rare within a host. A collision only costs an extra exact count."""
    return 24 + n_parts.bit_length()


def _classify_pages(
    partitioned: DataFrame, config: TemplateConfig, num_partitions: int
) -> DataFrame:
    """Return one classification result for each distinct (host, page, folder)."""
    part_key = itemgetter(*_PART, "n_parts")

    def compute_upper_bounds(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for (host, part, n_parts), rows in groupby(batch.to_pylist(), part_key):
                substrings = _TokenStream(
                    list({row["blocks"] for row in rows})
                ).substrings(config.min_tokens)
                bits = _short_hash_bits(n_parts)
                yield from substrings.upper_bounds(bits).messages(
                    host, part, n_parts, bits
                ).to_batches()
            batches.release_memory()

    def load_part(
        rows: pa.Table, metadata: pa.Table
    ) -> tuple[_TokenStream, list[dict], Counts]:
        (part_info,) = metadata.to_pylist() or [{"own": [], "totals": None}]
        blocks = dict(zip(rows["page"].to_pylist(), rows["blocks"].to_pylist()))
        stream = _TokenStream([blocks[page["page"]] for page in part_info["own"]])
        return stream, part_info["own"], Counts.unpack(part_info["totals"] or [])

    def count_candidates(rows: pa.Table, metadata: pa.Table) -> pa.Table:
        host, part, n_parts = part_key(rows[:1].to_pylist()[0])
        stream, representatives, bounds = load_part(rows, metadata)
        is_candidate = (
            bounds.of(
                stream.substrings(config.min_tokens).hashes
                >> (64 - _short_hash_bits(n_parts))
            )
            > 0
        )
        levels = stream.levels(representatives, config.min_tokens)
        counts = [
            ngrams.count(is_candidate & (n_pages > 0)[ngrams.pages], counted)
            for ngrams, n_pages, counted in levels
        ]
        return pa.concat_tables(
            level.messages(host, part, n_parts) for level in counts or [Counts()]
        )

    def classify_part(rows: pa.Table, metadata: pa.Table) -> pa.Table:
        host = rows["host"][0].as_py()
        return pa.Table.from_pylist(
            [
                dict(row, host=host)
                for row in _classify_blocks(*load_part(rows, metadata), config)
            ],
            _VERDICT,
        )

    representatives = _select_representative_pages(partitioned, config).repartition(
        num_partitions, *_PART
    )
    parts = partitioned.drop("page_id", "url", "folder").groupBy(*_PART)

    def aggregate_counts(messages: DataFrame) -> GroupedData:
        totals = aggregate_host_counts(
            messages, min(config.min_pages, config.min_pages_in_article), num_partitions
        )
        return representatives.join(totals.hint("merge"), _PART, "left").groupBy(*_PART)

    bounds = aggregate_counts(
        partitioned.select(*_PART, "n_parts", "blocks").mapInArrow(
            compute_upper_bounds, MESSAGE_SCHEMA
        )
    )
    totals = aggregate_counts(
        parts.cogroup(bounds).applyInArrow(count_candidates, MESSAGE_SCHEMA)
    )
    return settle(
        parts.cogroup(totals).applyInArrow(classify_part, from_arrow_schema(_VERDICT))
    )


def extract_main_text(
    pages: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    pages_per_part: int = PAGES_PER_PART,
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Return page_id, url and ``text`` for each row, where ``text`` joins the kept blocks with spaces in page order.

    If a page has an article element, or failing that a main element, only the blocks inside it are used. Null or empty
    HTML and template-only pages produce empty text. Pages with identical blocks, including duplicate rows, count as one
    page, so duplicates never turn an article into a template. Pages without a host are grouped under the empty host.
    Part sizes do not affect the result. The result reads the parsed pages from the session cache, which can be freed
    with ``spark.catalog.clearCache()`` once the result is written.
    """
    num_partitions = max(
        get_shuffle_partitions(pages.sparkSession), pages.rdd.getNumPartitions()
    )
    partitioned = _partition_pages(
        pages, pages_per_part, bytes_per_part, num_partitions
    )
    classified = _classify_pages(partitioned, config, num_partitions)
    # Articles that have most of their words in common are versions of one article, not a template.
    hosts = classified.groupBy("host").agg(
        (2 * F.sum("n_common") > F.sum("n_marked")).alias("versions")
    )
    keep_mask = when(col("versions"), col("kept_of_version")).otherwise(col("kept"))
    masks = classified.join(hosts, "host").select(
        "host", "page", "folder", keep_mask.alias("kept")
    )
    part_masks = settle(
        partitioned.select(*_PART, "page", "folder")
        .distinct()
        .join(masks, ["host", "page", "folder"])
    )
    schema = StructType([partitioned.schema["page_id"], partitioned.schema["url"]]).add(
        "text", StringType()
    )
    return (
        partitioned.groupBy(*_PART)
        .cogroup(part_masks.groupBy(*_PART))
        .applyInArrow(_assemble_main_text, schema)
    )
