"""Exact deduplication with an extendible hash index on shared storage (Fagin et al. 1979), using only DataFrames.

A text's *key* is the hash of its normalized bytes. The *directory* maps a key's leading bits to a bucket. A bucket
over capacity is split on the next bit, and the directory doubles when it needs more depth. Each bucket is stored as
one *page* of the index, written by the single task responsible for its key range. That task chains distinct texts with
the same key and compares their bytes, so hash collisions never merge different texts.

Splitting a bucket cannot divide a single key. A hot key that would fill much of a bucket, such as a large duplicate
group, is spread over overflow pages written by separate tasks. Only one copy of each text per page is shuffled to
merge the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    from_json,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tabwright.llm.corpus import lower_ascii, settle, text_or_empty
from tabwright.session import get_shuffle_partitions, get_work_dir
from tabwright.sources import documents

BUCKET_BYTES = 2**27
KEY_BITS = 63

# Larger tables use larger buckets. This caps the directory at 2**22 slots and bounds the size of every broadcast.
_MAX_ESTIMATED_BUCKETS = 2**20
_EXTRA_DEPTH = 2
_ENTRY_OVERHEAD_BYTES = 64
_ENTRY_SCHEMA = (
    "key long, link int, doc_id {0}, keep_id {0}, group_size long, kept boolean, text_sha256 string, content binary,"
    " page int"
)


def grow_directory(prefix_sizes: Sequence[int], capacity: int) -> list[int]:
    """Split oversized buckets until all fit, given the size in bytes of each key prefix at the maximum depth.

    Returns the bucket id for each slot. A bucket whose local depth is below the global depth spans adjacent slots.
    """
    offsets = [0, *accumulate(prefix_sizes)]
    slots = [(0, len(prefix_sizes))]
    while len(slots) < len(prefix_sizes):
        oversized = {
            (low, high)
            for low, high in slots
            if offsets[high] - offsets[low] > capacity
        }
        if not oversized:
            break
        doubled = []
        for low, high in slots:
            middle = (low + high) // 2
            doubled += (
                [(low, middle), (middle, high)]
                if (low, high) in oversized
                else [(low, high)] * 2
            )
        slots = doubled
    bucket_ids = {
        bucket: bucket_id for bucket_id, bucket in enumerate(dict.fromkeys(slots))
    }
    return [bucket_ids[bucket] for bucket in slots]


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    normalized = docs.select(
        "doc_id", lower_ascii(text_or_empty()).cast("binary").alias("content")
    )
    return normalized.withColumn(
        "key", shiftrightunsigned(xxhash64("content"), 64 - key_bits)
    )


def _key_prefix(depth: int, key_bits: int) -> Column:
    return shiftright("key", key_bits - depth).cast("int")


def _list_to_df(
    spark: SparkSession, values: Sequence[int], index_column: str, value_column: str
) -> DataFrame:
    """Convert a bounded list of integers to an (index, value) DataFrame using a single literal."""
    array_expr = from_json(lit(str(list(values))), "array<long>")
    return spark.range(1).select(
        posexplode(array_expr).alias(index_column, value_column)
    )


def _build_index_entries(routed: DataFrame, n_pages: int) -> DataFrame:
    """Sort each page in its own task, number the distinct texts in each collision chain, and store each text once."""
    chain_window = Window.partitionBy("page", "key").orderBy("content")
    group_window = Window.partitionBy("page", "key", "content").orderBy(desc("doc_id"))
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grouped = routed.repartitionById(n_pages, "page").withColumns(
        {
            "keep_id": F.max("doc_id").over(full_group_window),
            "group_size": count("*").over(full_group_window),
            "kept": row_number().over(group_window) == 1,
        }
    )
    chained = grouped.withColumn("link", dense_rank().over(chain_window))
    content_if_kept = when(col("kept"), col("content"))
    return chained.withColumns(
        {"text_sha256": sha2("content", 256), "content": content_if_kept}
    )


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index stored in ``folder``. Pages numbered ``n_buckets`` and above are overflow pages."""

    spark: SparkSession
    folder: str
    key_bits: int
    depth: int
    n_buckets: int
    id_type: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> HashIndex:
        return cls(spark, folder, **documents.read_json(spark, f"{folder}/index.json"))

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> HashIndex:
        """Build an index of all rows in a new ``folder``. It cannot be opened until the build completes.

        Buckets are made smaller than ``bucket_bytes`` when needed to use the session's full parallelism. Neither bucket
        size nor ``key_bits`` affects the duplicate groups.
        """
        spark = docs.sparkSession
        keyed = _with_hash_key(docs, key_bits)
        key_sizes = settle(
            keyed.groupBy("key").agg(
                F.sum(length("content") + lit(_ENTRY_OVERHEAD_BYTES)).alias("load")
            )
        )
        total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 1
        capacity = math.ceil(
            max(
                min(bucket_bytes, total_bytes / get_shuffle_partitions(spark)),
                total_bytes / _MAX_ESTIMATED_BUCKETS,
            )
        )
        is_hot = col("load") > capacity / 2

        max_depth = min(
            math.ceil(math.log2(total_bytes / capacity)) + _EXTRA_DEPTH, key_bits
        )
        prefix_sizes = dict(
            key_sizes.filter(~is_hot)
            .groupBy(_key_prefix(max_depth, key_bits))
            .agg(F.sum("load"))
            .collect()
        )
        slots = grow_directory(
            [prefix_sizes.get(prefix, 0) for prefix in range(2**max_depth)], capacity
        )
        depth = len(slots).bit_length() - 1
        n_buckets = slots[-1] + 1
        directory = _list_to_df(spark, slots, "slot", "bucket")
        directory.write.parquet(f"{folder}/directory")

        # Each hot key fills over half a bucket, so there are fewer hot keys than the directory's maximum slot count.
        hot_keys = key_sizes.filter(is_hot).select(
            "key", ceil(col("load") / capacity).alias("pages")
        )
        hot_keys = settle(
            hot_keys.withColumn(
                "end", n_buckets + F.sum("pages").over(Window.orderBy("key"))
            )
        )
        n_pages = hot_keys.agg(F.max("end")).first()[0] or n_buckets
        overflow_page = col("end") - 1 - pmod(xxhash64("doc_id"), col("pages"))
        with_slot = keyed.withColumn("slot", _key_prefix(depth, key_bits))
        joined = with_slot.join(broadcast(directory), "slot", "left").join(
            broadcast(hot_keys), "key", "left"
        )
        routed = joined.select(
            *keyed.columns, coalesce(overflow_page, "bucket").cast("int").alias("page")
        )
        _build_index_entries(routed, n_pages).write.partitionBy("page").parquet(
            f"{folder}/pages"
        )

        metadata = {
            "key_bits": key_bits,
            "depth": depth,
            "n_buckets": n_buckets,
            "id_type": keyed.dtypes[0][1],
        }
        documents.write_json(spark, f"{folder}/index.json", metadata)
        return cls(spark, folder, **metadata)

    def entries(self) -> DataFrame:
        """Read one entry per indexed row. ``link`` is the text's position in its key's collision chain on that page."""
        return self.spark.read.schema(_ENTRY_SCHEMA.format(self.id_type)).parquet(
            f"{self.folder}/pages"
        )

    def _overflow_totals(self) -> DataFrame:
        """Aggregate each text's ``keep_id`` and ``group_size`` across the overflow pages."""
        window = Window.partitionBy("key", "content")
        totals = F.max("keep_id").over(window).alias("all_keep_id"), F.sum(
            "group_size"
        ).over(window).alias("all_size")
        representatives = self.entries().filter(
            (col("page") >= self.n_buckets) & col("kept")
        )
        return settle(representatives.select("page", "key", "link", *totals))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed row."""
        entries = self.entries().join(
            self._overflow_totals(), ["page", "key", "link"], "left"
        )
        keep_id = coalesce("all_keep_id", "keep_id")
        return entries.select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("all_size", "group_size").alias("group_size"),
            (col("kept") & col("doc_id").eqNullSafe(keep_id)).alias("kept"),
            "text_sha256",
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``known`` flag indicating whether its text is in the index.

        Only the matching buckets and the overflow pages are read.
        """
        keyed = _with_hash_key(docs, self.key_bits)
        directory = self.spark.read.parquet(f"{self.folder}/directory")
        slots = keyed.select(
            _key_prefix(self.depth, self.key_bits).alias("slot")
        ).distinct()
        buckets = [
            row.bucket
            for row in directory.join(slots, "slot")
            .select("bucket")
            .distinct()
            .collect()
        ]
        pages = self.entries().filter(
            col("page").isin(buckets) | (col("page") >= self.n_buckets)
        )
        indexed = (
            pages.filter("kept")
            .select("key", "content", lit(True).alias("known"))
            .distinct()
        )
        return keyed.join(indexed, ["key", "content"], "left").select(
            "doc_id", isnotnull("known").alias("known")
        )


def exact_duplicate_groups(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Group rows whose texts are identical after lowercasing A-Z; see :meth:`HashIndex.groups`.

    Null text is treated as an empty string. Exactly one row per group is marked ``kept``, even if rows are fully
    duplicated: one with the largest ``doc_id``, or a null id if all ids are null. The index remains in shared storage.
    """
    return HashIndex.build(
        docs, get_work_dir(docs.sparkSession, "hash-index"), bucket_bytes, key_bits
    ).groups()
