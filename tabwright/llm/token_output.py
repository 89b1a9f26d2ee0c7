"""Write a corpus as bit-packed token ids sorted by doc_id, and read it back.

Texts are range-partitioned by doc_id in a single shuffle, and each task encodes its partition into one shard file. Each
task attempt uses a unique file name, and the manifest, which Spark commits, lists only files from successful attempts.
A lost executor or speculative task can therefore leave an orphaned file but cannot corrupt the corpus.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from tokenizers import Tokenizer

from tabwright.llm import batches
from tabwright.llm.corpus import ROW_KEY, row_key, settle, text_or_empty
from tabwright.llm.token_files import (
    BLOCK_IDS,
    ShardReader,
    ShardWriter,
    bits_per_token,
    resolve_filesystem,
)
from tabwright.llm.tokenizing import TextEncoder, CachedWordEncoder, splits_at_spaces
from tabwright.operators.ordering import BUCKET, ROWS_PER_BUCKET, running_totals
from tabwright.session import get_shuffle_partitions
from tabwright.sources.documents import exists

_ENCODE_CHUNK_BYTES = 2**22
_SHARD_SCHEMA = "shard int, file string, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
_DOC_POSITION_SCHEMA = "doc_id long, start long, n_tokens long"


def write_token_ids(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_token_id: int,
    special_tokens_as_text: bool = False,
    n_shards: int | None = None,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Write each document's token ids, followed by ``eos_token_id``, to a new ``output_dir`` and return the manifest.

    Token ids use the smallest bit width that fits the vocabulary. Documents are sorted by ascending doc_id, with nulls
    last and ties broken by text hash. Duplicate rows are preserved. A null or empty text produces only the EOS token.
    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to be readable on the driver. Special token strings
    in a text are encoded as special tokens unless ``special_tokens_as_text`` is set. At most ``n_shards`` files are
    written, by default one per shuffle partition.
    """
    spark = docs.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = bits_per_token(
        max(*Tokenizer.from_str(definition).get_vocab().values(), eos_token_id) + 1
    )
    encoder_cls = CachedWordEncoder if splits_at_spaces(definition) else TextEncoder
    # Workers reuse broadcast values across tasks, so each worker builds its encoder once and keeps its word cache.
    worker_state = spark.sparkContext.broadcast({"definition": definition})

    def write_shard(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(rows, None)) is None:
            return
        if "encoder" not in (state := worker_state.value):
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = encoder_cls(state["definition"], special_tokens_as_text)
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.bin"
        file_system, root = resolve_filesystem(output_dir)
        file_system.create_dir(root)
        with file_system.open_output_stream(f"{root}/{file_name}") as stream:
            writer = ShardWriter(stream, bits, block_ids)
            for batch in chain([first_batch], rows):
                for chunk in batches.text_slices(batch["text"], _ENCODE_CHUNK_BYTES):
                    ids, lengths = state["encoder"].encode(batch["text"][chunk])
                    writer.add(
                        batch["doc_id"][chunk],
                        np.insert(ids, np.cumsum(lengths), eos_token_id),
                        lengths + 1,
                    )
                batches.release_memory()
            doc_ids, n_tokens = writer.finish()
        counts = {"n_documents": [len(doc_ids)], "n_tokens": [n_tokens]}
        doc_id_range = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
        yield pa.record_batch(
            {
                "shard": pa.array([shard_id], pa.int32()),
                "file": [file_name],
                **counts,
                **doc_id_range,
            }
        )

    texts = docs.select(row_key(), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(
        n_shards or get_shuffle_partitions(spark), ROW_KEY
    ).sortWithinPartitions(ROW_KEY)
    shards = settle(
        sorted_texts.select(f"{ROW_KEY}.doc_id", "text").mapInArrow(
            write_shard, _SHARD_SCHEMA
        )
    )
    bucketed = shards.withColumn(BUCKET, floor(col("shard") / ROWS_PER_BUCKET))
    end_offsets = running_totals(bucketed, [], "shard", {"start": "n_tokens"})
    end_offsets.withColumn("start", col("start") - col("n_tokens")).write.parquet(
        f"{output_dir}/manifest"
    )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per shard with its number, file name, counts, doc_id range and global token offset (``start``)."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{corpus_dir}/manifest"
    )


def _read_documents(
    spark: SparkSession,
    corpus_dir: str,
    column: str,
    data_type: str,
    build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    def read_shards(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(corpus_dir)
        for shard in chain.from_iterable(batch.to_pylist() for batch in rows):
            with file_system.open_input_file(f"{root}/{shard['file']}") as file:
                reader = ShardReader(file)
                for doc_slice, ids in reader.runs():
                    offsets = reader.starts[doc_slice.start : doc_slice.stop + 1]
                    positions = {
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    values = build_column(ids, offsets - offsets[0])
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[doc_slice],
                            **positions,
                            column: values,
                        }
                    )

    shards = read_manifest(spark, corpus_dir).repartitionById(
        get_shuffle_partitions(spark), "shard"
    )
    return shards.select("file", "start").mapInArrow(
        read_shards, f"{_DOC_POSITION_SCHEMA}, {column} {data_type}"
    )


def read_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per document with doc_id, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""

    def to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.astype(np.int32)
        )

    return _read_documents(spark, corpus_dir, "ids", "array<int>", to_list_array)


def read_checksums(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Like :func:`read_token_ids`, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
            pa.int64(),
        )

    return _read_documents(spark, corpus_dir, "ids_crc32", "long", compute_checksums)
