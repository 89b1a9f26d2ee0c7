"""A file format for fixed-width, bit-packed token ids.

All numbers are little-endian. A shard file contains these sections, in order:

    blocks          up to ``block_ids`` ids each, least significant bit first, padded to a multiple of eight ids
    block offsets   int64, the byte offset of each block, then the end offset of the last block
    document starts int64, the token offset of each document, then the total token count
    document ids    int64, followed by a null mask with one byte per document (1 means null)
    trailer         magic bytes, bits per id, ``block_ids``, block count and document count

Eight ids of w bits take exactly w bytes, so a block is packed and unpacked in eight vectorized steps.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tabwright.llm.batches import sizes_to_offsets, slice_by_size

BLOCK_IDS = 2**16

_MAGIC_BYTES = b"TWTOKEN1"
_TRAILER_FORMAT = "<8sqqqq"
_IDS_PER_GROUP = 8
_IDS_PER_READ = 2**20


def bits_per_token(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def _lanes(
    groups: np.ndarray, bits: int
) -> Iterator[tuple[int, np.ndarray, np.uint64]]:
    """Yield each lane (position within a group), a 64-bit view of its bytes across all groups, and its bit offset."""
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bits, 8)
        yield lane, groups[:, byte_offset : byte_offset + 8].view("<u8")[
            :, 0
        ], np.uint64(shift)


def pack(ids: np.ndarray, bits: int) -> bytes:
    if len(ids) and not 0 <= ids.min() <= int(ids.max()) < 2**bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    padded = np.zeros((-(-len(ids) // _IDS_PER_GROUP), _IDS_PER_GROUP), np.uint64)
    padded.reshape(-1)[: len(ids)] = ids
    groups = np.zeros((len(padded), bits + 8), np.uint8)
    for lane, words, shift in _lanes(groups, bits):
        words |= padded[:, lane] << shift
    return groups[:, :bits].tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of token ids, including any padding."""
    groups = np.zeros((len(data) // bits, bits + 8), np.uint8)
    groups[:, :bits] = np.frombuffer(data, np.uint8).reshape(-1, bits)
    ids = np.empty((len(groups), _IDS_PER_GROUP), "<u4")
    for lane, words, shift in _lanes(groups, bits):
        ids[:, lane] = (words >> shift) & np.uint64(2**bits - 1)
    return ids.ravel()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (local, HDFS or object store) to an Arrow filesystem and a path within it."""
    uri = urlparse(path)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(uri.path if uri.scheme else path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class ShardWriter:
    """Streams documents to a shard, buffering only the incomplete block and the index metadata."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = BLOCK_IDS) -> None:
        if block_ids < 1 or block_ids % _IDS_PER_GROUP or not 1 <= bits <= 32:
            raise ValueError(
                "a block holds whole groups of eight ids, and an id takes 1 to 32 bits"
            )
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.zeros(0, np.uint32)
        self._block_sizes: list[int] = []
        self._lengths = [np.zeros(0, np.int64)]
        self._doc_ids = [pa.array([], pa.int64())]

    def _write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self._block_ids):
            self._block_sizes.append(
                self._stream.write(
                    pack(ids[start : start + self._block_ids], self._bits)
                )
            )

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._doc_ids.append(pa.array(doc_ids.to_pylist(), pa.int64()))
        self._lengths.append(lengths)
        buffered = np.concatenate([self._pending, ids])
        n_to_flush = len(buffered) - len(buffered) % self._block_ids
        self._write_blocks(buffered[:n_to_flush])
        self._pending = buffered[n_to_flush:]

    def finish(self) -> tuple[pa.Array, int]:
        """Write the last block, index and trailer, and return the document ids and total token count."""
        self._write_blocks(self._pending)
        doc_ids = pa.concat_arrays(self._doc_ids)
        starts = sizes_to_offsets(np.concatenate(self._lengths))
        for section in (
            sizes_to_offsets(self._block_sizes),
            starts,
            doc_ids.fill_null(0).to_numpy(),
        ):
            self._stream.write(section.astype("<i8").tobytes())
        self._stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        trailer_fields = (
            self._bits,
            self._block_ids,
            len(self._block_sizes),
            len(doc_ids),
        )
        self._stream.write(struct.pack(_TRAILER_FORMAT, _MAGIC_BYTES, *trailer_fields))
        return doc_ids, int(starts[-1])


class ShardReader:
    """Provides random access to a shard, reading only the index and the requested blocks."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        index_end = file.size() - trailer_size
        if index_end < 0 or file.read_at(len(_MAGIC_BYTES), index_end) != _MAGIC_BYTES:
            raise ValueError("not a complete shard of token ids")
        _, self.bits, self._block_ids, n_blocks, n_docs = struct.unpack(
            _TRAILER_FORMAT, file.read_at(trailer_size, index_end)
        )
        n_entries = n_blocks + 2 * n_docs + 2
        index = file.read_at(8 * n_entries + n_docs, index_end - 8 * n_entries - n_docs)
        entries = np.frombuffer(index, "<i8", n_entries)
        self._block_offsets, self.starts, doc_ids = np.split(
            entries, [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * n_entries)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the shard has {self.starts[-1]} ids")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        offsets = self._block_offsets[start_block : stop_block + 1].tolist()
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        blocks = [
            unpack(data[low - offsets[0] : high - offsets[0]], self.bits)
            for low, high in zip(offsets, offsets[1:])
        ]
        token_offset = start_block * self._block_ids
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[
            start - token_offset : stop - token_offset
        ]

    def document(self, doc_idx: int) -> np.ndarray:
        return self.ids(self.starts[doc_idx], self.starts[doc_idx + 1])

    def runs(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield all documents in size-bounded batches, each as a document slice and its concatenated token ids."""
        for doc_slice in slice_by_size(np.diff(self.starts), _IDS_PER_READ):
            yield doc_slice, self.ids(
                self.starts[doc_slice.start], self.starts[doc_slice.stop]
            )
