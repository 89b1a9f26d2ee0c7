import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm.queries import token_ids
from tabwright.llm.token_files import (
    ShardReader,
    ShardWriter,
    bits_per_token,
    pack,
    unpack,
)
from tabwright.llm.token_output import read_token_ids, write_token_ids
from tabwright.llm.tokenizing import TextEncoder, CachedWordEncoder, splits_at_spaces
from tests.llm.support import (
    collect_row_counts,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" " * 4,
    *"ab1.'é\n\t\u00a0\u0085\u2003\x00\x1f日🙂",
    "'s",
    "'ll",
    "the",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[False, True])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    assert splits_at_spaces(tokenizer_json)
    return TextEncoder(tokenizer_json, request.param), CachedWordEncoder(
        tokenizer_json, request.param
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cached_word_encoder_matches_text_encoder(encoders, texts):
    expected, actual = (
        [array.tolist() for array in encoder.encode(pa.array(texts))]
        for encoder in encoders
    )
    assert actual == expected


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_ids_are_packed_least_significant_bit_first(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 21)
    packed_int = sum(int(value) << bits * pos for pos, value in enumerate(ids))
    assert pack(ids, bits) == packed_int.to_bytes(3 * bits, "little")
    assert unpack(pack(ids, bits), bits)[:21].tolist() == ids.tolist()
    with pytest.raises(ValueError):
        pack(np.array([2**bits]), bits)


def test_bits_per_token_is_minimal_for_vocabulary_size():
    assert [
        bits_per_token(size) for size in (1, 2, 32_000, 32_768, 32_769, 50_257)
    ] == [1, 1, 15, 15, 16, 16]


def test_shard_reader_supports_random_access():
    ids = np.arange(100) * 37
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, 13, block_ids=16)
    writer.add(pa.array([5, None]), ids[:30], np.array([10, 20]))
    writer.add(pa.array([7]), ids[30:], np.array([70]))
    writer.finish()
    data = stream.getvalue()
    reader = ShardReader(pa.BufferReader(data))
    assert (
        reader.doc_ids.to_pylist() == [5, None, 7]
        and reader.document(1).tolist() == ids[10:30].tolist()
    )
    for start, stop in [(0, 0), (0, 100), (15, 17), (16, 32), (97, 100), (100, 100)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(data[:-3]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, docs, tmp_path, name):
    rows = [
        (9, "Last one"),
        (3, None),
        (-4, ""),
        (None, "no id"),
        (5, "twin"),
        (5, "twin"),
        (5, "other"),
    ]
    rows += [(6, generate_text(1, 40_000)), (7, "x" * 20_000)]
    output_dir = str(tmp_path / "new corpus")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    manifest = write_token_ids(
        with_conflicting_columns(docs(rows), "start", "shard"),
        output_dir,
        get_tokenizer_path(name),
        2,
    )
    actual = read_token_ids(spark, output_dir).orderBy("start").collect()
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [-4, 3, 5, 5, 5, 6, 7, 9, None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert sum(row.n_documents for row in manifest.collect()) == len(rows)
    with pytest.raises(FileExistsError):
        write_token_ids(docs(rows), output_dir, get_tokenizer_path(name), 2)


def test_empty_table(spark, docs, tmp_path):
    write_token_ids(docs([]), str(tmp_path / "none"), get_tokenizer_path(), 2)
    assert read_token_ids(spark, str(tmp_path / "none")).collect() == []


def test_report_matches_the_tokenizer(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    start = 0
    for doc_id, text in sorted(
        read_parquet_rows(tiny_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert collect_row_counts(token_ids(spark, tiny_dir)) == expected
