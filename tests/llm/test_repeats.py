import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.queries import repeated_passages
from tabwright.llm.repeats import remove_repeats
from tabwright.llm.suffixes import burrows_wheeler, merge_transforms, sort_suffixes
from tests.llm.support import (
    collect_row_counts,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def brute_force(rows, window):
    """Yield (doc_id, removed spans, kept bytes) for each row by counting every byte window in the corpus."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        removed_spans = tuple(
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        )
        yield doc_id, removed_spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def collect_results(df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 70))
def test_suffixes_are_ranked_by_prefix(symbols, depth):
    order, rank = sort_suffixes(np.array(symbols), depth)
    prefixes = [symbols[start : start + depth] for start in range(len(symbols))]
    assert [prefixes[start] for start in order] == sorted(prefixes)
    assert rank.tolist() == [sorted(prefixes).index(prefix) for prefix in prefixes]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(5, 7), max_size=40), min_size=1, max_size=4),
    st.integers(1, 50),
)
def test_merging_transforms_equals_sorting_all_suffixes(sequences, depth):
    shards = [[*sequence, sentinel] for sentinel, sequence in enumerate(sequences)]
    transforms = [burrows_wheeler(np.array(shard, np.uint16)) for shard in shards]
    interleave, lcp_lengths = merge_transforms(
        [transform.preceding for transform in transforms], depth
    )
    rows = [
        shard[start:][:depth]
        for shard, transform in zip(shards, transforms)
        for start in transform.positions
    ]
    merged = [rows[i] for i in interleave]
    assert sorted(interleave) == list(range(len(rows))) and merged == sorted(rows)
    assert lcp_lengths.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


@pytest.mark.parametrize("window, max_pieces", [(40, 1000), (40, 2), (1, 1000)])
def test_edge_case_and_skewed_rows_match_brute_force(docs, window, max_pieces):
    rng = random.Random(1)
    passage = generate_text(1, 30)
    intra_doc_repeat = generate_text(2, 12)
    long_text = generate_text(3, 30_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 5000,
        "ab" * 20 + "a",
        "xy" * 21,
        intra_doc_repeat + " - " + intra_doc_repeat,
        long_text,
    ]
    texts += [
        long_text[65_500:65_600],
        passage[:39],
        "q" * 39 + "1",
        "q" * 39 + "2",
        "€" * 14,
        "日本語" * 3,
    ]
    texts += [
        f"{generate_text(10 + seed, 8)} {passage[seed:]} {generate_text(90 + seed, 8)}"
        for seed in range(40)
    ]
    texts += ["".join(rng.choices("01", [12, 1], k=150)) for _ in range(10)]
    rows = [
        *enumerate(texts),
        (900, generate_text(4, 20)),
        (900, generate_text(4, 20)),
        (900, generate_text(5, 20)),
        (None, passage),
    ]
    corpus = with_conflicting_columns(
        docs(rows), "owner", "data", "removed", "kept", "start"
    )
    result_df = remove_repeats(corpus, window, max_pieces)
    assert collect_results(result_df) == Counter(brute_force(rows, window))
    assert set(result_df.columns) == set(corpus.columns)


def test_matches_do_not_cross_document_boundaries(docs):
    text = generate_text(1, 12)[:50]
    assert all(
        not row.removed
        for row in remove_repeats(
            docs([text[:25], text[25:], text]).coalesce(1), 40
        ).collect()
    )


def test_empty_table(docs):
    assert remove_repeats(docs([])).collect() == []


def test_report_matches_brute_force(spark, tiny_dir):
    expected = Counter()
    for doc_id, removed_spans, kept_bytes in brute_force(
        read_parquet_rows(tiny_dir, "documents", "doc_id", "text"), 400
    ):
        n_removed = sum(end - start for start, end in removed_spans)
        expected[
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ] += 1
    assert collect_row_counts(repeated_passages(spark, tiny_dir)) == expected


def test_repeat_length_is_measured_in_bytes_not_words(docs):
    short_text, long_text = (
        " ".join(map(str, range(start, start + 110)))[:size]
        for start, size in ((100, 399), (500, 400))
    )
    results = remove_repeats(
        docs([f"a{short_text}b", f"c{short_text}d", f"e{long_text}f", f"g{long_text}h"])
    ).collect()
    assert len(short_text.split()) == 100
    assert sorted(bytes(row.kept).decode() for row in results) == [
        f"a{short_text}b",
        f"c{short_text}d",
        "ef",
        "gh",
    ]
