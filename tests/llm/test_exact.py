import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tabwright.llm.exact import HashIndex, exact_duplicate_groups, grow_directory
from tests.llm.support import (
    collect_row_counts,
    lower_ascii,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    *enumerate(
        [
            None,
            "",
            "Same",
            "sAME",
            "É",
            "é",
            "Aé",
            "aé",
            "İ",
            "i",
            "same ",
            generate_text(1, 50_000),
            generate_text(1, 50_000),
        ]
    ),
    *((100 + i, generate_text(i % 150, 40)) for i in range(400)),
    *((1000 + i, "A popular text. " * 20) for i in range(900)),
    *[
        (1899, "A popular text. " * 20),
        (3, "sAME"),
        (3, "same id"),
        (None, "Same"),
        (None, "no id"),
        (None, "no id"),
    ],
]


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lower_ascii(text)].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


def test_directory_doubles_only_on_bucket_overflow():
    assert grow_directory([1] * 8, 8) == [0]
    assert grow_directory([1] * 8, 2) == [0, 1, 2, 3]
    assert grow_directory([4, 4, 1, 0, 0, 1, 1, 0], 4) == [0, 1, 2, 2, 3, 3, 3, 3]
    assert grow_directory([9, 0], 4) == [0, 1]


@pytest.mark.parametrize("key_bits", [63, 6, 1])
def test_duplicate_groups_match_brute_force_despite_hash_collisions(docs, key_bits):
    groups_df = exact_duplicate_groups(
        with_conflicting_columns(docs(ROWS), "key", "page", "content", "kept"),
        key_bits=key_bits,
    )
    assert collect_row_counts(groups_df) == brute_force(ROWS)
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(groups_df))


def test_index_splits_hot_key_across_pages_and_supports_lookups_after_reopening(
    spark, docs, tmp_path
):
    HashIndex.build(docs(ROWS), str(tmp_path), bucket_bytes=50_000)
    index = HashIndex.open(spark, str(tmp_path))
    hot_page_counts = collect_row_counts(
        index.entries().where("doc_id >= 1000"), "page"
    )
    assert (
        index.n_buckets > 1
        and len(hot_page_counts) > 4
        and max(hot_page_counts.values()) < 300
    )
    result_df = index.look_up(docs(["SAME", "unseen", None, "a POPULAR text. " * 20]))
    assert dict(result_df.collect()) == {0: True, 1: False, 2: True, 3: True}


def test_empty_table(docs):
    assert exact_duplicate_groups(docs([])).collect() == []
