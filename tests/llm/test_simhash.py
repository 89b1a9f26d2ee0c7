import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tabwright.llm import golay
from tabwright.llm.components import connected_components
from tabwright.llm.queries import near_duplicates
from tabwright.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_components,
)
from tests.llm.support import (
    collect_row_counts,
    lower_ascii,
    get_executed_plan,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_near_duplicates(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    return groups(
        fingerprints,
        [
            (left, right)
            for left, right in pairs
            if ((left ^ right) % 2**64).bit_count() <= max_distance
        ],
    )


def brute_force(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = group_near_duplicates([value for _, value in doc_fingerprints])
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, value in doc_fingerprints
            if value in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_every_word_has_one_or_six_nearby_codewords():
    indices = golay.nearby_indices(np.random.default_rng(0).integers(0, 2**23, 5000))
    assert set((indices >= 0).sum(axis=1)) == {1, 6} and indices.max() < 4096


def test_fingerprints_within_hamming_distance_four_always_share_a_key():
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(-(2**63), 2**63 - 1, 60_000)
    perturbed = fingerprints ^ np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (4, len(fingerprints)))
    )
    original_keys, perturbed_keys = (
        pos << 40 | key for pos, key in map(golay.fuzzy_keys, (fingerprints, perturbed))
    )
    assert len(
        set(np.intersect1d(original_keys, perturbed_keys, assume_unique=True) >> 40)
    ) == len(fingerprints)


def test_unrelated_fingerprints_have_low_key_collision_rate():
    fingerprints = np.random.default_rng(4).integers(-(2**63), 2**63 - 1, 60_000)
    _, bucket_sizes = np.unique(golay.fuzzy_keys(fingerprints)[1], return_counts=True)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() < 2e-7 * len(fingerprints) ** 2


@pytest.mark.parametrize("distance, block_size", [(4, 1024), (4, 8), (2, 8)])
def test_link_fingerprints_yields_same_components_as_all_pairs_comparison(
    table, distance, block_size
):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(600):
        parent = fingerprints[0] if rng.random() < 0.35 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_fingerprints = list({value - 2**63 for value in fingerprints})
    edges = link_fingerprints(
        table("fingerprint long", signed_fingerprints), distance, block_size
    ).collect()
    assert groups(signed_fingerprints, edges) == group_near_duplicates(
        signed_fingerprints, distance
    )


def test_connected_components_of_long_path_and_star_graphs(table):
    path = random.Random(3).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 700)),
        (900, 901),
        (901, 900),
    ]
    expected = {
        node: min(component)
        for node, component in groups(
            {node for edge in edges for node in edge}, edges
        ).items()
    }
    roots = connected_components(table("a long, b long", edges)).collect()
    assert sorted(map(tuple, roots)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_edge_case_rows(docs):
    base = generate_text(1, 900)
    texts = [
        None,
        "",
        " \t",
        "One",
        "oNE",
        "É",
        "é",
        "a b c",
        "a\nb  c",
        base,
        base + " more",
        generate_text(2, 20_000),
    ]
    rows = [*enumerate(texts), (9, base), (9, "same id"), (None, base), (None, "no id")]
    corpus = with_conflicting_columns(
        docs(rows), "fingerprint", "component_id", "share", "leader"
    )
    expected = list(brute_force(rows))
    actual = near_duplicate_components(corpus).collect()
    assert Counter(
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    representatives = {
        row
        for row, (doc_id, _, component) in zip(rows, expected)
        if doc_id == component
    }
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        representatives
    )


def test_texts_are_shuffled_once(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_executed_plan(
        drop_near_duplicates(session.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    plan_above_scan = plan[: plan.index("FileScan")]
    assert "SortMergeJoin" in plan_above_scan and plan_above_scan.count("Exchange") == 1


def test_empty_table(docs):
    assert near_duplicate_components(docs([])).collect() == []


def test_report_matches_brute_force(spark, tiny_dir):
    expected = brute_force(read_parquet_rows(tiny_dir, "documents", "doc_id", "text"))
    assert collect_row_counts(near_duplicates(spark, tiny_dir)) == Counter(
        (doc_id, f"{value:016x}", root) for doc_id, value, root in expected
    )
