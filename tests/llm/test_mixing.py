import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tabwright.llm.mixing import plan_mix, allocate_budget
from tabwright.llm.queries import rotating_weights, source_mix
from tests.llm.support import (
    collect_row_counts,
    get_executed_plan,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes, weights):
    """Compute per-source targets, capping each at 3x its source size and redistributing the excess until all fit."""
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {**capped, **targets}
        capped.update(newly_capped)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=9))
def test_allocate_budget_matches_iterative_redistribution(size_values):
    sizes = {str(source): size for source, size in enumerate(size_values)}
    weights = rotating_weights(list(sizes))
    targets = allocate_budget(sizes, weights, sum(size_values), 3)
    assert {
        source: float(target) for source, target in targets.items()
    } == pytest.approx(compute_expected_targets(sizes, weights))


def test_report_meets_its_targets_with_whole_documents(spark, data_dir):
    rows = read_parquet_rows(data_dir, "documents", "doc_id", "text", "source")
    doc_sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text, _ in rows
    }
    source_sizes = Counter()
    for doc_id, _, source in rows:
        source_sizes[source] += doc_sizes[doc_id]
    targets = compute_expected_targets(
        source_sizes, rotating_weights(sorted(source_sizes))
    )
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, data_dir).collect():
        rows_by_source[row.source].append(row)
        assert (row.size, row.source_size) == (
            doc_sizes.pop(row.doc_id),
            source_sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken == row.copies * row.size
        )
        assert row.copies - row.target // row.source_size in (0, 1) and row.copies <= 3
    assert not doc_sizes
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_sampling_selects_lowest_keys_and_favours_high_quality(table):
    corpus = table(SCHEMA, [(i, "two words", "hot") for i in range(4000)])
    mix = plan_mix(
        corpus,
        {"hot": 1},
        share=0.1,
        quality=when(col("doc_id") % 2 == 0, 4).otherwise(1),
    )
    sampled_ids = {row.doc_id for row in mix.documents().collect()}
    assert sampled_ids == {row.doc_id for row in mix.measured.orderBy("key").take(400)}
    assert 0.72 < sum(doc_id % 2 == 0 for doc_id in sampled_ids) / 400 < 0.86
    assert "Exchange hashpartitioning" not in get_executed_plan(mix.documents())


def test_mix_of_edge_case_rows_is_independent_of_partitioning(table):
    rows = [
        (i, generate_text(i, 5 + i % 7), [None, "b", "a", "a"][i % 4])
        for i in range(120)
    ]
    rows += [
        rows[0],
        (None, "no id", "b"),
        (200, None, "a"),
        (201, "", "void"),
        (202, generate_text(0, 50_000), "é"),
    ]
    corpus = with_conflicting_columns(
        table(SCHEMA, rows), "key", "size", "copies", "quality", "target"
    )
    mix = plan_mix(corpus, rotating_weights)
    assert collect_row_counts(mix.decisions()) == collect_row_counts(
        plan_mix(corpus.repartition(3), rotating_weights).decisions()
    )
    assert collect_row_counts(mix.decisions(), "doc_id") == Counter(
        (row[0],) for row in rows
    )
    expected_copies = Counter()
    for row in mix.decisions().collect():
        expected_copies[(row.doc_id,)] += row.copies
    assert (
        collect_row_counts(mix.documents(), "doc_id") == +expected_copies
        and mix.documents().columns == corpus.columns
    )


def test_empty_table(table):
    mix = plan_mix(table(SCHEMA, []), rotating_weights)
    assert mix.decisions().collect() == mix.documents().collect() == []
