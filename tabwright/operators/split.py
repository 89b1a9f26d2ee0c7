"""Deterministic train/test splits, cross-validation folds and samples with exact sizes.

Rows are ordered by a seeded hash of their ID, so assignment is independent of row order and partitioning, and is stable
across task retries. IDs must be unique and non-null.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.operators.ordering import (
    BUCKET,
    BUCKETS_PER_PARTITION,
    over,
    running_totals,
)
from tabwright.session import collect_bounded, get_shuffle_partitions

SEED = 42
TEST_SHARE = Fraction(1, 5)
FOLDS = 5
MAX_CLASSES = 100

_HASH_DIGITS = 32
_FIRST_DIGITS = 2
_DIGITS_PER_PASS = 3
_PREFIXES_PER_PASS = 16**_DIGITS_PER_PASS


def row_hash(id_column: str, salt: str, seed: int = SEED) -> str:
    """Build a hash expression to use as a pseudorandom sort key. Each ``salt`` gives an independent ordering."""
    return (
        f"md5(concat({sql.literal(f'{seed}:{salt}:')}, string({sql.quote(id_column)})))"
    )


def allocate_class_quotas(
    class_counts: Mapping[Any, int], share: Fraction
) -> dict[Any, int]:
    """Allocate ceil(share * total rows) across classes by the largest remainder method. Ties go to the lower label."""
    total_rows = sum(class_counts.values())
    total_quota = math.ceil(total_rows * share)
    quotas = {
        label: count * total_quota // total_rows
        for label, count in class_counts.items()
    }
    labels_by_remainder = sorted(
        class_counts,
        key=lambda label: (
            -(class_counts[label] * total_quota % total_rows),
            label is None,
            label,
        ),
    )
    for label in labels_by_remainder[: total_quota - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _count_hash_prefixes(
    hashed_df: DataFrame, digits: str
) -> dict[Any, list[tuple[str, int]]]:
    counts_df = sql.aggregate(
        hashed_df.selectExpr("label", f"left(hash, {digits}) AS prefix"),
        ["label", "prefix"],
        {"n": "count(1)"},
    )
    counts_by_class = defaultdict(list)
    for label, prefix, count in collect_bounded(
        counts_df, MAX_CLASSES * _PREFIXES_PER_PASS, "class and hash prefix pairs"
    ):
        counts_by_class[label].append((prefix, count))
    if len(counts_by_class) > MAX_CLASSES:
        raise ValueError(f"cannot stratify by more than {MAX_CLASSES} classes")
    return counts_by_class


def _find_prefix_at_rank(
    rank: int, prefix_counts: list[tuple[str, int]]
) -> tuple[str, int, int]:
    """Return the hash prefix containing a one-based rank, its row count, and the rank within that prefix."""
    for prefix, count in sorted(prefix_counts):
        if rank <= count:
            return prefix, count, rank
        rank -= count
    raise RuntimeError("the table changed while it was being split")


def _find_test_cutoff_hashes(hashed_df: DataFrame, share: Fraction) -> dict[Any, str]:
    """Find the cutoff hash that fills each class's test quota by counting progressively longer hash prefixes."""
    counts_by_class = _count_hash_prefixes(hashed_df, str(_FIRST_DIGITS))
    quotas = allocate_class_quotas(
        {
            label: sum(count for _, count in prefix_counts)
            for label, prefix_counts in counts_by_class.items()
        },
        share,
    )
    pending_ranks = {label: quota for label, quota in quotas.items() if quota}
    cutoffs = {}
    prefix_lengths = {}
    while True:
        for label, rank in pending_ranks.items():
            cutoffs[label], count, pending_ranks[label] = _find_prefix_at_rank(
                rank, counts_by_class[label]
            )
            prefix_lengths[label] = (
                _HASH_DIGITS
                if count <= _PREFIXES_PER_PASS
                else len(cutoffs[label]) + _DIGITS_PER_PASS
            )
        pending_ranks = {
            label: rank
            for label, rank in pending_ranks.items()
            if len(cutoffs[label]) < _HASH_DIGITS
        }
        if not pending_ranks:
            return cutoffs
        candidates_df = hashed_df.filter(
            f"startswith(hash, {sql.lookup('label', {label: cutoffs[label] for label in pending_ranks})})"
        )
        counts_by_class = _count_hash_prefixes(
            candidates_df, sql.lookup("label", prefix_lengths)
        )


def split_rows(
    df: DataFrame,
    id_column: str,
    stratum: str | None = None,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column with 'test' for exactly ceil(test_share * rows) rows and 'train' for the rest.

    ``stratum`` is a SQL expression to stratify by. The rows are not shuffled: a few counting passes over the IDs find
    one hash threshold per class (two passes for up to a million rows, four for a trillion), and each row is assigned
    by comparing its hash with that threshold.
    """
    hash_expr = row_hash(id_column, "split", seed)
    label_expr = stratum or "0"
    cutoffs = _find_test_cutoff_hashes(
        df.selectExpr(f"{label_expr} AS label", f"{hash_expr} AS hash"),
        Fraction(str(test_share)),
    )
    return sql.with_columns(
        df,
        {
            "split": f"if({hash_expr} <= {sql.lookup(label_expr, cutoffs)}, 'test', 'train')"
        },
    )


def train_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")


def held_out_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'test'")


def assign_folds(
    df: DataFrame,
    id_column: str,
    stratum: str | None = None,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified, round-robin ``fold`` column. Fold sizes differ by at most one, overall and per class."""
    prefix_length = math.ceil(
        math.log(BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), 16)
    )
    hashed_df = sql.with_columns(df, {"_hash": row_hash(id_column, "fold", seed)})
    bucket_expr = sql.struct(
        {"label": stratum or "0", "prefix": f"left(_hash, {prefix_length})"}
    )
    ranked_df = running_totals(
        sql.with_columns(hashed_df, {BUCKET: bucket_expr}), [], "_hash", {"_rank": "1L"}
    )
    return sql.select(ranked_df, df.columns, f"int((_rank - 1) % {folds}) AS fold")


def sample_rows(
    df: DataFrame, id_column: str, size: int, salt: str = "sample", seed: int = SEED
) -> DataFrame:
    """Sample exactly min(size, rows) rows without replacement, adding their one-based ``position`` in the sample."""
    hashed_df = sql.with_columns(df, {"_hash": row_hash(id_column, salt, seed)})
    return sql.select(
        hashed_df.orderBy("_hash").limit(size),
        df.columns,
        f"row_number() {over([], '_hash')} AS position",
    )
