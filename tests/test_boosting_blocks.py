import pickle
from contextlib import closing

import numpy as np
import pytest

from tabwright.models import residuals
from tabwright.models.bins import Bins, training_rows
from tabwright.models.residuals import FeatureBundles, Residuals
from tabwright.operators.encode import FeatureArray

ROWS = 140_000
COLUMNS = FeatureBundles(Bins(list("abcd"), [0] * 4, [np.arange(63) + 0.5] * 4))
MATRIX = np.random.default_rng(4).integers(0, 64, (ROWS, 4))
LABELS = (MATRIX.sum(axis=1) > 170) * 1.0


def make_cached_block(weights):
    row = {
        "key": 0,
        "code_type": "u1",
        "codes": COLUMNS.encode(MATRIX).tobytes(),
        "labels": LABELS.tobytes(),
    }
    return list(residuals._init_cached_block(row, COLUMNS, weights))


def test_training_pass_reads_only_codes_label_and_margin_per_row():
    assert len(pickle.dumps(make_cached_block([1.0, 9.0])[1:])) // ROWS == 4 + 1 + 8


@pytest.mark.parametrize("comparisons", [0, 100])
def test_histograms_match_reference_after_replaying_trees_on_selected_rows(
    comparisons, monkeypatch
):
    monkeypatch.setattr(residuals, "_MAX_COMPARISONS", comparisons)
    bins = np.arange(64)
    splits = [
        COLUMNS.cut(0, 0, bins < 20),
        COLUMNS.cut(2, 1, bins < 50),
        COLUMNS.cut(3, 3, bins % 3 == 0),
    ]
    tree = splits, {1: 0.5, 4: -0.25, 5: 2.0, 6: 0.125}
    (histograms,) = residuals._build_histograms(
        make_cached_block(None), [tree, tree], splits, [1, 4, 6], None
    )

    leaf_ids = np.select(
        [MATRIX[:, 0] < 20, MATRIX[:, 1] >= 50, MATRIX[:, 3] % 3 == 0], [1, 4, 5], 6
    )
    for histogram, node_id in zip(histograms, [1, 4, 6], strict=True):
        row_stats = (LABELS - 2 * tree[1][node_id]) * (
            leaf_ids == node_id
        ), leaf_ids == node_id
        expected = [
            np.hstack([np.bincount(values, stat, 64) for values in MATRIX.T])
            for stat in row_stats
        ]
        np.testing.assert_array_equal(histogram, expected)


def test_large_block_is_not_recached_after_every_tree(spark, monkeypatch):
    monkeypatch.setattr(residuals, "_REPLAYED_ROWS", 10)
    train_df = training_rows(FeatureArray(["id"]).transform(spark.range(100)), "id")
    cached_rdd_ids = set()
    with closing(
        Residuals(
            train_df, FeatureBundles(Bins.learn(train_df, 100, 1, None)), 100, None
        )
    ) as blocks:
        for n_trees in range(6):
            assert blocks.histograms([], [0])[0].sum(axis=1).tolist() == [
                4950 - 100 * n_trees,
                100,
            ]
            cached_rdd_ids.add(max(spark.sparkContext._jsc.getPersistentRDDs()))
            blocks.add_tree([], {0: 1.0})
    assert len(cached_rdd_ids) == 2
