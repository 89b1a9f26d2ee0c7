import pickle

import numpy as np

from tabwright.models import residuals
from tabwright.models.base import logistic
from tabwright.models.bins import Bins
from tabwright.models.residuals import FeatureBundles

ROWS = 140_000


def build_and_verify_chunks(matrix, labels, weights):
    """Build a cached block, check its histograms after one tree against np.bincount, and return its chunks."""
    bins_per_feature = matrix.max(axis=0) + 1
    edges = [np.arange(n_bins - 1) + 0.5 for n_bins in bins_per_feature]
    bundles = FeatureBundles(
        Bins(
            list(map(str, range(len(bins_per_feature)))),
            [0] * len(bins_per_feature),
            edges,
        )
    )
    row = {
        "key": 0,
        "code_type": "u1",
        "codes": bundles.encode(matrix).tobytes(),
        "labels": labels.tobytes(),
    }
    block = pickle.loads(
        pickle.dumps(list(residuals._init_cached_block(row, bundles, weights)))
    )

    root_split = bundles.cut(0, 0, np.arange(64) < 20)
    splits = [root_split, bundles.cut(2, 1, np.arange(64) % 2 == 0)]
    (actual,) = residuals._build_histograms(
        block, [([root_split], {1: -0.5, 2: 0.25})], splits, [0, 1, 4], weights
    )

    is_left = matrix[:, 0] < 20
    margins = np.where(is_left, -0.5, 0.25)
    row_stats = [labels - margins, np.ones(ROWS)]
    if weights:
        row_stats = [
            np.take(weights, labels.astype(int)) * (labels - logistic(margins)),
            1 - labels,
            labels,
        ]
    for histogram, node_rows in zip(
        actual, (slice(None), is_left, ~is_left & (matrix[:, 1] % 2 == 1)), strict=True
    ):
        expected = [
            np.hstack(
                [
                    np.bincount(x[node_rows], stat[node_rows], n)
                    for x, n in zip(matrix.T, bins_per_feature)
                ]
            )
            for stat in row_stats
        ]
        np.testing.assert_allclose(histogram[0], expected[0], rtol=1e-10, atol=1e-8)
        np.testing.assert_array_equal(histogram[1:], expected[1:])
    return block[1:]


def test_one_hot_features_are_bundled_into_shared_columns():
    rng = np.random.default_rng(1)
    one_hot_features = [
        np.eye(8, dtype=np.uint8)[rng.integers(0, 8, ROWS)] for _ in range(8)
    ]
    matrix = np.hstack([rng.integers(0, 64, (ROWS, 1), np.uint8), *one_hot_features])
    assert {
        len(chunk.codes)
        for chunk in build_and_verify_chunks(matrix, rng.normal(size=ROWS), None)
    } == {3}


def test_large_block_is_chunked_with_numeric_features_bundled_in_pairs():
    rng = np.random.default_rng(2)
    chunks = build_and_verify_chunks(
        rng.integers(0, 64, (ROWS, 6)), (rng.random(ROWS) < 0.1) * 1.0, [1.0, 9.0]
    )
    assert max(chunk.codes.shape for chunk in chunks) == (3, 2**15)
