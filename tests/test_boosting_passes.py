from contextlib import closing

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from tabwright.models import bins, boosting, residuals
from tabwright.models.bins import Bins, Block, partition_into_blocks, training_rows
from tabwright.models.boosting import BoostedClassifier, BoostedRegressor
from tabwright.models.residuals import FeatureBundles, Residuals
from tabwright.operators.encode import FeatureArray

ROWS = 3000


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=ROWS),
            "b": rng.integers(0, 4, ROWS),
            "c": np.arange(ROWS) % 2,
        }
    )
    signal = (
        2 * (pdf.a > 0) * (pdf.b > 1) + 3 * pdf.c + pdf.b - 4 + rng.normal(size=ROWS)
    )
    return FeatureArray(list(pdf)).transform(
        spark.createDataFrame(pdf.assign(signal=signal, y=(signal > 0) * 1))
    )


def test_low_learning_rate_runs_far_fewer_jobs_than_tree_levels(spark, rows):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "slow boosting")
    try:
        model = BoostedClassifier("y", trees=30, depth=5, rate=0.005).fit(rows)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (len(model.ensemble.roots), model.ensemble.depth) == (30, 5)
    assert 30 <= len(sc.statusTracker().getJobIdsForGroup("slow boosting")) < 100


def test_histogram_prefetch_preserves_splits_values_and_cover(rows, monkeypatch):
    estimator = BoostedRegressor("signal", trees=12, depth=3, rate=0.05)
    with_prefetch = estimator.fit(rows).nodes.to_pandas()
    monkeypatch.setattr(boosting, "_WORK_AHEAD", 0)
    pd.testing.assert_frame_equal(
        estimator.fit(rows).nodes.to_pandas(), with_prefetch, rtol=0, atol=1e-12
    )


def test_binary_features_are_bundled_losslessly():
    matrix = np.random.default_rng(1).integers(0, 2, (50, 240))
    bundles = FeatureBundles(
        Bins(list(map(str, range(240))), [0] * 240, [np.array([0.5])] * 240)
    )
    codes = bundles.encode(matrix * 1.0)
    assert codes.nbytes == 50 * 30
    for feature, (bundle, _, _) in enumerate(bundles.digits):
        np.testing.assert_array_equal(
            bundles.bin_of_code(feature)[codes[bundle]], matrix[:, feature]
        )


def test_fit_unpersists_cached_blocks(spark, rows):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_ids = get_cached_rdd_ids()
    BoostedRegressor("signal", trees=12, depth=1, rate=0.1).fit(rows)
    assert get_cached_rdd_ids() <= initial_ids


def test_boosted_predictions_match_mllib(rows):
    model = BoostedRegressor("signal", trees=5, depth=3, rate=0.3).fit(rows)
    vector_df = model.with_margin(rows).withColumn(
        "vector", array_to_vector("features")
    )
    mllib_gbt = GBTRegressor(
        featuresCol="vector",
        labelCol="signal",
        maxIter=5,
        maxDepth=3,
        stepSize=0.15,
        maxBins=64,
    )
    scored = (
        mllib_gbt.fit(vector_df)
        .transform(vector_df)
        .select("margin", "prediction")
        .toPandas()
    )
    np.testing.assert_allclose(scored.margin, scored.prediction, atol=1e-9)


def test_blocks_are_size_bounded_and_preserve_all_rows(rows, monkeypatch):
    monkeypatch.setattr(bins, "_MAX_ROWS_PER_BLOCK", 500)
    train_df = training_rows(rows, "signal")
    encode = Bins.learn(train_df, ROWS, 1, None).encode
    blocks = list(
        map(Block.unpack, partition_into_blocks(train_df, encode, ROWS, 1).collect())
    )
    assert max(len(block.labels) for block in blocks) < 600
    assert sorted(np.concatenate([block.labels for block in blocks])) == sorted(
        rows.toPandas().signal
    )


def test_grouped_histogram_aggregation_matches_single_block(rows, monkeypatch):
    train_df = training_rows(rows, "y")
    weights = [1.0, 2.0]
    bundles = FeatureBundles(Bins.learn(train_df, ROWS, 1, weights))

    def build_root_histogram():
        with closing(Residuals(train_df, bundles, ROWS, weights)) as blocks:
            return blocks.n_blocks, blocks.histograms([], [0])

    baseline_n_blocks, expected = build_root_histogram()
    monkeypatch.setattr(residuals, "_ROWS_FOR_ONE_TASK", 120)
    monkeypatch.setattr(residuals, "_SUMS_PER_GROUP", 2)
    n_blocks, actual = build_root_histogram()
    assert (baseline_n_blocks, n_blocks, expected[0, 1:].sum()) == (1, 5, 3 * ROWS)
    np.testing.assert_array_equal(actual, expected)
