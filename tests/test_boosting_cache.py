from contextlib import closing

from tabwright.models.bins import Bins, training_rows
from tabwright.models.residuals import FeatureBundles, Residuals
from tabwright.operators.encode import FeatureArray


def test_blocks_are_cached_deserialized(spark):
    train_df = training_rows(FeatureArray(["id"]).transform(spark.range(100)), "id")
    initial_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with closing(
        Residuals(
            train_df, FeatureBundles(Bins.learn(train_df, 100, 1, None)), 100, None
        )
    ) as blocks:
        assert blocks.histograms([], [0])[0].sum(axis=1).tolist() == [4950, 100]
        cached = spark.sparkContext._jsc.getPersistentRDDs()
        assert [
            cached[rdd_id].getStorageLevel().deserialized()
            for rdd_id in set(cached) - initial_ids
        ] == [True]
