import numpy as np
import pandas as pd

from tabwright.models import boosting
from tabwright.models.boosting import BoostedRegressor
from tabwright.models.residuals import Residuals
from tabwright.operators.encode import FeatureArray


def test_zero_budget_disables_histogram_prefetch_without_changing_trees(
    spark, monkeypatch
):
    pdf = pd.DataFrame(np.random.default_rng(3).integers(0, 2, (500, 6))).add_prefix(
        "x"
    )
    df = FeatureArray(list(pdf)).transform(
        spark.createDataFrame(pdf.assign(y=pdf @ np.logspace(-2, 0, 6)))
    )
    nodes_per_pass = []
    original = Residuals.histograms
    monkeypatch.setattr(
        Residuals,
        "histograms",
        lambda *args: nodes_per_pass.append(len(args[2])) or original(*args),
    )

    def fit_and_count_passes():
        nodes_per_pass.clear()
        return BoostedRegressor("y", trees=10, depth=3, rate=0.02).fit(
            df
        ).nodes.to_pandas(), len(nodes_per_pass)

    expected, passes_with_prefetch = fit_and_count_passes()
    monkeypatch.setattr(boosting, "_MOST_CREDIT", 0, raising=False)
    actual, passes_without_prefetch = fit_and_count_passes()
    assert (
        passes_with_prefetch < passes_without_prefetch == 10 * 3
        and sum(nodes_per_pass) == 10 * 4
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-12)
