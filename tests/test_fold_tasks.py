import pytest

from tabwright.models import residuals
from tabwright.models.boosting import BoostedRegressor
from tabwright.models.residuals import Residuals
from tabwright.models.validation import fit_without_fold
from tabwright.operators.encode import FeatureArray


def test_fold_fit_matches_standalone_fit_with_fewer_tasks(spark, monkeypatch):
    df = FeatureArray(["x"]).transform(
        spark.range(2500).selectExpr("id % 5 AS fold", "id AS x", "sqrt(id) AS y")
    )
    task_counts = []
    original_close = Residuals.close
    estimator = BoostedRegressor("y", trees=2, depth=2, rate=0.3)
    monkeypatch.setattr(residuals, "_ROWS_FOR_ONE_TASK", 125)
    monkeypatch.setattr(
        Residuals,
        "close",
        lambda self: task_counts.append(self.n_blocks) or original_close(self),
    )
    standalone_model = estimator.fit(df.filter("fold <> 0"))
    fold_model, _ = fit_without_fold(df, [estimator], 0)
    assert task_counts == [4, 2]
    assert fold_model.ensemble.value == pytest.approx(
        standalone_model.ensemble.value, abs=1e-9
    )
