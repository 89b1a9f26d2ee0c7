"""Compare quantiles, running totals, splits, folds and samples with reference results from a full sort."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tabwright.operators import split
from tabwright.operators.ordering import BUCKET, running_totals, with_value_buckets
from tabwright.operators.quantiles import exact_quantiles, quantiles_by_group
from tests.support import assign_expected_folds, shuffle_ids, values

QUANTILE_PROBABILITIES = [0.0, 0.001, 0.25, 0.5, 0.75, 1.0]


def test_exact_quantiles_handle_edge_case_distributions(spark):
    rng, n = np.random.default_rng(1), 30_000
    pdf = pd.DataFrame(
        {
            "heavy_tails": rng.standard_cauchy(n),
            "narrow": 1.7e9 + rng.random(n) * 1e-3,
            "spike": np.where(rng.random(n) < 0.4, 1.0, rng.normal(1, 1e-3, n)),
            "clustered": 1 + 10.0 ** rng.uniform(-15, -2, n),
            "extreme": rng.choice([-1e308, -5e-324, -0.0, 0.0, 5e-324, 1e308], n),
            "gappy": np.where(rng.random(n) < 0.5, np.nan, rng.integers(0, 1000, n)),
        }
    )
    actual = exact_quantiles(
        spark.createDataFrame(pdf),
        {name: name for name in pdf} | {"none": "NULL"},
        QUANTILE_PROBABILITIES,
    )
    assert actual.pop("none") == [None] * len(QUANTILE_PROBABILITIES)
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.nanquantile(pdf[name], QUANTILE_PROBABILITIES), rel=1e-15, abs=0
        ), name


@pytest.mark.parametrize("max_buffered", [100_000, 50])
def test_group_quantiles_handle_skewed_and_null_keys(spark, max_buffered):
    rng = np.random.default_rng(2)
    keys = (
        ["hot"] * 2000
        + [None] * 500
        + [f"small {i % 700}" for i in range(2500)]
        + ["single"]
    )
    pdf = pd.DataFrame({"key": keys, "x": rng.lognormal(size=len(keys)).round(2)})
    actual = dict(
        quantiles_by_group(
            spark.createDataFrame(pdf),
            ["key"],
            "x",
            QUANTILE_PROBABILITIES,
            max_buffered,
        ).collect()
    )
    assert len(actual) == 703
    for key, group in pdf.fillna("").groupby("key"):
        assert actual[key or None] == pytest.approx(
            np.quantile(group.x, QUANTILE_PROBABILITIES), rel=1e-12
        )


def test_running_totals_match_cumsum_across_balanced_buckets(spark):
    df = spark.range(5000).selectExpr("id % 2 AS parity", "pow(id, 5) AS x", "id")
    bucketed_df = with_value_buckets(df, "x", rows_per_bucket=250)
    assert max(Counter(values(bucketed_df, BUCKET)).values()) < 400
    actual = running_totals(
        bucketed_df, ["parity"], "x", {"total": "id"}, descending=True
    ).toPandas()
    actual = actual.sort_values("x", ascending=False)
    assert actual.total.tolist() == actual.groupby("parity").id.cumsum().tolist()


@pytest.mark.parametrize(
    ("rows", "held_out"),
    [(149_391, 29_879), (283_726, 56_746), (400, 80), (1458, 292), (1, 1)],
)
def test_holdout_size_is_rounded_up(rows, held_out):
    assert split.allocate_class_quotas({0: rows}, split.TEST_SHARE) == {0: held_out}


def test_class_quotas_break_remainder_ties_by_lowest_label():
    assert split.allocate_class_quotas({1: 7, 0: 7}, split.TEST_SHARE) == {0: 2, 1: 1}


@pytest.mark.parametrize("digits_per_pass", [3, 1])
def test_stratified_split_holds_out_lowest_hashes_per_class(
    spark, monkeypatch, digits_per_pass
):
    monkeypatch.setattr(split, "_DIGITS_PER_PASS", digits_per_pass)
    monkeypatch.setattr(split, "_PREFIXES_PER_PASS", 16**digits_per_pass)
    df = spark.range(10_001).selectExpr(
        "id",
        "CASE WHEN id < 100 THEN 1 WHEN id = 100 THEN 2 WHEN id > 200 THEN 0 END y",
    )
    held_out_ids = set(
        values(
            split.held_out_rows(split.split_rows(df.repartition(5), "id", "y")), "id"
        )
    )
    class_quotas = [(range(100), 20), (range(101, 201), 20), (range(201, 10_001), 1961)]
    assert held_out_ids == {
        row_id
        for ids, quota in class_quotas
        for row_id in shuffle_ids(ids, "split")[:quota]
    }


def test_split_handles_custom_test_share_and_empty_input(spark):
    assert (
        split.held_out_rows(
            split.split_rows(spark.range(10), "id", test_share=Fraction(1, 3))
        ).count()
        == 4
    )
    assert split.split_rows(spark.range(0), "id").count() == 0


@pytest.mark.parametrize("stratum", [None, "y"])
def test_folds_are_assigned_round_robin(spark, stratum):
    df = spark.range(1003).selectExpr("id", "int(id < 13) AS y").repartition(7)
    actual = split.assign_folds(df, "id", stratum).toPandas()
    assert actual.fold.tolist() == assign_expected_folds(actual, "id", stratum).tolist()


@pytest.mark.parametrize(("rows", "size"), [(20_000, 50), (30, 50), (0, 5)])
def test_sample_returns_first_rows_in_shuffled_order(spark, rows, size):
    actual = sorted(
        values(split.sample_rows(spark.range(rows), "id", size), "position", "id")
    )
    assert actual == list(enumerate(shuffle_ids(range(rows), "sample")[:size], start=1))
