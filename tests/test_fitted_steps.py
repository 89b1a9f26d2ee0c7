import math

import pytest
from pyspark.ml import Pipeline

from tabwright.operators import encode, impute
from tabwright.operators.scale import ImputeMean, ScaleRobust, ScaleStandard
from tabwright.operators.steps import fit, load_model, save_model
from tabwright.sources import documents
from tests.support import values

SAMPLE_VALUES = [1.0, 2.0, 4.0, 10.0]


def test_impute_median_interpolates_and_fills_integer_columns(table):
    df = table("x bigint, y double", [(1, 1.0), (2, math.nan), (None, 4.0)])
    imputed_df = (
        impute.ImputeMedian(impute.missing_value_rules(["x", "y"]))
        .fit(df)
        .transform(df)
    )
    assert values(imputed_df, "x", "y") == [(1, 1), (2, 2.5), (1.5, 4)]


def test_impute_mode_breaks_ties_by_smallest_value(table):
    df = table("x string", ["b", "a", "b", "a", "c", None, None, None])
    assert impute.ImputeMode(["x"]).fit(df).values == {"x": "a"}


def test_imputed_median_includes_invalid_values(table):
    df = table("age int", [0, 30, 40, 50])
    assert values(
        impute.ImputeMedian([impute.invalid_value_rule("age", 0)])
        .fit(df)
        .transform(df),
        "age",
    ) == [35, 30, 40, 50]


def test_sentinel_in_one_counter_imputes_all_counters(table):
    df = table("a int, b int, c int", [(0, 0, 0), (2, 4, 6), (98, 9, 9)])
    counters = ["a", "b", "c"]
    stages = [
        impute.flag_sentinels(counters, [96, 98], "flag"),
        impute.ImputeMedian(impute.flagged(counters, "flag")),
    ]
    assert values(fit(stages, df).transform(df), *counters, "flag") == [
        (0, 0, 0, 0),
        (2, 4, 6, 0),
        (1, 2, 3, 1),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [impute.MAX_BROADCAST_BYTES, 0])
def test_group_median_falls_back_to_overall_median(table, max_broadcast_bytes):
    train_df = table(
        "g string, x double", [("A", 10.0), ("A", 20.0), ("B", None), ("C", 60.0)]
    )
    test_df = table(
        "g string, x double",
        [("A", None), ("B", None), ("D", None), (None, None), ("C", 1.0)],
    )
    model = impute.ImputeGroupMedian("x", "g", "source", max_broadcast_bytes).fit(
        train_df
    )
    assert model.is_small == bool(max_broadcast_bytes)
    assert sorted(values(model.transform(test_df), "g", "x", "source"), key=str) == [
        ("A", 15, "group"),
        ("B", 20, "overall"),
        ("C", 1, "observed"),
        ("D", 20, "overall"),
        (None, 20, "overall"),
    ]


@pytest.mark.parametrize(
    ("learner", "train", "expected"),
    [
        (ScaleRobust(["x"]), SAMPLE_VALUES, [1.866667, None]),
        (ScaleRobust(["x"]), [5.0, 5.0], [5, None]),
        (ScaleRobust(["x"], exact=False), [1.0, 2.0, 3.0], [4, None]),
        (ScaleRobust(["x"]), [None], [None, None]),
        (ScaleStandard(["x"]), SAMPLE_VALUES, [1.647064, None]),
        (ScaleStandard(["x"]), [0.1] * 23, [9.9, None]),
        (ScaleStandard(["x"]), [None], [None, None]),
        (ImputeMean(["x"]), SAMPLE_VALUES, [10, 4.25]),
    ],
)
def test_statistics_are_fitted_on_training_data(table, learner, train, expected):
    result_df = learner.fit(table("x double", train)).transform(
        table("x double", [10.0, None])
    )
    assert values(result_df, "x") == pytest.approx(expected)


def test_unseen_and_null_levels_encode_as_zeros(table):
    train_df = table("x string", ["b", "a"])
    test_df = table("x string", ["b", "c", None])
    assert values(
        encode.OneHot(["x"]).fit(train_df).transform(test_df), "x_a", "x_b"
    ) == [(0, 1), (0, 0), (0, 0)]
    assert encode.OneHot(["x"], drop_binary=True).fit(train_df).transform(
        test_df
    ).columns == ["x_b"]
    sparse_df = encode.OneHot(["x"], sparse=True).fit(train_df).transform(test_df)
    assert values(sparse_df, "width", "active", "unseen") == [
        (2, [1], 0),
        (2, [], 1),
        (2, [], 0),
    ]


def test_levels_that_differ_only_in_case_get_their_own_columns(table):
    df = table("x string", ["A.b", "a.b"])
    assert values(encode.OneHot(["x"]).fit(df).transform(df), "x_A.b", "x_a.b#2") == [
        (1, 0),
        (0, 1),
    ]


def test_one_hot_rejects_high_cardinality_columns(spark):
    with pytest.raises(ValueError, match="levels"):
        encode.OneHot(["id"]).fit(spark.range(encode.MAX_LEVELS + 1))


def test_features_are_assembled_in_numeric_one_hot_indexed_order(table):
    schema = "n int, h string, c string"
    model = encode.AssembleFeatures(["n"], ["h"], ["c"], skip_levels=["None"]).fit(
        table(schema, [(1, "p", "x"), (2, "None", "y")])
    )
    result_df = model.transform(
        table(schema, [(7, "p", "y"), (None, "None", None), (1, None, "new")])
    )
    assert values(result_df, "features") == [[7, 1, 2], [0, 0, 0], [1, 0, 3]]
    assert (encode.feature_names(result_df), encode.feature_arities(result_df)) == (
        ["n", "h_p", "c"],
        [0, 0, 4],
    )


def test_pipeline_save_load_round_trip(spark, table, tmp_path):
    df = table(
        "g string, x double", [("é'", 0.1), ("é'", None), ("b", 1 / 3), (None, None)]
    )
    stages = [
        impute.ImputeGroupMedian("x", "g"),
        impute.ImputeMode(["g"]),
        ScaleStandard(["x"]),
        encode.OneHot(["g"]),
    ]
    model = Pipeline(stages=stages).fit(df)
    save_model(spark, model, str(tmp_path))
    assert (
        load_model(spark, str(tmp_path)).transform(df).collect()
        == model.transform(df).collect()
    )


def test_load_rejects_partially_written_model(spark, table, tmp_path):
    save_model(
        spark,
        fit([ScaleStandard(["x"])], table("x double", SAMPLE_VALUES)),
        str(tmp_path),
    )
    with pytest.raises(InterruptedError), documents.producing(spark, str(tmp_path)):
        raise InterruptedError
    with pytest.raises(ValueError, match="half written"):
        load_model(spark, str(tmp_path))
