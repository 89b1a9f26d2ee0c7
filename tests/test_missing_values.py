import pytest

from tabwright.operators.clean import (
    CapAndFlag,
    FlagRelativeGap,
    FlagRules,
    NullOutOfRange,
    flag_missing,
)
from tabwright.operators.encode import FeatureArray
from tabwright.operators.features import CyclicTime, LogFeatures, RowTotal
from tabwright.operators.impute import (
    FillConstant,
    ImputeGroupMedian,
    ImputeMedian,
    ImputeMode,
    missing_value_rules,
)
from tabwright.operators.scale import ImputeMean, ScaleRobust, ScaleStandard
from tabwright.operators.steps import fit

STAGES = [
    *(
        flag_missing(["x"]),
        FlagRules({"high": "x > 1"}),
        CapAndFlag("x", "capped"),
        FlagRelativeGap("x", "id", "off"),
    ),
    *(
        NullOutOfRange({"x": 0.0}, {"x": 3.0}, "odd"),
        FillConstant({"x": 7.0}),
        ImputeMedian(missing_value_rules(["x"])),
    ),
    *(ImputeMode(["x"]), ImputeMean(["x"]), ImputeGroupMedian("x", "kind", "source")),
    *(
        ImputeGroupMedian("x", "kind", "source", max_broadcast_bytes=0),
        ScaleRobust(["x"]),
        ScaleStandard(["x"]),
    ),
    *(
        LogFeatures({"x": "log"}, floor_at_zero=True),
        RowTotal(["x", "id"], "total"),
        CyclicTime("x"),
    ),
]


def make_df_with_missing_values(table, missing_value):
    rows = [
        (1, "a", 0.5),
        (2, "a", missing_value),
        (3, "b", 4.0),
        (4, None, missing_value),
        (5, "a", 2.0),
    ]
    return table("id int, kind string, x double", rows)


@pytest.mark.parametrize("stage", STAGES, ids=lambda stage: type(stage).__name__)
def test_nan_and_null_produce_same_output(table, side_by_side, stage):
    def collect_outputs(stage):
        input_dfs = (
            make_df_with_missing_values(table, missing_value)
            for missing_value in (None, float("nan"))
        )
        return [sorted(fit([stage], df).transform(df).collect()) for df in input_dfs]

    with_nulls, with_nans = side_by_side(collect_outputs)
    assert with_nans == with_nulls


def test_feature_array_fills_nan_with_zero(table):
    assert FeatureArray(["x"]).transform(
        make_df_with_missing_values(table, float("nan"))
    ).collect()[1].features == [0.0]
