import math

import pytest

from tabwright.operators import checks, profile
from tabwright.operators.distributions import box_stats, histogram
from tests.harsh_tables import EDGE_CASE_STRINGS
from tests.support import values


def test_free_text_levels_are_numbered_across_buckets(table):
    levels = [*EDGE_CASE_STRINGS, *(f"remark {i}" for i in range(300))]
    df = table(
        "x string, empty string", [(level, None) for level in levels * 2 + [None]]
    )
    actual = profile.level_counts(df, ["empty", "x"], rows_per_bucket=40)
    assert sorted(values(actual, "position", "level")) == list(
        enumerate(sorted(levels), start=1)
    )
    assert set(values(actual, "column_name", "n_rows", "percent")) == {
        ("x", 2, 100 / len(levels))
    }


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [([1.0, 2.0, 4.0, 10.0], 1.469335), ([0.1] * 9, 0), ([1.0, 2.0], None)],
)
def test_skewness_is_corrected_for_bias(table, numbers, expected):
    assert table("x double", numbers).selectExpr(profile.sample_skewness("x")).first()[
        0
    ] == pytest.approx(expected)


def test_correlations_use_complete_pairs_and_skip_constants(table):
    rows = [
        (1.0, 0.1, 5.0, 3),
        (2.0, 0.1, None, 2),
        (3.0, 0.1, math.nan, 1),
        (9.0, 0.1, None, None),
    ]
    df = table("a double, constant double, lone double, y int", rows)
    actual = profile.target_correlation(df, ["a", "constant", "lone"], "y")
    assert sorted(values(actual, *actual.columns)) == [
        ("a", 3, pytest.approx(-1), 1),
        ("constant", 3, None, None),
        ("lone", 1, None, None),
    ]


def test_profiles_report_columns_of_empty_table(table):
    empty_df = table("x double", [])
    assert tuple(profile.describe_columns(empty_df, ["x"]).first()) == (
        "x",
        0,
        *[None] * 7,
    )
    assert tuple(profile.table_profile(empty_df).first()) == (
        "x",
        1,
        "double",
        0,
        0,
        None,
        0,
        True,
    )
    assert tuple(profile.distinct_profile(empty_df).first()) == ("x", 0, 0)


def test_duplicate_profile_treats_nan_and_null_as_equal(table):
    df = table(
        "id int, x double", [(1, None), (2, math.nan), (3, 0.0), (4, -0.0), (5, 1.0)]
    )
    actual = profile.duplicate_profile(df, ["id"])
    assert sorted(values(actual, *actual.columns)) == [(1, 1, 0, 0), (2, 2, 2, 40)]


def test_histogram_includes_upper_bound_and_pads_single_value_range(table):
    df = table(
        "y int, x double",
        [(0, 0.0), (0, 1.0), (0, 4.0), (0, None), (1, 7.0), (2, None)],
    )
    actual = sorted(
        values(histogram(df, "y", "x", bins=4), "y", "low", "n_rows", "excluded")
    )
    assert actual[:4] == [(0, 0, 1, 1), (0, 1, 1, 1), (0, 2, 0, 1), (0, 3, 1, 1)]
    assert actual[4:] == [
        (1, 6.5, 0, 0),
        (1, 6.75, 0, 0),
        (1, 7, 1, 0),
        (1, 7.25, 0, 0),
    ]


def test_box_plot_whiskers_never_end_inside_iqr(table):
    stats = box_stats(
        table("y int, x double", [(0, 1.0), (0, 1.0), (0, 1.0), (0, 101.0)]), "y", "x"
    ).first()
    assert (stats.q3, stats.whisker_low, stats.whisker_high, stats.outliers) == (
        26,
        1,
        26,
        1,
    )


def test_missing_value_fails_range_check(table):
    actual = checks.range_check(
        table("fine double, gappy double", [(0.0, 0.5), (1.0, None)]),
        ["fine", "gappy"],
        0,
        1,
    )
    assert values(actual, "column_name", "n", "passed") == [
        ("fine", 0, True),
        ("gappy", 1, False),
    ]
