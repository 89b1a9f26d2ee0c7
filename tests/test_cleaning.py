"""Tests for row-level transformations, using synthetic dirty data."""

import math

import pytest

from tabwright.functions import sql
from tabwright.operators import clean, rows
from tabwright.operators.features import CyclicTime, LogFeatures, RowTotal
from tests.harsh_tables import EDGE_CASE_STRINGS
from tests.support import values


def test_sql_literals_round_trip(spark):
    literals = [
        *EDGE_CASE_STRINGS,
        "\0",
        "100%_",
        -3,
        2**62,
        -1e-300,
        0.1 + 0.2,
        math.inf,
        True,
        None,
        [1.5, None],
    ]
    assert (
        list(spark.range(1).selectExpr(*map(sql.literal, literals)).first()) == literals
    )


def test_column_names_may_have_dots_hyphens_and_backticks(table):
    name = "30-59 days.late`"
    df = table("x double", [2.0, None]).toDF(name)
    assert values(clean.flag_missing([name]).transform(df), f"{name}_missing") == [0, 1]
    assert values(clean.CapAndFlag(name, "capped").transform(df), name) == [1.0, None]


def test_coerce_numeric_parses_only_decimal_strings(table):
    df = table(
        "x string",
        ["\t43", "\xa0+.5e1 ", "\t?", " ", "nan", "1d", "4,6", "1e999", "1\n2", None],
    )
    assert (
        values(clean.CoerceNumeric(["x"]).transform(df), "x")
        == [43.0, 5.0] + [None] * 8
    )


def test_text_is_stripped_before_missing_tokens_are_recognised(table):
    df = table("x string", ["\tno", " ? ", "a b\u2003", None])
    assert values(clean.NormalizeText(["x"], ["?"]).transform(df), "x") == [
        "no",
        None,
        "a b",
        None,
    ]


def test_encodes_labels_by_mapping_and_by_equality(table):
    mapped_df = clean.EncodeLabel("x", "y", "ckd", "notckd").transform(
        table("x string", ["ckd\t", "notckd", "other"])
    )
    equality_df = clean.EncodeLabel("x", "y", "Yes").transform(
        table("x string", ["Yes", "yes", None])
    )
    assert (values(mapped_df, "y"), values(equality_df, "y")) == (
        [1, 0, None],
        [1, 0, 0],
    )


def test_unmapped_levels_are_kept_by_merge_levels_and_nulled_by_map_values(table):
    df = table("x string", ["a", "b", None])
    assert values(clean.MergeLevels(["x"], {"a": "c"}).transform(df), "x") == [
        "c",
        "b",
        None,
    ]
    assert values(clean.MapValues({"x": {"a": 1}}).transform(df), "x") == [
        1,
        None,
        None,
    ]


def test_capping_keeps_nulls(table):
    capped_df = clean.CapAndFlag("x", "flag").transform(
        table("x double", [0.5, 1.0, 1.5, None])
    )
    assert values(capped_df, "x", "flag") == [(0.5, 0), (1.0, 0), (1.0, 1), (None, 0)]


def test_only_out_of_range_values_are_nulled(table):
    df = table(
        "sc double, sod double, pot double",
        [(20.0, 100.0, 15.0), (76.0, 140.0, None), (None, 4.5, 3.0)],
    )
    cleaned_df = clean.NullOutOfRange(
        {"sod": 100.0}, {"sc": 20.0, "pot": 15.0}, "flag"
    ).transform(df)
    assert values(cleaned_df, *cleaned_df.columns) == [
        (20, 100, 15, 0),
        (None, 140, None, 1),
        (None, None, 3, 1),
    ]


def test_relative_gap_flag_requires_nonzero_expected_value(table):
    df = table(
        "n int, price double, total double",
        [(0, 50.0, 99.0), (2, 50.0, 110.0), (2, 50.0, 111.0), (None, 1.0, 1.0)],
    )
    assert values(
        clean.FlagRelativeGap("total", "n * price", "flag").transform(df), "flag"
    ) == [0, 0, 1, 0]


def test_time_of_day_wraps_around(table):
    encoded_df = CyclicTime("t").transform(
        table("t double", [0.0, 21600.0, 86400.0, -21600.0])
    )
    assert values(encoded_df, "hour_sin") == pytest.approx([0, 1, 0, -1])
    assert values(encoded_df, "hour_cos") == pytest.approx([1, 0, 1, 0])


def test_logs_and_totals_propagate_nulls(table):
    df = table("x double, y double", [(-2.0, 1.0), (None, 1.0)])
    assert values(LogFeatures({"x": "log"}).transform(df), "log") == [None, None]
    assert values(
        LogFeatures({"x": "log"}, floor_at_zero=True).transform(df), "log"
    ) == [0.0, None]
    assert values(RowTotal(["x", "y"], "total").transform(df), "total") == [-1.0, None]


def test_deduplicate_keeps_lowest_id_row_with_its_secondary_ids(table):
    df = table(
        "id int, code string, x int", [(3, "a", None), (1, "z", None), (2, "b", 5)]
    )
    assert sorted(
        values(rows.deduplicate_rows(df, "id", ["code"]), "id", "code", "x")
    ) == [(1, "z", None), (2, "b", 5)]


def test_exclude_keys_keeps_rows_with_null_keys(table):
    assert values(
        rows.exclude_keys(table("id int", [1, 2, None]), "id", [2]), "id"
    ) == [1, None]


def test_select_features_reports_all_missing_columns(table):
    with pytest.raises(ValueError, match="lacks: y, z"):
        rows.select_features(table("x int", [1]), ["x", "y", "z"])
