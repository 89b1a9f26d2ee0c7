"""Test the readers and writers. The malformed CSV lines in this module are synthetic."""

import pytest

from tabwright.plans.ingest import Feed, ingest_feed, read_source
from tabwright.queries import deliveries_sql
from tabwright.sources import csv_lines, documents
from tabwright.sources.csv_splits import read_csv_splits, write_csv_splits
from tabwright.sources.schemas import FEEDS
from tabwright.sources.tables import Table
from tests.harsh_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_table, values, write_feed_files

NOTES = Table("notes", {"id": "int", "amount": "double", "note": "string"})


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text("".join(f"{i}\r\n" for i in range(1, 2001)))
    (tmp_path / "b.csv").write_text("1\n2\n")
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = (
        csv_lines.read_lines(isolated_spark, str(tmp_path)).orderBy("line_id").collect()
    )
    assert [line.line_id for line in lines] == list(range(1, 2003))
    assert (
        [line.line_no for line in lines]
        == [int(line.line_text) for line in lines]
        == [*range(1, 2001), 1, 2]
    )


def test_parses_valid_lines_and_rejects_malformed_lines_with_reason(spark, tmp_path):
    valid_lines = [
        '1,2.5,"a, ""b"""',
        '"2",NA, ',
        '+3,"",' + '"' + 'x""' * 20_000 + '"',
    ]
    errors_by_line = {
        "4,1": "wrong number of fields",
        "4,1,x,y": "wrong number of fields",
        '4,1,"open': "bad quoting",
        '4,1,in"side': "bad quoting",
        "4.0,1,x": "id is no int",
        "2147483648,1,x": "id is no int",
        "4,4d,x": "amount is no double",
        "4, 1,x": "amount is no double",
    }
    (tmp_path / "notes.csv").write_text(
        "\n".join(["id,amount,note", *valid_lines, "", *errors_by_line])
    )
    parsed_df = csv_lines.parse_records(
        csv_lines.read_lines(spark, str(tmp_path)), NOTES
    )
    expected = [(1, 2.5, 'a, "b"'), (2, None, " "), (3, None, 'x"' * 20_000)]
    assert sorted(values(csv_lines.accepted(parsed_df), *NOTES.columns)) == expected
    assert (
        dict(values(csv_lines.rejected(parsed_df), "line_text", "problem"))
        == errors_by_line
    )


@pytest.mark.parametrize("feed", FEEDS)
def test_file_ingestion_matches_landing_table_ingestion(spark, duck, tmp_path, feed):
    write_feed_files(duck, feed, tmp_path / "in")
    result = ingest_feed(Feed(spark, feed, str(tmp_path / "in")), str(tmp_path / "out"))
    statement = getattr(deliveries_sql, f"INGEST_{feed.upper()}_CSV")
    expected = duck.sql(statement).to_arrow_table().drop_columns("file_name")
    assert_same_table(result.records.select(*FEEDS[feed].columns).toArrow(), expected)
    data_lines = duck.sql(
        f"FROM csv_lines WHERE feed = '{feed}' AND line_no > 1 AND line_text <> ''"
    )
    assert result.quarantine.count() == len(data_lines) - len(expected) > 0


def test_missing_id_column_defaults_to_line_number(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("amount,note\n1.5,a\n2.5,b\n")
    schema = Table(
        "notes",
        {"note_id": "bigint", "author_id": "bigint", **NOTES.without("id").types},
    )
    source_glob = f"{tmp_path}/*.csv"
    notes_df = read_source(spark, schema, source_glob, "csv", str(tmp_path))
    assert sorted(values(notes_df, *notes_df.columns)) == [
        (2, None, 1.5, "a"),
        (3, None, 2.5, "b"),
    ]
    with pytest.raises(ValueError, match="header does not have"):
        read_source(spark, FEEDS["credit"], source_glob, "csv", str(tmp_path))


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        ",whole,gappy,late.text,NA\n1, 7,1,1,\n2,-8,NA,x,\nshort\n"
    )
    parsed_df = csv_lines.parse_with_inferred_schema(
        csv_lines.read_lines(spark, str(tmp_path)), index_column="row_id"
    )
    assert dict(parsed_df.dtypes) == {
        "row_id": "bigint",
        "whole": "bigint",
        "gappy": "double",
        "late.text": "string",
        "NA": "double",
    }
    assert sorted(values(parsed_df, *parsed_df.columns)) == [
        (1, 7, 1, "1", None),
        (2, -8, None, "x", None),
    ]


def test_conform_enforces_declared_schema(table):
    conformed_df = NOTES.conform(
        table("extra int, note string, amount int, id int", [(0, "a", 2, 1)])
    )
    assert conformed_df.dtypes == list(NOTES.types.items())
    with pytest.raises(ValueError, match="lacks: note"):
        NOTES.conform(table("id int, amount double", []))
    with pytest.raises(ValueError, match="amount is string"):
        NOTES.conform(table("id int, amount string, note string", []))


def test_csv_splits_round_trip_and_overwrite_previous_output(spark, table, tmp_path):
    texts = [*EDGE_CASE_STRINGS, None, "\0", '""', ' "a" ', "\ufeff", r"\x5C"]
    rows = [
        (i, 1 / (i + 3) * 10.0 ** (i * 20 - 300), text) for i, text in enumerate(texts)
    ]
    write_csv_splits(table(NOTES.ddl, rows), table(NOTES.ddl, rows), str(tmp_path))
    write_csv_splits(
        table(NOTES.ddl, rows), table(NOTES.ddl, [(None, None, None)]), str(tmp_path)
    )
    train_df, test_df = read_csv_splits(spark, str(tmp_path))
    assert sorted(values(train_df, *NOTES.columns)) == rows
    assert values(test_df, *NOTES.columns) == [(None, None, None)]


def test_csv_splits_do_not_overwrite_unmanaged_directory(table, tmp_path):
    (tmp_path / "train").mkdir()
    (tmp_path / "train" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv_splits(table("x int", [1]), table("x int", [2]), str(tmp_path))
    assert (tmp_path / "train" / "notes.txt").read_text() == "keep"


def test_write_json_overwrites_entire_document(spark, tmp_path):
    path = str(tmp_path / "reports" / "report.json")
    documents.write_json(spark, path, {"old": "x" * 100})
    documents.write_json(spark, path, {"a": {"b": [0.1, "é"]}})
    assert dict(documents.flatten_scalars(documents.read_json(spark, path))) == {
        "a.b.1": 0.1,
        "a.b.2": "é",
    }
