import duckdb
import pytest

from tabwright.llm import queries, queries_sql
from tests.support import assert_same_table


@pytest.mark.parametrize("name", ["exact_duplicates", "benchmark_overlap"])
def test_report_matches_reference_sql(spark, data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)
