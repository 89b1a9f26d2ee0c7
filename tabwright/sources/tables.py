"""Table schema definitions and schema-validated Parquet reads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tabwright.functions.sql import quote
from tabwright.sources import documents

_WIDENING_CASTS = {
    ("int", "bigint"),
    ("int", "double"),
    ("bigint", "double"),
    ("float", "double"),
}


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{required_by} needs columns that the input lacks: {', '.join(missing_columns)}"
        )


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` exists and was not written by this library."""
    spark = df.sparkSession
    parent, separator, name = path.rstrip("/").rpartition("/")
    marker_path = f"{parent}{separator}.{name}.tabwright"
    if not documents.exists(spark, marker_path):
        if documents.exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by this library, so it will not be replaced"
            )
        documents.touch(spark, marker_path)
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous run's output, and return a DataFrame over the written files."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Table:
    """A table's name and schema, given as an ordered mapping of column names to SQL types."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote(column)} {data_type}" for column, data_type in self.types.items()
        )

    def without(self, *columns: str) -> Table:
        return Table(
            self.name,
            {
                column: data_type
                for column, data_type in self.types.items()
                if column not in columns
            },
        )

    def path_in(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, widening numeric types. Raise on missing columns or other type mismatches."""
        require_columns(df, self.types, f"table {self.name}")
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column} is {actual_types[column]}, not {expected_type}"
            for column, expected_type in self.types.items()
            if actual_types[column] != expected_type
            and (actual_types[column], expected_type) not in _WIDENING_CASTS
        ]
        if mismatches:
            raise ValueError(
                f"table {self.name} has columns of the wrong type: {'; '.join(mismatches)}"
            )
        if list(actual_types.items()) == list(self.types.items()):
            return df
        return df.selectExpr(
            *(
                f"cast({quote(name)} AS {data_type}) AS {quote(name)}"
                for name, data_type in self.types.items()
            )
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self.conform(spark.read.parquet(path))

    def load(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table from ``<folder>/<name>.parquet``."""
        return self.read(spark, self.path_in(folder))
