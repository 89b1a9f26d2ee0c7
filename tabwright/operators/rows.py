"""Column selection, row filtering and deduplication."""

from __future__ import annotations

from collections.abc import Container, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tabwright.functions import sql
from tabwright.functions.numeric import nan_to_null
from tabwright.sources.tables import require_columns


def select_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, reporting all missing columns in a single error."""
    require_columns(df, columns, "the feature list")
    return sql.select(df, columns)


def find_columns(
    df: DataFrame, numeric: bool = False, prefix: str = "", exclude: Iterable[str] = ()
) -> list[str]:
    """Find column names by type and prefix. Pass an earlier table's columns as ``exclude`` to list only new ones."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if field.name.startswith(prefix)
        and field.name not in excluded
        and (not numeric or isinstance(field.dataType, NumericType))
    ]


def replace_nans_with_null(
    df: DataFrame, subset: Container[str] | None = None
) -> DataFrame:
    """Replace NaN with null in all columns, or only in ``subset``, so missing values have a single representation."""
    replacements = {
        name: f"{dtype}({nan_to_null(sql.quote(name))})"
        for name, dtype in df.dtypes
        if dtype in ("float", "double") and (subset is None or name in subset)
    }
    return sql.with_columns(df, replacements) if replacements else df


def exclude_keys(df: DataFrame, column: str, keys: Iterable) -> DataFrame:
    """Filter out rows with the given keys. Rows with a null key are kept."""
    return df.filter(
        f"{sql.quote(column)} IS NULL OR NOT {sql.is_in(sql.quote(column), keys)}"
    )


def deduplicate_rows(
    df: DataFrame, id_column: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on all columns except ``id_column`` and ``ignore``, keeping the row with the lowest ID.

    Nulls compare equal. Map-side aggregation removes duplicates before the shuffle, so large groups do not cause skew.
    """
    key_columns = [
        column for column in df.columns if column != id_column and column not in ignore
    ]
    ignored_column_aggs = {
        column: f"min_by({sql.quote(column)}, {sql.quote(id_column)})"
        for column in ignore
    }
    return sql.select(
        sql.aggregate(
            df,
            key_columns,
            {id_column: f"min({sql.quote(id_column)})", **ignored_column_aggs},
        ),
        df.columns,
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest value of the ``order_by`` expression for each key."""
    return sql.aggregate(
        df, keys, {"first_row": f"min_by(struct(*), {order_by})"}
    ).select("first_row.*")


def preview(df: DataFrame, id_column: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ID, regardless of file layout."""
    return df.orderBy(sql.quote(id_column)).limit(num_rows)


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by column name. If ``allow_missing_columns`` is set, fill missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=allow_missing_columns),
        dfs,
    )


def union_with_source(
    dfs_by_source: Mapping[str | int, DataFrame], column: str
) -> DataFrame:
    """Union DataFrames with :func:`union_all`, prepending a column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{sql.literal(source)} AS {sql.quote(column)}", "*")
        for source, df in dfs_by_source.items()
    )
