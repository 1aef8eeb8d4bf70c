"""Helpers for unioning and unpivoting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

NAME_COL = "column_name"
VALUE_COL = "value"


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cells(
    df: DataFrame,
    columns: Sequence[str],
    *,
    keep: Sequence[str] = (),
    pool: str | None = None
) -> DataFrame:
    """Unpivot `columns` into (`column_name`, `value`) rows, retaining the `keep` columns.

    The long format lets one aggregation cover all columns. If `pool` is set, it replaces every
    `column_name`, so the columns are treated as one.
    """
    long_df = df.unpivot(list(keep), list(columns), NAME_COL, VALUE_COL)
    return long_df if pool is None else long_df.withColumn(NAME_COL, F.lit(pool))


def get_string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns in schema order, except those in `exclude`."""
    return _get_columns_of_type(df, StringType, exclude)


def get_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order, except those in `exclude`."""
    return _get_columns_of_type(df, NumericType, exclude)


def _get_columns_of_type(
    df: DataFrame, data_type: type, exclude: Sequence[str]
) -> list[str]:
    fields = (field for field in df.schema if field.name not in exclude)
    return [field.name for field in fields if isinstance(field.dataType, data_type)]
