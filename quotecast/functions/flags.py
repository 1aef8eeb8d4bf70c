"""Binary indicator features. Null inputs always map to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_flag(condition: Column) -> Column:
    """Return 1 where `condition` is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def nonzero_flag(column: str) -> Column:
    """Return 1 where `column` is non-null and nonzero."""
    return binary_flag(F.col(column) != 0)


def text_flag(column: str, value: str) -> Column:
    """Return 1 where `column` equals `value`, ignoring case. Whitespace is not trimmed."""
    return binary_flag(F.lower(column) == value.lower())
