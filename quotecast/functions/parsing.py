"""Strict parsers for CSV lines and fields. Malformed values parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
NULL_STRINGS = ("", "NA")

# Possessive quantifiers keep the regex engine from recursing on very long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"({_QUOTED}|[^,]*+),"
_WELL_QUOTED_LINE = rf'\A(?:(?:{_QUOTED}|(?!")[^,]*+),)*+\z'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes, preserving the quotes in each field."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)


def is_well_quoted(line: Column) -> Column:
    """Return whether every field that starts with a quote ends with a matching closing quote."""
    return ~line.contains('"') | F.concat(line, F.lit(",")).rlike(_WELL_QUOTED_LINE)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed quoted field and unescape doubled quotes."""
    inner = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z"), inner
    ).otherwise(field)


def missing_to_null(text: Column) -> Column:
    """Replace the missing-value markers in `NULL_STRINGS` with null."""
    return F.when(~text.isin(*NULL_STRINGS), text)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-mm-dd format."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))
