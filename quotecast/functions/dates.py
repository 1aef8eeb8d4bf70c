"""Calendar features extracted from a date column."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_FIELDS: dict[str, Callable[[str], Column]] = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "day": F.dayofmonth,
    "dayofyear": F.dayofyear,
    "dayofweek": F.weekday,
    "cum_month": lambda date_col: F.year(date_col) * 12 + F.month(date_col),
    "iso_week": F.weekofyear,
    "week": lambda date_col: F.ceil(F.dayofyear(date_col) / 7).cast("int"),
}


def calendar_fields(
    date_col: str, fields: Iterable[str] = CALENDAR_FIELDS
) -> dict[str, Column]:
    """Return the requested calendar fields of `date_col` as a mapping for `withColumns`.

    `dayofweek` ranges from 0 (Monday) to 6 (Sunday), and `cum_month` is a cumulative month count
    across years. `iso_week` follows ISO 8601, while `week` counts seven-day blocks from 1 January.
    """
    return {field: CALENDAR_FIELDS[field](date_col) for field in fields}
