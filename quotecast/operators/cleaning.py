"""Profiling and filling missing values."""

import operator
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.operators.reshaping import (
    NAME_COL,
    get_numeric_columns,
    get_string_columns,
)

# Placeholder category for null strings.
BLANK = " "

# HyperLogLog sketches with 2**14 buckets: a standard error of 0.8% using 8 KB per column.
_SKETCH_BITS = 14


def fill_by_type(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fill null strings with a single space and null numbers with 0, except in `keep` columns."""
    return df.fillna(BLANK, get_string_columns(df, keep)).fillna(
        0, get_numeric_columns(df, keep)
    )


def null_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return `column_name`, `n_rows`, `n_null` and `null_share` for each column, in one pass.

    If `weight` is given, row counts are weighted by that column.
    """
    null_exprs = [_count(F.isnull(column), weight).alias(column) for column in columns]
    totals_df = df.agg(_count(F.lit(True), weight).alias("n_rows"), *null_exprs)
    counts_df = totals_df.unpivot("n_rows", list(columns), NAME_COL, "n_null")
    null_ratio = F.try_divide("n_null", "n_rows")
    return counts_df.select(
        NAME_COL, "n_rows", "n_null", null_ratio.alias("null_share")
    )


def find_sparse_columns(
    counts_df: DataFrame, threshold: float, *, inclusive: bool
) -> list[str]:
    """Return the column names in a `null_counts` result whose null ratio exceeds `threshold`.

    With `inclusive`, columns at the threshold also match. Ratios are compared as exact fractions.
    """
    limit = Fraction(str(threshold))
    null_ratios = {
        row[NAME_COL]: Fraction(row.n_null, row.n_rows or 1)
        for row in counts_df.collect()
    }
    compare = operator.ge if inclusive else operator.gt
    return [name for name, ratio in null_ratios.items() if compare(ratio, limit)]


def estimate_cardinality(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each string column's non-null count `n_filled` and distinct count `n_levels`.

    Both are computed in one pass. `n_filled` is exact; `n_levels` is estimated with HyperLogLog
    sketches, so no values are shuffled. If `weight` is given, `n_filled` is weighted by that column.
    """

    def build_stats(column: str) -> Column:
        # Sketches ignore empty strings, so add a prefix to count them as a distinct value.
        sketch = F.hll_sketch_agg(F.concat(F.lit("="), column), _SKETCH_BITS)
        return F.struct(
            F.lit(column).alias(NAME_COL),
            _count(F.isnotnull(column), weight).alias("n_filled"),
            F.hll_sketch_estimate(sketch).alias("n_levels"),
        )

    return df.agg(F.array(*map(build_stats, columns)).alias("figures")).select(
        F.inline("figures")
    )


def _count(condition: Column, weight: str | None) -> Column:
    if weight is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))
