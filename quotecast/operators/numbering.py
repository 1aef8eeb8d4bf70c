"""Exact row numbers, prefix sums and top-N thresholds without a single-partition sort."""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.workspace import materialize, create_small_df

_RANGE_ID_COL = "_range"
_LOCAL_INDEX_COL = "_serial"
_OFFSET_COL = "_shift"

# Each pass of the threshold search divides a value range into about 2**10 bins.
_HISTOGRAM_BITS = 10


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], *, into: str, within: str | None = None
) -> DataFrame:
    """Add zero-based row numbers ordered by `order_by`, which must uniquely identify rows.

    Rows are range-partitioned and numbered within each partition; only partition sizes are
    collected to compute the global offsets. If `within` names a low-cardinality string column,
    numbering restarts for each of its values.
    """
    if within and sizing.is_small(df, sizing.TINY_BYTES):
        window = Window.partitionBy(within).orderBy(*order_by)
        return df.withColumn(into, (F.row_number().over(window) - 1).cast("bigint"))

    sort_keys = [within, *order_by] if within else list(order_by)
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    index_cols = {
        _RANGE_ID_COL: F.spark_partition_id(),
        _LOCAL_INDEX_COL: F.monotonically_increasing_id(),
    }
    # Range boundaries are resampled on every action, so materialize to keep the IDs stable.
    indexed_df = materialize(sorted_df.withColumns(index_cols))
    indexed_df = indexed_df.withColumn("_group", F.col(within) if within else F.lit(""))

    partition_stats = (
        indexed_df.groupBy("_group", _RANGE_ID_COL)
        .agg(F.min(_LOCAL_INDEX_COL), F.count("*"))
        .collect()
    )
    running_counts: Counter[str] = Counter()
    offsets = []
    for group, range_id, first_index, row_count in sorted(partition_stats):
        offsets.append((group, range_id, running_counts[group] - first_index))
        running_counts[group] += row_count
    offsets_df = create_small_df(
        df.sparkSession,
        offsets,
        f"_group string, {_RANGE_ID_COL} int, {_OFFSET_COL} bigint",
    )
    joined_df = indexed_df.join(F.broadcast(offsets_df), ["_group", _RANGE_ID_COL])
    return joined_df.select(
        *df.columns, (F.col(_LOCAL_INDEX_COL) + F.col(_OFFSET_COL)).alias(into)
    )


def add_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    *,
    within: str,
    hashed: str,
    tiebreak: str,
    up_to: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum for each of `values`, partitioned by `within`.

    Rows are ordered by the 64-bit hash column `hashed`, then by `tiebreak`. Hashes are uniformly
    distributed, so their top bits split the rows into evenly sized buckets. Each prefix sum is a
    window sum within the bucket plus the total of all preceding buckets; only those totals, a few
    per shuffle partition, are broadcast.

    `up_to` keeps only rows whose prefix sums are within the given limits, and requires non-negative
    values. Buckets that start above a limit are filtered out before the shuffle.
    """
    bucket_bits = (4 * sizing.get_shuffle_partitions(df.sparkSession)).bit_length()
    bucketed_df = df.withColumn(_RANGE_ID_COL, F.shiftright(hashed, 64 - bucket_bits))
    totals_df = bucketed_df.groupBy(within, _RANGE_ID_COL).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    bucket_window = Window.partitionBy(within).orderBy(_RANGE_ID_COL)
    offset_cols = [
        (F.sum(name).over(bucket_window) - F.col(name)).alias(name) for name in values
    ]
    offsets_df = totals_df.select(
        within, _RANGE_ID_COL, F.struct(*offset_cols).alias(_OFFSET_COL)
    )

    row_window = Window.partitionBy(within, _RANGE_ID_COL).orderBy(hashed, tiebreak)
    row_window = row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix_sums = {
        name: F.col(_OFFSET_COL)[name] + F.sum(value).over(row_window) - value
        for name, value in values.items()
    }
    joined_df = bucketed_df.join(F.broadcast(offsets_df), [within, _RANGE_ID_COL])
    limits = (up_to or {}).items()
    for name, limit in limits:
        joined_df = joined_df.filter(F.col(_OFFSET_COL)[name] <= limit)
    result_df = joined_df.withColumns(prefix_sums).drop(_RANGE_ID_COL, _OFFSET_COL)
    for name, limit in limits:
        result_df = result_df.filter(F.col(name) <= limit)
    return result_df


class _ValueRange(NamedTuple):
    """The inclusive range from `low` to `high` of the sort expression at index `ordering`."""

    ordering: int
    low: int
    high: int


class _RankTarget(NamedTuple):
    """A search target: the row at zero-based `rank` within the value range `span`."""

    span: _ValueRange
    rank: int


def build_top_n_filters(
    df: DataFrame,
    sort_exprs: Sequence[Column],
    get_limits: Callable[[int], Sequence[int]],
) -> list[list[Column]]:
    """Return filter conditions that select exactly the first N rows of `df`.

    `get_limits` maps the total row count to the requested values of N. The result has one
    condition per sort expression (a non-null integer) and N; rows that tie with the Nth row are
    included. Each threshold is found by narrowing a histogram about 1000x per pass, so a trillion
    rows take four or five single-column scans and no input rows are shuffled.
    """
    spans = [
        _ValueRange(index, -(2**63), 2**63 - 1) for index in range(len(sort_exprs))
    ]
    histograms = _compute_histograms(df, sort_exprs, spans)
    total_rows = sum(row_count for _, row_count in histograms[spans[0]])
    limits = [min(limit, total_rows) for limit in get_limits(total_rows)]
    targets = {
        (span.ordering, limit): _RankTarget(span, limit - 1)
        for span in spans
        for limit in limits
        if limit > 0
    }
    thresholds = {}
    while targets:
        narrowed = {
            key: _narrow_to_bin(target, histograms[target.span])
            for key, target in targets.items()
        }
        thresholds |= {
            key: span.low
            for key, (span, _) in narrowed.items()
            if span.low == span.high
        }
        targets = {
            key: target for key, target in narrowed.items() if key not in thresholds
        }
        if targets:
            histograms = _compute_histograms(
                df, sort_exprs, sorted({t.span for t in targets.values()})
            )
    return [
        [
            sort_expr <= thresholds[index, limit] if limit > 0 else F.lit(False)
            for limit in limits
        ]
        for index, sort_expr in enumerate(sort_exprs)
    ]


def _narrow_to_bin(
    target: _RankTarget, bins: Sequence[tuple[_ValueRange, int]]
) -> _RankTarget:
    """Narrow a target to its bin. A bin's first or last row resolves directly to its min or max."""
    cumulative_counts = list(accumulate(row_count for _, row_count in bins))
    bin_index = bisect_right(cumulative_counts, target.rank)
    span, row_count = bins[bin_index]
    rank = target.rank - (cumulative_counts[bin_index] - row_count)
    if rank == 0:
        return _RankTarget(span._replace(high=span.low), 0)
    if rank == row_count - 1:
        return _RankTarget(span._replace(low=span.high), 0)
    return _RankTarget(span, rank)


def _compute_histograms(
    df: DataFrame, sort_exprs: Sequence[Column], spans: Sequence[_ValueRange]
) -> dict[_ValueRange, list[tuple[_ValueRange, int]]]:
    """Return the non-empty bins of each value range with their row counts, in ascending order."""
    range_filters, bin_exprs = [], []
    for index, span in enumerate(spans):
        value = sort_exprs[span.ordering].cast("bigint")
        shift = max((span.high - span.low).bit_length() - _HISTOGRAM_BITS, 0)
        range_filters.append(value.between(span.low, span.high))
        entry = F.struct(
            F.lit(index).alias("span"),
            F.shiftright(value, shift).alias("bin"),
            value.alias("value"),
        )
        bin_exprs.append(F.when(range_filters[-1], entry))
    entries_df = (
        df.filter(reduce(or_, range_filters))
        .select(F.inline(F.array(*bin_exprs)))
        .dropna()
    )
    bins_df = entries_df.groupBy("span", "bin").agg(
        F.min("value"), F.max("value"), F.count("*")
    )

    histograms = defaultdict(list)
    for index, _, low, high, row_count in sorted(bins_df.collect()):
        histograms[spans[index]].append(
            (_ValueRange(spans[index].ordering, low, high), row_count)
        )
    return histograms
