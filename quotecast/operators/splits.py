"""Holdout splits and cross-validation folds.

A split is a column expression over a row's key, so it can be applied to any table with that key
without a join or shuffle. Random ordering uses a seeded hash of the key, so the split for a given
seed is deterministic regardless of partitioning, row order or task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.operators.numbering import build_top_n_filters, add_prefix_sums

FractionLike = float | Fraction


def _to_exact_fraction(value: FractionLike) -> Fraction:
    """Convert to an exact fraction, so float error cannot round 0.1 of 30 rows up to 4."""
    fraction = Fraction(str(value))
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {value}")
    return fraction


def random_sort_key(key: str, seed: int, draw: int | Column = 0) -> Column:
    """Return a 64-bit sort key that orders `key` pseudorandomly for each seed and draw.

    Distinct integer keys never tie, because the hash is collision-free for them.
    """
    return F.xxhash64(F.lit(seed), F.lit(draw), key)


def sample_row_holdouts(
    df: DataFrame, key: str, fraction: FractionLike, *, draws: int = 1, seed: int = 0
) -> list[Column]:
    """Sample independent holdouts of exactly ceil(fraction * n) rows, identified by `key`."""
    sort_keys = [random_sort_key(key, seed, draw) for draw in range(draws)]
    filters = build_top_n_filters(
        df, sort_keys, lambda n_rows: [math.ceil(_to_exact_fraction(fraction) * n_rows)]
    )
    return [is_held_out for (is_held_out,) in filters]


def sample_group_holdouts(
    df: DataFrame,
    group_key: str,
    fraction: FractionLike,
    *,
    draws: int = 1,
    seed: int = 0,
) -> list[Column]:
    """Sample independent holdouts, adding whole groups until each exceeds `fraction` of rows."""
    sort_keys = [random_sort_key(group_key, seed, draw) for draw in range(draws)]
    filters = build_top_n_filters(
        df,
        sort_keys,
        lambda n_rows: [math.floor(_to_exact_fraction(fraction) * n_rows) + 1],
    )
    return [is_held_out for (is_held_out,) in filters]


def describe_group_holdouts(
    df: DataFrame,
    group_key: str,
    fraction: FractionLike,
    *,
    draws: int = 1,
    seed: int = 0,
    held_out_only: bool = False,
) -> DataFrame:
    """Return the assignments made by `sample_group_holdouts`, one row per `draw` and group.

    `draw_rank` is the group's 1-based rank, `n_rows` its row count, and `rows_before` the
    cumulative row count of the preceding groups. `held_out` is true if `rows_before` is at most
    `fraction` of all rows. With `held_out_only`, only held-out groups are returned.
    """
    row_limit = math.floor(_to_exact_fraction(fraction) * df.count())
    group_sizes_df = df.groupBy(group_key).agg(F.count("*").alias("n_rows"))
    draws_df = group_sizes_df.withColumn(
        "draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1)))
    )
    ranked_df = add_prefix_sums(
        draws_df.withColumn("_order", random_sort_key(group_key, seed, F.col("draw"))),
        {"groups_before": F.lit(1), "rows_before": F.col("n_rows")},
        within="draw",
        hashed="_order",
        tiebreak=group_key,
        up_to={"rows_before": row_limit} if held_out_only else None,
    )
    is_held_out = F.col("rows_before") <= row_limit
    draw_rank = (F.col("groups_before") + 1).alias("draw_rank")
    return ranked_df.select(
        "draw",
        group_key,
        draw_rank,
        "n_rows",
        "rows_before",
        is_held_out.alias("held_out"),
    )


def build_tail_holdout(
    df: DataFrame, sort_key: Column, fraction: FractionLike
) -> Column:
    """Hold out the last ceil(fraction * n) rows, ordered by the unique integer `sort_key`."""
    [[is_train]] = build_top_n_filters(
        df,
        [sort_key],
        lambda n_rows: [n_rows - math.ceil(_to_exact_fraction(fraction) * n_rows)],
    )
    return ~is_train


def assign_block_folds(df: DataFrame, sort_key: Column, folds: int) -> Column:
    """Assign contiguous folds by `sort_key`; the first n mod `folds` folds get one extra row."""

    def get_fold_boundaries(n_rows: int) -> list[int]:
        fold_size, remainder = divmod(n_rows, folds)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, folds)]

    [boundary_filters] = build_top_n_filters(df, [sort_key], get_fold_boundaries)
    return _compute_fold_index(boundary_filters)


def assign_shuffled_folds(
    df: DataFrame, key: str, folds: int, *, seed: int = 0
) -> Column:
    """Randomly assign floor(n / folds) rows to each fold; the last also gets the remainder."""

    def get_fold_boundaries(n_rows: int) -> list[int]:
        return [fold * (n_rows // folds) for fold in range(1, folds)]

    [boundary_filters] = build_top_n_filters(
        df, [random_sort_key(key, seed)], get_fold_boundaries
    )
    return _compute_fold_index(boundary_filters)


def assign_group_folds(group_key: str, folds: int, *, seed: int = 0) -> Column:
    """Assign all rows of a group to the same fold, chosen uniformly at random."""
    return F.pmod(random_sort_key(group_key, seed), F.lit(folds)).cast("int")


def folds_to_holdouts(fold: Column, folds: int) -> list[Column]:
    """Convert a fold index column into one holdout filter per fold."""
    return [fold == fold_index for fold_index in range(folds)]


def _compute_fold_index(boundary_filters: Sequence[Column]) -> Column:
    return sum(
        ((~within_boundary).cast("int") for within_boundary in boundary_filters),
        F.lit(0),
    )
