"""Skew-resistant joins between fact and dimension tables.

A dimension is broadcast only if it passes a size check. Larger ones use a shuffle join, and any
key with more fact rows than half an average partition is salted: its fact rows are distributed
across several tasks, and its dimension row is replicated to each of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast import sizing

_LOOKUP_KEY_COL = "_lookup_key"
_HOT_KEY_COL = "_hot_key"
_NUM_SALTS_COL = "_salts"
_SALT_COL = "_salt"


def join_dimensions(
    fact_df: DataFrame,
    *dimensions: DataFrame,
    on: str,
    how: str = "left",
    row_id: str = "id",
    spread: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `fact_df` to dimensions that are each unique on the join key `on`.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. `row_id` names a column that identifies
    fact rows within a key; salts are derived from its hash, so task retries are deterministic.
    The fact table is shuffled at most once, however many dimensions are large, and before any
    broadcast join widens it. Set `spread` ahead of expensive work to distribute the rows across
    all cores even when the join needs no shuffle. Pass `key_counts`, a table of (key, row count),
    to skip the fact table scan that detects hot keys.
    """
    small_dims = [dim_df for dim_df in dimensions if sizing.is_small(dim_df)]
    large_dims = [dim_df for dim_df in dimensions if dim_df not in small_dims]
    if large_dims:
        shuffle_dims = (
            _prune_dimensions(large_dims, fact_df, on)
            if sizing.is_small(fact_df)
            else large_dims
        )
        counts_df = (
            fact_df.groupBy(f"`{on}`").count() if key_counts is None else key_counts
        )
        joined_df = _salted_join(
            fact_df, shuffle_dims, _find_hot_keys(counts_df), on, how, row_id
        )
    else:
        joined_df = sizing.spread(fact_df, row_id) if spread else fact_df
    for dim_df in small_dims:
        joined_df = joined_df.join(F.broadcast(dim_df), on, how)
    if how in ("left_semi", "left_anti"):
        return joined_df.select(*fact_df.columns)
    dim_cols = (
        column for dim_df in dimensions for column in dim_df.columns if column != on
    )
    return joined_df.select(*fact_df.columns, *dim_cols)


def left_join_one_to_one(df: DataFrame, *dimensions: DataFrame, on: str) -> DataFrame:
    """Left-join tables that are all unique on the join key `on`, so there is no key skew.

    Large tables always use a sort-merge join. Spark would otherwise broadcast a narrow projection
    of millions of rows, because it estimates the size as a small fraction of a compressed file.
    """
    for dim_df in dimensions:
        right_df = (
            F.broadcast(dim_df) if sizing.is_small(dim_df) else dim_df.hint("merge")
        )
        df = df.join(right_df, on, "left")
    return df


@dataclass(frozen=True)
class DimensionRole:
    """A role-playing (key, value) dimension, joined on the SQL `key` and output as `name`."""

    name: str
    key: str
    dimension: DataFrame


def join_dimension_roles(
    fact_df: DataFrame,
    roles: Sequence[DimensionRole],
    *,
    how: str = "left",
    row_id: str = "id",
) -> DataFrame:
    """Add one column per role. Roles that share a small dimension reuse the same broadcast."""
    broadcast_dims = {
        dim_df: F.broadcast(dim_df)
        for dim_df in {role.dimension for role in roles}
        if sizing.is_small(dim_df, sizing.TINY_BYTES)
    }
    join_keys = {role: f"{_LOOKUP_KEY_COL}_{index}" for index, role in enumerate(roles)}
    joined_df = fact_df
    for role in sorted(roles, key=lambda role: role.dimension in broadcast_dims):
        join_key = join_keys[role]
        dim_df = broadcast_dims.get(role.dimension, role.dimension).toDF(
            join_key, role.name
        )
        if role.dimension in broadcast_dims:
            joined_df = joined_df.join(dim_df, F.expr(f"{role.key} = {join_key}"), how)
        else:
            keyed_df = joined_df.withColumn(join_key, F.expr(role.key))
            hot_keys_df = _find_hot_keys(fact_df.groupBy(F.expr(role.key)).count())
            joined_df = _salted_join(
                keyed_df, [dim_df], hot_keys_df, join_key, how, row_id
            )
    return joined_df.drop(*join_keys.values())


def _prune_dimensions(
    dimensions: Sequence[DataFrame], fact_df: DataFrame, on: str
) -> list[DataFrame]:
    """Filter dimensions to the keys in a small `fact_df` (e.g. a micro-batch) with no shuffle."""
    keys_df = F.broadcast(fact_df.select(on).distinct())
    return [dim_df.join(keys_df, on, "left_semi") for dim_df in dimensions]


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys in a (key, row count) table that need more than one salt, including null.

    Each has over 1/num_buckets of the fact rows, so there are fewer than `num_buckets` hot keys
    at any data volume. This bound makes the result safe to broadcast.
    """
    num_buckets = 2 * sizing.get_shuffle_partitions(key_counts.sparkSession)
    counts_df = key_counts.toDF(_HOT_KEY_COL, "count")
    row_fraction = F.try_divide("count", counts_df.select(F.sum("count")).scalar())
    salt_counts_df = counts_df.select(
        _HOT_KEY_COL, F.ceil(row_fraction * num_buckets).alias(_NUM_SALTS_COL)
    )
    return F.broadcast(salt_counts_df.filter(f"{_NUM_SALTS_COL} > 1"))


def _salted_join(
    fact_df: DataFrame,
    dimensions: Sequence[DataFrame],
    hot_keys_df: DataFrame,
    on: str,
    how: str,
    row_id: str,
) -> DataFrame:
    """Join on key and salt. Each fact row gets one salt; dimension rows are replicated per salt.

    As in `left_join_one_to_one`, a sort-merge join is forced regardless of Spark's size estimate.
    """
    num_salts_expr = f"coalesce({_NUM_SALTS_COL}, 1)"

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        flagged_df = df.join(hot_keys_df, F.expr(f"`{on}` <=> {_HOT_KEY_COL}"), "left")
        salted_df = flagged_df.withColumn(_SALT_COL, F.expr(salt_expr)).drop(
            _HOT_KEY_COL, _NUM_SALTS_COL
        )
        # Spark sorts fastest on an 8-byte prefix of the first key, which IDs often share. Leading
        # with a hash, which is one-to-one in the salt, avoids slow comparisons on prefix ties.
        return salted_df.withColumn(_SALT_COL, F.xxhash64(on, _SALT_COL))

    joined_df = add_salt(fact_df, f"pmod(xxhash64(`{row_id}`), {num_salts_expr})")
    joined_df = sizing.repartition_by_size(joined_df, _SALT_COL, on)
    key_type = fact_df.schema[on].dataType
    for dim_df in dimensions:
        cast_df = dim_df.withColumn(on, F.col(on).cast(key_type))
        replicated_df = add_salt(
            cast_df, f"explode(sequence(0L, {num_salts_expr} - 1))"
        )
        joined_df = joined_df.join(replicated_df.hint("merge"), [_SALT_COL, on], how)
    return joined_df.drop(_SALT_COL)
