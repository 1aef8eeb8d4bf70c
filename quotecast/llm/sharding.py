"""Stratified sharding that preserves the corpus's data mixture in every shard.

Rows are shuffled by a seeded hash and ranked within their stratum. Dividing rank by stratum size
spreads each stratum evenly between 0 and 1, so sorting by it interleaves the strata proportionally.
Any contiguous range of that order, including any shard or shard prefix, matches the mixture.

Both rankings are range-partitioned, so they handle a dominant stratum as well as one per row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.corpus import nest_input_columns, stored, unnest_input_columns
from quotecast.operators.joins import join_dimensions
from quotecast.operators.numbering import add_row_numbers


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    strata: Sequence[str] = ("source",),
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add a 0-based `shard` and a consecutive 0-based `slot`; shard sizes differ by at most one.

    The order depends only on `seed`, `strata` and `keys`, so duplicate texts are not colocated.
    Null is a valid stratum and key. Rows that tie on all of these still get distinct slots, in
    arbitrary order. With fewer rows than shards, some shards are empty. All columns go through
    two shuffles, so pass only those needed. Text length is ignored. Input columns with the same
    names as the added ones are overwritten, and empty input yields empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    stratum_hash = F.xxhash64(F.lit(seed), *strata, *map(F.isnull, strata))
    hashed_df = stored(
        nest_input_columns(
            df, stratum=stratum_hash, draw=F.xxhash64(F.lit(seed), *keys)
        )
    )
    ranked_df = add_row_numbers(hashed_df, ["stratum", "draw"], into="number")
    stats_df = stored(ranked_df.groupBy("stratum").agg(F.count("*"), F.min("number")))
    stats_df = stats_df.toDF("stratum", "size", "first")
    joined_df = join_dimensions(
        ranked_df,
        stats_df,
        on="stratum",
        row_id="number",
        key_counts=stats_df.drop("first"),
    )

    # Give each stratum its own offset; otherwise all small strata would cluster in the middle.
    stratum_offset = F.pmod("stratum", F.lit(2**30)) / 2**30
    relative_rank = (F.col("number") - F.col("first") + stratum_offset) / F.col("size")
    relative_ranks_df = joined_df.select(
        "row", "number", relative_rank.alias("fraction")
    )
    interleaved_df = add_row_numbers(
        relative_ranks_df, ["fraction", "number"], into="place"
    )

    num_rows = max(hashed_df.count(), 1)
    sharded_df = interleaved_df.withColumn(
        "shard", F.expr(f"CAST(place * {num_shards} DIV {num_rows} AS int)")
    )
    slot = F.expr(f"place - (shard * {num_rows}L + {num_shards - 1}) DIV {num_shards}")
    return unnest_input_columns(sharded_df.withColumn("slot", slot), "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new directory as `shard=N/` partitions sorted by slot.

    A large shard is written by several tasks; sorting its files by name preserves slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
