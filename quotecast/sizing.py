"""Size checks for choosing a query plan. They use file statistics and trigger no Spark job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.workspace import materialize

# Code or category lookups up to this size count as small even when auto-broadcast is disabled.
TINY_BYTES = 256 * 1024
_BASELINE_COLUMN_COUNT = 20
_ROW_GROUP_BYTES = 8 * 1024 * 1024
_UNKNOWN_SIZE_BYTES = 2**62
_MAX_TASKS = 50_000


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the stored size of all tables that `df` reads; unknown sizes count as very large.

    This is an upper bound for results of filters, aggregations and joins on unique keys. Spark's
    own estimate multiplies the sizes of joined tables, which makes all such results look large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = (leaves.apply(index) for index in range(leaves.size()))
    sizes = {
        (relation.semanticHash(), int(str(relation.stats().sizeInBytes())))
        for relation in relations
    }
    return sum(size for _, size in sizes)


def is_small(df: DataFrame, min_threshold_bytes: int = -1) -> bool:
    """Return whether the inputs of `df` fit the broadcast threshold or `min_threshold_bytes`.

    The estimate is scaled up for wide DataFrames: sparse columns take almost no space on disk,
    but eight bytes per row in memory.
    """
    threshold = _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    width_factor = max(len(df.columns) / _BASELINE_COLUMN_COUNT, 1)
    return estimate_input_bytes(df) * width_factor <= max(
        threshold, min_threshold_bytes
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` unless its inputs are small enough to rescan.

    Downstream steps then avoid recomputing it, and size checks see the materialized size.
    """
    return df if is_small(df) else materialize(df)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a mid-sized input across all cores by the unique column `key`.

    A few megabytes of Parquet are often one row group, and so one task. Inputs large enough to
    have a row group for every core are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if TINY_BYTES < estimate_input_bytes(df) < parallelism * _ROW_GROUP_BYTES:
        # Hash the key, or Spark drops this shuffle after an aggregation and coalesces partitions.
        return df.repartition(parallelism, F.xxhash64(key))
    return df


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by `keys`, scaling the partition count with its stored size.

    Spark coalesces partitions by compressed shuffle size. Ids and codes compress so well that one
    task ends up sorting millions of rows. Streams and inputs of small or unknown size are
    returned unchanged.
    """
    if (
        df.isStreaming
        or (input_bytes := estimate_input_bytes(df)) >= _UNKNOWN_SIZE_BYTES
    ):
        return df
    spark = df.sparkSession
    num_partitions = min(input_bytes // _ROW_GROUP_BYTES, _MAX_TASKS)
    if num_partitions < spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(num_partitions, get_shuffle_partitions(spark)), *keys)
