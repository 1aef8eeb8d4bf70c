"""Global running totals, computed without a single-partition sort."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotecast.llm.corpus import stored
from quotecast.workspace import create_small_df

_RANGE_PARTITION_COL = "_range"


def with_exclusive_prefix_sums(
    df: DataFrame, order_cols: Sequence[str], sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add a sum over all preceding rows for each (output name, integer column) in `sum_cols`.

    `order_cols` must uniquely identify each row. Rows are range-partitioned and summed within each
    partition, so skew in a leading column is harmless. Only the partition totals are collected.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    sorted_df = sorted_df.withColumn(_RANGE_PARTITION_COL, F.spark_partition_id())
    output_to_input = dict(sum_cols)

    def add_local_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(output_to_input, 0)
        for batch in batches:
            for name, column in output_to_input.items():
                values = batch[column].to_numpy().astype(np.int64)
                batch = batch.append_column(
                    name, running_totals[name] + values.cumsum() - values
                )
                running_totals[name] += values.sum()
            yield batch

    schema = StructType(
        [*sorted_df.schema, *(StructField(name, LongType()) for name in sum_cols)]
    )
    # Spark resamples range bounds on every action, so materialize the partitions once.
    local_sums_df = stored(sorted_df.mapInArrow(add_local_sums, schema))

    offsets = []
    preceding_totals = np.zeros(len(sum_cols), np.int64)
    for partition_id, *sums in sorted(
        local_sums_df.groupBy(_RANGE_PARTITION_COL).sum(*sum_cols.values()).collect()
    ):
        offsets.append((partition_id, preceding_totals.tolist()))
        preceding_totals += sums
    offsets_df = create_small_df(
        df.sparkSession, offsets, f"{_RANGE_PARTITION_COL} int, _shifts array<bigint>"
    )
    global_sums = (
        (F.col(name) + F.col("_shifts")[i]).alias(name)
        for i, name in enumerate(sum_cols)
    )
    return local_sums_df.join(F.broadcast(offsets_df), _RANGE_PARTITION_COL).select(
        *df.columns, *global_sums
    )
