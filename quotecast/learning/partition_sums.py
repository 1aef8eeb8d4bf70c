"""Element-wise aggregation of NumPy arrays across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_LENGTH = 1_024


def sum_over_partitions(
    df: DataFrame, summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Apply `summarize` to each partition and return the element-wise sum of the results.

    The results must be 1-D arrays of equal length. They are split into blocks that Spark sums in
    parallel, so the driver collects a single array regardless of the number of partitions.
    """
    block_length = _BLOCK_LENGTH

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = summarize(batches).astype(np.float64)
        offsets = np.append(
            np.arange(0, len(values), block_length), len(values)
        ).astype(np.int32)
        yield pa.record_batch(
            {"start": offsets[:-1], "block": pa.ListArray.from_arrays(offsets, values)}
        )

    blocks_df = df.mapInArrow(summarize_partition, "start int, block array<double>")
    block_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("block"))))
    sums = (
        blocks_df.groupBy("start")
        .agg(block_sum.alias("block"))
        .toArrow()
        .sort_by("start")
    )
    return sums["block"].combine_chunks().flatten().to_numpy()
