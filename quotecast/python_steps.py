"""Python worker transforms whose output is about as large as their input.

Spark writes to a worker until the socket buffer is full, and only then reads. A worker that streams
its output therefore fills the buffers in both directions, and a TCP connection that drops a packet
in that state can stall for minutes. These transforms consume a whole partition before yielding.
"""

import pickle
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Item = TypeVar("Item")

# A task's buffered results spill to a temporary file above this many compressed bytes.
_HELD_BYTES = 32 * 1024 * 1024


def held_back(results: Iterable[Item]) -> Iterator[Item]:
    """Buffer all `results`, then yield them in order."""
    with tempfile.SpooledTemporaryFile(_HELD_BYTES) as buffer:
        pickled = map(pickle.dumps, results)
        sizes = [
            (buffer.write(pa.compress(payload, "zstd")), len(payload))
            for payload in pickled
        ]
        buffer.seek(0)
        for compressed_size, uncompressed_size in sizes:
            yield pickle.loads(
                pa.decompress(buffer.read(compressed_size), uncompressed_size, "zstd")
            )


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    compute: Callable[..., Sequence[pa.Array]],
    computed_schema: StructType,
    without: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that `compute` derives from `input_cols`, and drop those in `without`."""
    passthrough_schema = df.drop(*without).schema
    schema = StructType([*passthrough_schema, *computed_schema])
    num_passthrough = len(passthrough_schema)

    def transform_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = batch.columns
        return pa.record_batch(
            [*columns[:num_passthrough], *compute(*columns[num_passthrough:])],
            names=schema.names,
        )

    aliased_cols = (
        column.alias(f"_input_{index}") for index, column in enumerate(input_cols)
    )
    input_df = df.select("*", *aliased_cols).drop(*without)
    return input_df.mapInArrow(
        lambda batches: held_back(map(transform_batch, batches)), schema
    )
