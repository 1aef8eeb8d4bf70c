"""Document DataFrame helpers shared by several operators."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.workspace import materialize

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to Python is held in several copies, all outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_FILE_BYTES = 8 * 1024 * 1024
_PARTITIONS_PER_FILE = 16

# Per session: the number of active writes and the settings from before the first one started.
_active_writes: dict[SparkSession, tuple[int, dict[str, str]]] = {}
_WRITES_LOCK = threading.Lock()


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `doc_id` and a non-null `text`, with enough partitions to use every core."""
    selected_df = docs.select(
        F.col(id_col).cast("bigint"), text_or_empty(text_col)
    ).toDF("doc_id", "text")
    return sizing.spread(selected_df, "doc_id")


def nest_input_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with `columns`."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unnest_input_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo `nest_input_columns` and keep `added_cols`, which replace same-named input columns."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *added_cols
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder with shuffle file cleanup enabled.

    The upstream shuffles are never read again, and each may be as large as the corpus. If the input
    is far too small for the session's shuffle partition count, repartition it to avoid small files.
    """
    spark = df.sparkSession
    num_files = max(
        sizing.estimate_input_bytes(df) // _FILE_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    if sizing.get_shuffle_partitions(spark) > _PARTITIONS_PER_FILE * num_files:
        df = df.repartition(num_files)
    with _use_write_settings(spark):
        return materialize(df)


@contextmanager
def _use_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the write settings until the session's last concurrent write finishes."""
    with _WRITES_LOCK:
        ref_count, previous = _active_writes.get(spark) or (
            0,
            _swap_settings(spark, _WRITE_SETTINGS),
        )
        _active_writes[spark] = ref_count + 1, previous
    try:
        yield
    finally:
        with _WRITES_LOCK:
            ref_count, previous = _active_writes.pop(spark)
            if ref_count > 1:
                _active_writes[spark] = ref_count - 1, previous
            else:
                _swap_settings(spark, previous)


def _swap_settings(spark: SparkSession, settings: Mapping[str, str]) -> dict[str, str]:
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous
