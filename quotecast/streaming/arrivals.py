"""Read input tables as file streams and run streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotecast.sources.csv_files import CSV_OPTIONS
from quotecast.sources.schemas import TABLE_SCHEMAS, to_ddl
from quotecast.sources.tables import InputTables


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and file source settings for a stream.

    Without `poll_seconds`, the stream processes the available files and stops, to be resumed later;
    with it, the stream keeps polling. `files_per_batch` limits the micro-batch size.
    `remember_days` sets `maxFileAge`, which bounds the in-memory list of seen files. Files that
    much older than the newest file are skipped, so the default is effectively unlimited.
    """

    files_per_batch: int | None = None
    poll_seconds: float | None = None
    remember_days: int = 36_500


def read_table_stream(tables: InputTables, name: str, pace: TriggerConfig) -> DataFrame:
    """Read the files of an input table as a stream, with its declared schema.

    CSV files must have their columns in the declared order; a mismatched header fails the stream.
    """
    file_format = "parquet" if tables.has(name, "parquet") else "csv"
    if not tables.has(name, file_format):
        raise FileNotFoundError(
            f"{tables.folder} holds neither {name}.parquet nor {name}.csv"
        )
    reader = tables.spark.readStream.format(file_format).schema(
        to_ddl(TABLE_SCHEMAS[name])
    )
    if file_format == "csv":
        reader = reader.options(enforceSchema=False, **CSV_OPTIONS)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    reader = reader.option("maxFileAge", f"{pace.remember_days}d")
    # A plain path must be a directory, while a glob pattern can also match a single file.
    return reader.load(tables.path(name, f"{{{file_format}}}"))


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    *,
    mode: str,
    checkpoint: str,
    pace: TriggerConfig,
) -> None:
    """Call `write_batch(batch_df, batch_id)` for every micro-batch, resuming from `checkpoint`.

    An interrupted batch is replayed with the same batch ID and rows.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    if pace.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.poll_seconds} seconds")
    query = writer.foreachBatch(write_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
