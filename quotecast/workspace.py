"""Intermediate tables in the cluster's shared directory.

Writing a table there truncates its lineage. A materialized table survives executor loss, supports
column pruning, and has a known size on which to base broadcast decisions.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotecast.filesystem import resolve_hadoop_path

_RUN_FOLDER = f"quotecast-{uuid.uuid4().hex}"
_SETUP_LOCK = threading.Lock()
# Stored as a Spark local property so that concurrent steps inherit it from their parent thread.
_SCOPE_PROPERTY = "quotecast.scratch.scope"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`.

    Only a local session that names none gets a temporary folder: on a cluster, executors could
    not read each other's files there.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="quotecast-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this process's scratch directory on shared storage."""
    scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or _RUN_FOLDER
    return f"{get_checkpoint_dir(spark)}/{scope}/{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a new directory and delete it on exit.

    This limits a long-running process to one step's tables. DataFrames that read them become
    invalid on exit; tables created before the block or by unrelated threads are unaffected.
    """
    sc = spark.sparkContext
    scope = f"{_RUN_FOLDER}/step-{uuid.uuid4().hex}"
    fs, scratch_dir = resolve_hadoop_path(spark, f"{get_checkpoint_dir(spark)}/{scope}")
    previous_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope)
        fs.delete(scratch_dir, True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch path."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    fs, scratch_dir = resolve_hadoop_path(
        spark, f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    )
    fs.delete(scratch_dir, True)


def materialize(
    df: DataFrame, schema: StructType | None = None, **options: object
) -> DataFrame:
    """Write `df` to a scratch table and read it back, using `schema` if given.

    `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.options(**options).parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a DDL schema and small driver-side data, such as model scores.

    Rows are transferred as Arrow, so reading the DataFrame does not start a Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
