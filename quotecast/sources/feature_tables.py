"""Persist train and test feature tables so that later runs can skip rebuilding them."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import __version__, filesystem
from quotecast.concurrency import parallel_map
from quotecast.fingerprints import digest, table_print
from quotecast.operators.matrix import (
    MATRIX_WRITE_OPTIONS,
    get_feature_names_table,
    has_names_table,
    is_matrix,
    is_saved_matrix,
    load_matrix,
    save_matrix,
    to_vector_schema,
    with_names_table,
)
from quotecast.sources.stores import load_table, save_table

_PARTITION_COL = "set_name"


def load_or_rebuild_features(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame], *, rebuild: bool
) -> DataFrame:
    """Load the features saved at `path`; with `rebuild`, first overwrite them with `build_fn()`.

    Train rows (negative `id`) and test rows are two partitions of one write, so they are committed
    together or not at all. Without `rebuild`, `build_fn` is not called and no source is read. The
    feature names of a wide matrix are saved last, in the same directory.
    """
    names_path = f"{path}/_meta/feature_names"
    if rebuild:
        features_df = build_fn()
        set_name = F.when(F.col("id") < 0, "train").otherwise("test")
        options = MATRIX_WRITE_OPTIONS if is_matrix(features_df) else {}
        save_table(
            features_df.withColumn(_PARTITION_COL, set_name),
            path,
            [_PARTITION_COL],
            **options,
        )
        train_path = f"{path}/{_PARTITION_COL}=train"
        if not filesystem.exists(spark, train_path):
            # An empty partitioned write produces no data files, leaving no schema to reload.
            features_df.limit(0).write.parquet(train_path)
        if has_names_table(features_df):
            save_table(get_feature_names_table(features_df), names_path)
    schema = to_vector_schema(load_table(spark, path).schema)
    saved_df = spark.read.schema(schema).parquet(path).drop(_PARTITION_COL)
    if not has_names_table(saved_df):
        return saved_df
    load_table(spark, names_path)
    return with_names_table(saved_df, names_path)


def load_or_build_matrix(
    spark: SparkSession,
    cache_dir: str,
    sources: Sequence[DataFrame],
    build_fn: Callable[[], DataFrame],
) -> DataFrame:
    """Return the matrix that `build_fn` assembles from `sources`, caching it in `cache_dir`.

    A cached matrix is reused only if it is complete and was built by this library version from the
    same source rows. Each attempt writes to its own directory, so jobs can share `cache_dir`.
    """
    entry_dir = (
        f"{cache_dir}/{digest(__version__, parallel_map(spark, table_print, sources))}"
    )
    attempts = (
        f"{entry_dir}/{name}"
        for name in sorted(filesystem.list_directory(spark, entry_dir))
    )
    path = next(
        (attempt for attempt in attempts if is_saved_matrix(spark, attempt)), None
    )
    if path is None:
        path = f"{entry_dir}/attempt-{uuid.uuid4().hex}"
        save_matrix(build_fn(), path)
    return load_matrix(spark, path)
