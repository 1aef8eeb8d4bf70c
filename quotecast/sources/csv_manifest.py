"""Build manifests of input CSV files, using Spark tasks to scale to any number of files.

A manifest is a table with one row per file and at least a `header` column, the array of the file's
column names. Files stored on a file system also have a `path`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.parsing import is_well_quoted, split_fields, unquote
from quotecast.workspace import create_small_df


def decode_file_path(uri: Column | str = "_metadata.file_path") -> Column:
    """Return the URL-decoded path of a file URI, by default that of the row's source file."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.replace(decoded, F.lit(":///"), F.lit(":/"))


def line_sort_key() -> Column:
    """Return a sort key that gives the original line order within a file."""
    return F.array("_metadata.file_block_start", F.monotonically_increasing_id())


def extract_file_headers(text_df: DataFrame) -> DataFrame:
    """Return the `path` and `header` of each non-empty file in a text scan."""
    first_blocks_df = text_df.filter("_metadata.file_block_start = 0").select(
        "_metadata.file_path", F.monotonically_increasing_id().alias("serial"), "value"
    )
    first_lines_df = first_blocks_df.groupBy("file_path").agg(
        F.min_by("value", "serial").alias("line")
    )
    return first_lines_df.select(
        decode_file_path("file_path").alias("path"), _names(F.col("line"))
    )


def describe_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return `path`, `header`, `n_lines` and `n_bad_width` for each file matching `pattern`.

    Each file is read once, large files in parallel blocks, and only counts are shuffled. An empty
    file has an empty header.
    """
    text_df = spark.read.text(pattern)
    header_candidate = F.when(F.col("_metadata.file_block_start") == 0, F.col("value"))
    lines_df = text_df.select(
        "_metadata.file_path",
        line_sort_key(),
        header_candidate,
        _count_fields(F.col("value")),
    )
    uris_df = create_small_df(
        spark, [(uri,) for uri in text_df.inputFiles()], "file string"
    )
    stats_df = _aggregate_file_stats(lines_df).withColumn(
        "file", decode_file_path("file")
    )
    files_df = uris_df.select(decode_file_path("file").alias("file")).join(
        stats_df, "file", "left"
    )
    manifest_df = files_df.withColumn("header", F.coalesce("header", F.array())).fillna(
        0
    )
    return manifest_df.withColumnRenamed("file", "path")


def describe_lines(lines_df: DataFrame) -> DataFrame:
    """Return the `describe_files` statistics per `file_name` from deduplicated numbered lines."""
    text = F.col("line_text")
    projected_df = lines_df.select(
        "file_name", "line_no", F.when(F.col("line_no") == 1, text), _count_fields(text)
    )
    return _aggregate_file_stats(projected_df.distinct()).withColumnRenamed(
        "file", "file_name"
    )


def _names(line: Column) -> Column:
    return F.coalesce(F.transform(split_fields(line), unquote), F.array()).alias(
        "header"
    )


def _count_fields(line: Column) -> Column:
    """Count a line's fields: 0 if it is empty, and -1 if its quoting is malformed."""
    field_count = F.when(line == "", 0).when(
        is_well_quoted(line), F.size(split_fields(line))
    )
    return field_count.otherwise(-1)


def _aggregate_file_stats(lines_df: DataFrame) -> DataFrame:
    """Aggregate rows of (file, sort key, candidate header text, field count) by `file`."""
    by_width = lines_df.toDF("file", "place", "text", "width").groupBy("file", "width")
    first_line = F.min(F.struct("place", "text", "width")).alias("first")
    file_stats = by_width.agg(F.count("*").alias("size"), first_line).groupBy("file")
    file_stats = file_stats.agg(
        F.min("first").alias("first"),
        F.collect_list(F.struct("width", "size")).alias("widths"),
    )

    def count_data_lines(condition: str) -> str:
        is_header = "int(it.width = first.width AND first.text IS NOT NULL)"
        return f"aggregate(widths, 0L, (n, it) -> n + if({condition}, it.size - {is_header}, 0))"

    return file_stats.select("*", _names(F.col("first.text"))).selectExpr(
        "file",
        "header",
        f"{count_data_lines('it.width != 0')} AS n_lines",
        f"{count_data_lines('it.width NOT IN (0, size(header))')} AS n_bad_width",
    )
