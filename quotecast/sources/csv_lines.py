"""Read CSV files as numbered lines (`file_name`, `line_no`, `line_text`).

Spark's CSV reader does not report which line of which file is malformed, or why. Jobs that must
account for every input line use this representation instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.functions.parsing import (
    is_well_quoted,
    missing_to_null,
    split_fields,
    unquote,
)
from quotecast.operators.joins import join_dimensions
from quotecast.workspace import materialize


def read_lines(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    """Read text files from a directory or glob patterns, with 1-based line numbers per file.

    Large files are read in parallel blocks. A line's number is its position within its block plus
    the number of lines in the file's preceding blocks.
    """
    raw_df = spark.read.text(pattern).select(
        "_metadata.file_name",
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize(raw_df)
    blocks_df = lines_df.groupBy("block").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    file_window = Window.partitionBy("block.file_path").orderBy(
        "block.file_block_start"
    )
    lines_before = F.sum("size").over(file_window) - F.col("size")
    offsets_df = blocks_df.select(
        "block", (lines_before + 1 - F.col("first")).alias("shift")
    )
    joined_df = join_dimensions(
        lines_df, sizing.materialize_if_large(offsets_df), on="block", row_id="serial"
    )
    line_no = F.col("serial") + F.col("shift")
    return joined_df.select("file_name", line_no.alias("line_no"), "line_text")


def extract_named_fields(lines_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Extract `field_names` from every non-empty line after its file's header.

    Lines are deduplicated. In addition to the input columns, the result has one string column per
    field (null if missing), `absent` with the field names missing from the file's header, and
    `fits_header`, which is true if the line's field count matches the header's. A line with
    malformed quoting has no reliable field count, so it never matches.
    """
    header_names = F.transform(split_fields(F.col("line_text")), unquote)
    headers_df = (
        lines_df.filter("line_no = 1")
        .select("file_name", header_names.alias("names"))
        .distinct()
    )
    requested_names = F.lit(list(field_names))
    layouts_df = headers_df.select(
        "file_name",
        F.size("names").alias("width"),
        F.transform(
            requested_names, lambda name: F.array_position("names", name) - 1
        ).alias("places"),
        F.array_except(requested_names, "names").alias("absent"),
    )
    data_df = lines_df.filter("line_no > 1 AND line_text != ''").distinct()
    joined_df = join_dimensions(
        data_df,
        sizing.materialize_if_large(layouts_df),
        on="file_name",
        row_id="line_no",
    )
    joined_df = joined_df.withColumn("fields", split_fields(F.col("line_text")))
    field_cols = [
        missing_to_null(
            unquote(F.get("fields", F.col("places")[index].cast("int")))
        ).alias(name)
        for index, name in enumerate(field_names)
    ]
    fits_header = F.size("fields").eqNullSafe(F.col("width")) & is_well_quoted(
        F.col("line_text")
    )
    return joined_df.select(
        *lines_df.columns, fits_header.alias("fits_header"), "absent", *field_cols
    )
