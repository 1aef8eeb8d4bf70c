"""Read and write price lists: CSV files with a header and the columns `id` and `cost`."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import filesystem
from quotecast.sources.csv_files import HeadedFiles
from quotecast.sources.schemas import to_ddl
from quotecast.sources.stores import load_table, get_overwrite_writer
from quotecast.sources.tables import InputTables
from quotecast.workspace import create_small_df

PRICE_COLUMNS = {"id": "bigint", "cost": "double"}

_GLOB_TO_REGEX = {"*": "[^/]*", "?": "[^/]"}


class PriceFiles(NamedTuple):
    """The `rows` (`file_name`, `id`, `cost`) and distinct `names` of a set of price files."""

    rows: DataFrame
    names: DataFrame


def find_price_files(
    tables: InputTables, pattern: str, manifest_path: str | None = None
) -> PriceFiles:
    """Return the price files whose path relative to the input directory matches `pattern`.

    Files are selected from the manifest at `manifest_path` if given. Otherwise they come from the
    `prediction_files` table if it exists, falling back to the CSV files themselves. Files may
    have either column order. `*` and `?` never match a slash.
    """
    spark = tables.spark
    regex = "".join(_GLOB_TO_REGEX.get(char) or re.escape(char) for char in pattern)
    if manifest_path:
        manifest_df = load_table(spark, manifest_path).filter(
            F.col("file_name").rlike(rf"\A{regex}(/|\z)")
        )
        files = HeadedFiles.listed_in(manifest_df)
    elif "prediction_files" in tables:
        prices_df = tables["prediction_files"].filter(
            F.col("file_name").rlike(rf"\A{regex}\z")
        )
        return PriceFiles(prices_df, prices_df.select("file_name").distinct())
    else:
        files = HeadedFiles.find(spark, f"{tables.folder}/{pattern}")

    root = f"{filesystem.qualify_path(spark, tables.folder)}/"
    relative_path = F.substr("file_name", F.lit(len(root) + 1))
    # Spark writes a directory of part files; truncate the path to treat them as one logical file.
    file_name = F.substring_index(relative_path, "/", pattern.count("/") + 1).alias(
        "file_name"
    )
    paths_df = create_small_df(
        spark, [(path,) for path in files.paths], "file_name string"
    )
    return PriceFiles(
        files.read(PRICE_COLUMNS).select(file_name, *PRICE_COLUMNS),
        paths_df.select(file_name).distinct(),
    )


def write_prices(
    prices_df: DataFrame,
    path: str,
    *,
    ordered: bool = False,
    single_file: bool = False,
    decimals: int | None = None,
) -> None:
    """Write `id` and `cost` as CSV part files with headers, overwriting any previous output.

    With `ordered`, rows are sorted by ascending id across the part files in name order.
    `single_file` writes one sorted part from a single task, for lists delivered as one file.
    """
    cost = F.col("cost")
    if decimals is not None:
        cost = F.when(cost.isNotNull(), F.format_string(f"%.{decimals}f", cost))
    output_df = prices_df.select("id", cost.alias("cost"))
    if single_file:
        output_df = output_df.repartition(1).sortWithinPartitions("id")
    elif ordered:
        output_df = output_df.orderBy("id")
    get_overwrite_writer(output_df, path).csv(path, header=True)


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read a price list written by `write_prices`."""
    return spark.read.csv(
        path, schema=to_ddl(PRICE_COLUMNS), header=True, mode="FAILFAST"
    )
