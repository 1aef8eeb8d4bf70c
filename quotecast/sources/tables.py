"""Load tables from the input directory."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import filesystem
from quotecast.operators.joins import join_dimensions
from quotecast.operators.numbering import add_row_numbers
from quotecast.sources.csv_files import HeadedFiles, escape_glob_paths
from quotecast.sources.csv_lines import read_lines
from quotecast.sources.schemas import TABLE_SCHEMAS, to_ddl
from quotecast.sources.stores import load_table
from quotecast.workspace import materialize

# The file name of a component family, with or without a delivery number.
FAMILY_FILE_PATTERN = r"comp_([^/]+?)(?:-[0-9]+)?\.csv"


@dataclass(frozen=True)
class InputTables:
    """The tables in an input directory, read with their declared schemas: `tables["tube"]`.

    A table is read from `<name>.parquet`, falling back to `<name>.csv` with a header; either may be
    a file or a directory of part files. CSV is parsed once and materialized, as most jobs read a
    table several times. Two tables can also be derived from delivered files: `comp_families` from
    `comp_<family>.csv`, and `csv_inbox` from all CSV files in the directory.
    """

    spark: SparkSession
    folder: str
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return self.has(name, "parquet") or self.has(name, "csv")

    def path(self, name: str, file_format: str) -> str:
        """Return the path of the table `name` in the given format."""
        return f"{self.folder}/{name}.{file_format}"

    def has(self, name: str, file_format: str) -> bool:
        """Return whether the table `name` exists in the given format."""
        return filesystem.exists(self.spark, self.path(name, file_format))

    def delivered_lines(self, manifest_path: str | None, *kinds: str) -> DataFrame:
        """Return `csv_inbox` or, given a manifest, only the lines of its files matching `kinds`."""
        if manifest_path is None:
            return self["csv_inbox"]
        manifest_df = load_table(self.spark, manifest_path).filter(
            F.col("kind").isin(*kinds)
        )
        if "csv_inbox" in self and manifest_df.filter(F.isnotnull("path")).isEmpty():
            inbox_df = self["csv_inbox"]
            file_names_df = manifest_df.select("file_name")
            return join_dimensions(
                inbox_df,
                file_names_df,
                on="file_name",
                how="left_semi",
                row_id="line_no",
            )
        paths = HeadedFiles.listed_in(manifest_df).paths
        if len({path.rpartition("/")[2] for path in paths}) < len(paths):
            raise ValueError(
                "delivered lines are told apart by file name, but two files share one"
            )
        return read_lines(self.spark, escape_glob_paths(paths))

    def _open(self, name: str) -> DataFrame:
        columns = TABLE_SCHEMAS[name]
        if self.has(name, "parquet"):
            return self.spark.read.schema(to_ddl(columns)).parquet(
                self.path(name, "parquet")
            )
        if self.has(name, "csv"):
            files = HeadedFiles.find(self.spark, self.path(name, "csv"))
            df = files.read(columns)
            if "row_no" in columns and not files.all_have("row_no"):
                return _fill_row_numbers(df).select(*columns)
            return materialize(df.select(*columns))
        if name == "comp_families":
            df = HeadedFiles.find(self.spark, f"{self.folder}/comp_*.csv").read(columns)
            family = F.regexp_extract("file_name", f".*/{FAMILY_FILE_PATTERN}", 1)
            return materialize(df.withColumn("family", family).select(*columns))
        if name == "csv_inbox":
            return read_lines(self.spark, f"{self.folder}/*.csv")
        raise FileNotFoundError(
            f"{self.folder} holds neither {name}.parquet nor {name}.csv"
        )


def _fill_row_numbers(df: DataFrame) -> DataFrame:
    """Assign every row a 1-based `row_no`, ordered by file name and position in the file."""
    materialized_df = materialize(df.drop("row_no"))
    numbered_df = add_row_numbers(
        materialized_df, ["file_name", "place"], into="row_no"
    )
    return numbered_df.withColumn("row_no", F.col("row_no") + 1)
