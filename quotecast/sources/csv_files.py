"""Read CSV files with headers by column name, even when their layouts differ."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib import parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import filesystem
from quotecast.concurrency import parallel_map
from quotecast.functions.parsing import split_fields, unquote
from quotecast.operators.joins import join_dimensions
from quotecast.operators.reshaping import stack
from quotecast.sources.csv_manifest import (
    extract_file_headers,
    line_sort_key,
    decode_file_path,
)
from quotecast.sources.schemas import to_ddl
from quotecast.workspace import create_small_df

# Quotes are escaped by doubling; empty fields and NA are null; malformed values fail the job.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "NA",
    "emptyValue": "NA",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}

# For up to this many files of any size, reading headers on the driver is faster than a Spark job.
_FEW_FILES = 16
# Above this many scans, query planning takes longer than running a slower single-scan parser.
_FEW_LAYOUTS = 32

Header = tuple[str, ...]


@dataclass(frozen=True)
class HeadedFiles:
    """CSV files grouped by header.

    Spark binds a schema to CSV columns by position, which would misalign files with a different
    column order. Each layout is therefore scanned separately or, if there are too many layouts,
    all files share one scan that looks up the column positions per file.
    """

    spark: SparkSession
    paths_by_header: Mapping[Header, Sequence[str]]

    @classmethod
    def find(cls, spark: SparkSession, pattern: str) -> "HeadedFiles":
        """Discover the non-empty files in a directory or matching a glob pattern.

        Above `_FEW_FILES` files, headers are read by Spark tasks. This requires a pass over the
        data, which `listed_in` avoids.
        """
        text_df = spark.read.text(pattern)
        uris = text_df.inputFiles()
        if len(uris) > _FEW_FILES:
            return cls.listed_in(extract_file_headers(text_df))
        paths = [filesystem.qualify_path(spark, parse.unquote(uri)) for uri in uris]
        first_lines = parallel_map(
            spark, lambda path: filesystem.first_line(spark, path), paths
        )
        headers = (
            (path, line)
            for path, line in zip(paths, first_lines, strict=True)
            if line is not None
        )
        return cls._grouped(
            spark, ((path, next(csv.reader([line]))) for path, line in headers)
        )

    @classmethod
    def listed_in(cls, manifest: DataFrame) -> "HeadedFiles":
        """Load the file paths and headers from a manifest, without opening the files."""
        files = manifest.filter(F.size("header") > 0).select("path", "header").collect()
        if any(path is None for path, _ in files):
            raise ValueError(
                "this manifest lists the files of an inbox table, which have no path"
            )
        return cls._grouped(manifest.sparkSession, files)

    @classmethod
    def _grouped(cls, spark: SparkSession, files: Iterable[tuple]) -> "HeadedFiles":
        paths_by_header = defaultdict(list)
        for path, header in sorted(files):
            paths_by_header[tuple(header)].append(path)
        return cls(spark, paths_by_header)

    @property
    def paths(self) -> list[str]:
        """The paths of all files, including header-only files."""
        return sorted(path for paths in self.paths_by_header.values() for path in paths)

    def all_have(self, column: str) -> bool:
        """Return whether every file's header contains `column`."""
        return all(column in header for header in self.paths_by_header)

    def read(self, columns: Mapping[str, str] | None = None) -> DataFrame:
        """Read `columns` with their declared types, using null for columns missing from a file.

        Without `columns`, all columns are returned and the schema is inferred. Every row also
        gets its `file_name` and a `place` sort key that gives the original row order in the file.
        """
        if columns and len(self.paths_by_header) > _FEW_LAYOUTS:
            return self._scan_all(columns)
        schema = {"file_name": "string", "place": "array<bigint>", **(columns or {})}
        scans = [
            self._scan(header, paths, columns)
            for header, paths in self.paths_by_header.items()
        ]
        combined_df = stack([create_small_df(self.spark, [], to_ddl(schema)), *scans])
        return combined_df if columns is None else combined_df.select(*schema)

    def _scan(
        self, header: Header, paths: Sequence[str], columns: Mapping[str, str] | None
    ) -> DataFrame:
        reader = self.spark.read.options(**CSV_OPTIONS)
        if columns is None:
            reader = reader.option("inferSchema", True)
        else:
            reader = reader.schema(
                to_ddl({name: columns.get(name, "string") for name in header})
            )
        metadata_cols = {"file_name": decode_file_path(), "place": line_sort_key()}
        return reader.csv(escape_glob_paths(paths)).withColumns(metadata_cols)

    def _scan_all(self, columns: Mapping[str, str]) -> DataFrame:
        """Read all files in one scan, reordering the fields to match `columns` before parsing."""
        layouts = [
            (
                path,
                header,
                [header.index(name) if name in header else -1 for name in columns],
            )
            for header, paths in self.paths_by_header.items()
            for path in paths
        ]
        layouts = create_small_df(
            self.spark,
            layouts,
            "file_name string, header array<string>, places array<int>",
        )
        text_df = self.spark.read.text(escape_glob_paths(self.paths)).filter(
            F.trim("value") != ""
        )
        lines_df = text_df.select(
            decode_file_path().alias("file_name"),
            line_sort_key().alias("place"),
            split_fields(F.col("value")).alias("fields"),
        )
        joined_df = join_dimensions(lines_df, layouts, on="file_name", row_id="place")
        data_df = joined_df.filter(F.transform("fields", unquote) != F.col("header"))

        # Prepend a dummy field so that an all-null row is not parsed as an empty line.
        reordered_line = F.expr(
            "array_join(array('') || transform(places, i -> get(fields, i)), ',', '')"
        )
        field_count_error = F.raise_error(
            F.concat(F.lit("a line does not fit the header of "), "file_name")
        )
        line = F.when(F.size("fields") == F.size("header"), reordered_line).otherwise(
            field_count_error
        )
        options = CSV_OPTIONS | {"header": "false"}
        parsed_row = F.from_csv(line, to_ddl({"_lead": "string", **columns}), options)
        return (
            data_df.withColumn("row", parsed_row)
            .select("file_name", "place", "row.*")
            .drop("_lead")
        )


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
