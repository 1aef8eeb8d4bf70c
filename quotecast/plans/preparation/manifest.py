"""Build a manifest of raw CSV files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import filesystem
from quotecast.operators.joins import join_dimensions
from quotecast.registry import job
from quotecast.sources.csv_manifest import describe_files, describe_lines
from quotecast.sources.schemas import DELIVERED_FAMILY_PATTERN, QUOTE_COLUMNS
from quotecast.sources.stores import save_table
from quotecast.sources.tables import InputTables
from quotecast.workspace import materialize, resolve_output_dir

# Expected columns for each kind of file. The `other` family has no component type column.
EXPECTED_COLUMNS = {
    "train_set": [*QUOTE_COLUMNS, "cost"],
    "test_set": [*QUOTE_COLUMNS, "id"],
    "component": ["component_id", "component_type_id", "weight"],
}


def classify_files(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Add `kind`, `layout`, `missing_columns` and `extra_columns` to a table of file headers.

    `kind` is derived from the file name in `name_col`. `layout` is the alphabetically first
    `file_name` with the same kind and header.
    """
    file_name = F.col(name_col)
    family = F.regexp_extract(file_name, DELIVERED_FAMILY_PATTERN, 1)
    kind = (
        F.when(file_name.startswith("train_set"), "train_set")
        .when(file_name.startswith("test_set"), "test_set")
        .when(family != "", "component")
        .otherwise("unknown")
    )
    expected = F.array().cast("array<string>")
    for kind_name, columns in EXPECTED_COLUMNS.items():
        expected = F.when(kind == kind_name, F.lit(columns)).otherwise(expected)
    expected_without_type = F.array_remove(expected, "component_type_id")
    expected = F.when(family == "other", expected_without_type).otherwise(expected)

    derived_cols = {
        "kind": kind,
        "shape": F.to_json(F.array_prepend("header", kind)),
        "missing_columns": F.sort_array(F.array_except(expected, "header")),
        "extra_columns": F.sort_array(F.array_except("header", expected)),
    }
    classified = materialize(files.withColumns(derived_cols))
    layouts = classified.groupBy("shape").agg(F.min("file_name").alias("layout"))
    return join_dimensions(classified, layouts, on="shape", row_id="file_name").drop(
        "shape"
    )


@job()
def csv_file_manifest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pattern: str | None = None,
) -> DataFrame:
    """List every raw CSV file with its layout, missing and extra columns, and line counts.

    Scans the files in `input_dir` that match `pattern`. Without a pattern, uses the `csv_inbox`
    table, falling back to `*.csv`. `n_lines` counts the non-empty lines after the header, and
    `n_bad_width` those whose field count differs from the header's. Files of `unknown` kind, such
    as price files, have no expected schema, so all their columns are reported as extra.

    The result is saved as `manifest`, including each file's `path`. Pass that table as `manifest`
    to the quote, component and price scan jobs to read only the files that it lists.
    """
    tables = InputTables(spark, input_dir)
    if pattern is None and "csv_inbox" in tables:
        files = describe_lines(tables["csv_inbox"]).withColumn(
            "path", F.lit(None).cast("string")
        )
        classified = classify_files(files)
    else:
        root = f"{filesystem.qualify_path(spark, input_dir)}/"
        name_cols = {
            "file_name": F.substr("path", F.lit(len(root) + 1)),
            "base_name": F.substring_index("path", "/", -1),
        }
        files = describe_files(spark, f"{input_dir}/{pattern or '*.csv'}").withColumns(
            name_cols
        )
        classified = classify_files(files, "base_name")

    manifest = classified.select(
        *("file_name", "kind", "header", "layout", "missing_columns", "extra_columns"),
        *("n_lines", "n_bad_width", "path"),
    )
    save_table(manifest, f"{resolve_output_dir(spark, output_dir)}/manifest")
    return manifest.drop("path")
