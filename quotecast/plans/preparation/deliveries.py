"""Append incoming quotes to the quote tables for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import filesystem
from quotecast.concurrency import parallel_map
from quotecast.operators.joins import join_dimensions
from quotecast.operators.numbering import add_row_numbers
from quotecast.operators.reshaping import stack
from quotecast.plans.preparation.ingest import validate_quote_lines
from quotecast.plans.quotes import ASSEMBLY_TABLES
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.csv_lines import read_lines
from quotecast.sources.schemas import TABLE_SCHEMAS, to_ddl
from quotecast.sources.stores import load_table, save_table
from quotecast.sources.tables import InputTables
from quotecast.workspace import materialize, resolve_output_dir, create_small_df

_LINE_KEY = ["file_name", "line_no"]
_QUOTE_TABLES = ("train_set", "test_set")
_DIMENSION_TABLES = (*ASSEMBLY_TABLES, "tube_end_form", "components", "comp_families")


@job()
def extend_quote_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: str | None = None,
) -> DataFrame:
    """Append valid incoming CSV lines to `train_set` and `test_set`, writing new input tables.

    Lines are read from the CSV files in the `deliveries` directory (default: the input's
    `csv_inbox`) and ordered by file name, then line number. New training quotes are numbered after
    the maximum `row_no`. Test quotes keep their id, but are rejected if it is not positive
    (`bad_id`) or duplicates an earlier quote's id (`taken_id`). These lines are written to
    `rejected_lines` along with the malformed ones.

    Either table may be missing from the input. The input is never modified, so reruns are
    idempotent. Dimension tables are copied so that the output can be used as an input directory.
    Returns all quotes with signed ids; new quotes also have their `file_name` and `line_no`.
    """
    tables = InputTables(spark, input_dir)
    output_path = resolve_output_dir(spark, output_dir)
    if filesystem.qualify_path(spark, output_path) == filesystem.qualify_path(
        spark, input_dir
    ):
        raise ValueError(
            "the enlarged tables need an output folder apart from the input"
        )
    existing_train_df, existing_test_df = (
        _get_table_or_empty(tables, name) for name in _QUOTE_TABLES
    )
    validated_df = materialize(
        validate_quote_lines(_read_delivered_lines(tables, deliveries))
    )

    accepted_df = validated_df.filter("status = 'ok'")
    is_test = F.col("file_name").startswith("test_set")
    max_row_no = existing_train_df.agg(F.max("row_no")).first()[0] or 0
    new_train_df = add_row_numbers(
        accepted_df.filter(~is_test).drop("line_text"), _LINE_KEY, into="place"
    )
    new_train_df = new_train_df.withColumn("row_no", F.col("place") + max_row_no + 1)
    new_test_df = materialize(
        _with_id_status(accepted_df.filter(is_test), existing_test_df)
    )
    rejected_df = stack([validated_df, new_test_df]).filter("status != 'ok'")

    outputs = {
        "train_set.parquet": stack(
            [
                existing_train_df,
                new_train_df.select(*existing_train_df.columns, *_LINE_KEY),
            ]
        ),
        "test_set.parquet": stack(
            [
                existing_test_df,
                new_test_df.filter("status = 'ok'").select(
                    *existing_test_df.columns, *_LINE_KEY
                ),
            ]
        ),
        "rejected_lines": rejected_df.select(*_LINE_KEY, "status", "line_text"),
        **{
            f"{name}.parquet": tables[name]
            for name in _DIMENSION_TABLES
            if name in tables
        },
    }
    parallel_map(
        spark, lambda name: save_table(outputs[name], f"{output_path}/{name}"), outputs
    )
    report("rejected lines", **dict(rejected_df.groupBy("status").count().collect()))

    train_df, test_df = (
        load_table(spark, f"{output_path}/{name}.parquet") for name in _QUOTE_TABLES
    )
    return stack(
        [train_df.select(F.negative("row_no").alias("id"), "*").drop("row_no"), test_df]
    )


def _get_table_or_empty(tables: InputTables, name: str) -> DataFrame:
    return (
        tables[name]
        if name in tables
        else create_small_df(tables.spark, [], to_ddl(TABLE_SCHEMAS[name]))
    )


def _read_delivered_lines(tables: InputTables, deliveries: str | None) -> DataFrame:
    if deliveries:
        return read_lines(tables.spark, f"{deliveries}/*.csv")
    # Exclude CSV files that back the quote tables, since they are not new data.
    table_files = [
        f"{name}.csv" for name in _QUOTE_TABLES if not tables.has(name, "parquet")
    ]
    return tables["csv_inbox"].filter(~F.col("file_name").isin(table_files))


def _with_id_status(lines_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Set `status` to `ok` only for the first line of each positive id not in `existing_df`."""
    line_key = F.struct(*_LINE_KEY)
    # Existing quotes take precedence: their line key is a struct of nulls, which sorts first.
    all_ids_df = stack([existing_df.select("id"), lines_df.select("id", *_LINE_KEY)])
    first_lines_df = all_ids_df.groupBy("id").agg(F.min(line_key).alias("owner"))
    first_lines_df = materialize(first_lines_df.filter("owner.line_no IS NOT NULL"))
    status = F.when(F.col("id") <= 0, "bad_id").when(F.col("owner") == line_key, "ok")
    joined_df = join_dimensions(lines_df, first_lines_df, on="id", row_id="line_no")
    return joined_df.withColumn("status", status.otherwise("taken_id")).drop("owner")
