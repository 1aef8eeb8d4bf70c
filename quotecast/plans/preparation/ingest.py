"""Jobs that parse raw CSV lines into typed rows."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotecast.concurrency import parallel_map
from quotecast.functions.parsing import parse_date, parse_decimal, parse_integer
from quotecast.plans.components import UNKNOWN_COMPONENT_TYPE
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.csv_files import HeadedFiles
from quotecast.sources.csv_lines import extract_named_fields
from quotecast.sources.schemas import (
    ASSEMBLY_ID,
    DELIVERED_FAMILY_PATTERN,
    QUOTE_COLUMNS,
    TABLE_SCHEMAS,
)
from quotecast.sources.stores import load_table, save_table
from quotecast.sources.tables import InputTables
from quotecast.workspace import materialize, resolve_output_dir

QUOTE_FIELDS = {"id": "bigint", **QUOTE_COLUMNS, "cost": "double"}
STATUSES = ("ok", "bad_width", "bad_date", "bad_number", "no_key")

_LINE_KEY = ("file_name", "line_no")
_PARSERS = {"bigint": parse_integer, "double": parse_decimal, "date": parse_date}


def validate_quote_lines(lines: DataFrame) -> DataFrame:
    """Return each quote line with its validation `status` and, if `ok`, its typed values."""
    is_test = F.col("file_name").startswith("test_set")
    quote_lines = lines.filter(is_test | F.col("file_name").startswith("train_set"))
    parsed_cols = [
        _PARSERS[dtype](F.col(name)).alias(name) if dtype in _PARSERS else name
        for name, dtype in QUOTE_FIELDS.items()
    ]
    rows = extract_named_fields(quote_lines, list(QUOTE_FIELDS)).withColumn(
        "typed", F.struct(*parsed_cols)
    )

    def has_parse_error(*dtypes: str) -> Column:
        names = [name for name, dtype in QUOTE_FIELDS.items() if dtype in dtypes]
        return F.expr(
            " OR ".join(
                f"{name} IS NOT NULL AND typed.{name} IS NULL" for name in names
            )
        )

    status = (
        F.when(~F.col("fits_header"), "bad_width")
        .when(has_parse_error("date"), "bad_date")
        .when(has_parse_error("bigint", "double"), "bad_number")
        .when(F.isnull(ASSEMBLY_ID) | (is_test & F.isnull("id")), "no_key")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    value_cols = [
        F.when(is_valid, F.col(f"typed.{name}")).alias(name) for name in QUOTE_FIELDS
    ]
    return rows.withColumn("status", status).select(
        *_LINE_KEY, "status", *value_cols, "line_text"
    )


def read_quote_files(
    spark: SparkSession,
    input_dir: str,
    *,
    infer_schema: bool = False,
    manifest: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the train and test files directly, using the declared or an inferred schema.

    Use this for files known to be clean: a single malformed value fails the read. A saved
    `manifest` supplies the file paths and headers instead of a directory listing.
    """

    def read_table(name: str) -> DataFrame:
        if manifest:
            files = HeadedFiles.listed_in(
                load_table(spark, manifest).filter(F.col("kind") == name)
            )
        else:
            files = HeadedFiles.find(spark, f"{input_dir}/{name}*.csv")
        return files.read(None if infer_schema else TABLE_SCHEMAS[name])

    return read_table("train_set"), read_table("test_set")


@job()
def csv_quote_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    manifest: str | None = None,
) -> DataFrame:
    """Ingest raw quote files as typed rows, quarantining invalid lines.

    Lines are read from the `csv_inbox` table, falling back to the CSV files in `input_dir`. Each is
    returned with the first matching status: `bad_width` (including malformed quoting), `bad_date`,
    `bad_number`, `no_key` or `ok`. Valid rows are written to `train_quotes` and `test_quotes`, and
    invalid ones to `rejected_lines` with their raw text. All three are overwritten, so reruns are
    idempotent. `extend_quote_tables` builds input tables from the valid rows.
    With a saved `manifest`, only the files that it lists are read.
    """
    output_path = resolve_output_dir(spark, output_dir)
    observation = Observation()
    lines = InputTables(spark, input_dir).delivered_lines(
        manifest, "train_set", "test_set"
    )
    validated = validate_quote_lines(lines)
    status_counts = (
        F.count_if(F.col("status") == status).alias(status) for status in STATUSES
    )
    validated = materialize(validated.observe(observation, *status_counts))
    report("quote lines", **observation.get)

    accepted = validated.filter("status = 'ok'")
    is_test = F.col("file_name").startswith("test_set")
    outputs = {
        "train_quotes": accepted.filter(~is_test).select(
            *_LINE_KEY, *QUOTE_COLUMNS, "cost"
        ),
        "test_quotes": accepted.filter(is_test).select(
            *_LINE_KEY, "id", *QUOTE_COLUMNS
        ),
        "rejected_lines": validated.filter("status != 'ok'").select(
            *_LINE_KEY, "status", "line_text"
        ),
    }
    parallel_map(
        spark, lambda name: save_table(outputs[name], f"{output_path}/{name}"), outputs
    )
    return validated.drop("line_text")


@job()
def csv_component_scan(
    spark: SparkSession, input_dir: str, *, manifest: str | None = None
) -> DataFrame:
    """Read id, type and weight from component family files with differing schemas.

    Lines with the wrong field count are dropped. Their count is reported along with the count of
    missing or non-numeric weights. The type defaults to CPT-9999 for files without a type column.
    With a saved `manifest`, only the files that it lists are read.
    """
    lines = InputTables(spark, input_dir).delivered_lines(manifest, "component")
    fields = extract_named_fields(
        lines.filter(F.col("file_name").rlike(DELIVERED_FAMILY_PATTERN)),
        ["component_id", "component_type_id", "weight"],
    )
    type_col_missing = F.array_contains("absent", "component_type_id")
    parsed = fields.select(
        *_LINE_KEY,
        F.regexp_extract("file_name", DELIVERED_FAMILY_PATTERN, 1).alias("family"),
        "component_id",
        F.when(type_col_missing, UNKNOWN_COMPONENT_TYPE)
        .otherwise(F.col("component_type_id"))
        .alias("component_type_id"),
        parse_decimal(F.col("weight")).alias("weight"),
        "fits_header",
    )
    observation = Observation()
    observed = parsed.observe(
        observation,
        F.expr("count_if(NOT fits_header) AS left_out"),
        F.expr("count_if(fits_header AND weight IS NULL) AS missing_weights"),
    )
    components = materialize(observed.filter("fits_header").drop("fits_header"))
    report("component lines", **observation.get)
    return components
