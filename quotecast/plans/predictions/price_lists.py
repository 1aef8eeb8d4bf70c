"""Jobs that validate and average price files, and fill the submission template.

When a saved `manifest` of the input directory is given, jobs use it instead of a directory listing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.labels import clamp_nonnegative
from quotecast.operators.joins import left_join_one_to_one, join_dimensions
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.price_files import find_price_files, read_prices, write_prices
from quotecast.sources.tables import InputTables
from quotecast.workspace import materialize, resolve_output_dir

RESULT_FILES_GLOB = "results/*.csv"


@job()
def prediction_files_audit(
    spark: SparkSession,
    input_dir: str,
    *,
    pattern: str = RESULT_FILES_GLOB,
    manifest: str | None = None,
) -> DataFrame:
    """Validate each price file matching `pattern` against the test set.

    A file is `complete` if it contains every test id exactly once, no unknown ids, and no null or
    negative costs.
    """
    tables = InputTables(spark, input_dir)
    price_files = find_price_files(tables, pattern, manifest)
    id_stats_df = price_files.rows.groupBy("file_name", "id").agg(
        F.count("*").alias("n_rows"),
        F.count("cost").alias("n_costs"),
        F.count_if(F.col("cost") < 0).alias("n_negative"),
        F.sum("cost").alias("total"),
    )
    expected_ids_df = tables["test_set"].select("id", F.lit(True).alias("wanted"))
    file_stats_df = (
        join_dimensions(id_stats_df, expected_ids_df, on="id", row_id="file_name")
        .groupBy("file_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_ids"),
            F.count("wanted").alias("wanted_ids"),
            F.expr("sum(n_rows - n_costs) AS null_costs"),
            F.sum("n_negative").alias("negative_costs"),
            F.expr("try_divide(sum(total), sum(n_costs)) AS mean_cost"),
        )
    )
    count_cols = [
        column
        for column in file_stats_df.columns
        if column not in ("file_name", "mean_cost")
    ]
    audit_df = price_files.names.join(file_stats_df, "file_name", "left").fillna(
        0, count_cols
    )
    return audit_df.withColumn(
        "n_wanted", expected_ids_df.select(F.count("*")).scalar()
    ).selectExpr(
        "file_name",
        "n_rows",
        "n_ids",
        "n_wanted - wanted_ids AS missing_ids",
        "n_ids - wanted_ids AS unknown_ids",
        "null_costs",
        "negative_costs",
        "mean_cost",
        "wanted_ids = n_wanted AND n_rows = n_wanted "
        "AND null_costs + negative_costs = 0 AS complete",
    )


@job()
def average_prediction_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pattern: str = RESULT_FILES_GLOB,
    manifest: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Average all price files matching `pattern` and write the result to `prices`, sorted by id.

    Each id's total cost is divided by the number of files, so a file missing the id contributes 0.
    Run `prediction_files_audit` first to detect such files.
    """
    price_files = find_price_files(InputTables(spark, input_dir), pattern, manifest)
    mean_cost = F.try_divide(
        F.zeroifnull(F.sum("cost")), F.lit(price_files.names.count())
    )
    averages_df = materialize(
        price_files.rows.groupBy("id").agg(
            F.count("cost").alias("n_values"), mean_cost.alias("cost")
        )
    )
    path = f"{resolve_output_dir(spark, output_dir)}/prices"
    write_prices(averages_df, path, ordered=True, single_file=single_file, decimals=6)
    return averages_df


@job()
def template_fill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    file_name: str = "results/run_d.csv",
    manifest: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Left join the test ids to one price file and write the result to `prices`.

    Negative predictions are clamped to 0 and duplicates are averaged per id. Quotes without a
    prediction keep a null cost and their count is reported. Returns the output as written.
    """
    tables = InputTables(spark, input_dir)
    predictions_df = find_price_files(tables, file_name, manifest).rows
    prices_df = predictions_df.groupBy("id").agg(
        F.avg(clamp_nonnegative(F.col("cost"))).alias("cost")
    )
    submission_df = left_join_one_to_one(
        tables["test_set"].select("id"), prices_df, on="id"
    )
    path = f"{resolve_output_dir(spark, output_dir)}/prices"
    write_prices(submission_df, path, single_file=single_file)
    written_df = read_prices(spark, path)
    report("template", unpriced=written_df.filter("cost IS NULL").count())
    return written_df
