"""Row-level features derived from each quote and its dimension rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.dates import CALENDAR_FIELDS, calendar_fields
from quotecast.functions.geometry import (
    RATIOS,
    VOLUMES,
    ratio_features,
    volume_features,
)
from quotecast.functions.labels import LOG, ROOT, per_unit_transform
from quotecast.operators.joins import join_dimensions
from quotecast.plans.components import compute_bom_weights
from quotecast.plans.quotes import (
    get_all_quotes,
    build_quote_flags,
    build_tube_flags,
    get_tubes_with_forming,
)
from quotecast.registry import job
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.sources.tables import InputTables


@job()
def calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive calendar fields, a running month index and two week numbers from each quote's date."""
    quotes_df = get_all_quotes(InputTables(spark, input_dir))
    return quotes_df.withColumns(calendar_fields("quote_date")).select(
        "id", *CALENDAR_FIELDS
    )


@job()
def flag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert yes/no strings and zero/nonzero numbers to binary flags. Missing values map to 0."""
    tables = InputTables(spark, input_dir)
    quote_flags = build_quote_flags()
    tube_flags = build_tube_flags()
    tubes_df = get_tubes_with_forming(tables, recode=True).withColumns(tube_flags)
    joined_df = join_dimensions(
        get_all_quotes(tables).withColumns(quote_flags), tubes_df, on=ASSEMBLY_ID
    )
    return joined_df.select("id", *quote_flags, *tube_flags).fillna(0)


@job()
def geometry_ratio_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute tube volumes, and ratios that relate size and weight to the quantity ordered.

    Missing inputs are filled with 0, so a result is null only on division by zero.
    """
    tables = InputTables(spark, input_dir)
    quotes_df = get_all_quotes(tables).withColumns(
        calendar_fields("quote_date", ["year"])
    )
    weights_df = compute_bom_weights(tables).select(ASSEMBLY_ID, "weight")
    joined_df = join_dimensions(
        quotes_df, tables["tube"], weights_df, on=ASSEMBLY_ID
    ).fillna(0)
    return joined_df.withColumns(volume_features() | ratio_features()).select(
        "id", *VOLUMES, *RATIOS
    )


@job()
def label_transforms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the log, sixteenth-root and per-unit labels and inverse-transform each to a price."""
    train_df = InputTables(spark, input_dir)["train_set"]
    transforms = {"log": LOG, "root": ROOT, "unit": per_unit_transform("quantity")}
    labels = {
        f"{name}_label": transform.label(F.col("cost"))
        for name, transform in transforms.items()
    }
    prices = {
        f"from_{name}": transform.price(F.col(f"{name}_label"))
        for name, transform in transforms.items()
    }
    return (
        train_df.withColumns(labels)
        .withColumns(prices)
        .select("row_no", *labels, *prices)
    )
