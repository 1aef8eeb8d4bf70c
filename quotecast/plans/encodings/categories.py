"""Count, label and one-hot encoding jobs. Strings are always matched exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.concurrency import run_concurrently
from quotecast.operators.encoding import (
    fit_codes,
    fit_count_encoder,
    fit_one_hot_encoder,
)
from quotecast.operators.reshaping import NAME_COL, VALUE_COL, cells, stack
from quotecast.plans.quotes import get_all_quotes
from quotecast.plans.star import QUOTE_COUNT_COL, Star
from quotecast.registry import job
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.sources.tables import InputTables


def _build_material_star(tables: InputTables, *quote_columns: str) -> Star:
    quotes_df = get_all_quotes(tables).select("id", ASSEMBLY_ID, *quote_columns)
    return Star.of(
        quotes_df, tables["tube"].select(ASSEMBLY_ID, "material_id")
    ).stored()


@job()
def count_frequency_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode assembly, supplier and material as the number of quotes with the same value.

    Counts cover both training and test quotes. Null is treated as a separate category.
    """
    tables = InputTables(spark, input_dir)
    star = _build_material_star(tables, "supplier")
    suppliers_df = cells(star.quotes, ["supplier"])
    materials_df = cells(star.assemblies, ["material_id"], keep=[QUOTE_COUNT_COL])
    encoder = fit_count_encoder(
        stack([suppliers_df, materials_df]), weight=QUOTE_COUNT_COL
    )
    encoded_df = star.encoded(encoder, "count_{column}").joined()
    return encoded_df.select(
        "id", ASSEMBLY_ID, QUOTE_COUNT_COL, "count_supplier", "count_material_id"
    )


@job()
def label_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label-encode categories, including the assembly id, in sorted order. Null maps to -1."""
    tables = InputTables(spark, input_dir)
    star = _build_material_star(tables, "supplier", "bracket_pricing")
    encoder, indexed_star = run_concurrently(
        spark, lambda: fit_codes(star.category_cells()), star.with_assembly_code
    )
    encoded_df = indexed_star.encoded(encoder, "code_{column}").joined()
    return encoded_df.select(
        "id", *(f"code_{column}" for column in (ASSEMBLY_ID, *star.categories))
    )


@job()
def one_hot_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode supplier, pricing mode and material, returning one row per nonzero entry.

    Training and test quotes share feature indices, given both with and without each column's first
    level. A null value is encoded as all zeros, so it produces no row.
    """
    tables = InputTables(spark, input_dir)
    star = _build_material_star(tables, "supplier", "bracket_pricing")
    non_null_df = cells(star.joined(), star.categories, keep=["id"]).filter(
        F.isnotnull(VALUE_COL)
    )
    encoded_df = fit_one_hot_encoder(
        star.category_cells(), star.categories
    ).apply_to_cells(non_null_df)
    feature_name = F.concat_ws("_", NAME_COL, VALUE_COL).alias("feature")
    return encoded_df.select(
        "id", NAME_COL, feature_name, "position", "position_drop_first"
    )
