"""Feature tables for training and test quotes. Wide tables are returned in sparse long format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.dates import calendar_fields
from quotecast.functions.geometry import VOLUMES, volume_features
from quotecast.operators.encoding import fit_count_encoder
from quotecast.operators.joins import join_dimensions
from quotecast.operators.matrix import PrefixSelector, fit_layout, matrix_to_long
from quotecast.operators.reshaping import cells
from quotecast.operators.target_encoding import fit_spreads
from quotecast.plans.features import views
from quotecast.plans.quotes import FORMING_COLUMNS, get_all_quotes, with_label
from quotecast.plans.star import QUOTE_COUNT_COL, Star
from quotecast.registry import job
from quotecast.sources.feature_tables import load_or_rebuild_features
from quotecast.sources.schemas import (
    ASSEMBLY_ID,
    SHORT_END_FLAGS,
    SPEC_IDS,
    TABLE_SCHEMAS,
)
from quotecast.sources.tables import InputTables
from quotecast.workspace import resolve_output_dir

_TUBE_COLUMNS = tuple(TABLE_SCHEMAS["tube"])[1:]
_BILL_COLUMNS = tuple(TABLE_SCHEMAS["bill_of_materials"])[1:]

LABEL_VIEW_FEATURES = (
    *("supplier", "annual_usage", "min_order_quantity", "bracket_pricing", "quantity"),
    *_TUBE_COLUMNS,
    *_BILL_COLUMNS,
    *FORMING_COLUMNS.values(),
    *views.MONTH_FIELDS,
    *VOLUMES,
    *("weight", QUOTE_COUNT_COL),
)
FREQUENCY_VIEW_FEATURES = (
    *("supplier", "annual_usage", "min_order_quantity", "quantity"),
    *("bracket_pricing", "is_annual_usage", "is_min_order_quantity"),
    *views.DAY_FIELDS,
    *("material_id", "diameter", "wall", "length", "bend_radius", "volume"),
    *("num_bends", "num_boss", "num_bracket", "other"),
    *SHORT_END_FLAGS,
    *FORMING_COLUMNS.values(),
    *_BILL_COLUMNS,
    "component_sum",
    *SPEC_IDS,
    "spec_sum",
)
# A small, manually selected feature set: quote terms, tube dimensions and the tube's end A.
SELECTED_FEATURES = (
    "intercept",
    PrefixSelector("supplier"),
    "annual_usage",
    "min_order_quantity",
    PrefixSelector("bracket"),
    "quantity",
    PrefixSelector("material"),
    "diameter",
    "wall",
    "length",
    PrefixSelector("end_a_1"),
    PrefixSelector("end_a_2"),
    PrefixSelector("end_a", excluding=("end_a_1", "end_a_2")),
)


@job()
def quote_features_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the main feature table, with all categorical and slot columns label-encoded."""
    tables = InputTables(spark, input_dir)
    star = views.build_main_star(with_label(get_all_quotes(tables)), tables)
    return views.label_view(star).select("id", "label", *LABEL_VIEW_FEATURES)


@job()
def quote_features_one_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the main sparse matrix of one-hot, component quantity and numeric features."""
    tables = InputTables(spark, input_dir)
    star = views.build_main_star(get_all_quotes(tables), tables)
    return matrix_to_long(views.build_one_hot_view(star)).drop("position")


@job()
def quote_features_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a narrow table with frequency-encoded suppliers, materials and slots."""
    tables = InputTables(spark, input_dir)
    features_df = views.build_frequency_view(with_label(get_all_quotes(tables)), tables)
    return features_df.select("id", "label", *FREQUENCY_VIEW_FEATURES)


@job()
def quote_features_master_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a sparse matrix with one feature per listed component, spec, supplier and material."""
    tables = InputTables(spark, input_dir)
    return matrix_to_long(
        views.build_master_list_view(get_all_quotes(tables), tables)
    ).drop("position")


@job()
def quote_features_per_slot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a sparse matrix with each string column and slot one-hot encoded separately."""
    tables = InputTables(spark, input_dir)
    return matrix_to_long(
        views.build_per_slot_view(get_all_quotes(tables), tables)
    ).drop("position")


@job()
def quote_features_pruned(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.75
) -> DataFrame:
    """Build a sparse design matrix, dropping columns whose values are mostly missing.

    Includes an intercept, calendar fields, tube volume, the remaining numeric columns, and one-hot
    encodings (first level dropped) of the remaining string columns. Dropped columns are reported.
    """
    tables = InputTables(spark, input_dir)
    features_df, _ = views.build_pruned_view(get_all_quotes(tables), tables, threshold)
    return matrix_to_long(features_df).drop("position")


@job()
def quote_features_cost_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a narrow table with the cost mean, cost stddev and count of each category and slot."""
    tables = InputTables(spark, input_dir)
    features_df = views.build_target_encoded_view(
        with_label(get_all_quotes(tables)), tables, fit_spreads
    )
    return features_df.drop(ASSEMBLY_ID, "cost")


@job()
def feature_matrix_by_prefix(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: tuple[str | PrefixSelector, ...] = SELECTED_FEATURES,
) -> DataFrame:
    """Select and order quote and tube features by name or prefix, starting with an intercept."""
    return matrix_to_long(build_selected_matrix(InputTables(spark, input_dir), rules))


def build_selected_matrix(
    tables: InputTables, rules: tuple[str | PrefixSelector, ...]
) -> DataFrame:
    """Return the selected features as a sparse matrix.

    Use `get_feature_names_table` to list them and `to_dense(store_matrix(...))` for a dense matrix.
    """
    star = (
        Star.of(get_all_quotes(tables), tables["tube"]).stored().drop(QUOTE_COUNT_COL)
    )
    full_layout = fit_layout(
        star.sides, numeric=["intercept", *star.numbers], one_hot=star.categories
    )
    layout = full_layout.select(rules)
    return layout.pack(
        star.each(layout.index).joined().withColumn("intercept", F.lit(1))
    )


@job()
def feature_checkpoint(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Save a basic feature table for quotes with a matching tube, for reuse in later runs.

    The result is always read from the saved `features` table. If `rebuild` is false, no other
    table is read.
    """

    def build_features() -> DataFrame:
        tables = InputTables(spark, input_dir)
        quotes_df = with_label(get_all_quotes(tables))
        encoder = fit_count_encoder(cells(quotes_df, ["supplier"]))
        encoded_df = encoder.apply(quotes_df, ["supplier"], name="{column}_{field}")
        joined_df = join_dimensions(
            encoded_df, tables["tube"], on=ASSEMBLY_ID, how="inner"
        )
        derived_columns = calendar_fields(
            "quote_date", ["year", "month"]
        ) | volume_features(["volume"])
        return joined_df.withColumns(
            {"is_train": F.col("id") < 0, **derived_columns}
        ).select(
            "id",
            "is_train",
            "label",
            "quantity",
            "year",
            "month",
            "supplier_count",
            "volume",
        )

    path = f"{resolve_output_dir(spark, output_dir)}/features"
    return load_or_rebuild_features(spark, path, build_features, rebuild=rebuild)
