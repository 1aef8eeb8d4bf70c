"""Target encoding jobs, with quote cost as the target.

All non-null costs are used, including negative ones. Null categories are filled with one space.
"""

from pyspark.sql import DataFrame, SparkSession

from quotecast import sizing
from quotecast.operators import splits, target_encoding
from quotecast.operators.cleaning import BLANK
from quotecast.operators.encoding import Encoder
from quotecast.operators.joins import join_dimensions
from quotecast.plans.quotes import (
    get_all_quotes,
    get_labelled_quotes,
    train_quotes,
    with_tube,
)
from quotecast.registry import job
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.sources.tables import InputTables
from quotecast.workspace import resolve_output_dir

_STATISTICS_COLUMNS = ("supplier", "material_id", "component_id_1")
_SMOOTHED_COLUMNS = ("supplier", ASSEMBLY_ID)
_SAVED_ENCODER_COLUMNS = ("supplier", "material_id")


def _join_category_columns(quotes_df: DataFrame, tables: InputTables) -> DataFrame:
    materials_df = tables["tube"].select(ASSEMBLY_ID, "material_id")
    first_components_df = tables["bill_of_materials"].select(
        ASSEMBLY_ID, "component_id_1"
    )
    joined_df = join_dimensions(
        quotes_df, materials_df, first_components_df, on=ASSEMBLY_ID
    )
    return sizing.materialize_if_large(
        joined_df.select("id", "cost", *_STATISTICS_COLUMNS).fillna(BLANK)
    )


@job()
def target_mean_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the supplier, material and first component of labelled quotes by mean cost.

    The means include each quote's own cost. This target leakage is acceptable for feature ranking,
    but not for validation.
    """
    tables = InputTables(spark, input_dir)
    quotes_df = _join_category_columns(get_labelled_quotes(tables), tables)
    encoder = target_encoding.fit_means(quotes_df, _STATISTICS_COLUMNS, "cost")
    return encoder.apply(quotes_df, _STATISTICS_COLUMNS, name="{column}").drop("cost")


@job()
def target_mean_count_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode supplier, material and first component by mean cost and quote count.

    Categories with no costs get a sentinel mean of -999.
    """
    tables = InputTables(spark, input_dir)
    quotes_df = _join_category_columns(get_all_quotes(tables), tables)
    encoder = target_encoding.fit_means_and_counts(
        quotes_df, _STATISTICS_COLUMNS, "cost"
    )
    return encoder.apply(quotes_df, _STATISTICS_COLUMNS).drop(
        "cost", *_STATISTICS_COLUMNS
    )


@job()
def target_stats_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode supplier, material and first component by cost mean, cost stddev and quote count.

    Categories with no costs fall back to the overall mean and standard deviation.
    """
    tables = InputTables(spark, input_dir)
    quotes_df = _join_category_columns(get_all_quotes(tables), tables)
    encoder = target_encoding.fit_spreads(quotes_df, _STATISTICS_COLUMNS, "cost")
    return encoder.apply(quotes_df, _STATISTICS_COLUMNS).drop(
        "cost", *_STATISTICS_COLUMNS
    )


@job()
def target_smoothed_encode(
    spark: SparkSession, input_dir: str, *, smoothing: float = 10
) -> DataFrame:
    """Encode the supplier and assembly of unpriced quotes by their smoothed mean cost.

    Shrinking towards the overall mean stabilizes the estimates for rare categories.
    """
    tables = InputTables(spark, input_dir)
    priced_df = tables["train_set"].filter("cost IS NOT NULL").fillna(BLANK)
    encoder = target_encoding.fit_smoothed_means(
        priced_df, _SMOOTHED_COLUMNS, "cost", smoothing
    )
    test_df = tables["test_set"].select("id", *_SMOOTHED_COLUMNS).fillna(BLANK)
    return encoder.apply(test_df, _SMOOTHED_COLUMNS).drop(*_SMOOTHED_COLUMNS)


@job()
def target_oof_encode(
    spark: SparkSession,
    input_dir: str,
    *,
    folds: int = 10,
    smoothing: float = 10,
    seed: int = 0,
) -> DataFrame:
    """Encode priced quotes with smoothed out-of-fold mean costs to avoid target leakage."""
    train_df = InputTables(spark, input_dir)["train_set"]
    priced_df = (
        train_df.select("row_no", "cost", *_SMOOTHED_COLUMNS)
        .filter("cost IS NOT NULL")
        .fillna(BLANK)
    )
    with_fold_df = priced_df.withColumn(
        "fold", splits.assign_shuffled_folds(priced_df, "row_no", folds, seed=seed)
    )
    encoded_df = target_encoding.encode_out_of_fold(
        with_fold_df,
        _SMOOTHED_COLUMNS,
        "cost",
        fold="fold",
        folds=folds,
        smoothing=smoothing,
        row_id="row_no",
    )
    return encoded_df.drop("cost", *_SMOOTHED_COLUMNS)


@job()
def saved_encoders_apply(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    refit: bool = True,
) -> DataFrame:
    """Apply saved ordinal, count and target mean encoders to the test quotes.

    With `refit`, the encoders are first fitted on the training quotes and saved as `encoders`;
    otherwise the training quotes are not read. Unseen values get code -1, count 0 and mean -999.
    """
    tables = InputTables(spark, input_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/encoders"
    if refit:
        train_df = with_tube(train_quotes(tables), tables, "material_id").fillna(BLANK)
        encoder = target_encoding.fit_means_and_counts(
            train_df, _SAVED_ENCODER_COLUMNS, "cost"
        ).with_codes()
        encoder.only("code", "count", "mean").save(path)
    test_df = (
        with_tube(tables["test_set"], tables, "material_id")
        .select("id", *_SAVED_ENCODER_COLUMNS)
        .fillna(BLANK)
    )
    return (
        Encoder.load(spark, path)
        .apply(test_df, _SAVED_ENCODER_COLUMNS)
        .drop(*_SAVED_ENCODER_COLUMNS)
    )
