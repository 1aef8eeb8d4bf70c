"""Jobs that store, score and average base learner predictions of ln(1 + cost).

When `stores` is given, a job reads all members from the member stores at those paths instead of
the `meta_boosted` and `meta_forest` input tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions import blends
from quotecast.functions.dates import calendar_fields
from quotecast.functions.geometry import volume_features
from quotecast.functions.statistics import rmse
from quotecast.operators.cleaning import fill_by_type
from quotecast.operators.encoding import fit_codes
from quotecast.operators.joins import join_dimensions
from quotecast.operators.reshaping import cells
from quotecast.plans.components import compute_bom_weights
from quotecast.plans.quotes import get_all_quotes, get_labelled_quotes, with_label
from quotecast.plans.star import PASSTHROUGH_COLUMNS
from quotecast.plans.stored_members import (
    ALL_MEMBERS,
    merge_members,
    load_member_predictions,
)
from quotecast.registry import job
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.sources.stores import MemberStore
from quotecast.sources.tables import InputTables
from quotecast.workspace import resolve_output_dir

# Raw features passed to the stacker in addition to the member predictions.
STACKER_FEATURES = (
    *("annual_usage", "min_order_quantity", "quantity", "num_bends", "cum_month"),
    *("supplier", "length", "volume", "weight"),
)


@job()
def meta_feature_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: tuple[str, ...] = ("meta_boosted", "meta_forest", "meta_boosted"),
    members: tuple[str, ...] | None = None,
) -> DataFrame:
    """Write prediction tables to the `members` store in order and return the requested members.

    Returns all members by default. Writes are idempotent: rewriting a table, e.g. after a restart,
    overwrites its members without adding rows.
    """
    tables = InputTables(spark, input_dir)
    store = MemberStore(spark, f"{resolve_output_dir(spark, output_dir)}/members")
    for table_name in deliveries:
        store.write(
            merge_members([tables[table_name]]).unpivot(
                "id", None, "member", "prediction"
            )
        )
    return store.read(members)


@job()
def merge_meta_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the stacker input from each quote's label, stored predictions and raw features."""
    tables = InputTables(spark, input_dir)
    quotes_df = with_label(get_all_quotes(tables)).withColumns(
        calendar_fields("quote_date", ["cum_month"])
    )
    weights_df = compute_bom_weights(tables).select(ASSEMBLY_ID, "weight")
    features_df = fill_by_type(
        join_dimensions(quotes_df, tables["tube"], weights_df, on=ASSEMBLY_ID),
        PASSTHROUGH_COLUMNS,
    )
    supplier_encoder = fit_codes(cells(fill_by_type(quotes_df), ["supplier"]), "int")
    features_df = supplier_encoder.apply(
        features_df, ["supplier"], name="{column}"
    ).withColumns(volume_features(["volume"]))

    is_complete = F.expr(
        " AND ".join(f"{member} IS NOT NULL" for member in ALL_MEMBERS)
    )
    merged_df = features_df.join(load_member_predictions(tables).rows, "id", "left")
    return merged_df.select(
        "id", "label", *ALL_MEMBERS, is_complete.alias("complete"), *STACKER_FEATURES
    )


@job()
def bag_members(
    spark: SparkSession, input_dir: str, *, stores: Sequence[str] = ()
) -> DataFrame:
    """Average each quote's stored boosted predictions into a price in three ways.

    `cost_log` averages in log space, `cost_price` in price space, and `cost_late_clamp` in log
    space without first clamping negative member predictions.
    """
    member_preds = load_member_predictions(
        InputTables(spark, input_dir), ["meta_boosted"], stores
    )
    return member_preds.rows.select(
        "id",
        blends.member_count(member_preds.columns).alias("n_members"),
        blends.bag_in_log_space(member_preds.columns).alias("cost_log"),
        blends.bag_in_price_space(member_preds.columns).alias("cost_price"),
        blends.bag_then_clamp(member_preds.columns).alias("cost_late_clamp"),
    )


@job()
def blend_means(
    spark: SparkSession, input_dir: str, *, stores: Sequence[str] = ()
) -> DataFrame:
    """Blend each quote's predictions by median and by arithmetic, geometric and harmonic mean."""
    member_preds = load_member_predictions(InputTables(spark, input_dir), stores=stores)
    member_cols = member_preds.columns
    blend_exprs = {
        "n_members": blends.member_count(member_cols),
        **blends.blended_prices(member_cols),
    }
    return member_preds.rows.withColumns(blend_exprs).select("id", *blend_exprs)


@job()
def member_rmsle(
    spark: SparkSession, input_dir: str, *, stores: Sequence[str] = ()
) -> DataFrame:
    """Compute the RMSLE of each stored member, and of their `mean`, on the labelled quotes."""
    tables = InputTables(spark, input_dir)
    member_preds = load_member_predictions(tables, stores=stores)
    labels_df = with_label(get_labelled_quotes(tables)).select("id", "label")
    labelled_df = member_preds.rows.join(labels_df, "id").withColumn(
        "mean", blends.mean(member_preds.columns)
    )
    scores = [
        F.struct(
            F.lit(name).alias("member"),
            F.count(column).alias("n_quotes"),
            rmse(F.col(column), F.col("label")).alias("rmsle"),
        )
        for name, column in [
            *zip(member_preds.names, member_preds.columns, strict=True),
            ("mean", "mean"),
        ]
    ]
    return labelled_df.select(F.inline(F.array(*scores)))
