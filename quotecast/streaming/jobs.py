"""Streaming jobs. Each resumes from its checkpoint when rerun with the same output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotecast.functions import blends
from quotecast.functions.labels import LOG
from quotecast.learning.base import with_predicted_prices
from quotecast.learning.linear import LeastSquares, LinearModel
from quotecast.operators.cleaning import BLANK
from quotecast.operators.joins import join_dimensions
from quotecast.operators.reshaping import NAME_COL, VALUE_COL
from quotecast.operators.target_encoding import compute_target_statistics
from quotecast.plans.components import compute_bom_weights
from quotecast.plans.quotes import get_labelled_quotes, with_label
from quotecast.plans.stored_members import ALL_MEMBERS, MEMBER_TABLES, merge_members
from quotecast.registry import job
from quotecast.sources.price_files import PRICE_COLUMNS
from quotecast.sources.schemas import ASSEMBLY_ID, to_ddl
from quotecast.sources.stores import is_saved
from quotecast.sources.tables import InputTables
from quotecast.streaming.arrivals import TriggerConfig, read_table_stream, run_stream
from quotecast.streaming.sinks import AppendTable, UpsertTable
from quotecast.workspace import materialize, resolve_output_dir

SCORING_FEATURES = ("quantity", "min_order_quantity", "diameter", "length", "weight")

_AVAILABLE_NOW = TriggerConfig()


@job()
def stream_quote_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = _AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming quotes, appending to the `prices` table.

    The first run fits a linear model to the labelled quotes and saves it as `model`. Later runs
    load it, so a restart never changes the model. The dimension tables are snapshotted at the
    start of each run.
    """
    tables = InputTables(spark, input_dir)
    output_root = resolve_output_dir(spark, output_dir)
    sizes_df = tables["tube"].select(ASSEMBLY_ID, "diameter", "length")
    weights_df = compute_bom_weights(tables).select(ASSEMBLY_ID, "weight")
    assemblies_df = materialize(sizes_df.join(weights_df, ASSEMBLY_ID, "full"))

    def enrich_quotes(quotes_df: DataFrame) -> DataFrame:
        return join_dimensions(quotes_df, assemblies_df, on=ASSEMBLY_ID)

    if not is_saved(spark, f"{output_root}/model"):
        train_df = enrich_quotes(with_label(get_labelled_quotes(tables)))
        LeastSquares(SCORING_FEATURES).fit(train_df).save(spark, f"{output_root}/model")
    model = LinearModel.load(spark, f"{output_root}/model")

    sink = AppendTable(
        spark, f"{output_root}/prices", StructType.fromDDL(to_ddl(PRICE_COLUMNS))
    )
    run_stream(
        read_table_stream(tables, "test_set", pace),
        lambda batch_df, batch_id: sink.write(
            with_predicted_prices(enrich_quotes(batch_df), model, LOG), batch_id
        ),
        mode="append",
        checkpoint=f"{sink.path}_checkpoint",
        pace=pace,
    )
    return sink.read()


@job()
def stream_target_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = _AVAILABLE_NOW,
) -> DataFrame:
    """Upsert cost count, mean and standard deviation per supplier and per assembly to `statistics`.

    There is no watermark: the statistics cover the full history, so late data is never dropped.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/statistics"
    quotes_df = read_table_stream(
        InputTables(spark, input_dir), "train_set", pace
    ).fillna(BLANK)
    stats_df = compute_target_statistics(
        quotes_df, ["supplier", ASSEMBLY_ID], "cost"
    ).withColumnsRenamed(
        {
            "count": "n_quotes",
            "n_targets": "n_costs",
            "mean": "mean_cost",
            "sdev": "sdev_cost",
        }
    )
    return _upsert_aggregate(stats_df, path, [NAME_COL, VALUE_COL], pace)


@job()
def stream_member_blend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = _AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each quote's bagged price to `bagged_prices` as predictions from several runs arrive.

    The state stores each member's prediction rather than a running sum, to avoid double counting.
    """
    tables = InputTables(spark, input_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/bagged_prices"
    merged_df = merge_members(
        [read_table_stream(tables, name, pace) for name in MEMBER_TABLES]
    )
    prices_df = merged_df.select(
        "id",
        blends.member_count(ALL_MEMBERS).alias("n_members"),
        blends.bag_in_log_space(ALL_MEMBERS).alias("cost"),
    )
    return _upsert_aggregate(prices_df, path, ["id"], pace)


def _upsert_aggregate(
    aggregate_df: DataFrame, path: str, key: list[str], pace: TriggerConfig
) -> DataFrame:
    """Upsert a streaming aggregate's updates into the table at `path` and return that table."""
    sink = UpsertTable(aggregate_df.sparkSession, path, aggregate_df.schema, key)
    run_stream(
        aggregate_df,
        sink.write,
        mode="update",
        checkpoint=f"{path}_checkpoint",
        pace=pace,
    )
    return sink.read()
