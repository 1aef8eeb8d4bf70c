"""Exclusive feature bundling of the one-hot view, and random forests trained on the bundles."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.concurrency import run_concurrently
from quotecast.learning.trees import MAX_DEPTH, RandomForest
from quotecast.operators.bundles import BUNDLED_COL, fit_bundles, unbundle
from quotecast.operators.matrix import get_num_features
from quotecast.plans.features import views
from quotecast.plans.modelling import presets
from quotecast.plans.modelling.evaluation import predict_holdout_prices
from quotecast.plans.modelling.steps import build_assembly_holdout, filter_labelled
from quotecast.plans.quotes import get_all_quotes
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.stores import load_table, save_table
from quotecast.sources.tables import InputTables
from quotecast.workspace import resolve_output_dir

_TUNED_FOREST = RandomForest(trees=500, depth=MAX_DEPTH)
# The bundle map is written last, inside the matrix directory, so the two always stay consistent.
_MATRIX_PATH = "bundled_features"
_BUNDLE_MAP_PATH = f"{_MATRIX_PATH}/_meta/bundles"


@job(forest=_TUNED_FOREST)
def exclusive_feature_bundles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    compare_forests: bool = False,
    forest: RandomForest = presets.QUICK_FOREST,
    seed: int = 0,
) -> DataFrame:
    """Losslessly bundle the one-hot features of all quotes and return the feature-to-bundle map.

    Each quote has at most one nonzero feature per `bundle`, identified by `code`.
    The bundled matrix and map are saved as `bundled_features`; decode them with `read_unbundled`.
    With `compare_forests`, also report the metrics from `bundled_forest_holdout`.
    """
    tables = InputTables(spark, input_dir)
    output_path = resolve_output_dir(spark, output_dir)
    matrix = views.build_one_hot_matrix(get_all_quotes(tables).drop("cost"), tables)
    bundles = fit_bundles(matrix)
    report("bundles", features=sum(bundles.sizes), bundles=len(bundles.sizes))

    bundle_map = bundles.table.selectExpr(
        "feature", "n_rows AS n_quotes", "bundle", "code"
    )
    save_table(
        bundles.pack(matrix).select("id", BUNDLED_COL), f"{output_path}/{_MATRIX_PATH}"
    )
    save_table(bundle_map, f"{output_path}/{_BUNDLE_MAP_PATH}")
    if compare_forests:
        bundled_forest_holdout(spark, input_dir, forest=forest, seed=seed)
    return bundle_map


def read_unbundled(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return `id`, `feature` and `value` for each nonzero entry in the saved bundled matrix."""
    return unbundle(
        *(
            load_table(spark, f"{output_dir}/{name}")
            for name in (_MATRIX_PATH, _BUNDLE_MAP_PATH)
        )
    )


@job(forest=_TUNED_FOREST)
def bundled_forest_holdout(
    spark: SparkSession,
    input_dir: str,
    *,
    forest: RandomForest = presets.QUICK_FOREST,
    with_plain: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Evaluate the `random_forest_holdout` model on bundled features, treating codes as categorical.

    Returns `rmsle` and `width` alongside the one-hot baseline's `plain_rmsle` and `plain_width`.
    If `with_plain` is false, the baseline forest is not trained and `plain_rmsle` is null.

    A split can use any subset of codes, which overfits if there are only a few quotes per feature.
    """
    tables, forest = InputTables(spark, input_dir), replace(forest, seed=seed)
    one_hot_df = views.build_one_hot_matrix(
        build_assembly_holdout(tables, seed), tables
    )

    def evaluate(df: DataFrame) -> tuple[DataFrame, float | None, int]:
        prices = predict_holdout_prices(df, forest.fit(filter_labelled(df)))
        return prices, prices.agg(F.max("rmsle")).first()[0], get_num_features(df)

    def evaluate_bundled() -> tuple[DataFrame, float | None, int]:
        # Spark ML requires at least as many bins and training rows as a bundle has codes.
        bundles = fit_bundles(
            one_hot_df, min(forest.bins, filter_labelled(one_hot_df).count()) - 1
        )
        return evaluate(bundles.as_matrix(bundles.pack(one_hot_df)))

    (prices, rmsle, num_features), baseline_rmsle = run_concurrently(
        spark, evaluate_bundled, lambda: evaluate(one_hot_df)[1] if with_plain else None
    )
    metrics = {
        "width": num_features,
        "plain_rmsle": baseline_rmsle,
        "plain_width": get_num_features(one_hot_df),
    }
    report("bundled forest", rmsle=rmsle, **metrics)
    with_metrics_df = prices.withColumns(
        {name: F.lit(value) for name, value in metrics.items()}
    )
    result_df = with_metrics_df.withColumn(
        "plain_rmsle", F.col("plain_rmsle").cast("double")
    )
    return result_df.select("row_no", "cost", "rmsle", *metrics)
