"""Model inspection: feature importances, tree structure and linear weights."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.labels import LOG
from quotecast.learning.base import (
    fit_on_all_rows,
    replicate_with_seeds,
    with_predicted_prices,
)
from quotecast.learning.linear import LinearBoosting
from quotecast.learning.random_cuts import RandomCutTrees
from quotecast.learning.trees import MAX_DEPTH, BoostedTrees, RandomForest
from quotecast.operators.matrix import get_feature_names_table, store_matrix
from quotecast.operators.reshaping import stack
from quotecast.operators.target_encoding import fit_means
from quotecast.plans.features import views
from quotecast.plans.modelling import presets
from quotecast.plans.modelling.steps import filter_labelled, write_submission
from quotecast.plans.quotes import get_all_quotes, get_labelled_quotes, with_label
from quotecast.registry import job
from quotecast.sources.stores import load_table, save_table
from quotecast.sources.tables import InputTables
from quotecast.workspace import resolve_output_dir, create_small_df

_QUICK_LARGE_LEAF_FOREST = replace(presets.QUICK_FOREST, min_leaf=11)
_QUICK_RANDOM_CUTS = RandomCutTrees(trees=5, depth=6, min_leaf=2, bins=16)
_LINEAR_BOOSTING = LinearBoosting(views.BASIC_FEATURES)


@job(forest=RandomForest(trees=100, depth=MAX_DEPTH, min_leaf=11))
def forest_importance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forest: RandomForest = _QUICK_LARGE_LEAF_FOREST,
    seeds: int = 3,
    top: int = 10,
    threshold: float = 0.75,
    seed: int = 0,
) -> DataFrame:
    """Rank the `top` features of the pruned view by importance, summed over several forests.

    The ranking is also saved as `importance`.
    """
    tables = InputTables(spark, input_dir)
    view, _ = views.build_pruned_view(
        with_label(get_all_quotes(tables)), tables, threshold
    )
    train_df = store_matrix(filter_labelled(view))
    importances = (
        model.importances()
        for model in fit_on_all_rows(
            train_df, replicate_with_seeds(forest, seeds, seed)
        )
    )
    zero_importances = get_feature_names_table(train_df).select(
        "feature", F.lit(0.0).alias("importance")
    )
    totals = (
        stack([zero_importances, *importances])
        .groupBy("feature")
        .agg(F.sum("importance").alias("total"))
    )
    top_features = totals.orderBy(F.desc("total"), "feature").take(top)
    ranking = create_small_df(
        spark,
        [(rank, *row) for rank, row in enumerate(top_features, 1)],
        "rank int, feature string, importance double",
    )
    save_table(ranking, f"{resolve_output_dir(spark, output_dir)}/importance")
    return ranking


@job(trees=replace(presets.TUNED_DEEP, rounds=1000, rate=0.01))
def split_count_importance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trees: BoostedTrees = presets.QUICK_BOOSTED,
    seed: int = 0,
) -> DataFrame:
    """Count how often boosted trees split on each feature, using mean target encoding.

    The counts and their shares of the total are saved as `importance`.
    """
    tables = InputTables(spark, input_dir)
    quotes = with_label(get_labelled_quotes(tables))
    view = views.build_target_encoded_view(
        quotes, tables, fit_means, name="{column}", to_pack=True
    )
    counts = (
        replace(trees, seed=seed)
        .fit(store_matrix(views.dense_matrix(view)))
        .split_counts()
    )
    share = F.col("splits") / counts.select(F.sum("splits")).scalar()
    path = f"{resolve_output_dir(spark, output_dir)}/importance"
    save_table(counts.withColumn("share", share), path)
    return load_table(spark, path)


@job(trees=BoostedTrees(rounds=1300, rate=0.05, depth=8))
def tree_leaf_index(
    spark: SparkSession,
    input_dir: str,
    *,
    trees: BoostedTrees = presets.QUICK_BOOSTED,
    seed: int = 0,
) -> DataFrame:
    """Return each quote's leaf index in every boosted tree, for use as features in other models."""
    tables = InputTables(spark, input_dir)
    df = views.build_label_matrix(with_label(get_all_quotes(tables)), tables)
    model = replace(trees, seed=seed).fit(filter_labelled(df))
    return with_predicted_prices(model.with_leaves(df, "leaves"), model, LOG).select(
        "id", "leaves", "cost"
    )


@job()
def linear_boosting_rounds(
    spark: SparkSession, input_dir: str, *, booster: LinearBoosting = _LINEAR_BOOSTING
) -> DataFrame:
    """Return the weights and RMSLE of a linear model of log cost after each boosting round."""
    tables = InputTables(spark, input_dir)
    history = booster.path(
        views.build_basic_view(with_label(get_labelled_quotes(tables)), tables)
    )
    weights_schema = ", ".join(f"w_{column} double" for column in booster.columns)
    return create_small_df(
        spark,
        [
            (round_num, model.intercept, *model.weights.values(), rmsle)
            for round_num, (model, rmsle) in enumerate(history, 1)
        ],
        f"round int, intercept double, {weights_schema}, rmsle double",
    )


@job(forest=RandomCutTrees.like(presets.TUNED_EXTRA_TREES))
def random_threshold_trees(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forest: RandomCutTrees = _QUICK_RANDOM_CUTS,
    seed: int = 0,
) -> DataFrame:
    """Fit trees that differ only in their random split thresholds and return one row per node.

    `path` encodes the branches taken from the root, where L means feature <= threshold. `value` is
    the mean ln(1 + cost) of the `n_rows` labelled quotes that reach the node. Predictions for the
    test quotes are also written as the `prices` submission.
    """
    tables = InputTables(spark, input_dir)
    df = views.build_one_hot_matrix(with_label(get_all_quotes(tables)), tables)
    model = replace(forest, seed=seed).fit(filter_labelled(df))
    write_submission(
        with_predicted_prices(df, model, LOG), resolve_output_dir(spark, output_dir)
    )
    return model.node_table()
