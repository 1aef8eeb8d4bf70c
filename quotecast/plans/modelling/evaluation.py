"""Holdout evaluation of models on unseen assemblies.

Just over 30% of the labelled quotes are held out, grouped by assembly, and their costs are masked
before any feature is built. The metric is RMSLE, the root mean squared error of ln(1 + cost).
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.concurrency import parallel_map
from quotecast.functions.labels import LOG, ROOT, LabelTransform
from quotecast.functions.statistics import rmse
from quotecast.learning.base import PREDICTION, Learner, Model, with_predicted_prices
from quotecast.learning.neural import NeuralNetwork
from quotecast.learning.random_cuts import RandomCutTrees
from quotecast.learning.trees import (
    MAX_DEPTH,
    BoostedTrees,
    ExtraTrees,
    RandomForest,
    TreeModel,
)
from quotecast.learning.validation import HoldoutErrors, learning_curve
from quotecast.operators.matrix import store_matrix
from quotecast.operators.reshaping import stack
from quotecast.operators.target_encoding import fit_means_and_counts
from quotecast.plans.features import views
from quotecast.plans.modelling import presets
from quotecast.plans.modelling.steps import (
    build_assembly_holdout,
    filter_labelled,
    true_log_cost,
    train_with_epoch_metrics,
)
from quotecast.plans.quotes import row_no
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.stores import save_table
from quotecast.sources.tables import InputTables
from quotecast.workspace import materialize, resolve_output_dir, create_small_df

_TEN_ROUND_BOOSTED = replace(presets.QUICK_BOOSTED, rounds=10, rate=0.5, depth=3)

# Maps each feature set name to a function that builds it from the main star schema.
FEATURE_SETS = {
    "one_hot_id": lambda star: views.build_one_hot_view(star.with_assembly_code()),
    "one_hot_ratios": lambda star: views.build_one_hot_view(star, with_ratios=True),
    "label_ratios": lambda star: views.dense_matrix(
        views.label_view(star.with_assembly_code(), with_ratios=True)
    ),
}


def predict_holdout_prices(
    df: DataFrame, model: Model, transform: LabelTransform = LOG
) -> DataFrame:
    """Return `row_no`, `prediction` and `cost` for each holdout row, with the overall `rmsle`."""
    predictions = with_predicted_prices(df.filter("held_out"), model, transform)
    predictions = materialize(predictions.select("id", PREDICTION, "cost", "truth"))
    [rmsle] = predictions.agg(rmse(LOG.forward(F.col("cost")), F.col("truth"))).first()
    return predictions.select(
        row_no(), PREDICTION, "cost", F.lit(rmsle).cast("double").alias("rmsle")
    )


def _evaluate_rounds(
    df: DataFrame, model: TreeModel, transform: LabelTransform = LOG
) -> list[HoldoutErrors]:
    curve = learning_curve(
        df, model, truth=true_log_cost(), held_out=F.col("held_out"), scale=transform
    )
    for round_num, errors in enumerate(curve, 1):
        report("round", round=round_num, **errors._asdict())
    return curve


@job(trees=presets.TUNED_LABEL)
def boosted_trees_holdout(
    spark: SparkSession,
    input_dir: str,
    *,
    trees: BoostedTrees = presets.QUICK_BOOSTED,
    seed: int = 0,
) -> DataFrame:
    """Evaluate boosted trees on the label-encoded view, reporting errors after each round."""
    tables = InputTables(spark, input_dir)
    df = views.build_label_matrix(build_assembly_holdout(tables, seed), tables)
    model = replace(trees, seed=seed).fit(filter_labelled(df))
    _evaluate_rounds(df, model)
    return predict_holdout_prices(df, model).drop(PREDICTION)


@job(trees=presets.TUNED_ROOT)
def power_label_holdout(
    spark: SparkSession,
    input_dir: str,
    *,
    trees: BoostedTrees = presets.QUICK_BOOSTED,
    seed: int = 0,
) -> DataFrame:
    """Evaluate boosted trees trained on the sixteenth root of cost instead of log cost."""
    tables = InputTables(spark, input_dir)
    df = views.build_label_matrix(build_assembly_holdout(tables, seed, ROOT), tables)
    model = replace(trees, seed=seed).fit(filter_labelled(df))
    _evaluate_rounds(df, model, ROOT)
    return predict_holdout_prices(df, model, ROOT).withColumnRenamed(PREDICTION, "root")


@job(forest=RandomForest(trees=500, depth=MAX_DEPTH))
def random_forest_holdout(
    spark: SparkSession,
    input_dir: str,
    *,
    forest: RandomForest = presets.QUICK_FOREST,
    seed: int = 0,
) -> DataFrame:
    """Evaluate a random forest on the one-hot view."""
    return _evaluate_one_hot_holdout(InputTables(spark, input_dir), forest, seed)


@job(forest=presets.TUNED_EXTRA_TREES)
def extra_trees_holdout(
    spark: SparkSession,
    input_dir: str,
    *,
    forest: ExtraTrees = presets.QUICK_EXTRA_TREES,
    random_thresholds: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Evaluate an extra-trees ensemble (no bootstrapping) on the one-hot view.

    Trees use random feature subsets or, with `random_thresholds`, random split thresholds.
    """
    learner = RandomCutTrees.like(forest) if random_thresholds else forest
    return _evaluate_one_hot_holdout(InputTables(spark, input_dir), learner, seed)


def _evaluate_one_hot_holdout(
    tables: InputTables, learner: Learner, seed: int
) -> DataFrame:
    df = views.build_one_hot_matrix(build_assembly_holdout(tables, seed), tables)
    return predict_holdout_prices(
        df, replace(learner, seed=seed).fit(filter_labelled(df))
    ).drop(PREDICTION)


@job(
    one_hot=replace(presets.TUNED_ONE_HOT_FOLDS, rounds=5000),
    label=replace(presets.TUNED_LABEL, rounds=5000),
)
def feature_set_comparison(
    spark: SparkSession,
    input_dir: str,
    *,
    feature_sets: tuple[str, ...] = tuple(FEATURE_SETS),
    one_hot: BoostedTrees = presets.QUICK_BOOSTED,
    label: BoostedTrees = presets.QUICK_BOOSTED,
    seed: int = 0,
) -> DataFrame:
    """Compare views with and without ratio features and the assembly code on the same holdout set."""
    tables = InputTables(spark, input_dir)
    star = views.build_main_star(build_assembly_holdout(tables, seed), tables)

    def evaluate(name: str) -> DataFrame:
        df = store_matrix(FEATURE_SETS[name](star))
        trees = one_hot if name.startswith("one_hot") else label
        prices = predict_holdout_prices(
            df, replace(trees, seed=seed).fit(filter_labelled(df))
        )
        return prices.select(
            F.lit(name).alias("feature_set"), "row_no", "cost", "rmsle"
        )

    return stack(parallel_map(spark, evaluate, feature_sets))


@job(one_hot=presets.TUNED_ONE_HOT, label=presets.TUNED_LABEL)
def boosted_learning_curves(
    spark: SparkSession,
    input_dir: str,
    *,
    one_hot: BoostedTrees = presets.QUICK_BOOSTED,
    label: BoostedTrees = presets.QUICK_BOOSTED,
    seed: int = 0,
) -> DataFrame:
    """Return per-round training and holdout RMSLE for each main view, for tuning the round count."""
    tables = InputTables(spark, input_dir)
    matrix = views.build_main_matrix(build_assembly_holdout(tables, seed), tables)
    configs = {
        "one_hot": (matrix, one_hot),
        "label": (views.as_label_view(matrix), label),
    }

    def build_curve(view: str) -> DataFrame:
        df, trees = configs[view]
        return _build_learning_curve(df, replace(trees, seed=seed)).select(
            F.lit(view).alias("view"), "*"
        )

    return stack(parallel_map(spark, build_curve, configs))


def _build_learning_curve(df: DataFrame, trees: BoostedTrees) -> DataFrame:
    round_errors = _evaluate_rounds(df, trees.fit(filter_labelled(df)))
    return create_small_df(
        df.sparkSession,
        [(round_num, *errors) for round_num, errors in enumerate(round_errors, 1)],
        "round int, fit_rows bigint, holdout_rows bigint, fit_rmsle double, holdout_rmsle double",
    )


@job(trees=replace(presets.TUNED_ONE_HOT_FOLDS, rounds=5000, rate=0.1))
def mean_encoded_learning_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trees: BoostedTrees = _TEN_ROUND_BOOSTED,
    seed: int = 0,
) -> DataFrame:
    """Return training and holdout RMSLE per boosting round, using mean target encoding.

    Encoders are fitted on the training quotes only. The curve is also saved as `learning_curve`.
    """
    tables = InputTables(spark, input_dir)
    view = views.build_target_encoded_view(
        build_assembly_holdout(tables, seed),
        tables,
        lambda quotes, columns, target: fit_means_and_counts(
            filter_labelled(quotes), columns, target
        ),
    )
    curve = _build_learning_curve(
        store_matrix(views.dense_matrix(view)), replace(trees, seed=seed)
    )
    save_table(curve, f"{resolve_output_dir(spark, output_dir)}/learning_curve")
    return curve


@job(network=NeuralNetwork(hidden=(5000, 5000), batch_size=320, epochs=100))
def neural_learning_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    network: NeuralNetwork = presets.QUICK_NETWORK,
    seed: int = 0,
) -> DataFrame:
    """Return a neural network's training and holdout MSE per epoch on the one-hot view.

    The curve is also saved as `learning_curve`.
    """
    tables = InputTables(spark, input_dir)
    df = views.build_one_hot_matrix(build_assembly_holdout(tables, seed), tables)
    _, epoch_errors = train_with_epoch_metrics(
        df,
        replace(network, seed=seed),
        truth=true_log_cost(),
        held_out=F.col("held_out"),
    )
    curve = create_small_df(
        spark,
        [
            (
                epoch,
                errors.fit_rows,
                errors.holdout_rows,
                errors.fit_loss,
                errors.holdout_loss,
            )
            for epoch, errors in enumerate(epoch_errors, 1)
        ],
        "epoch int, fit_rows bigint, holdout_rows bigint, fit_loss double, holdout_loss double",
    )
    save_table(curve, f"{resolve_output_dir(spark, output_dir)}/learning_curve")
    return curve
