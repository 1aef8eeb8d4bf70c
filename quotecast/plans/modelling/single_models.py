"""Single-model pipelines from raw quotes to a submission file."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.labels import LOG, per_unit_transform
from quotecast.learning.base import LABEL, PREDICTION, Learner, with_predicted_prices
from quotecast.learning.linear import LeastSquares, Ridge
from quotecast.learning.neural import NeuralNetwork
from quotecast.learning.search import rank_trials, grid_candidates, report_best_trials
from quotecast.learning.trees import MAX_DEPTH, BoostedTrees, RandomForest
from quotecast.learning.validation import evaluate_holdout, run_trials
from quotecast.operators import splits
from quotecast.operators.matrix import store_matrix
from quotecast.plans.features import views
from quotecast.plans.modelling.presets import QUICK_BOOSTED, QUICK_NETWORK
from quotecast.plans.modelling.steps import (
    build_fold_holdouts,
    get_job_ledger,
    filter_labelled,
    train_with_epoch_metrics,
    write_submission,
)
from quotecast.plans.preparation.deliveries import extend_quote_tables
from quotecast.plans.quotes import (
    get_all_quotes,
    get_labelled_quotes,
    row_no,
    with_label,
)
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.feature_tables import load_or_rebuild_features
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.sources.tables import InputTables
from quotecast.workspace import resolve_output_dir

# Fraction of the labelled quotes held out for validation.
_VALIDATION_FRACTION = 0.1

_LEAST_SQUARES = LeastSquares(views.BASIC_FEATURES)
_BASELINE_BOOSTED = BoostedTrees(rounds=120, rate=0.1, depth=7, min_leaf=5)
_QUICK_BASELINE_BOOSTED = replace(QUICK_BOOSTED, min_leaf=_BASELINE_BOOSTED.min_leaf)
_QUICK_RIDGE = Ridge(rounds=20)
_QUICK_SHALLOW = BoostedTrees(rounds=5, rate=0.1, depth=3, bins=32)
_QUICK_DEEP_FOREST = RandomForest(trees=4, depth=8, bins=32)
_QUICK_DROPOUT_NETWORK = replace(QUICK_NETWORK, dropout=0.2)
_RATE_GRID = MappingProxyType({"rate": (0.1, 0.3)})


@job()
def least_squares_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = _LEAST_SQUARES,
) -> DataFrame:
    """Fit a log-cost model on five basic features and predict prices for the test quotes."""
    tables = InputTables(spark, input_dir)
    model = learner.fit(
        views.build_basic_view(with_label(get_labelled_quotes(tables)), tables)
    )
    prices_df = with_predicted_prices(
        views.build_basic_view(tables["test_set"], tables), model, LOG
    )
    write_submission(prices_df, resolve_output_dir(spark, output_dir))
    return prices_df.select("id", PREDICTION, "cost")


@job(trees=_BASELINE_BOOSTED)
def starter_boosted_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trees: BoostedTrees = _QUICK_BASELINE_BOOSTED,
    seed: int = 0,
) -> DataFrame:
    """Predict prices for all quotes using only quote columns, as a baseline for other jobs."""
    quotes_df = with_label(get_all_quotes(InputTables(spark, input_dir)))
    features_df = store_matrix(
        views.dense_matrix(views.build_quote_only_view(quotes_df))
    )
    predictions_df = (
        replace(trees, seed=seed).fit(filter_labelled(features_df)).predict(features_df)
    )
    prices_df = predictions_df.select(
        "id", LOG.inverse(F.col(PREDICTION)).alias("cost")
    )
    write_submission(prices_df, resolve_output_dir(spark, output_dir))
    return prices_df


@job(trees=_BASELINE_BOOSTED)
def ingested_quotes_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: str | None = None,
    trees: BoostedTrees = _QUICK_BASELINE_BOOSTED,
    seed: int = 0,
) -> DataFrame:
    """Append incoming CSV lines to the quote tables, then train and predict on the result.

    Runs `extend_quote_tables`, then `starter_boosted_submission` on its output.
    """
    output_path = resolve_output_dir(spark, output_dir)
    quotes_df = extend_quote_tables(
        spark, input_dir, output_path, deliveries=deliveries
    )
    prices_df = starter_boosted_submission(
        spark, output_path, output_path, trees=trees, seed=seed
    )
    lineage_df = quotes_df.selectExpr(
        "id", "file_name", "line_no", ASSEMBLY_ID, "cost AS quoted_cost"
    )
    return lineage_df.join(prices_df, "id")


@job(linear=Ridge(rounds=300), trees=BoostedTrees(rounds=300, rate=0.3, depth=10))
def linear_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    linear: Ridge = _QUICK_RIDGE,
    trees: BoostedTrees = QUICK_BOOSTED,
    use_trees: bool = False,
    rebuild: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Fit a linear model on the master list view and predict prices for quotes with complete data.

    Holds out a random 10% of the labelled quotes and reports the training and holdout errors.
    `use_trees=True` fits boosted trees instead. `rebuild=False` reloads the saved features.
    """
    tables = InputTables(spark, input_dir)
    output_path = resolve_output_dir(spark, output_dir)
    features_df = load_or_rebuild_features(
        spark,
        f"{output_path}/master_list_features",
        lambda: views.build_master_list_view(
            with_label(get_all_quotes(tables)), tables
        ),
        rebuild=rebuild,
    )
    [is_holdout] = splits.sample_row_holdouts(
        filter_labelled(features_df), "id", _VALIDATION_FRACTION, seed=seed
    )
    learner = replace(trees, seed=seed) if use_trees else linear
    model = learner.fit(filter_labelled(features_df).filter(~is_holdout))
    errors = evaluate_holdout(
        filter_labelled(features_df), model, truth=F.col(LABEL), held_out=is_holdout
    )
    report("holdout", **errors._asdict())

    holdout_flag = (F.isnotnull(LABEL) & is_holdout).alias("held_out")
    unclamped_cost = LOG.inverse(F.col(PREDICTION)).alias("cost")
    prices_df = model.predict(features_df).select("id", holdout_flag, unclamped_cost)
    write_submission(prices_df, output_path)
    return prices_df


@job(trees=BoostedTrees(rounds=400, rate=0.1, depth=3))
def grid_search_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trees: BoostedTrees = _QUICK_SHALLOW,
    grid: Mapping[str, Sequence] = _RATE_GRID,
    folds: int = 3,
    state_dir: str | None = None,
    max_fits: int | None = None,
    rebuild: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Grid-search boosted-tree hyperparameters on the frequency view, then refit and predict.

    `cv_rmsle` lists each candidate's mean error over contiguous folds. `rebuild=False` reloads the
    saved features. Completed fits are checkpointed in `state_dir` (default: `<output_dir>/fits`).
    A rerun computes only the missing fits, up to `max_fits`.
    """
    tables = InputTables(spark, input_dir)
    output_path = resolve_output_dir(spark, output_dir)

    def build_features() -> DataFrame:
        quotes_df = with_label(get_all_quotes(tables))
        return views.dense_matrix(
            views.build_frequency_view(quotes_df, tables, to_pack=True)
        )

    features_df = load_or_rebuild_features(
        spark, f"{output_path}/frequency_features", build_features, rebuild=rebuild
    )
    holdouts = build_fold_holdouts(filter_labelled(features_df), folds)
    candidates = grid_candidates(replace(trees, seed=seed), grid)
    checkpoint_store = get_job_ledger(spark, output_path, state_dir, max_fits)
    trials = run_trials(
        filter_labelled(features_df), candidates, holdouts, ledger=checkpoint_store
    )
    ranked_trials = rank_trials(trials)
    report_best_trials(ranked_trials, 1)

    best_learner = ranked_trials[0].learner
    prices_df = with_predicted_prices(
        features_df, best_learner.fit(filter_labelled(features_df)), LOG
    )
    write_submission(prices_df, output_path)
    cv_errors = F.lit([trial.mean for trial in trials]).alias("cv_rmsle")
    return prices_df.select(
        "id", "cost", F.lit(float(best_learner.rate)).alias("best_rate"), cv_errors
    )


@job(forest=RandomForest(trees=800, depth=MAX_DEPTH))
def unit_cost_forest_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forest: RandomForest = _QUICK_DEEP_FOREST,
    seed: int = 0,
) -> DataFrame:
    """Fit a random forest on cost / quantity and multiply its predictions by quantity.

    Quotes with no matching tube are kept with a null price. Reports feature importances.
    """
    tables = InputTables(spark, input_dir)
    label_transform = per_unit_transform("quantity")
    quotes_df = get_all_quotes(tables)
    unit_label = F.when(F.col("quantity") > 0, label_transform.label(F.col("cost")))
    features_df = store_matrix(
        views.build_tube_only_view(quotes_df.withColumn(LABEL, unit_label), tables)
    )
    model = replace(forest, seed=seed).fit(filter_labelled(features_df))
    report("importances", shares=dict(model.importances().collect()))

    unit_costs_df = model.predict(features_df, "unit_cost").select("id", "unit_cost")
    joined_df = quotes_df.select("id", "quantity").join(unit_costs_df, "id", "left")
    prices_df = joined_df.select(
        "id", "unit_cost", label_transform.inverse(F.col("unit_cost")).alias("cost")
    )
    write_submission(prices_df, resolve_output_dir(spark, output_dir))
    return prices_df


@job(
    network=NeuralNetwork(hidden=(1600, 1600), dropout=0.2, batch_size=100, epochs=100)
)
def neural_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    network: NeuralNetwork = _QUICK_DROPOUT_NETWORK,
    seed: int = 0,
) -> DataFrame:
    """Train a neural network on the one-hot view and predict prices for all quotes.

    The last 10% of the labelled quotes are flagged as `validation` and excluded from training.
    Their loss is reported after each epoch.
    """
    tables = InputTables(spark, input_dir)
    features_df = views.build_one_hot_matrix(with_label(get_all_quotes(tables)), tables)
    is_holdout = splits.build_tail_holdout(
        get_labelled_quotes(tables), row_no(), _VALIDATION_FRACTION
    )
    model, _ = train_with_epoch_metrics(
        filter_labelled(features_df),
        replace(network, seed=seed),
        truth=F.col(LABEL),
        held_out=is_holdout,
    )
    validation_flag = (F.isnotnull(LABEL) & is_holdout).alias("validation")
    prices_df = with_predicted_prices(features_df, model, LOG).select(
        "id", validation_flag, "cost"
    )
    write_submission(prices_df, resolve_output_dir(spark, output_dir))
    return prices_df
