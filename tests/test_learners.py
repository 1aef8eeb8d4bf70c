"""Test learners against NumPy where a closed form exists, and by holdout accuracy otherwise."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotecast.concurrency import parallel_map
from quotecast.learning import base, neural, search
from quotecast.learning.base import Learner
from quotecast.learning.category_mean import CategoryMean
from quotecast.learning.ensembles import out_of_fold_predictions
from quotecast.learning.kernel import KernelRegression
from quotecast.learning.linear import LeastSquares, Ridge
from quotecast.learning.partition_sums import sum_over_partitions
from quotecast.learning.trees import BoostedTrees, ExtraTrees, RandomForest
from quotecast.learning.validation import learning_curve, evaluate_holdout, run_trials
from quotecast.operators.matrix import pack_dense, store_matrix
from quotecast.plans.modelling import evaluation, inspection, presets, single_models
from quotecast.plans.modelling.steps import build_assembly_holdout
from quotecast.sources.schemas import TABLE_SCHEMAS
from quotecast.sources.tables import InputTables
from quotecast.statements import get_job_statements
from tests.helpers import (
    to_pandas,
    assert_same_rows,
    run_duckdb_query,
    read_rows,
    write_tables,
)

BASIC_FEATURES = ["quantity", "min_order_quantity", "diameter", "length", "num_bends"]
BOOSTED_TREES = BoostedTrees(
    rounds=4, rate=0.8, depth=4, row_share=0.7, feature_share=0.8
)
NETWORK = neural.NeuralNetwork(
    hidden=(24, 24), epochs=4, batch_size=16, rate=0.01, dropout=0.1
)


def predictions(model, df):
    return to_pandas(
        model.predict(df).select("id", "prediction").orderBy("id")
    ).prediction


@pytest.mark.parametrize(
    ("learner", "bound"),
    [
        (BOOSTED_TREES, 0.3),
        (RandomForest(trees=4, depth=7), 0.25),
        (ExtraTrees(trees=8, depth=8), 0.3),
        (KernelRegression(gamma=0.5), 0.1),
        (NETWORK, 0.35),
    ],
    ids=lambda value: type(value).__name__,
)
def test_nonlinear_learners_outperform_linear_baseline(curved, learner, bound):
    baseline, trial = run_trials(
        curved, [LeastSquares(("a", "b")), learner], [F.expr("id % 4 = 0")]
    )
    assert trial.scores[0][:2] == (2250, 750)
    assert trial.mean < bound * baseline.mean


@pytest.mark.parametrize(
    "learner", [BOOSTED_TREES, replace(NETWORK, epochs=1)], ids=["trees", "network"]
)
def test_fit_depends_on_seed_but_not_input_partitioning(curved, learner):
    baseline = predictions(learner.fit(curved), curved)
    assert baseline.equals(predictions(learner.fit(curved.repartition(5, "b")), curved))
    assert not baseline.equals(
        predictions(replace(learner, seed=1).fit(curved), curved)
    )


@pytest.mark.parametrize(
    "learner",
    [BOOSTED_TREES, LeastSquares(("a",)), Ridge(), KernelRegression(), NETWORK],
    ids=type,
)
def test_fit_rejects_empty_input(curved, learner):
    with pytest.raises(ValueError, match="no labelled rows"):
        learner.fit(curved.where("id < 0"))


def test_invalid_tree_params_are_rejected():
    with pytest.raises(ValueError, match="depth"):
        RandomForest(trees=1, depth=38)
    with pytest.raises(ValueError, match="equal"):
        ExtraTrees(trees=2, depth=3, feature_share="all")


def test_importances_preserve_feature_names_when_rare_features_are_dropped(curved):
    model = replace(BOOSTED_TREES, min_leaf=5).fit(curved)
    importances = dict(model.importances().collect())
    split_counts = dict(model.split_counts().collect())
    assert model.offered.positions == [1, 2, 3]
    importances.setdefault("noise", 0)
    assert sorted(importances, key=importances.get) == ["noise", "b", "a"]
    assert min(split_counts["a"], split_counts["b"]) > split_counts.get("noise", 0)
    assert (
        2 * sum(split_counts.values()) + BOOSTED_TREES.rounds
        == model.ensemble.totalNumNodes
    )


@pytest.mark.parametrize(
    "learner",
    [presets.QUICK_BOOSTED, presets.QUICK_FOREST, presets.QUICK_EXTRA_TREES],
    ids=type,
)
def test_trees_split_on_rare_predictive_category(spark, learner):
    df = spark.range(6000).selectExpr(
        "id",
        "int(id % 200 = 0) AS rare",
        "id % 7 AS usual",
        "30d * rare + usual / 10 AS label",
    )
    model = learner.fit(store_matrix(pack_dense(df, ["usual", "rare"])))
    assert dict(model.importances().collect())["rare"] > 0.5


@pytest.mark.parametrize(
    ("rule", "share"), [("all", 1), ("sqrt", 0.1), ("log2", 0.07), (0.3, 0.3)]
)
def test_forest_respects_min_leaf_and_feature_subset_strategy(spark, rule, share):
    feature_names = [f"x{i}" for i in range(100)]
    feature_exprs = (
        f"{'id' if i < 50 else 0} AS {name}" for i, name in enumerate(feature_names)
    )
    df = spark.range(900).selectExpr("id", "1d AS label", *feature_exprs)
    matrix_df = store_matrix(pack_dense(df, feature_names))
    ensemble = (
        replace(presets.QUICK_FOREST, min_leaf=3, feature_share=rule)
        .fit(matrix_df)
        .ensemble
    )
    assert ensemble.getMinInstancesPerNode() == 3
    assert float(ensemble.getFeatureSubsetStrategy()) == share


def test_tree_accuracy_is_similar_on_one_and_eight_partitions(curved, monkeypatch):
    [baseline] = run_trials(curved, [BOOSTED_TREES], [F.expr("id % 4 = 0")])
    monkeypatch.setattr(base, "_MIN_TASK_ROWS", 100)
    [partitioned] = run_trials(curved, [BOOSTED_TREES], [F.expr("id % 4 = 0")])
    assert partitioned.mean != baseline.mean and partitioned.mean < 1.25 * baseline.mean


def test_averaged_network_accuracy_is_similar_to_single_network(curved):
    learners = [NETWORK, replace(NETWORK, copies=1, legs=1, momentum=0)]
    averaged, single = run_trials(curved, learners, [F.expr("id % 4 = 0")])
    assert NETWORK.copies == 4 and averaged.mean < 1.25 * single.mean


def test_network_accuracy_holds_as_data_and_partition_count_grow(curved, monkeypatch):
    monkeypatch.setattr(base, "_MIN_TASK_ROWS", 563)
    monkeypatch.setattr(base, "_MAX_TASK_ROWS", 563)
    replicated_df = curved.withColumn(
        "id", F.explode(F.expr("sequence(id, id + 7 * 3000, 3000)"))
    )
    holdouts = [F.expr("id % 4 = 0")]
    baseline, auto_partitioned = run_trials(
        curved, [NETWORK, replace(NETWORK, copies=1)], holdouts
    )
    [scaled_out] = run_trials(replicated_df, [NETWORK], holdouts)
    assert [
        base.get_training_task_count(trial.scores[0].n_fit)
        for trial in (baseline, scaled_out)
    ] == [4, 32]
    assert (
        auto_partitioned.mean == pytest.approx(baseline.mean)
        and scaled_out.mean < 1.25 * baseline.mean
    )


def test_network_accuracy_on_same_data_is_similar_on_4_and_32_partitions(
    curved, monkeypatch
):
    holdouts, pass_stats = [F.expr("id % 4 = 0")], []
    [baseline] = run_trials(curved, [NETWORK], holdouts)

    def record_pass_stats(df, summarize):
        sums = sum_over_partitions(df, summarize)
        pass_stats.append((df.rdd.getNumPartitions(), sums[-1]))
        return sums

    monkeypatch.setattr(neural, "sum_over_partitions", record_pass_stats)
    monkeypatch.setattr(base, "_MIN_TASK_ROWS", 71)
    monkeypatch.setattr(base, "_MAX_TASK_ROWS", 71)
    [scaled_out] = run_trials(curved, [NETWORK], holdouts)
    partition_counts, row_counts = zip(*pass_stats[1:])
    assert set(partition_counts) == {32} and sum(row_counts) == NETWORK.epochs * 2250
    assert scaled_out.mean < 1.25 * baseline.mean


@pytest.mark.parametrize("count", [1, 2250, 140_000, 10**7, 10**11])
def test_default_sized_partitions_train_concurrently(count):
    num_partitions = max(
        base.get_training_task_count(count), presets.QUICK_NETWORK.copies
    )
    assert presets.QUICK_NETWORK._schedule(count, num_partitions) == (1, 3, 64, 0.01)


@pytest.mark.parametrize("count", [1, 140_000, 10**7, 10**11])
@pytest.mark.parametrize("width", [1, 40, 1200, 200_000])
def test_rows_and_cells_per_training_task_are_bounded(count, width):
    rows_per_task = count / base.get_training_task_count(count, width)
    assert rows_per_task <= 250_000 and rows_per_task * width <= 40_000_000


def test_tree_task_count_scales_with_candidate_features(curved, monkeypatch):
    task_counts = []
    monkeypatch.setattr(base, "_MIN_TASK_CELLS", 1500)
    monkeypatch.setattr(
        RandomForest,
        "_grow",
        lambda _, train_df, __: task_counts.append(train_df.rdd.getNumPartitions()),
    )
    for min_leaf in (1, 5):
        RandomForest(trees=1, depth=1, min_leaf=min_leaf).fit(curved)
    assert task_counts == [3000 * 4 / 1500, 3000 * 3 / 1500]


def test_learning_rate_of_one_applies_no_shrinkage(spark):
    df = spark.range(400).selectExpr(
        "id", "id % 2 AS a", "id DIV 200 AS b", "4d * a + b AS label"
    )
    df = store_matrix(pack_dense(df, ["a", "b"]))
    model = BoostedTrees(rounds=2, rate=1.0, depth=1).fit(df)
    assert (
        evaluate_holdout(
            df, model, truth=F.col("label"), held_out=F.lit(False)
        ).fit_rmsle
        < 1e-12
    )


def test_learning_curve_matches_mllib(curved):
    held_out = F.expr("id % 4 = 0")
    model = BOOSTED_TREES.fit(curved.where(~held_out))
    curve = learning_curve(curved, model, truth=F.col("label"), held_out=held_out)
    holdout_df = curved.where(held_out).withColumnRenamed(
        "features", model.ensemble.getFeaturesCol()
    )
    expected = model.ensemble.evaluateEachIteration(holdout_df, "squared")
    assert [metrics.holdout_loss for metrics in curve] == pytest.approx(expected)


def test_kernel_regression_is_robust_to_outliers(curved):
    contaminated_df = curved.withColumn(
        "label", F.expr("label + if(id % 20 = 0, 10, 0)")
    )

    def compute_rmsle(iterations):
        model = KernelRegression(gamma=0.5, iterations=iterations).fit(contaminated_df)
        return evaluate_holdout(
            curved, model, truth=F.col("label"), held_out=F.lit(False)
        ).fit_rmsle

    assert compute_rmsle(iterations=5) < 0.3 * compute_rmsle(iterations=1)


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    widths = (3, 5, 4, 1)
    weights = rng.normal(size=49)
    inputs = rng.normal(size=(8, 3))
    labels = rng.normal(size=8)

    def forward(flat_weights):
        return neural._forward(
            neural._unflatten_weights(widths, flat_weights),
            inputs,
            0.25,
            np.random.default_rng(1),
        )

    def loss(flat_weights):
        return np.mean((forward(flat_weights)[-1].ravel() - labels) ** 2)

    gradients = neural._compute_gradients(
        neural._unflatten_weights(widths, weights), forward(weights), labels, 0.25
    )
    numerical_gradients = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(49)
    ]
    np.testing.assert_allclose(
        np.concatenate(gradients, axis=None), numerical_gradients, atol=1e-6
    )


def test_long_arrays_are_summed_over_partitions(spark):
    def summarize(batches):
        return np.arange(40_000) * sum(len(batch) for batch in batches)

    total = sum_over_partitions(spark.range(0, 5, numPartitions=8), summarize)
    np.testing.assert_array_equal(total, np.arange(40_000) * 5)


@pytest.mark.parametrize(
    "learners",
    [
        [LeastSquares(("a", "b", "rare"))],
        [CategoryMean("kind", 0.5), CategoryMean("kind", 20)],
    ],
    ids=["least squares", "category means"],
)
def test_single_pass_scores_match_separate_fits(curved, learners):
    holdouts = [F.expr("id % 2 = 1"), F.expr("id % 3 = 0"), F.expr("id < 0")]
    actual = type(learners[0]).score_holdouts(curved, learners, holdouts)
    expected = Learner.score_holdouts(curved, learners, holdouts)
    np.testing.assert_allclose(
        np.array(actual, dtype=float), np.array(expected, dtype=float)
    )


def test_out_of_fold_predictions_with_overlapping_holdouts(spark):
    df = spark.range(6).selectExpr(
        "id", "array(1d, 2d, 4d, -16d, 8d, null)[id] AS label"
    )
    holdouts = [F.expr("id IN (0, 1)"), F.expr("id IN (1, 3)")]
    result = out_of_fold_predictions(df, {"mean": LeastSquares(())}, holdouts)
    second_fold_prediction = pytest.approx(13 / 3)
    assert result.orderBy("id").select("fold", "prediction").collect() == [
        (0, 0),
        (1, second_fold_prediction),
        (None, None),
        (1, second_fold_prediction),
        (None, None),
        (None, pytest.approx(13 / 6)),
    ]


def test_random_candidates_are_seeded_and_within_their_ranges():
    ranges = {
        "depth": search.ParamRange(2, 4),
        "rate": search.ParamRange(0.1, 0.2),
        "bins": (8, 16),
    }
    candidates = search.random_candidates(BOOSTED_TREES, ranges, 60, seed=5)
    assert candidates == search.random_candidates(BOOSTED_TREES, ranges, 60, seed=5)
    assert {(candidate.depth, candidate.bins) for candidate in candidates} == {
        (d, b) for d in (2, 3, 4) for b in (8, 16)
    }
    assert all(0.1 <= candidate.rate <= 0.2 for candidate in candidates)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_train_test_quotes(input_dir):
    """Return the labelled quotes in source row order, and the test quotes."""
    quotes = (
        run_duckdb_query(input_dir, get_job_statements()["fill_by_type"])
        .to_pandas()
        .assign(one=1.0)
    )
    train = quotes[quotes.cost >= 0].sort_values(
        "id", ascending=False, ignore_index=True
    )
    return train.assign(label=np.log1p(train.cost)), quotes[quotes.id > 0].sort_values(
        "id"
    )


def predict_least_squares(train, test):
    scale = train[["one", *BASIC_FEATURES]].abs().max()
    weights = np.linalg.lstsq(train[scale.index] / scale, train.label, rcond=None)[0]
    return test[scale.index] / scale @ weights


def blocks(train, num_folds):
    return [
        (train.drop(fold_index), train.loc[fold_index])
        for fold_index in np.array_split(train.index, num_folds)
    ]


def test_least_squares_scoring(spark, folder):
    result = to_pandas(single_models.least_squares_scoring(spark, folder)).sort_values(
        "id"
    )
    expected = predict_least_squares(*load_train_test_quotes(folder))
    np.testing.assert_allclose(result.prediction, expected, rtol=1e-9)
    np.testing.assert_allclose(result.cost, np.expm1(expected).clip(0), rtol=1e-9)


def test_least_squares_with_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "id", "2 * id AS twice", "7 AS flat", "0 AS nil", "3d * id + 1 AS label"
    )
    model = LeastSquares(("id", "twice", "flat", "nil")).fit(df)
    np.testing.assert_allclose(predictions(model, df), 3 * np.arange(50) + 1)


def test_linear_boosting_matches_coordinate_descent_on_residuals(spark, folder):
    train, _ = load_train_test_quotes(folder)
    columns = train[["one", *BASIC_FEATURES]].to_numpy(dtype=float).T
    weights = [0.5, 0, 0, 0, 0, 0]
    residual = train.label.to_numpy() - 0.5
    expected = []
    for round_number in range(1, 301):
        for index, column in enumerate(columns):
            step = 0.1 * (column @ residual) / (column @ column)
            weights[index] += step
            residual -= step * column
        expected.append([round_number, *weights, np.sqrt(np.mean(residual**2))])
    result = to_pandas(inspection.linear_boosting_rounds(spark, folder)).sort_values(
        "round"
    )
    np.testing.assert_allclose(result, expected, rtol=1e-8)


def copy_tables_with_modified_costs(sample_dir, output_dir, row_numbers):
    """Copy the sample tables, setting the cost of the given training rows to 1000."""
    for name in TABLE_SCHEMAS.keys() - {"train_set"}:
        (output_dir / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    quotes = read_rows(sample_dir, "train_set")
    modified_quotes = [
        row | {"cost": 1000.0} if row["row_no"] in row_numbers else row
        for row in quotes
    ]
    return write_tables(output_dir, train_set=modified_quotes)


@pytest.fixture(scope="module")
def other_holdout_costs(spark, sample_dir, tmp_path_factory):
    holdout_df = build_assembly_holdout(InputTables(spark, sample_dir), seed=0).where(
        "held_out"
    )
    row_numbers = {-row.id for row in holdout_df.collect()}
    return copy_tables_with_modified_costs(
        sample_dir, tmp_path_factory.mktemp("changed"), row_numbers
    )


TWO_ROUND_TREES = replace(BOOSTED_TREES, rounds=2, depth=3)


@pytest.mark.parametrize(
    ("job", "error", "settings"),
    [
        (evaluation.boosted_trees_holdout, "rmsle", {}),
        (evaluation.power_label_holdout, "rmsle", {"trees": TWO_ROUND_TREES}),
        (evaluation.random_forest_holdout, "rmsle", {}),
        (evaluation.extra_trees_holdout, "rmsle", {}),
        (
            evaluation.feature_set_comparison,
            "rmsle",
            {"one_hot": TWO_ROUND_TREES, "label": TWO_ROUND_TREES},
        ),
        (
            evaluation.mean_encoded_learning_curve,
            "holdout_rmsle",
            {"trees": TWO_ROUND_TREES},
        ),
        (evaluation.neural_learning_curve, "holdout_loss", {}),
    ],
)
def test_holdout_costs_do_not_leak_into_model(
    spark, sample_dir, other_holdout_costs, job, error, settings
):
    before, after = parallel_map(
        spark,
        lambda input_dir: job(spark, input_dir, **settings).toArrow(),
        [sample_dir, other_holdout_costs],
    )
    assert_same_rows(after.drop_columns(error), before.drop_columns(error))
    assert min(after[error].to_pylist()) > 3


def test_holdout_costs_do_not_leak_into_linear_model(spark, sample_dir, tmp_path):
    before = single_models.linear_submission(spark, sample_dir).toArrow()
    row_numbers = {-row["id"] for row in before.to_pylist() if row["held_out"]}
    modified_dir = copy_tables_with_modified_costs(sample_dir, tmp_path, row_numbers)
    assert_same_rows(
        single_models.linear_submission(spark, modified_dir).toArrow(), before
    )
