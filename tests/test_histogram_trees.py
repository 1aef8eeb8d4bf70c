"""Tests that histogram trees on large matrices match Spark ML's splits without densifying rows."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from quotecast.learning import binning, histogram_trees, row_blocks
from quotecast.learning.base import fit_on_subsets
from quotecast.learning.trees import BoostedTrees, ExtraTrees, RandomForest, TreeModel
from quotecast.operators.matrix import pack_dense, build_sparse_vector, store_matrix
from tests.test_learners import BOOSTED_TREES, predictions


def force_large_data_path(monkeypatch):
    """Lower the thresholds so that small inputs use multiple blocks, tasks and residual caches."""
    monkeypatch.setattr(binning, "_MOST_EXPANDED_ROWS", 0)
    monkeypatch.setattr(binning, "_MIN_TASK_ROWS", 1500)
    monkeypatch.setattr(row_blocks, "BLOCK_ROWS", 800)
    monkeypatch.setattr(histogram_trees, "_PENDING_TREES", 2)


@pytest.fixture(scope="module")
def coarse(spark):
    """Low-cardinality features: uniform, mostly constant, sparse with mixed signs, and all zero."""
    rng, num_rows = np.random.default_rng(5), 3000
    df = pd.DataFrame(
        rng.integers(-9, 10, (num_rows, 4)), columns=["a", "b", "mostly", "rare"]
    )
    df["mostly"] = df.mostly.where(rng.random(num_rows) < 0.1, 4)
    df["rare"] = df.rare.where(rng.random(num_rows) < 0.1, 0)
    df["label"] = (
        df.a + np.abs(df.b) + df.mostly + df.rare + rng.normal(0, 0.3, num_rows)
    )
    df = spark.createDataFrame(df.assign(id=df.index, nil=0))
    return store_matrix(pack_dense(df, ["nil", "a", "mostly", "b", "rare"]))


@pytest.mark.parametrize(("rounds", "depth"), [(6, 3), (1, 11)])
def test_trees_match_spark_ml_without_sampling(coarse, monkeypatch, rounds, depth):
    learner = BoostedTrees(rounds=rounds, rate=0.6, depth=depth, min_leaf=3)
    expected = learner.fit(coarse)
    force_large_data_path(monkeypatch)
    model = learner.fit(coarse)
    np.testing.assert_allclose(
        predictions(model, coarse), predictions(expected, coarse), atol=1e-8
    )
    assert model.ensemble.totalNumNodes == expected.ensemble.totalNumNodes
    importances = (
        fitted_model.importances().collect() for fitted_model in (model, expected)
    )
    assert dict(next(importances)) == pytest.approx(dict(next(importances)), abs=1e-3)


def test_categorical_splits_match_spark_ml(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "id", "id % 9 AS code", "sin(code * 2) + id % 2 AS label"
    )
    values = F.expr("array(double(code), double(id % 2))")
    vector = build_sparse_vector(F.lit([0, 1]), values, ["code", "odd"], {0: 10})
    train_df = store_matrix(df.select("id", "label", vector))
    learner = BoostedTrees(rounds=2, rate=0.5, depth=2)
    expected = predictions(learner.fit(train_df), train_df)
    force_large_data_path(monkeypatch)
    np.testing.assert_allclose(
        predictions(learner.fit(train_df), train_df), expected, atol=1e-8
    )


def test_wide_matrix_is_never_densified(spark, monkeypatch):
    df = spark.range(60_000).selectExpr(
        "id", "id % 3000 AS at", "9d * int(at = 77) AS label"
    )
    vector = build_sparse_vector(
        F.array("at"), F.lit([1.0]), [f"x{i}" for i in range(3000)], {}
    )
    train_df = store_matrix(df.select("id", "label", vector))
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("Spark ML expands every row")
    )
    model = RandomForest(trees=2, depth=1, bins=32).fit(train_df)
    assert model.importances().collect() == [("x77", 1)]
    with binning.LargeMatrix(train_df, [F.lit(True)]) as matrix:
        blocks = matrix.by_quantiles(32).blocks.collect()
    assert sum(len(block["keys"]) for block in blocks) == 60_000
    assert (
        sum(array.nbytes for block in blocks for array in block.values()) < 20 * 60_000
    )


def test_sampling_depends_on_seed_but_not_partitioning_or_passes(curved, monkeypatch):
    force_large_data_path(monkeypatch)
    learner = replace(BOOSTED_TREES, rounds=2, depth=3)
    model = learner.fit(curved)
    baseline = predictions(model, curved)
    root_counts = [
        node.n_rows for node in model.node_table().where("path = ''").collect()
    ]
    assert (
        root_counts == pytest.approx([0.7 * 3000] * 2, rel=0.05)
        and len(set(root_counts)) == 2
    )
    assert not baseline.equals(
        predictions(replace(learner, seed=1).fit(curved), curved)
    )
    monkeypatch.setattr(histogram_trees, "_PASS_SUMS", 1)
    monkeypatch.setattr(histogram_trees, "_COLLECTED_SUMS", 0)
    assert baseline.equals(predictions(learner.fit(curved.repartition(5, "b")), curved))


def test_forests_train_only_on_subset_and_support_save_and_load(
    spark, curved, monkeypatch, tmp_path
):
    force_large_data_path(monkeypatch)
    corrupted_df = curved.withColumn("label", F.expr("if(id % 4 = 0, 1000, label)"))
    learners = [RandomForest(trees=4, depth=7), ExtraTrees(trees=8, depth=8)]
    [random_forest], [extra_trees] = fit_on_subsets(
        corrupted_df,
        learners,
        [F.expr("id % 4 > 0")],
        lambda fitted_model, _: fitted_model,
    )
    labels = curved.orderBy("id").select("label").toPandas().label
    for model in (random_forest, extra_trees):
        assert (predictions(model, curved) - labels).std() < 0.3 * labels.std()
    assert {
        node.n_rows for node in extra_trees.node_table().where("path = ''").collect()
    } == {2250}
    root_counts = [
        node.n_rows for node in random_forest.node_table().where("path = ''").collect()
    ]
    assert (
        root_counts == pytest.approx([2250] * 4, rel=0.1) and len(set(root_counts)) > 1
    )

    random_forest.save(str(tmp_path / "model"))
    reloaded = TreeModel.load(spark, str(tmp_path / "model"))
    assert predictions(reloaded, curved).equals(predictions(random_forest, curved))


def test_dominant_value_does_not_collapse_quantile_splits():
    values = np.arange(100.0)
    assert list(binning._compute_quantile_splits(values, np.ones(100), 4)) == [
        24.5,
        49.5,
        74.5,
    ]
    assert list(
        binning._compute_quantile_splits(values, np.append(9000, np.ones(99)), 4)
    ) == [0.5, 1.5, 2.5]
