"""Model jobs avoid redundant joins, encoding, binning and scans."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotecast.learning import binning, histogram_trees
from quotecast.learning.base import fit_on_subsets, replicate_with_seeds
from quotecast.learning.validation import evaluate_holdout, run_trials
from quotecast.operators import encoding, matrix, splits
from quotecast.operators.slots import RepeatingGroup, slot_count
from quotecast.plans.features import views
from quotecast.plans.modelling import steps
from quotecast.plans.quotes import get_all_quotes, with_label
from quotecast.plans.star import Star
from quotecast.sources.tables import InputTables
from quotecast.workspace import materialize
from tests.helpers import session_settings
from tests.test_large_fits import TREES, track_calls


@pytest.fixture
def tables(spark, sample_dir):
    return InputTables(spark, sample_dir)


def test_one_hot_and_multi_hot_columns_are_indexed_in_one_pass(spark, monkeypatch):
    columns = [f"c{i}" for i in range(10)]
    exprs = (
        f"string(nullif(id % {i + 2}, 1)) AS {name}" for i, name in enumerate(columns)
    )
    df = materialize(spark.range(60).selectExpr("id", *exprs))
    multi_hot = matrix.MultiHot(
        "part_", RepeatingGroup("part", columns[5:]), slot_count, skip=["3"]
    )
    layout = matrix.fit_layout(
        [df], numeric=[], one_hot=columns[:5], multi_hot=[multi_hot]
    )
    expected = layout.index(df).orderBy("id").collect()
    monkeypatch.setattr(encoding, "_JOINED_BYTES", 0)
    map_calls = track_calls(monkeypatch, type(df), "mapInArrow")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert layout.index(df).orderBy("id").collect() == expected
    assert len(map_calls) == 1


def test_main_views_fit_category_levels_in_one_pass(tables, monkeypatch):
    star = views.build_main_star(with_label(get_all_quotes(tables)), tables)
    expected = sorted(
        matrix.get_feature_names_table(views.build_one_hot_view(star)).collect()
    )
    fit_calls = track_calls(monkeypatch, matrix, "fit_codes")
    layout = views.MainViews.fit(star).layout
    [(levels_df, _)] = fit_calls
    assert not set(levels_df.inputFiles()) & {
        file for df in star.sides for file in df.inputFiles()
    }
    assert sorted(layout.table.select("position", "feature").collect()) == expected


def test_pruning_joins_dimensions_once(tables, monkeypatch):
    null_count_calls, store_calls = (
        track_calls(monkeypatch, Star, method) for method in ("null_counts", "stored")
    )
    _, dropped_columns = views.build_pruned_view(get_all_quotes(tables), tables, 0.75)
    [(star,)] = null_count_calls
    assert not set(star.assemblies.inputFiles()) & set(tables["specs"].inputFiles())
    assert len(store_calls) == 1 and "spec10" in dropped_columns


def test_frequency_view_joins_one_array_per_dimension(tables, large_dimensions):
    quotes_df = with_label(get_all_quotes(tables))
    view_df = views.build_frequency_view(quotes_df, tables, to_pack=True)
    # Modifying these columns would change the result if they were packed individually after the join.
    modified_df = view_df.withColumns(
        {name: view_df[name] + 1 for name in ("wall", "component_sum", "spec_sum")}
    )
    packed_df, expected_df = map(
        views.dense_matrix, (modified_df, views.build_frequency_view(quotes_df, tables))
    )
    assert (
        packed_df.schema["features"].metadata == expected_df.schema["features"].metadata
    )
    assert packed_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_concurrently_fitted_trees_are_scored_in_one_pass(spark, curved, monkeypatch):
    learners = replicate_with_seeds(TREES, 2, 0)
    holdouts = [F.expr("id % 3 = 0"), F.expr("id % 4 = 0")]
    agg_calls = track_calls(monkeypatch, type(curved), "agg")
    with session_settings(spark, {"spark.quotecast.parallelJobs": "3"}):
        trials = run_trials(curved, learners, holdouts)
    assert len(agg_calls) == 2

    def score_model(model, holdout_index):
        metrics = evaluate_holdout(
            curved, model, truth=F.col("label"), held_out=holdouts[holdout_index]
        )
        return metrics.fit_rows, metrics.holdout_rows, metrics.holdout_rmsle

    expected = fit_on_subsets(
        curved, learners, [~holdout for holdout in holdouts], score_model
    )
    np.testing.assert_allclose([trial.scores for trial in trials], expected, rtol=1e-12)


def test_nodes_with_the_same_rows_share_a_histogram(curved, monkeypatch):
    plans = [histogram_trees.TreePlan((0, i), 3, 2, 0.5) for i in range(5)]
    plans += [
        histogram_trees.TreePlan((0, i), 2, 2, 0.5, bootstrap=True) for i in range(2)
    ]
    with binning.LargeMatrix(curved, [F.lit(True)]) as large_matrix:
        binned_rows = large_matrix.by_quantiles(16)
        expected = [
            histogram_trees.grow_trees(binned_rows, 0, [plan])[0] for plan in plans
        ]
        histogram_calls = track_calls(
            monkeypatch, histogram_trees.BinnedRows, "histograms"
        )
        assert histogram_trees.grow_trees(binned_rows, 0, plans) == expected
    _, _, roots = histogram_calls[0]
    assert len(roots) == 1 + 2
