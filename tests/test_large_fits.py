"""Fits on large matrices share work to avoid redundant computation and shuffles."""

import numpy as np

from quotecast.learning import binning, trees
from quotecast.learning.base import fit_on_all_rows, replicate_with_seeds
from quotecast.learning.ensembles import bagged_predictions
from quotecast.learning.trees import BoostedTrees
from tests.test_histogram_trees import force_large_data_path
from tests.test_learners import predictions

TREES = BoostedTrees(rounds=3, rate=0.5, depth=2, row_share=0.7)


def track_calls(monkeypatch, target, name):
    """Spy on the named function and return a list that records each call's positional args."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_bagged_predictions_are_materialized(curved):
    bagged_df = bagged_predictions(curved, [TREES])
    assert not set(bagged_df.inputFiles()) & set(curved.inputFiles())
    member_predictions = [row.members[0] for row in bagged_df.orderBy("id").collect()]
    np.testing.assert_allclose(
        member_predictions, predictions(TREES.fit(curved), curved), atol=1e-9
    )


def test_concurrent_fits_share_cores_and_match_standalone_fit(
    spark, curved, monkeypatch
):
    force_large_data_path(monkeypatch)
    monkeypatch.setattr(binning, "_MIN_TASK_ROWS", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    boost_calls = track_calls(monkeypatch, trees, "boost_trees")
    standalone_model, (concurrent_model, _) = TREES.fit(curved), fit_on_all_rows(
        curved, replicate_with_seeds(TREES, 2, TREES.seed)
    )
    assert [binned.blocks.getNumPartitions() for binned, *_ in boost_calls] == [4, 2, 2]
    np.testing.assert_array_equal(
        predictions(concurrent_model, curved), predictions(standalone_model, curved)
    )
    assert binning._get_tasks_per_pass(100_000_000, 12, 4) == 36
