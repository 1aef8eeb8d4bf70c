"""Interrupted stacking and search jobs resume from checkpoints, and store writes are atomic."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotecast.learning.ledger import FitCheckpointStore, UnfinishedError
from quotecast.learning.linear import LeastSquares
from quotecast.learning.trees import BoostedTrees
from quotecast.learning.validation import run_trials
from quotecast.plans.stored_members import FoldMismatchError, merge_member_stores
from quotecast.sources.commits import CommitLog
from quotecast.sources.stores import MemberStore
from quotecast.workspace import create_small_df
from tests.helpers import run_job_in_subprocess, session_settings
from tests.test_model_jobs import get_members

PARITY_FILTERS = "id % 2 = 0", "id % 2 = 1"
LINEAR_MODELS = [LeastSquares(("a",)), LeastSquares(("b",))]


def scores(df, learners, checkpoints, holdouts=PARITY_FILTERS):
    trials = run_trials(df, learners, [*map(F.expr, holdouts)], ledger=checkpoints)
    return [score for trial in trials for score in trial.scores]


def tallies(reports):
    return [(metrics["reused"], metrics["made"]) for metrics in reports("fits")]


def create_run_predictions(spark, members, folds=2, ids=range(6), value=1.0):
    rows = [(row_id, name, row_id % folds, value) for name in members for row_id in ids]
    return create_small_df(
        spark, rows, "id bigint, member string, fold int, prediction double"
    )


def test_resumed_search_runs_only_missing_fits(spark, curved, tmp_path, reports):
    trees = BoostedTrees(rounds=2, rate=0.5, depth=2, row_share=0.5, feature_share=0.5)
    learners = [trees, replace(trees, min_leaf=5), trees]
    checkpoints = FitCheckpointStore(spark, str(tmp_path))
    with pytest.raises(UnfinishedError, match="1 of 4"):
        scores(curved, learners, replace(checkpoints, max_fits=3))
    resumed_scores = scores(curved.repartition(3), learners, checkpoints)
    assert tallies(reports) == [(0, 3), (3, 1)] and len(reports("fit")) == 4
    np.testing.assert_allclose(resumed_scores, scores(curved, learners, None))


def test_fits_completed_before_crash_are_reused(spark, curved, tmp_path, reports):
    @dataclass(frozen=True)
    class FailingLearner(LeastSquares):
        def fit(self, df):
            raise ConnectionError

    checkpoints = FitCheckpointStore(spark, str(tmp_path))
    with session_settings(spark, {"spark.quotecast.parallelJobs": "1"}):
        with pytest.raises(ConnectionError):
            scores(
                curved,
                [*LINEAR_MODELS, FailingLearner(())],
                checkpoints,
                PARITY_FILTERS[:1],
            )
    scores(curved, LINEAR_MODELS, checkpoints)
    assert tallies(reports) == [(2, 2)]


def test_reuses_only_complete_fits_with_matching_data_settings_and_folds(
    spark, curved, tmp_path, reports
):
    checkpoints = FitCheckpointStore(spark, str(tmp_path))
    expected = scores(curved, LINEAR_MODELS[:1], checkpoints)
    next(tmp_path.rglob("_SUCCESS")).unlink()
    np.testing.assert_allclose(scores(curved, LINEAR_MODELS[:1], checkpoints), expected)
    for column in ("label", "a"):
        modified_df = curved.withColumn(column, F.expr(f"if(id = 7, 0, {column})"))
        scores(modified_df, LINEAR_MODELS[:1], checkpoints)
    scores(curved, LINEAR_MODELS[1:], checkpoints)
    scores(
        curved, LINEAR_MODELS[:1], checkpoints, ["id % 2 != 1", "id % 2 = 1 AND id > 1"]
    )
    assert tallies(reports) == [(0, 2), (1, 1), (0, 2), (0, 2), (0, 2), (1, 1)]


def test_interrupted_stacking_job_resumes_in_new_process(run, sample_dir, tmp_path):
    with pytest.raises(UnfinishedError):
        run("forest_stack_submission", writes=True, max_fits=3)
    assert not (tmp_path / "members").exists()
    result = run_job_in_subprocess(
        "forest_stack_submission", sample_dir, tmp_path, "max_fits=1"
    )
    assert (
        get_members(result).shape[1] == 2 and len(list(tmp_path.glob("fits/*/*"))) == 4
    )


@pytest.mark.parametrize(
    ("name", "key", "settings"),
    [
        ("grid_search_submission", "id", {"folds": 2}),
    ],
)
def test_resumed_search_matches_uninterrupted_run(
    run, tmp_path, reports, name, key, settings
):
    with pytest.raises(UnfinishedError):
        run(name, key, state_dir=str(tmp_path), max_fits=1, **settings)
    resumed = run(name, key, state_dir=str(tmp_path), **settings)
    assert tallies(reports)[-1] == (1, reports("fits")[0]["missing"])
    pd.testing.assert_frame_equal(resumed, run(name, key, **settings))


def test_failed_write_leaves_previous_run_intact(spark, tmp_path, monkeypatch):
    store = MemberStore(spark, str(tmp_path))
    store.write_run(create_run_predictions(spark, "ba"), ["b", "a"])
    committed_rows = sorted(store.read().collect())

    failing_expr = F.expr("if(id = 5, raise_error('lost'), 2d)")
    with pytest.raises(Exception, match="lost"):
        store.write_run(
            create_run_predictions(spark, "ab")
            .repartition(4)
            .withColumn("prediction", failing_expr),
            "ab",
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "publish", lambda *_: 1 / 0)
        store.write_run(create_run_predictions(spark, "ab", value=2.0), "ab")
    (tmp_path / "_commits/0000000009-cut.json.draft").write_text('{"a": ["vers')
    assert sorted(store.read().collect()) == committed_rows and merge_member_stores(
        [store]
    ).names == ["b", "a"]


def test_new_run_supersedes_members_without_affecting_existing_snapshot(
    spark, tmp_path
):
    store = MemberStore(spark, str(tmp_path))
    store.write_run(create_run_predictions(spark, "abc"), "abc")
    snapshot = store.snapshot()
    store.write_run(create_run_predictions(spark, "a", folds=3, value=2.0), "a")
    merged = merge_member_stores([store])
    assert merged.names == ["a"]
    assert sorted(merged.rows.collect()) == [
        (row_id, 2, row_id % 3) for row_id in range(6)
    ]
    assert snapshot.rows().where("prediction = 1").count() == 18
    with pytest.raises(ValueError, match="has the members"):
        store.write_run(create_run_predictions(spark, "a"), "ab")


def test_merging_stores_requires_matching_folds(spark, tmp_path):
    full, subset, mismatched, no_folds = (
        MemberStore(spark, str(tmp_path / name)) for name in "wfop"
    )
    full.write_run(create_run_predictions(spark, "a"), "a")
    subset.write_run(create_run_predictions(spark, "b", ids=range(4)), "b")
    mismatched.write_run(create_run_predictions(spark, "c", folds=3), "c")
    no_folds.write(create_run_predictions(spark, "d").drop("fold"))
    assert (
        merge_member_stores([no_folds, full, subset])
        .rows.where("fold = id % 2")
        .count()
        == 6
    )
    with pytest.raises(FoldMismatchError, match="4 quotes"):
        merge_member_stores([full, mismatched])
