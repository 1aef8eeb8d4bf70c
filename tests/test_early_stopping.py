"""Tests that the early stopping round is unaffected by checkpointing, interruption or resuming."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from quotecast.learning.early_stopping import EarlyStopping, boost_with_early_stopping
from quotecast.learning.trees import BoostedTrees
from quotecast.operators.matrix import pack_dense, store_matrix
from tests.test_learners import predictions
from tests.test_model_jobs import error

STUMPS = BoostedTrees(rounds=30, rate=0.3, depth=1)


@pytest.fixture(scope="module")
def sides(spark):
    """Training and validation sets where `a` adds 6 and 4 respectively, so late rounds overshoot."""
    label_expr = "if(id < 200, 6d, 4d) * (a - 0.5) AS label"
    df = spark.range(400).selectExpr("id", "id % 2 AS a", label_expr)
    matrix_df = store_matrix(pack_dense(df, ["a"]))
    return matrix_df.where("id < 200"), matrix_df.where("id >= 200")


def compute_expected_errors(rounds):
    """Return the validation error per round; n stumps at rate 0.3 predict +/-3 * (1 - 0.7 ** n)."""
    return [abs(3 * (1 - 0.7**n) - 2) for n in range(1, rounds + 1)]


@pytest.mark.parametrize(
    ("patience", "errors", "best"),
    [
        (EarlyStopping(2), [5], 1),
        (EarlyStopping(2), [5, 4, 4, 4], 2),
        (EarlyStopping(2), [5, 4, 6, 3], 4),
        (EarlyStopping(2), [5, 4, 6, 6, 1], 2),
        (EarlyStopping(2, min_gain=1), [5, 4.5, 4.1, 3], 1),
        (EarlyStopping(2, min_gain=1), [5, 4.5, 3.9, 3], 3),
    ],
)
def test_best_round_is_last_improvement_within_patience(patience, errors, best):
    assert patience.best_round(errors) == best


@pytest.mark.parametrize(("save_every", "grown"), [(2, 6), (3, 6), (5, 5)])
def test_stopping_round_does_not_depend_on_checkpoint_interval(
    sides, tmp_path, reports, save_every, grown
):
    result = boost_with_early_stopping(
        *sides, STUMPS, str(tmp_path), EarlyStopping(2), save_every=save_every
    )
    assert (result.model.rounds, result.converged) == (3, True)
    assert result.errors == pytest.approx(compute_expected_errors(5))
    assert reports("save")[-1]["rounds"] == grown
    np.testing.assert_allclose(
        np.abs(predictions(result.model, sides[1])), 3 * (1 - 0.7**3)
    )


def test_rerun_fits_only_missing_rounds(sides, tmp_path, reports):
    def train(learner, early_stopping):
        return boost_with_early_stopping(
            *sides, learner, str(tmp_path), early_stopping, save_every=2
        )

    partial_run = train(replace(STUMPS, rounds=2), EarlyStopping(3))
    assert (partial_run.model.rounds, partial_run.converged) == (2, False)
    resumed_run = train(STUMPS, EarlyStopping(3))
    low_patience_run = train(STUMPS, EarlyStopping(1))
    assert resumed_run.model.resumed_at == 2 and resumed_run.errors == pytest.approx(
        compute_expected_errors(6)
    )
    assert low_patience_run.errors == pytest.approx(compute_expected_errors(4))
    assert [metrics["rounds"] for metrics in reports("save")] == [2, 4, 6]


def test_rejects_empty_validation_set_and_zero_patience(curved, tmp_path):
    with pytest.raises(ValueError, match="rows to watch"):
        boost_with_early_stopping(
            curved, curved.limit(0), STUMPS, tmp_path, EarlyStopping(1), save_every=1
        )
    with pytest.raises(ValueError, match="at least one round"):
        EarlyStopping(0)
