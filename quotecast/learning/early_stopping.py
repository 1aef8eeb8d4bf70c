"""Gradient boosting with early stopping on a validation set.

After the first few stages, validation residuals are materialized, so each stage's trees score the
validation set twice regardless of run length: for the per-round errors and for the next residuals.
The stopping rule checks those errors round by round, so the stopping point does not depend on the
checkpoint interval or on how often the run was interrupted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.learning.base import ID, LABEL
from quotecast.learning.staged import StagedModel, after_stage, saves_of
from quotecast.learning.trees import BoostedTrees
from quotecast.learning.validation import learning_curve
from quotecast.operators.matrix import FEATURES_COL
from quotecast.reporting import report
from quotecast.workspace import materialize


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after `rounds` consecutive rounds fail to improve the best error by over `min_gain`."""

    rounds: int
    min_gain: float = 0.0

    def __post_init__(self) -> None:
        if self.rounds < 1 or self.min_gain < 0:
            raise ValueError(
                "patience needs at least one round, and a gain of 0 or more"
            )

    def best_round(self, errors: Sequence[float]) -> int:
        """Return the last round (1-based) that improved before early stopping triggered."""
        best = 1
        for round_num, error in enumerate(errors, 1):
            if round_num - best > self.rounds:
                break
            if error < errors[best - 1] - self.min_gain:
                best = round_num
        return best


class EarlyStoppingResult(NamedTuple):
    """The `model` truncated to its best round, and the validation error of each evaluated round.

    `converged` is false if training hit the round limit before stopping early, so more might help.
    """

    model: StagedModel
    errors: Sequence[float]
    converged: bool

    @property
    def best_error(self) -> float:
        """The RMSE of `model` on the validation set."""
        return self.errors[self.model.rounds - 1]


def boost_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    learner: BoostedTrees,
    checkpoint_dir: str,
    early_stopping: EarlyStopping,
    *,
    save_every: int,
    parallel_fits: int = 1,
) -> EarlyStoppingResult:
    """Boost for up to `learner.rounds` rounds, until the validation error stops improving.

    Both DataFrames must be labelled. Checkpoints are the same as those of `boost_in_stages` and do
    not depend on the validation set or stopping rule: changing either re-evaluates the saved trees
    and fits only missing rounds. Rounds from the stop to the next checkpoint are saved but unused.
    """
    if validation_df.isEmpty():
        raise ValueError("early stopping needs labelled rows to watch")
    features_df = validation_df.select(ID, FEATURES_COL)
    errors = []
    for model in saves_of(
        train_df,
        learner,
        checkpoint_dir,
        save_every=save_every,
        side_by_side=parallel_fits,
    ):
        if not errors:
            residuals_df = validation_df.select(
                ID, FEATURES_COL, (F.col(LABEL) - model.base).alias(LABEL)
            )
        stage = model.stage(len(model.saves) - 1)
        curve = learning_curve(
            residuals_df, stage, truth=F.col(LABEL), held_out=F.lit(True)
        )
        errors += [point.holdout_rmsle for point in curve]
        best = early_stopping.best_round(errors)
        report(
            "watched", rounds=model.rounds, best_round=best, best_rmsle=errors[best - 1]
        )
        converged = best + early_stopping.rounds <= model.rounds
        if converged or model.rounds == learner.rounds:
            break
        residuals_df = after_stage(residuals_df, stage)
        if not model.is_short:
            residuals_df = features_df.join(
                materialize(residuals_df.drop(FEATURES_COL)), ID
            )
    return EarlyStoppingResult(
        model.until(best), errors[: best + early_stopping.rounds], converged
    )
