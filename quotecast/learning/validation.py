"""Cross-validation and learning curves."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest
from statistics import fmean, pstdev
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.functions.labels import LOG, LabelTransform
from quotecast.functions.statistics import rmse
from quotecast.learning.base import (
    PREDICTION,
    RMSLE,
    Fitter,
    Learner,
    Metric,
    Model,
    Score,
    get_common_learner_class,
)
from quotecast.learning.ledger import Contender, FitCheckpointStore
from quotecast.learning.stock import as_learner
from quotecast.learning.trees import TreeModel
from quotecast.workspace import new_scratch_path


@dataclass(frozen=True)
class Trial:
    """One learner's scores on every holdout; `number` is the trial index."""

    number: int
    learner: Learner
    scores: Sequence[Score]
    metric: Metric = RMSLE

    @property
    def errors(self) -> list[float]:
        """The metric values of the non-empty holdouts."""
        return [score.value for score in self.scores if score.value is not None]

    @property
    def mean(self) -> float:
        """The unweighted mean of the errors."""
        return fmean(self.errors)

    @property
    def deviation(self) -> float:
        """The population standard deviation of the errors."""
        return pstdev(self.errors)


def run_trials(
    df: DataFrame,
    learners: Sequence[Learner | Estimator],
    holdouts: Sequence[Column],
    *,
    metric: Metric = RMSLE,
    ledger: FitCheckpointStore | None = None,
    fit: Fitter | None = None,
) -> list[Trial]:
    """Cross-validate each learner or Spark ML regressor on the labelled `df`.

    `holdouts` are row predicates: disjoint folds, overlapping samples or a single holdout.
    If `ledger` is given, completed fits are checkpointed there and reused. Otherwise, with the
    default metric, `fit` can supply a fitter already prepared for each holdout's training rows.
    """
    spark, learners = df.sparkSession, [as_learner(learner) for learner in learners]
    if ledger is not None or metric is not RMSLE:
        ledger = ledger or FitCheckpointStore(spark, new_scratch_path(spark))
        scores = ledger.fits(
            [Contender(df, learner) for learner in learners], holdouts
        ).scores(metric)
    elif fit:
        scores = get_common_learner_class(learners).score_fits(
            df, learners, holdouts, fit
        )
    else:
        scores = get_common_learner_class(learners).score_holdouts(
            df, learners, holdouts
        )
    return [Trial(i, learner, scores[i], metric) for i, learner in enumerate(learners)]


class HoldoutErrors(NamedTuple):
    """Row counts and a model's RMSLE for the training and holdout sets."""

    fit_rows: int
    holdout_rows: int
    fit_rmsle: float | None
    holdout_rmsle: float | None

    @property
    def fit_loss(self) -> float | None:
        """The mean squared error on the training set."""
        return self.fit_rmsle and self.fit_rmsle**2

    @property
    def holdout_loss(self) -> float | None:
        """The mean squared error on the holdout set."""
        return self.holdout_rmsle and self.holdout_rmsle**2


def _build_error_aggregates(
    prediction: Column, truth: Column, held_out: Column
) -> list[Column]:
    masks = (~held_out, held_out)
    return [
        *map(F.count_if, masks),
        *(rmse(prediction, F.when(mask, truth)) for mask in masks),
    ]


def evaluate_holdout(
    df: DataFrame, model: Model, *, truth: Column, held_out: Column
) -> HoldoutErrors:
    """Evaluate a model of ln(1 + cost) on the training and holdout sets in one pass."""
    return HoldoutErrors(
        *model.predict(df)
        .agg(*_build_error_aggregates(F.col(PREDICTION), truth, held_out))
        .first()
    )


def learning_curve(
    df: DataFrame,
    model: TreeModel,
    *,
    truth: Column,
    held_out: Column,
    scale: LabelTransform = LOG,
) -> list[HoldoutErrors]:
    """Compute the training and holdout errors after each boosting round in one pass.

    `truth` is ln(1 + cost). Predictions on another `scale` are converted to that scale first.
    """

    def squared_error(prediction: Column) -> Column:
        error = (
            prediction if scale is LOG else LOG.forward(scale.price(prediction))
        ) - truth
        return error * error

    losses = Summarizer.mean(array_to_vector(F.transform("_stages", squared_error)))
    stats = (
        model.with_stages(df, "_stages")
        .groupBy(held_out)
        .agg(F.count("*"), losses)
        .collect()
    )
    counts = {is_holdout: count for is_holdout, count, _ in stats}
    curves = {
        is_holdout: np.sqrt(loss.toArray()).tolist() for is_holdout, _, loss in stats
    }
    rounds = zip_longest(curves.get(False, ()), curves.get(True, ()))
    return [
        HoldoutErrors(counts.get(False, 0), counts.get(True, 0), *errors)
        for errors in rounds
    ]
