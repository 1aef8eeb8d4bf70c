"""Base classes and shared utilities for learners.

Training data is a DataFrame with a unique `id`, a `label` and the learner's inputs, usually
the `features` vector. The data stays on the executors; only model parameters are collected.
"""

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple, Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.concurrency import Result, parallel_map
from quotecast.functions.labels import LabelTransform
from quotecast.functions.statistics import rmse

ID = "id"
LABEL = "label"
PREDICTION = "prediction"

# Rows per task: enough to justify the startup overhead, few enough to fit comfortably in memory.
_MIN_TASK_ROWS = 25_000
_MAX_TASK_ROWS = 250_000
# The same limits in cells (rows x features). Spark ML trees use 4 bytes per cell, even for zeros.
_MIN_TASK_CELLS = 5_000_000
_MAX_TASK_CELLS = 40_000_000
# Task counts grow in multiples of this value to divide evenly across common core counts.
_TASK_STEP = 8


class Model(Protocol):
    """A fitted regressor."""

    def predict(self, rows: DataFrame, into: str = PREDICTION) -> DataFrame:
        """Add each row's prediction, on the label's scale, as the column `into`."""


@dataclass(frozen=True)
class Metric:
    """An evaluation metric defined by the aggregate expression `aggregate(prediction, truth)`."""

    name: str
    aggregate: Callable[[Column, Column], Column]
    higher_is_better: bool = False

    def loss(self, value: float) -> float:
        """Convert a score to a loss to minimize. NaN maps to infinite loss."""
        if math.isnan(value):
            return math.inf
        return -value if self.higher_is_better else value


# Root mean squared logarithmic error, assuming labels are already ln(1 + cost).
RMSLE = Metric("rmsle", rmse)


class Score(NamedTuple):
    """Training and holdout row counts, and the metric value (None if the holdout is empty)."""

    n_fit: int
    n_test: int
    value: float | None


class Learner(ABC):
    """An unfitted regressor and its hyperparameters. Subclasses are frozen dataclasses."""

    @abstractmethod
    def fit(self, rows: DataFrame) -> Model:
        """Fit a model to `rows`, all of which must be labelled."""

    @classmethod
    @contextmanager
    def prepared(
        cls, rows: DataFrame, learners: Sequence[Self], subsets: Sequence[Column]
    ) -> Iterator[Callable[[Self, int], Model]]:
        """Yield a function that fits one of `learners` to the subset of `rows` at a given index.

        Subclasses override this to run shared preprocessing once for all fits.
        """
        yield lambda learner, index: learner.fit(rows.filter(subsets[index]))

    @classmethod
    def score_holdouts(
        cls, rows: DataFrame, learners: Sequence[Self], holdouts: Sequence[Column]
    ) -> list[list[Score]]:
        """Evaluate each learner on each holdout after training on the remaining rows.

        Learners with a closed-form solution override this to compute all fits in one aggregation.
        """
        learner_cls = get_common_learner_class(learners)
        with learner_cls.prepared(
            rows, learners, [~holdout for holdout in holdouts]
        ) as fit:
            return learner_cls.score_fits(rows, learners, holdouts, fit)

    @classmethod
    def score_fits(
        cls,
        rows: DataFrame,
        learners: Sequence[Self],
        holdouts: Sequence[Column],
        fit: "Fitter",
    ) -> list[list[Score]]:
        """Like `score_holdouts`, but reuse a `fit` already `prepared` for the training splits."""
        n_total = rows.count()

        def evaluate(model: Model, index: int) -> Score:
            predictions_df = model.predict(rows.filter(holdouts[index]))
            metrics_df = predictions_df.agg(
                F.count("*"), rmse(F.col(PREDICTION), F.col(LABEL))
            )
            [(count, error)] = metrics_df.collect()
            return Score(n_total - count, count, error)

        return fit_on_subsets(
            rows, learners, [~holdout for holdout in holdouts], evaluate, fit
        )


# The fit function yielded by `Learner.prepared`.
Fitter = Callable[[Learner, int], Model]


def get_common_learner_class(learners: Sequence[Learner]) -> type[Learner]:
    """Return the most specific class shared by all `learners`."""
    mro = type(learners[0]).__mro__
    return next(
        base for base in mro if all(isinstance(learner, base) for learner in learners)
    )


def fit_on_subsets(
    rows: DataFrame,
    learners: Sequence[Learner],
    subsets: Sequence[Column],
    callback: Callable[[Model, int], Result],
    fit: Fitter | None = None,
) -> list[list[Result]]:
    """Fit each learner to each subset of `rows` concurrently.

    Returns `callback(model, subset_index)` indexed by learner, then subset. Each model is released
    after its callback, so memory use does not grow with the number of fits. If `fit` is given, it
    must already be prepared for these subsets.
    """
    context = (
        nullcontext(fit)
        if fit
        else get_common_learner_class(learners).prepared(rows, learners, subsets)
    )
    with context as fit:
        pairs = product(learners, range(len(subsets)))
        results = iter(
            parallel_map(
                rows.sparkSession, lambda pair: callback(fit(*pair), pair[1]), pairs
            )
        )
    return [[next(results) for _ in subsets] for _ in learners]


def fit_on_all_rows(
    rows: DataFrame, learners: Sequence[Learner], fit: Fitter | None = None
) -> list[Model]:
    """Fit each learner to all `rows`. If `fit` is given, its first subset must cover all rows."""
    models = fit_on_subsets(rows, learners, [F.lit(True)], lambda model, _: model, fit)
    return [model for [model] in models]


def replicate_with_seeds(learner: Learner, count: int, seed: int) -> list[Learner]:
    """Return `count` copies of a randomized learner, with consecutive seeds starting at `seed`."""
    return [replace(learner, seed=seed + offset) for offset in range(count)]


def with_predicted_prices(
    rows: DataFrame, model: Model, scale: LabelTransform
) -> DataFrame:
    """Add the model's `prediction` and a `cost` column with the inverse-transformed price."""
    return model.predict(rows).withColumn("cost", scale.price(F.col(PREDICTION)))


def require_training_rows(count: int) -> None:
    """Raise ValueError if there are no training rows."""
    if not count:
        raise ValueError("there are no labelled rows to fit a model to")


def get_training_task_count(count: int, width: int = 1) -> int:
    """Return the number of tasks to use for `count` training rows of `width` values each."""
    required_tasks = max(count / _MAX_TASK_ROWS, count * width / _MAX_TASK_CELLS)
    max_tasks = max(count / _MIN_TASK_ROWS, count * width / _MIN_TASK_CELLS)
    return min(
        math.ceil(max_tasks), _TASK_STEP * math.ceil(required_tasks / _TASK_STEP)
    )


@contextmanager
def arranged_for_training(
    rows: DataFrame, count: int, least_tasks: int = 1, *, width: int = 1
) -> Iterator[DataFrame]:
    """Cache `count` training rows, evenly partitioned and deterministically sorted by id hash.

    Randomized learners seed their sampling per partition. This layout makes a fit depend only on
    its rows and seed, not on storage or cluster size, and lets lost partitions recompute exactly.
    """
    require_training_rows(count)
    num_partitions = max(get_training_task_count(count, width), least_tasks)
    partitioned_df = rows.repartition(num_partitions, ID).sortWithinPartitions(
        F.xxhash64(ID)
    )
    # Identical plans share a cache entry. A unique tag stops one fit from unpersisting another's.
    cached_df = partitioned_df.withColumn("_fit", F.lit(uuid.uuid4().hex)).persist()
    try:
        yield cached_df.drop(ID, "_fit")
    finally:
        cached_df.unpersist()
