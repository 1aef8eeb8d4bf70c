"""Hyperparameter search: candidate generation and trial ranking."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from quotecast.learning.base import Learner
from quotecast.learning.validation import Trial
from quotecast.reporting import report


@dataclass(frozen=True)
class ParamRange:
    """An inclusive range from `low` to `high`; integer-valued if both bounds are integers."""

    low: float
    high: float

    def draw(self, rng: random.Random) -> float:
        """Sample a value uniformly from the range."""
        if isinstance(self.low, int) and isinstance(self.high, int):
            return rng.randint(self.low, self.high)
        return rng.uniform(self.low, self.high)


def grid_candidates(learner: Learner, grid: Mapping[str, Sequence]) -> list[Learner]:
    """Return a copy of `learner` per combination in `grid`; the last parameter varies fastest."""
    param_maps = (
        dict(zip(grid, values, strict=True)) for values in product(*grid.values())
    )
    return [replace(learner, **params) for params in param_maps]


def random_candidates(
    learner: Learner,
    search_space: Mapping[str, ParamRange | Sequence],
    num_samples: int,
    seed: int,
) -> list[Learner]:
    """Return `num_samples` copies of `learner`, with uniformly sampled hyperparameters."""
    rng = random.Random(seed)

    def sample(values: ParamRange | Sequence) -> object:
        return (
            values.draw(rng) if isinstance(values, ParamRange) else rng.choice(values)
        )

    return [
        replace(
            learner, **{name: sample(values) for name, values in search_space.items()}
        )
        for _ in range(num_samples)
    ]


def rank_trials(trials: Sequence[Trial], decimals: int | None = None) -> list[Trial]:
    """Sort trials best first by mean score, rounded to `decimals` if given. The sort is stable."""

    def get_loss(trial: Trial) -> float:
        return trial.metric.loss(
            trial.mean if decimals is None else round(trial.mean, decimals)
        )

    return sorted(trials, key=get_loss)


def report_best_trials(ranked_trials: Sequence[Trial], top_n: int) -> None:
    """Report the hyperparameters and scores of the first `top_n` ranked trials."""
    for rank, trial in enumerate(ranked_trials[:top_n], 1):
        metric_name = trial.metric.name
        metrics = {
            f"mean_{metric_name}": trial.mean,
            f"std_{metric_name}": trial.deviation,
        }
        report("candidate", rank=rank, **metrics, settings=trial.learner)
