"""Hyperparameter presets shared across jobs."""

from collections.abc import Mapping
from dataclasses import is_dataclass, replace
from typing import Any

from quotecast.learning.neural import NeuralNetwork
from quotecast.learning.search import ParamRange
from quotecast.learning.trees import MAX_DEPTH, BoostedTrees, ExtraTrees, RandomForest

# Small models. Spark makes one pass over the data per level of each boosted tree, so a few
# trees with a high learning rate give most of the accuracy for a thousandth of the passes.
QUICK_BOOSTED = BoostedTrees(
    rounds=5, rate=0.8, depth=4, min_leaf=8, row_share=0.8, feature_share=0.8, bins=32
)
QUICK_FOREST = RandomForest(trees=4, depth=7, bins=32)
QUICK_EXTRA_TREES = ExtraTrees(trees=4, depth=7, min_leaf=2, bins=32)
QUICK_NETWORK = NeuralNetwork(hidden=(32, 32), epochs=3, batch_size=128, rate=0.005)

# Tuned hyperparameters. Each of the two main views has its own booster.
TUNED_ONE_HOT = BoostedTrees(
    rounds=5000, rate=0.013, depth=10, min_leaf=6, row_share=0.51, feature_share=0.6
)
TUNED_LABEL = BoostedTrees(
    rounds=3800, rate=0.02, depth=8, min_leaf=8, row_share=0.7, feature_share=0.6
)
# Fewer rounds on the one-hot view, for jobs that train once per fold.
TUNED_ONE_HOT_FOLDS = replace(TUNED_LABEL, rounds=3000, rate=0.05, feature_share=0.7)
# For training on the sixteenth root of cost.
TUNED_ROOT = replace(TUNED_LABEL, rounds=1500, rate=0.05, depth=10, min_leaf=6)
# Fewer, deeper trees, for jobs that average over many seeds.
TUNED_DEEP = BoostedTrees(
    rounds=200, rate=0.5, depth=15, row_share=0.9, feature_share=0.9
)
# Shallow trees for stacking base model predictions.
TUNED_STACKER = BoostedTrees(rounds=100, rate=0.1, depth=3)
TUNED_EXTRA_TREES = ExtraTrees(trees=500, depth=MAX_DEPTH, min_leaf=2)

# Upper bounds on the tuned hyperparameters in a medium-sized run.
_MEDIUM_LIMITS = {
    **dict.fromkeys(("seeds", "boosted_seeds", "forest_seeds", "splits"), 2),
    **{"folds": 3, "draws": 8, "rounds": 200, "trees": 40, "depth": 12, "epochs": 10},
}
_MEDIUM_BOOSTED_DEPTH = 4
_MEDIUM_LEARNING_RATE = 0.15
_MEDIUM_LAYER_SIZE = 128


def scale_to_medium(tuned_params: Mapping[str, Any]) -> dict[str, Any]:
    """Scale down a job's tuned hyperparameters to run in minutes and retain most of the accuracy."""
    return {name: _scale_setting(name, value) for name, value in tuned_params.items()}


def _scale_setting(name: str, value: Any) -> Any:
    if isinstance(value, Mapping):
        return scale_to_medium(value)
    if isinstance(value, BoostedTrees) and value.rounds > _MEDIUM_LIMITS["rounds"]:
        value = replace(value, rate=max(value.rate, _MEDIUM_LEARNING_RATE))
    if isinstance(value, BoostedTrees):
        value = replace(value, depth=min(value.depth, _MEDIUM_BOOSTED_DEPTH))
    if isinstance(value, NeuralNetwork):
        value = replace(
            value,
            hidden=tuple(min(units, _MEDIUM_LAYER_SIZE) for units in value.hidden),
        )
    if is_dataclass(value) and not isinstance(value, ParamRange):
        return replace(value, **scale_to_medium(vars(value)))
    if name not in _MEDIUM_LIMITS:
        return value
    limit = _MEDIUM_LIMITS[name]
    if isinstance(value, ParamRange):
        return ParamRange(min(value.low, limit // 2), min(value.high, limit))
    return min(value, limit)
