"""Resumable model selection with arbitrary learners and metrics."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean
from types import MappingProxyType

from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.labels import LOG, ROOT
from quotecast.functions.statistics import mean_absolute_error, r_squared, rmse
from quotecast.learning.base import PREDICTION, Learner, Metric
from quotecast.learning.ledger import Contender, FitResults
from quotecast.learning.stock import as_learner
from quotecast.learning.trees import BoostedTrees, RandomForest
from quotecast.plans.features import views
from quotecast.plans.modelling import presets
from quotecast.plans.modelling.steps import (
    build_assembly_folds,
    get_job_ledger,
    filter_labelled,
    filter_labelled_or_test,
    write_submission,
)
from quotecast.plans.quotes import get_all_quotes, with_label
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.tables import InputTables
from quotecast.workspace import materialize, resolve_output_dir

TARGET_TRANSFORMS = {"log": LOG, "root": ROOT}

_RMSLE_METRIC = Metric(
    "rmsle", lambda predicted, actual: rmse(LOG.forward(predicted), LOG.forward(actual))
)
# Metrics comparing predicted and actual prices.
PRICE_METRICS = {
    "mae": Metric("mae", mean_absolute_error),
    "rmse": Metric("rmse", rmse),
    "rmsle": _RMSLE_METRIC,
    "r2": Metric("r2", r_squared, higher_is_better=True),
}

# Cap prices, since a linear model's log-scale prediction can make the price or its square overflow.
_MAX_PRICE = 1e100


@dataclass(frozen=True)
class Candidate:
    """A learner, Spark ML estimator or estimator factory, paired with a target transform.

    `scale` is `log` for ln(1 + cost) or `root` for the sixteenth root of cost.
    """

    learner: Learner | Estimator | Callable[[], Estimator]
    scale: str = "log"

    def seeded(self, seed: int) -> Learner:
        """Return the learner with its random seed, if it has one, offset by `seed`."""
        learner = as_learner(self.learner() if callable(self.learner) else self.learner)
        return (
            replace(learner, seed=learner.seed + seed)
            if hasattr(learner, "seed")
            else learner
        )

    def price(self) -> Column:
        """Inverse-transform the `prediction` column to a finite, non-negative price."""
        return F.least(
            TARGET_TRANSFORMS[self.scale].price(F.col(PREDICTION)), F.lit(_MAX_PRICE)
        )


def build_default_candidates(
    forest: RandomForest, trees: BoostedTrees
) -> Mapping[str, Candidate]:
    """Return linear, forest and boosted candidates on log cost, plus boosted trees on root cost."""
    linear = partial(LinearRegression, regParam=0.001)
    learners = {"linear": linear, "forest": forest, "boosted": trees}
    log_candidates = {name: Candidate(learner) for name, learner in learners.items()}
    return MappingProxyType(
        {**log_candidates, "boosted_root": Candidate(trees, "root")}
    )


_QUICK_CANDIDATES = build_default_candidates(
    presets.QUICK_FOREST, presets.QUICK_BOOSTED
)
_TUNED_CANDIDATES = build_default_candidates(
    RandomForest(trees=350, depth=26), BoostedTrees(rounds=1300, rate=0.05, depth=8)
)


@job(candidates=_TUNED_CANDIDATES)
def model_selection_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    state_dir: str | None = None,
    candidates: Mapping[str, Candidate] = _QUICK_CANDIDATES,
    score: Metric | str = "mae",
    folds: int = 3,
    max_fits: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Cross-validate candidates on the label-encoded view, refit the best and predict prices.

    Folds are grouped by assembly. `score` is a `Metric` over predicted and actual prices, or one of
    `mae`, `rmse`, `rmsle` and `r2`. The candidate with the best mean score is selected, with ties
    broken by candidate order. `held_out` contains each candidate's out-of-fold predicted price.

    Fits are checkpointed in `state_dir`, which defaults to `fits` in the output directory. A rerun
    computes only missing fits, up to `max_fits`. Changing `score` reuses the existing fits.
    """
    tables = InputTables(spark, input_dir)
    output_path = resolve_output_dir(spark, output_dir)
    score, candidate_list = PRICE_METRICS[score] if isinstance(score, str) else score, [
        *candidates.values()
    ]
    df = filter_labelled_or_test(
        views.build_label_matrix(with_label(get_all_quotes(tables)), tables)
    )
    train_dfs = {
        name: filter_labelled(with_label(df, transform))
        for name, transform in TARGET_TRANSFORMS.items()
    }
    contenders = [
        Contender(train_dfs[candidate.scale], candidate.seeded(seed))
        for candidate in candidate_list
    ]
    ledger = get_job_ledger(spark, output_path, state_dir, max_fits)
    oof_df = _predict_out_of_fold(
        ledger.fits(contenders, build_assembly_folds(folds, seed)), candidate_list, df
    )

    fold_rmsle, fold_scores = _score_folds(
        oof_df, len(candidate_list), [_RMSLE_METRIC, score]
    )
    for i, (name, candidate) in enumerate(candidates.items()):
        metrics = {"fold_rmsle": fold_rmsle[i], f"fold_{score.name}": fold_scores[i]}
        settings = {"settings": contenders[i].learner, "scale": candidate.scale}
        report("candidate", name=name, **settings, **metrics)
    best_idx = min(
        range(len(candidate_list)), key=lambda i: score.loss(fmean(fold_scores[i]))
    )

    model = contenders[best_idx].learner.fit(contenders[best_idx].rows)
    prices = materialize(
        model.predict(df).select("id", candidate_list[best_idx].price().alias("cost"))
    )
    write_submission(prices, output_path)
    return prices.join(oof_df.drop("cost"), "id", "left").select(
        "id",
        "fold",
        "held_out",
        F.lit([fmean(values) for values in fold_rmsle]).alias("cv_rmsle"),
        F.lit([fmean(values) for values in fold_scores]).alias("cv_score"),
        F.lit(best_idx).alias("best"),
        "cost",
    )


def _predict_out_of_fold(
    fits: FitResults, candidates: Sequence[Candidate], df: DataFrame
) -> DataFrame:
    """Return each labelled quote's `id`, `fold`, actual `cost` and out-of-fold price per candidate."""
    prices = (
        F.max(F.when(F.col("place") == i, candidate.price()))
        for i, candidate in enumerate(candidates)
    )
    agg_exprs = F.max("fold").alias("fold"), F.array(*prices).alias("held_out")
    pivoted_df = fits.predictions().groupBy("id").agg(*agg_exprs)
    return materialize(pivoted_df.join(df.select("id", "cost"), "id"))


def _score_folds(
    oof_df: DataFrame, candidates: int, metrics: Sequence[Metric]
) -> list[list[list[float]]]:
    """Compute scores by metric, candidate and non-empty fold in one pass. Undefined scores are NaN."""

    def build_score_expr(metric: Metric, candidate_idx: int) -> Column:
        value = metric.aggregate(F.col("held_out")[candidate_idx], F.col("cost"))
        return F.coalesce(value.cast("double"), F.lit(math.nan))

    score_matrix = F.array(
        *(
            F.array(*(build_score_expr(metric, i) for i in range(candidates)))
            for metric in metrics
        )
    )
    fold_scores = [
        values
        for _, values in sorted(oof_df.groupBy("fold").agg(score_matrix).collect())
    ]
    return [
        [
            [values[metric_idx][candidate_idx] for values in fold_scores]
            for candidate_idx in range(candidates)
        ]
        for metric_idx in range(len(metrics))
    ]
