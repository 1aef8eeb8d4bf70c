"""Smoothed target encoder wrapped as a regressor so its hyperparameters can be tuned."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.learning.base import (
    ID,
    LABEL,
    PREDICTION,
    Learner,
    Score,
    require_training_rows,
)
from quotecast.operators.encoding import Encoder
from quotecast.operators.reshaping import NAME_COL
from quotecast.operators.target_encoding import (
    fit_smoothed_means,
    aggregate_levels_and_overall,
    smoothed_mean,
)


@dataclass(frozen=True)
class CategoryMeanModel:
    """Fitted per-category label means for one column."""

    column: str
    means: Encoder

    def predict(self, rows: DataFrame, into: str = PREDICTION) -> DataFrame:
        """Add the mean of each row's category as the column `into`."""
        return self.means.apply(rows, [self.column], name=into, row_id=ID)


@dataclass(frozen=True)
class CategoryMean(Learner):
    """Predicts the mean label of a row's category, smoothed towards the global mean."""

    column: str = "supplier"
    smoothing: float = 10

    def fit(self, rows: DataFrame) -> CategoryMeanModel:
        """Fit the smoothed label mean of each category in `rows`."""
        encoder = fit_smoothed_means(rows, [self.column], LABEL, self.smoothing)
        return CategoryMeanModel(self.column, encoder.only("mean"))

    @classmethod
    def score_holdouts(
        cls,
        rows: DataFrame,
        learners: Sequence["CategoryMean"],
        holdouts: Sequence[Column],
    ) -> list[list[Score]]:
        """Evaluate all learners on all holdouts in a single pass over `rows`.

        Holdout rows in a category share one prediction, so their squared error can be computed
        from their count, mean and variance without joining back to the rows.
        """
        flagged_df = rows.withColumn("_held_out", F.array(*holdouts))
        aggs = {
            f"split_{index}": _aggregate_split_labels(index)
            for index in range(len(holdouts))
        }
        columns = list(dict.fromkeys(learner.column for learner in learners))
        levels_df, overall = aggregate_levels_and_overall(
            flagged_df, columns, [LABEL, "_held_out"], aggs
        )
        for stats in (overall[split] for split in aggs):
            require_training_rows(stats and stats.n_fit)

        def sum_squared_errors(split: str, smoothing: float) -> Column:
            stats = F.col(split)
            pred = smoothed_mean(
                stats["total"], stats["n_fit"], overall[split].prior, smoothing
            )
            return F.sum(
                stats["n_test"] * (stats["variance"] + F.pow(stats["mean"] - pred, 2))
            )

        grid = [
            (split, s)
            for split in aggs
            for s in {config.smoothing for config in learners}
        ]
        sse_df = levels_df.groupBy(NAME_COL).agg(
            F.array(*(sum_squared_errors(*pair) for pair in grid))
        )
        errors = {
            name: dict(zip(grid, values, strict=True))
            for name, values in sse_df.collect()
        }

        def evaluate(learner: CategoryMean, split: str) -> Score:
            n_fit = overall[split].n_fit
            n_test = overall[split].n_test
            sse = errors[learner.column][split, learner.smoothing]
            return Score(n_fit, n_test, math.sqrt(sse / n_test) if n_test else None)

        return [[evaluate(learner, split) for split in aggs] for learner in learners]


def _aggregate_split_labels(split_index: int) -> Column:
    """Aggregate label statistics for the training and holdout rows of one split."""
    is_holdout = F.col("_held_out")[split_index]
    train_label = F.when(~is_holdout, F.col(LABEL))
    test_label = F.when(is_holdout, F.col(LABEL))
    return F.struct(
        F.count(train_label).alias("n_fit"),
        F.sum(train_label).alias("total"),
        F.avg(train_label).alias("prior"),
        F.count(test_label).alias("n_test"),
        F.avg(test_label).alias("mean"),
        F.var_pop(test_label).alias("variance"),
    )
