"""Linear models.

Learners on named columns need only the sums of pairwise products of those columns. Spark
aggregates these in one pass, reducing the data to a moment matrix with one row per feature.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.learning.base import (
    ID,
    LABEL,
    PREDICTION,
    Learner,
    Score,
    arranged_for_training,
    require_training_rows,
)
from quotecast.operators.matrix import FEATURES_COL
from quotecast.sources.stores import load_table, save_table
from quotecast.workspace import create_small_df

_OUTPUT = "_linear_output"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per named column. Null inputs are treated as 0."""

    intercept: float
    weights: dict[str, float]

    def predict(self, df: DataFrame, into: str = PREDICTION) -> DataFrame:
        """Add each row's prediction as the column `into`."""
        terms = (
            F.zeroifnull(column) * weight for column, weight in self.weights.items()
        )
        return df.withColumn(into, sum(terms, F.lit(self.intercept)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row table."""
        row = (self.intercept, list(self.weights), list(self.weights.values()))
        schema = "intercept double, features array<string>, weights array<double>"
        save_table(create_small_df(spark, [row], schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        intercept, features, weights = load_table(spark, path).first()
        return cls(intercept, dict(zip(features, weights, strict=True)))


def _compute_moments(
    df: DataFrame, columns: Sequence[str], holdouts: Sequence[Column] = ()
) -> dict[tuple[bool, ...], np.ndarray]:
    """Sum the pairwise products of (1, columns, label), grouped by holdout membership."""
    terms = ["1d", *(f"coalesce(double(`{column}`), 0d)" for column in columns), LABEL]
    upper_indices = np.triu_indices(len(terms))
    sums_sql = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices, strict=True)
    )
    grouped = df.groupBy(F.array(*holdouts).cast("array<boolean>"))
    moments = {}
    for membership, values in sorted(
        grouped.agg(F.expr(f"array({sums_sql})")).collect()
    ):
        matrix = np.zeros((len(terms), len(terms)))
        matrix[upper_indices] = matrix.T[upper_indices] = values
        moments[tuple(membership)] = matrix
    require_training_rows(len(moments))
    return moments


def _rmse_from_moments(moments: np.ndarray, coefficients: np.ndarray) -> float:
    """Return the RMSE over the rows aggregated in `moments`."""
    residual = np.append(-coefficients, 1.0)
    return math.sqrt(max(residual @ moments @ residual, 0.0) / moments[0, 0])


def _build_linear_model(
    columns: Sequence[str], coefficients: np.ndarray
) -> LinearModel:
    intercept, *weights = coefficients.tolist()
    return LinearModel(intercept, dict(zip(columns, weights, strict=True)))


def _solve_normal_equations(moments: np.ndarray) -> np.ndarray:
    """Solve the normal equations, scaled to a unit diagonal; collinear columns share a weight."""
    require_training_rows(int(moments[0, 0]))
    gram, target = moments[:-1, :-1], moments[:-1, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), target / scale, rcond=1e-13)[0]
        / scale
    )


@dataclass(frozen=True)
class LeastSquares(Learner):
    """Ordinary least squares on a few named columns, with an intercept and no penalty."""

    columns: tuple[str, ...]

    def fit(self, df: DataFrame) -> LinearModel:
        """Fit the model in closed form, in one pass over `df`."""
        return _build_linear_model(
            self.columns,
            _solve_normal_equations(_compute_moments(df, self.columns)[()]),
        )

    @classmethod
    def score_holdouts(
        cls,
        df: DataFrame,
        learners: Sequence["LeastSquares"],
        holdouts: Sequence[Column],
    ) -> list[list[Score]]:
        """Fit and score on all holdouts, with one pass over `df` per learner."""
        return [list(learner._scores(df, holdouts)) for learner in learners]

    def _scores(self, df: DataFrame, holdouts: Sequence[Column]) -> Iterator[Score]:
        moments = _compute_moments(df, self.columns, holdouts)
        stacked = np.array(list(moments.values()))
        for is_held_out in np.array(list(moments)).T:
            train_moments = stacked[~is_held_out].sum(axis=0)
            test_moments = stacked[is_held_out].sum(axis=0)
            rmse = (
                _rmse_from_moments(test_moments, _solve_normal_equations(train_moments))
                if is_held_out.any()
                else None
            )
            yield Score(int(train_moments[0, 0]), int(test_moments[0, 0]), rmse)


@dataclass(frozen=True)
class LinearBoosting(Learner):
    """A linear model on named columns, fitted by coordinate descent with shrinkage."""

    columns: tuple[str, ...]
    rounds: int = 300
    rate: float = 0.1
    first_intercept: float = 0.5

    def path(self, df: DataFrame) -> list[tuple[LinearModel, float]]:
        """Return the model and its training RMSE after every round, from one pass over `df`.

        Each round updates the intercept and then each weight, in order, by `rate` times the step
        that would minimize the squared error along that coordinate.
        """
        moments = _compute_moments(df, self.columns)[()]
        gram, target = moments[:-1, :-1], moments[:-1, -1]
        coefficients = np.zeros(len(gram))
        coefficients[0] = self.first_intercept
        history = []
        for _ in range(self.rounds):
            for index in np.flatnonzero(gram.diagonal()):
                negative_gradient = target[index] - gram[index] @ coefficients
                coefficients[index] += (
                    self.rate * negative_gradient / gram[index, index]
                )
            history.append(
                (
                    _build_linear_model(self.columns, coefficients),
                    _rmse_from_moments(moments, coefficients),
                )
            )
        return history

    def fit(self, df: DataFrame) -> LinearModel:
        """Return the model after the last round."""
        return self.path(df)[-1][0]


@dataclass(frozen=True)
class RidgeModel:
    """A linear model over a feature vector."""

    regression: LinearRegressionModel

    def predict(self, df: DataFrame, into: str = PREDICTION) -> DataFrame:
        """Add each row's prediction as the column `into`."""
        return self.regression.transform(df).withColumnRenamed(_OUTPUT, into)


@dataclass(frozen=True)
class Ridge(Learner):
    """Ridge regression on a wide sparse matrix, using at most `rounds` L-BFGS iterations.

    The small L2 `penalty` regularizes the weights of rare and collinear indicator features.
    """

    rounds: int = 300
    penalty: float = 0.01

    def fit(self, df: DataFrame) -> RidgeModel:
        """Fit the model on a materialized feature matrix."""
        estimator = LinearRegression(
            featuresCol=FEATURES_COL,
            labelCol=LABEL,
            predictionCol=_OUTPUT,
            solver="l-bfgs",
            maxIter=self.rounds,
            regParam=self.penalty,
        )
        with arranged_for_training(
            df.select(ID, LABEL, FEATURES_COL), df.count()
        ) as train_df:
            return RidgeModel(estimator.fit(train_df))
