"""Scalable support vector regression with an RBF kernel.

An exact solver needs the kernel between all pairs of rows. This module uses a Nystrom
approximation with a fixed number of landmark rows (Williams and Seeger, 2001), fitted on every row
by iteratively reweighted least squares on the epsilon-insensitive loss. Each iteration is one
Spark pass that aggregates a landmarks-by-landmarks matrix.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.learning.base import (
    ID,
    LABEL,
    PREDICTION,
    Learner,
    require_training_rows,
)
from quotecast.learning.partition_sums import sum_over_partitions
from quotecast.operators.matrix import FEATURES_COL
from quotecast.operators.splits import random_sort_key
from quotecast.python_steps import held_back

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lower bound on the distance to the edge of the epsilon tube, which caps the row weights.
_MIN_DISTANCE = 1e-2
# Rows per chunk, sized so that kernel values stay in the CPU cache between operations.
_CHUNK_ROWS = 256


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    point_sq_norms = (points**2).sum(axis=1)
    landmark_sq_norms = (landmarks**2).sum(axis=1)
    values = 2 * points @ landmarks.T
    for start in range(0, len(points), _CHUNK_ROWS):
        rows = slice(start, start + _CHUNK_ROWS)
        chunk = np.subtract(
            np.add.outer(point_sq_norms[rows], landmark_sq_norms),
            values[rows],
            out=values[rows],
        )
        np.maximum(chunk, 0, out=chunk)
        chunk *= -gamma
        np.exp(chunk, out=chunk)
    return values


def _design_matrix(
    points: pa.ListArray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    """Return an intercept column followed by each point's kernel value at every landmark."""
    matrix = points.flatten().to_numpy().reshape(len(points), landmarks.shape[1])
    return np.column_stack(
        [np.ones(len(points)), _rbf_kernel(matrix, landmarks, gamma)]
    )


def _normal_equations(
    batches: Iterator[pa.RecordBatch],
    landmarks: np.ndarray,
    gamma: float,
    epsilon: float,
    coefficients: np.ndarray | None,
) -> np.ndarray:
    """Sum the weighted least squares problem that bounds the loss from above at `coefficients`.

    The loss is (|r - epsilon| + |r + epsilon|) / 2 up to a constant, and each absolute value lies
    below the parabola that touches it at the current residual r.
    """
    total = np.zeros((len(landmarks) + 1, len(landmarks) + 2))
    for batch in batches:
        design = _design_matrix(batch["point"], landmarks, gamma)
        target = batch[LABEL].to_numpy()
        weights = np.ones(len(target))
        if coefficients is not None:
            residual = target - design @ coefficients
            upper = 1 / np.maximum(np.abs(residual - epsilon), _MIN_DISTANCE)
            lower = 1 / np.maximum(np.abs(residual + epsilon), _MIN_DISTANCE)
            weights = (upper + lower) / 2
            target = target - epsilon * (upper - lower) / (upper + lower)
        total += (design * weights[:, None]).T @ np.column_stack([design, target])
    return total.ravel()


@dataclass(frozen=True)
class KernelModel:
    """An intercept plus a weighted sum of radial basis functions centred on the landmarks."""

    landmarks: np.ndarray
    gamma: float
    coefficients: np.ndarray

    def predict(self, df: DataFrame, into: str = PREDICTION) -> DataFrame:
        """Add each row's prediction as the column `into`."""
        landmarks = self.landmarks
        gamma = self.gamma
        coefficients = self.coefficients

        @F.arrow_udf("double")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predictions = (
                _design_matrix(points, landmarks, gamma) @ coefficients
                for points in batches
            )
            # Round away floating-point differences between the rows of a matrix product.
            return held_back(pa.array(batch.round(7)) for batch in predictions)

        return df.withColumn(into, predict_udf(vector_to_array(F.col(FEATURES_COL))))


@dataclass(frozen=True)
class KernelRegression(Learner):
    """Regression with the kernel exp(-gamma * squared distance), for a few dense features.

    Errors within `epsilon` are not penalized, and `c` trades off larger errors against
    smoothness. `gamma` defaults to one over the number of features.
    """

    gamma: float | None = None
    c: float = 1.0
    epsilon: float = 0.1
    landmarks: int = 128
    iterations: int = 3
    seed: int = 0

    def fit(self, df: DataFrame) -> KernelModel:
        """Fit the model on all of `df`, scanning it once per iteration."""
        points_df = df.select(
            ID, LABEL, vector_to_array(F.col(FEATURES_COL)).alias("point")
        )
        sampled_rows = (
            points_df.orderBy(random_sort_key(ID, self.seed))
            .limit(self.landmarks)
            .collect()
        )
        require_training_rows(len(sampled_rows))
        landmarks = np.unique([row.point for row in sampled_rows], axis=0)
        gamma = self.gamma or 1 / landmarks.shape[1]

        # The intercept is not penalized. The ridge term keeps the system solvable when landmarks
        # are close together.
        landmark_kernel = _rbf_kernel(landmarks, landmarks, gamma) + 1e-6 * np.eye(
            len(landmarks)
        )
        penalty = np.pad(landmark_kernel, (1, 0)) / self.c
        coefficients = None
        for _ in range(self.iterations):
            aggregate_partition = partial(
                _normal_equations,
                landmarks=landmarks,
                gamma=gamma,
                epsilon=self.epsilon,
                coefficients=coefficients,
            )
            sums = sum_over_partitions(points_df.drop(ID), aggregate_partition).reshape(
                len(penalty), -1
            )
            coefficients = np.linalg.lstsq(
                sums[:, :-1] + penalty, sums[:, -1], rcond=None
            )[0]
        return KernelModel(landmarks, gamma, coefficients)
