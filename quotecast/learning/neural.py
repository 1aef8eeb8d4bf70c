"""A feed-forward regressor trained by model averaging (McMahan et al., 2017).

An epoch consists of several averaging rounds. In each, every partition runs RMSprop over a slice
of its rows, starting from the broadcast weights, and Spark averages the results weighted by row
count. Averaging damps each partition's progress, which momentum on the averaged update restores
(Chen and Huo, 2016). Rows stay sparse until they are densified for a mini-batch.

Averaging cannot compensate for too few sequential gradient steps. Partitions too small to supply
enough steps per epoch therefore train in sequential groups, with every row still seen once per
epoch.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.learning.base import (
    ID,
    LABEL,
    PREDICTION,
    Learner,
    arranged_for_training,
    get_training_task_count,
)
from quotecast.learning.partition_sums import sum_over_partitions
from quotecast.operators.matrix import FEATURES_COL, get_num_features

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RMSPROP_DECAY = 0.9
_RMSPROP_EPSILON = 1e-6
# Dividing a rare indicator by its tiny standard deviation would make it dominate the other inputs.
_MIN_INPUT_SCALE = 0.5
# Inputs with a smaller mean are not centred, which keeps them sparse.
_MIN_CENTRE = 0.02
_PREDICTION_BATCH_SIZE = 256
# Cap the step size multiplier: averaging cancels the noise of larger steps but not their overshoot.
_MAX_GAIN = 2.0
# Partitions are split into sequential groups until an epoch has this many sequential steps.
_MIN_EPOCH_STEPS = 64


class _TrainingSchedule(NamedTuple):
    """Partitions train in `turns` sequential groups, on one of `slices` row slices per round."""

    turns: int
    slices: int
    batch_size: int
    rate: float


class _Network(NamedTuple):
    """Layer widths from input to output, all weights as one flat array, and the input scaling."""

    widths: Sequence[int]
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray


def _unflatten_weights(
    widths: Sequence[int], flat_weights: np.ndarray
) -> list[np.ndarray]:
    """View a flat array as one matrix per layer, whose last row is the bias."""
    shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(widths)]
    chunks = np.split(
        flat_weights,
        np.cumsum([num_rows * num_cols for num_rows, num_cols in shapes])[:-1],
    )
    return [chunk.reshape(shape) for chunk, shape in zip(chunks, shapes, strict=True)]


def _cells(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stored entries of sparse or dense vectors in COO format (rows, columns, values).

    Values get a signed log1p transform, as quantities and volumes span orders of magnitude.
    """
    values = vectors.field("values")
    lengths = values.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = np.arange(len(rows)) - (lengths.cumsum() - lengths)[rows]
    is_sparse = vectors.field("type").to_numpy() == 0
    columns[is_sparse[rows]] = vectors.field("indices").flatten().to_numpy()
    flat_values = values.flatten().to_numpy()
    return rows, columns, np.sign(flat_values) * np.log1p(np.abs(flat_values))


def _iter_input_batches(
    network: _Network, vectors: pa.StructArray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield scaled inputs in batches of `size`, with the matching first-layer weight row indices.

    Only features that are nonzero somewhere in the batch are included, so the cost of a step
    does not grow with the width of the matrix. All entries are decoded and scaled up front.
    """
    rows, columns, values = _cells(vectors)
    centre, scale = network.centre, network.scale
    scaled = (values - centre.take(columns)).astype(centre.dtype) / scale.take(columns)
    scaled_zeros = -centre / scale
    always_active = np.append(centre != 0, True)
    dense_positions = np.empty(len(centre), np.intp)
    starts = range(0, len(vectors), size)
    for start, (low, high) in zip(
        starts, pairwise(rows.searchsorted([*starts, len(vectors)]))
    ):
        is_active = always_active.copy()
        is_active[columns[low:high]] = True
        weight_indices = np.flatnonzero(is_active)
        active_features = weight_indices[:-1]
        dense_positions[active_features] = np.arange(len(active_features))
        dense = scaled_zeros.take(active_features)[None].repeat(
            min(size, len(vectors) - start), axis=0
        )
        flat_indices = (rows[low:high] - start) * len(
            active_features
        ) + dense_positions.take(columns[low:high])
        dense.ravel()[flat_indices] = scaled[low:high]
        yield dense, weight_indices


def _forward(
    layers: Sequence[np.ndarray],
    inputs: np.ndarray,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
) -> list[np.ndarray]:
    """Return the activations of all layers, from the inputs to the prediction."""
    activations = [inputs]
    for layer in layers[:-1]:
        hidden = np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0)
        if dropout:
            hidden *= (rng.random(hidden.shape) >= dropout) / (1 - dropout)
        activations.append(hidden)
    return [*activations, activations[-1] @ layers[-1][:-1] + layers[-1][-1]]


def _compute_gradients(
    layers: Sequence[np.ndarray],
    activations: Sequence[np.ndarray],
    labels: np.ndarray,
    dropout: float,
) -> list[np.ndarray]:
    """Return the gradient of the mean squared error for every layer."""
    error = 2 * (activations[-1] - labels[:, None]) / len(labels)
    gradients = []
    for index in reversed(range(len(layers))):
        layer_input = activations[index]
        gradients.insert(0, np.vstack([layer_input.T @ error, error.sum(axis=0)]))
        if index:
            error = (error @ layers[index][:-1].T) * (layer_input > 0) / (1 - dropout)
    return gradients


def _compute_input_sums(batches: Iterator[pa.RecordBatch], width: int) -> np.ndarray:
    sums = np.zeros((2, width))
    for batch in batches:
        _, columns, values = _cells(batch[FEATURES_COL])
        sums += [np.bincount(columns, values**power, width) for power in (1, 2)]
    return sums.ravel()


def _iter_mini_batches(
    network: _Network,
    batches: Iterator[pa.RecordBatch],
    size: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the `_iter_input_batches` output and the labels for each shuffled mini-batch."""
    for batch in batches:
        shuffled = batch.take(rng.permutation(len(batch)))
        labels = shuffled[LABEL].to_numpy().astype(network.weights.dtype)
        for index, (inputs, weight_indices) in enumerate(
            _iter_input_batches(network, shuffled[FEATURES_COL], size)
        ):
            yield inputs, weight_indices, labels[index * size : (index + 1) * size]


def _predict_vectors(network: _Network, vectors: pa.StructArray) -> np.ndarray:
    first_layer, *other_layers = _unflatten_weights(
        network.widths, network.weights.astype(np.float64)
    )
    outputs = []
    for inputs, weight_indices in _iter_input_batches(
        network, vectors, _PREDICTION_BATCH_SIZE
    ):
        outputs.append(
            _forward([first_layer[weight_indices], *other_layers], inputs)[-1].ravel()
        )
    # Round away floating-point differences between the rows of a matrix product.
    return np.concatenate(outputs).round(7)


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    batch_size: int,
    rate: float,
    dropout: float,
    seed: Sequence[int],
) -> np.ndarray:
    """Train on one partition; return the weights times the row count, followed by the row count."""
    network = _Network(*shared.value)
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    weights = network.weights.copy()
    layers = _unflatten_weights(network.widths, weights)
    mean_squares = _unflatten_weights(network.widths, np.zeros_like(weights))
    num_rows = 0
    mini_batches = _iter_mini_batches(network, batches, batch_size, rng)
    for step, (inputs, weight_indices, labels) in enumerate(mini_batches, 1):
        num_rows += len(labels)
        active_layers = [layers[0].take(weight_indices, axis=0), *layers[1:]]
        active_mean_squares = [
            mean_squares[0].take(weight_indices, axis=0),
            *mean_squares[1:],
        ]
        gradients = _compute_gradients(
            active_layers,
            _forward(active_layers, inputs, dropout, rng),
            labels,
            dropout,
        )
        ema_weight = max(1 - _RMSPROP_DECAY, 1 / step)
        for layer, mean_square, gradient in zip(
            active_layers, active_mean_squares, gradients
        ):
            mean_square *= 1 - ema_weight
            mean_square += gradient**2 * ema_weight
            layer -= rate * gradient / (np.sqrt(mean_square) + _RMSPROP_EPSILON)
        layers[0][weight_indices], mean_squares[0][weight_indices] = (
            active_layers[0],
            active_mean_squares[0],
        )
    return np.append(weights, 1) * np.float64(num_rows)


@dataclass(frozen=True)
class NeuralModel:
    """A trained network, stored in a broadcast variable so that each executor fetches it once."""

    shared: Broadcast

    def predict(self, rows: DataFrame, into: str = PREDICTION) -> DataFrame:
        """Add each row's prediction as the column `into`, with dropout disabled."""
        shared = self.shared

        @F.arrow_udf("double")
        def predict_udf(vectors: pa.Array) -> pa.Array:
            return pa.array(_predict_vectors(_Network(*shared.value), vectors))

        return rows.withColumn(into, predict_udf(F.unwrap_udt(FEATURES_COL)))


@dataclass(frozen=True, kw_only=True)
class NeuralNetwork(Learner):
    """A network with ReLU `hidden` layers and a linear output, trained on the squared error.

    At least `copies` partitions train in parallel, and are averaged `legs` times per epoch with
    `momentum`. Because averaging cancels noise, `batch_size` is divided and `rate` multiplied by
    the square root of the number of partitions training concurrently, up to a factor of 2.
    Partitions with only a few batches train in sequential groups, with averaging after each group.
    """

    hidden: tuple[int, ...]
    epochs: int
    batch_size: int
    dropout: float = 0.0
    rate: float = 0.001
    copies: int = 4
    legs: int = 3
    momentum: float = 0.7
    seed: int = 0

    def fit(self, rows: DataFrame) -> NeuralModel:
        """Return the model after the last epoch."""
        *_, model = self.epochs_of(rows)
        return model

    def epochs_of(self, rows: DataFrame) -> Iterator[NeuralModel]:
        """Train on a materialized feature matrix, yielding a model after each epoch.

        Each model is valid only until training resumes, which destroys its broadcast.
        """
        sc = rows.sparkSession.sparkContext
        count, mean_label = rows.agg(F.count("*"), F.avg(LABEL)).first()
        num_partitions = max(get_training_task_count(count), self.copies)
        num_groups, num_slices, batch_size, rate = self._schedule(count, num_partitions)
        slice_col = F.pmod(F.xxhash64(ID, F.lit(self.seed)), F.lit(num_slices)).alias(
            "slice"
        )
        rounds_per_epoch = num_groups * num_slices
        round_col = F.col("slice") * num_groups + F.spark_partition_id() % num_groups
        unwrapped_df = rows.select(
            ID, LABEL, slice_col, F.unwrap_udt(FEATURES_COL).alias(FEATURES_COL)
        )
        with arranged_for_training(unwrapped_df, count, num_partitions) as train_df:
            network = self._untrained(
                train_df, get_num_features(rows), count, mean_label
            )
            shared = sc.broadcast(tuple(network))
            velocity = np.zeros_like(network.weights)
            for round_index in range(self.epochs * rounds_per_epoch):
                train = partial(
                    _train_partition,
                    shared=shared,
                    batch_size=batch_size,
                    rate=rate * (1 - round_index / (self.epochs * rounds_per_epoch)),
                    dropout=self.dropout,
                    seed=(self.seed, round_index),
                )
                sums = sum_over_partitions(
                    train_df.filter(round_col == round_index % rounds_per_epoch), train
                )
                if num_trained_rows := sums[-1]:
                    average = (sums[:-1] / num_trained_rows).astype(np.float32)
                    velocity = self.momentum * velocity + average - network.weights
                    network = network._replace(
                        weights=average + self.momentum * velocity
                    )
                    shared.destroy()
                    shared = sc.broadcast(tuple(network))
                if (round_index + 1) % rounds_per_epoch == 0:
                    yield NeuralModel(shared)

    def _schedule(self, count: int, num_partitions: int) -> _TrainingSchedule:
        """Choose the highest parallelism (at least `copies`) that leaves enough sequential steps."""
        for num_groups in range(1, num_partitions // self.copies + 1):
            scale_factor = min((num_partitions / num_groups) ** 0.5, _MAX_GAIN)
            batch_size = max(round(self.batch_size / scale_factor), 1)
            if num_groups * count >= _MIN_EPOCH_STEPS * batch_size * num_partitions:
                break
        return _TrainingSchedule(
            num_groups,
            math.ceil(self.legs / num_groups),
            batch_size,
            self.rate * scale_factor,
        )

    def _untrained(
        self, train_df: DataFrame, width: int, count: int, mean_label: float
    ) -> _Network:
        """Initialize a network with random hidden layers and an output predicting the mean label."""
        sums = sum_over_partitions(train_df, partial(_compute_input_sums, width=width))
        centre, mean_square = sums.reshape(2, width) / count
        scale = np.sqrt(np.maximum(mean_square - centre**2, _MIN_INPUT_SCALE**2))
        centre[np.abs(centre) < _MIN_CENTRE] = 0

        widths = (width, *self.hidden, 1)
        weights = np.zeros(
            sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths)),
            np.float32,
        )
        rng = np.random.default_rng(self.seed)
        for layer in _unflatten_weights(widths, weights)[:-1]:
            layer[:-1] = rng.normal(0, np.sqrt(2 / len(layer)), layer[:-1].shape)
        weights[-1] = mean_label
        return _Network(
            widths, weights, centre.astype(np.float32), scale.astype(np.float32)
        )
