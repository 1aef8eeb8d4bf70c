"""Feature binning for large training matrices, cached as compact blocks of bin indices."""

import math
import pickle
import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.concurrency import get_max_parallel_jobs
from quotecast.learning.base import ID, LABEL, require_training_rows
from quotecast.learning.histogram_trees import CACHE_STORAGE_LEVEL, BinnedRows
from quotecast.learning.row_blocks import Bins, build_blocks
from quotecast.operators.matrix import (
    FEATURES_COL,
    get_num_features,
    explode_nonzero_cells,
)
from quotecast.python_steps import held_back

# Spark ML trees use 4 bytes per cell, even for zeros, and each fit has its own copy.
_MOST_EXPANDED_ROWS = 250_000
_MAX_EXPANDED_CELLS = 100_000_000

# As in Spark ML, the quantile sample size is this or the squared bin count, whichever is larger.
_QUANTILE_ROWS = 10_000
# Above this fraction of rows, dense column storage is faster than sparse storage.
_DENSITY_THRESHOLD = 0.25
# Tasks load one block at a time, so these limits only balance startup overhead against duration.
_MIN_TASK_ROWS = 100_000
_TARGET_ROWS_PER_TASK = 1_000_000
_MAX_TASK_ROWS = 4_000_000


def is_large_matrix(count: int, width: int) -> bool:
    """Return whether a training matrix is too large to densify for every fit."""
    return count > _MOST_EXPANDED_ROWS or count * width > _MAX_EXPANDED_CELLS


class LargeMatrix(ExitStack):
    """Training data whose cached blocks are shared by all fits on `subsets` until context exit."""

    def __init__(self, rows: DataFrame, subsets: Sequence[Column], num_fits: int = 1):
        super().__init__()
        self.rows = rows
        self.subsets = subsets
        self.fits = num_fits
        self.width = get_num_features(rows)
        sum_squares = F.sum(F.pow(F.coalesce(LABEL, F.lit(math.nan)), 2))
        [(self.count, sum_squares, *subset_sizes)] = rows.agg(
            F.count("*"), sum_squares, *map(F.count_if, subsets)
        ).collect()
        require_training_rows(min(subset_sizes))
        if not math.isfinite(sum_squares):
            raise ValueError("labels must not be null, NaN or infinite")
        # This square root bounds any sum of labels or residuals, so sums of whole units are exact.
        self._unit = 2.0 ** (math.frexp(math.sqrt(self.count * sum_squares))[1] - 51)
        self._lock = threading.Lock()
        self._by_quantiles = {}

    def by_quantiles(self, bins: int) -> BinnedRows:
        """Bin all rows into at most `bins` quantile bins per feature, memoizing the result."""
        with self._lock:
            if bins not in self._by_quantiles:
                histograms = self.value_counts(max(bins**2, _QUANTILE_ROWS))
                attrs = (
                    self.rows.schema[FEATURES_COL].metadata["ml_attr"].get("attrs", {})
                )
                levels = {
                    attr["idx"]: attr["num_vals"] for attr in attrs.get("nominal", ())
                }
                splits = [
                    (
                        np.arange(levels[i] - 1.0)
                        if i in levels
                        else _compute_quantile_splits(*hist, bins)
                    )
                    for i, hist in enumerate(histograms)
                ]
                self._by_quantiles[bins] = self.enter_context(
                    self.cut_at(splits, histograms, list(levels))
                )
            return self._by_quantiles[bins]

    def value_counts(
        self, size: int = _QUANTILE_ROWS
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each feature's sorted values and their counts in a sample of about `size` rows."""
        sample = self.rows.filter(
            F.pmod(F.xxhash64(F.lit("bins"), ID), F.lit(self.count)) < size
        )
        cells = (
            explode_nonzero_cells(sample).groupBy("position", "value").count().toArrow()
        )
        cells = cells.sort_by([("position", "ascending"), ("value", "ascending")])
        positions, values, counts = (column.to_numpy() for column in cells.columns)
        total = sample.count()
        offsets = positions.searchsorted(np.arange(1, self.width))
        histograms = []
        for uniques, freqs in zip(
            np.split(values, offsets), np.split(counts, offsets), strict=True
        ):
            if (num_zeros := total - freqs.sum()) or not total:
                index = uniques.searchsorted(0)
                uniques = np.insert(uniques, index, 0)
                freqs = np.insert(freqs, index, num_zeros)
            histograms.append((uniques, freqs))
        return histograms

    @contextmanager
    def cut_at(
        self,
        splits: Sequence[np.ndarray],
        histograms: Sequence[tuple],
        categorical: Sequence[int] = (),
    ) -> Iterator[BinnedRows]:
        """Bin and cache all rows at `splits`, choosing each feature's layout from its histogram."""
        bins = _build_bins(splits, histograms, categorical)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in held_back(build_blocks(batches, bins)):
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        flags = (
            cond.eqNullSafe(True).alias(f"subset_{i}")
            for i, cond in enumerate(self.subsets)
        )
        # Dense vectors have null indices, and Spark is slow to write long runs of nulls to Arrow.
        vector = F.unwrap_udt(FEATURES_COL)
        vector = vector.withField("indices", F.coalesce(vector["indices"], F.array()))
        key = F.hash(F.xxhash64(ID)).alias("key")
        label = F.col(LABEL).cast("double").alias(LABEL)
        input_df = self.rows.select(key, label, vector.alias(FEATURES_COL), *flags)
        num_cores = input_df.sparkSession.sparkContext.defaultParallelism
        num_tasks = _get_tasks_per_pass(
            self.count,
            num_cores,
            min(self.fits, get_max_parallel_jobs(input_df.sparkSession)),
        )
        serialized_df = input_df.mapInArrow(
            serialize_blocks, "block binary"
        ).repartition(num_tasks)
        deserialized_rdd = serialized_df.rdd.map(lambda row: pickle.loads(row.block))
        blocks = deserialized_rdd.mapPartitions(held_back).persist(CACHE_STORAGE_LEVEL)
        try:
            blocks.count()
            yield BinnedRows(blocks, bins, self._unit)
        finally:
            blocks.unpersist()


def _get_tasks_per_pass(count: int, num_cores: int, num_fits: int) -> int:
    """Return the task count per pass. Short tasks are limited to one fit's share of the cores."""
    num_waves = math.ceil(count / _MAX_TASK_ROWS / num_cores)
    target_tasks = max(math.ceil(num_cores / num_fits), count // _TARGET_ROWS_PER_TASK)
    return min(math.ceil(count / _MIN_TASK_ROWS), target_tasks, num_waves * num_cores)


def _compute_quantile_splits(
    values: np.ndarray, counts: np.ndarray, bins: int
) -> np.ndarray:
    """Return split points between values. If only one value was sampled, split just above it."""
    if len(values) == 1:
        return values
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= bins:
        return midpoints
    midranks = (counts.cumsum() - counts / 2)[1:]
    split_indices = np.arange(bins - 1)
    nearest = midranks.searchsorted(
        (split_indices + 1) * counts.sum() / bins, side="right"
    )
    # When a value spans several quantiles, shift the duplicate splits to subsequent values.
    positions = np.maximum.accumulate(nearest - split_indices) + split_indices
    return midpoints[positions[positions < len(midpoints)]]


def _build_bins(
    splits: Sequence[np.ndarray],
    histograms: Sequence[tuple],
    categorical: Sequence[int],
) -> Bins:
    default_bins = []
    common_features = []
    dense_features = []
    for feature, (thresholds, (values, counts)) in enumerate(
        zip(splits, histograms, strict=True)
    ):
        bin_counts = np.bincount(thresholds.searchsorted(values), counts)
        density_cutoff = _DENSITY_THRESHOLD * counts.sum()
        is_common = counts[values != 0].sum() > density_cutoff
        default_bins.append(
            bin_counts.argmax() if is_common else thresholds.searchsorted(0)
        )
        if is_common:
            common_features.append(feature)
            if bin_counts.sum() - bin_counts.max() > density_cutoff:
                dense_features.append(feature)
    edges = np.concatenate([np.append(thresholds, np.inf) for thresholds in splits])
    offsets = np.cumsum([0, *(len(thresholds) + 1 for thresholds in splits)])
    is_categorical = np.isin(np.arange(len(splits)), categorical)
    return Bins(
        edges,
        offsets,
        np.array(default_bins),
        common_features,
        dense_features,
        is_categorical,
    )
