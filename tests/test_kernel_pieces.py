"""Kernel values are computed in place, in chunks that fit in the CPU cache."""

import tracemalloc

import numpy as np

from quotecast.learning import kernel


def test_rbf_kernel_allocates_one_matrix_and_matches_formula_exactly():
    points = np.random.default_rng(0).normal(size=(10_001, 2))
    landmarks = points[:128].copy()
    tracemalloc.start()
    actual = kernel._rbf_kernel(points, landmarks, 0.5)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    squared_norm_sums = np.add.outer(
        (points**2).sum(axis=1), (landmarks**2).sum(axis=1)
    )
    expected = np.exp(
        -0.5 * np.maximum(squared_norm_sums - 2 * points @ landmarks.T, 0)
    )
    np.testing.assert_array_equal(actual, expected)
    assert peak_bytes < 1.25 * actual.nbytes
