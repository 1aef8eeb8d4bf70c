"""The neural network decodes feature vectors once, then slices them into mini-batches."""

import numpy as np
import pyarrow as pa

from quotecast.learning import neural


def test_mini_batches_match_scaled_matrix_and_decode_vectors_once(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(25, 40)) * (rng.random((25, 40)) < 0.05)
    vectors = pa.array(
        [
            {"type": 0, "indices": np.flatnonzero(row), "values": row[row != 0]}
            for row in matrix
        ]
    )
    centre = np.float32([0.5] * 3 + [0] * 37)
    scale = np.float32(rng.uniform(1, 2, 40))
    decoded_sizes, original_decode = [], neural._cells
    monkeypatch.setattr(
        neural,
        "_cells",
        lambda array: decoded_sizes.append(len(array)) or original_decode(array),
    )
    batches = list(
        neural._iter_input_batches(
            neural._Network((), np.zeros(0), centre, scale), vectors, 10
        )
    )

    assert decoded_sizes == [25] and [len(inputs) for inputs, _ in batches] == [
        10,
        10,
        5,
    ]
    actual = np.vstack(
        [inputs @ np.eye(40)[active_indices[:-1]] for inputs, active_indices in batches]
    )
    expected = (np.sign(matrix) * np.log1p(np.abs(matrix)) - centre) / scale
    np.testing.assert_allclose(actual, expected, atol=1e-6)
    assert all(
        active_indices[-1] == 40 and len(active_indices) < 41
        for _, active_indices in batches
    )
