"""Executor-side routines for `histogram_trees`: binning, row routing and histogram accumulation.

A *slot* is the global index of one bin of one feature. A *block* is a dictionary of arrays for up
to `BLOCK_ROWS` rows. It stores a full column of bin indices for each dense feature, and for all
other features only the entries outside the most frequent bin. Its size therefore scales with the
number of nonzero entries rather than the number of features.

Histogram entries are complex numbers, so that one addition updates both statistics: the real part
is the row count, and the imaginary part is the sum of the targets.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row indices within a block must fit in a uint16.
BLOCK_ROWS = 2**16

Block = dict[str, np.ndarray]
# A leaf index, or a split: (feature, highest left bin or mask of left bins, left, right).
Route = int | tuple
# A boosting step: a route and the value to subtract from the targets at each of its leaves.
Step = tuple[Route, np.ndarray]


@dataclass(frozen=True)
class Bins:
    """The upper bin `edges` of all features, concatenated, with per-feature offsets in `starts`.

    `usual` holds each feature's most frequent bin. `common` lists the features that are often
    nonzero, and `dense` the subset of those that often fall outside their most frequent bin.
    `unordered` is a mask of the categorical features.
    """

    edges: np.ndarray
    starts: np.ndarray
    usual: np.ndarray
    common: list[int]
    dense: list[int]
    unordered: np.ndarray

    def edges_of(self, feature: int) -> np.ndarray:
        """Return a feature's thresholds, followed by infinity."""
        return self.edges[self.starts[feature] : self.starts[feature + 1]]

    def owners(self) -> np.ndarray:
        """Return the feature index of every slot."""
        return np.repeat(np.arange(len(self.usual)), np.diff(self.starts))


def _pairs(real: np.ndarray, imaginary: np.ndarray) -> np.ndarray:
    packed = np.empty(len(real), complex)
    packed.real, packed.imag = real, imaginary
    return packed


def build_blocks(batches: Iterable[pa.RecordBatch], bins: Bins) -> Iterator[Block]:
    """Bin rows of (32-bit key, target, unwrapped vector, one flag per subset) into blocks."""
    pending, num_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            chunk = batch.slice(start, BLOCK_ROWS)
            if num_rows + len(chunk) > BLOCK_ROWS:
                yield _concat_blocks(pending)
                pending, num_rows = [], 0
            pending.append(_bin_batch(chunk, bins, num_rows))
            num_rows += len(chunk)
    if pending:
        yield _concat_blocks(pending)


def _decode_vectors(
    vectors: pa.StructArray, bins: Bins
) -> tuple[Sequence, np.ndarray, np.ndarray]:
    """Return common feature columns, and row indices and (feature, value) of the other nonzeros."""
    vector_types, _, indices, values = vectors.flatten()
    lengths = values.value_lengths().to_numpy()
    values = values.flatten().to_numpy()
    if not np.isfinite(values).all():
        raise ValueError("features must not be NaN or infinite")
    num_rows = len(vectors)
    is_sparse = vector_types.to_numpy() == 0
    common_index = np.full(len(bins.usual), len(bins.common))
    common_index[bins.common] = np.arange(len(bins.common))
    is_rare = common_index == len(bins.common)
    if not is_sparse.any():
        matrix = values.reshape(num_rows, len(common_index))
        rare_indices = np.flatnonzero((matrix != 0) & is_rare)
        rows, features = np.divmod(rare_indices, len(common_index))
        return (
            [matrix[:, i] for i in bins.common],
            rows,
            _pairs(features, values[rare_indices]),
        )

    rows = np.repeat(np.arange(num_rows, dtype=np.int32), lengths)
    features = indices.flatten().to_numpy()
    if not is_sparse.all():
        sparse_features = features
        features = np.arange(len(values)) - np.repeat(
            lengths.cumsum() - lengths, lengths
        )
        features[np.repeat(is_sparse, lengths)] = sparse_features
    # All rare features are written to the last row of the matrix, which is then dropped.
    matrix, offsets = (
        np.zeros((len(bins.common) + 1, num_rows)),
        (common_index * num_rows)[features],
    )
    offsets += rows
    matrix.ravel()[offsets] = values
    rare_indices = np.flatnonzero(
        (offsets >= len(bins.common) * num_rows) & (values != 0)
    )
    return (
        matrix[:-1],
        rows[rare_indices],
        _pairs(features[rare_indices], values[rare_indices]),
    )


def _bin_batch(batch: pa.RecordBatch, bins: Bins, row_offset: int) -> Block:
    keys, targets, vectors, *subsets = batch.columns
    columns, rows, rare_entries = _decode_vectors(vectors, bins)
    # Complex numbers sort by their real part first, so a single search bins all rare features.
    row_indices = [rows]
    slots = [_pairs(bins.owners(), bins.edges).searchsorted(rare_entries)]
    dense = np.empty(
        (len(bins.dense), len(batch)), np.min_scalar_type(np.diff(bins.starts).max())
    )
    for feature, column in zip(bins.common, columns):
        bin_indices = bins.edges_of(feature).searchsorted(column)
        if feature in bins.dense:
            dense[bins.dense.index(feature)] = bin_indices
        else:
            row_indices.append(np.flatnonzero(bin_indices != bins.usual[feature]))
            slots.append(bin_indices[row_indices[-1]] + bins.starts[feature])
    return {
        "keys": keys.to_numpy().astype(np.uint32),
        "targets": targets.to_numpy().copy(),
        "subsets": np.array([mask.to_numpy(zero_copy_only=False) for mask in subsets]),
        "dense": dense,
        "rows": (np.concatenate(row_indices) + row_offset).astype(np.uint16),
        "slots": np.concatenate(slots).astype(np.min_scalar_type(len(bins.edges))),
    }


def _concat_blocks(parts: Sequence[Block]) -> Block:
    block = {
        name: np.concatenate([part[name] for part in parts], axis=-1)
        for name in parts[0]
    }
    order = block["slots"].argsort(kind="stable")
    return block | {"rows": block["rows"][order], "slots": block["slots"][order]}


def _goes_left(
    block: Block, bins: Bins, split: tuple, rows: np.ndarray | slice
) -> np.ndarray:
    feature, condition, *_ = split
    if feature in bins.dense:
        column = block["dense"][bins.dense.index(feature)]
    else:
        slots = block["slots"]
        start, end = slot_range = bins.starts[feature : feature + 2].astype(slots.dtype)
        feature_slice = slice(*slots.searchsorted(slot_range))
        column = np.full(
            len(block["keys"]), bins.usual[feature], np.min_scalar_type(end - start)
        )
        column[block["rows"][feature_slice]] = slots[feature_slice] - start
    return (
        column[rows] <= condition
        if isinstance(condition, int)
        else condition.take(column[rows])
    )


def _route_rows(block: Block, bins: Bins, route: Route, num_leaves: int) -> np.ndarray:
    """Return the index of the leaf that each row reaches in `route`."""
    num_rows = len(block["keys"])
    if num_leaves <= 256:
        return np.broadcast_to(_route_rows_dense(block, bins, route), num_rows)
    leaf_indices = np.empty(num_rows, np.intp)
    stack = [(route, np.arange(num_rows))]
    while stack:
        node, rows = stack.pop()
        if isinstance(node, int):
            leaf_indices[rows] = node
        elif len(rows):
            left_mask = _goes_left(block, bins, node, rows)
            stack += (node[2], rows[left_mask]), (node[3], rows[~left_mask])
    return leaf_indices


def _route_rows_dense(block: Block, bins: Bins, route: Route) -> np.ndarray:
    """Evaluate every split on all rows. With uint8 leaf indices this is faster than partitioning."""
    if isinstance(route, int):
        return np.uint8(route)
    left = _route_rows_dense(block, bins, route[2])
    right = _route_rows_dense(block, bins, route[3])
    return right ^ (
        _goes_left(block, bins, route, slice(None)).view(np.uint8) * (left ^ right)
    )


def after_steps(block: Block, bins: Bins, steps: Sequence[Step]) -> Block:
    """Return the block with its targets replaced by the residuals after the boosting `steps`."""
    residuals = block["targets"].copy()
    for route, leaf_values in steps:
        residuals -= leaf_values.take(_route_rows(block, bins, route, len(leaf_values)))
    return block | {"targets": residuals}


def _compute_sample_counts(
    keys: np.ndarray, seed: int, tail_probs: Sequence[float]
) -> np.ndarray:
    """Derive each row's sample count from a hash of its key; `tail_probs[k]` is P(count > k)."""
    hashes = keys ^ np.uint32(seed)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        hashes ^= hashes >> shift
        hashes *= np.uint32(multiplier)
    return sum(
        (hashes <= int(prob * (2**32 - 1))).view(np.uint8) for prob in tail_probs
    )


def accumulate_histograms(
    histograms: np.ndarray,
    block: Block,
    bins: Bins,
    subset: int,
    route: Route,
    draw: tuple,
) -> None:
    """Add a subset's sampled rows to `histograms` in place.

    There is one histogram for each leaf of `route` except the last. Each has one entry per slot,
    followed by the leaf total. The entry for a feature's most frequent bin may be left empty.
    """
    counts = _compute_sample_counts(block["keys"], *draw)
    leaf_indices = _route_rows(block, bins, route, len(histograms) + 1)
    is_selected = (
        block["subsets"][subset] & (counts > 0) & (leaf_indices < len(histograms))
    )
    rows = np.flatnonzero(is_selected)
    counts = counts.take(rows)
    offsets = leaf_indices[rows].astype(np.intp) * histograms.shape[1]
    stats = _pairs(counts, counts * block["targets"].take(rows))
    flat = histograms.reshape(-1)

    np.add.at(flat[len(bins.edges) :], offsets, stats)
    for feature, column in zip(bins.dense, block["dense"]):
        np.add.at(flat[bins.starts[feature] :], offsets + column.take(rows), stats)
    entries = np.flatnonzero(is_selected.take(block["rows"]))
    positions = np.empty(len(is_selected), np.intp)
    positions[rows] = np.arange(len(rows))
    positions = positions.take(block["rows"].take(entries))
    np.add.at(
        flat,
        offsets.take(positions) + block["slots"].take(entries),
        stats.take(positions),
    )
