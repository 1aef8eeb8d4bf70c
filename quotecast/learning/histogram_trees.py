"""Regression trees for large matrices, grown level by level from histograms aggregated in Spark.

As in Spark ML, each node splits on the threshold that most reduces the squared error. However, a
pass scans only the entries that `row_blocks` stores, and only for the smaller of two siblings: the
larger one's histogram is derived by subtraction from the parent's. Rows are sampled by id and all
sums are exact, so the trees do not depend on how the rows are partitioned.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from quotecast.learning.row_blocks import (
    Bins,
    Block,
    Route,
    Step,
    accumulate_histograms,
    after_steps,
)
from quotecast.python_steps import held_back

CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Maximum number of histogram sums (16 bytes each) per pass; remaining nodes are deferred.
_PASS_SUMS = 2_000_000
# Above this many sums across all tasks, reduce them with a shuffle before collecting.
_COLLECTED_SUMS = 1_000_000
# Boosting caches its residuals after this many trees, and checkpoints them to truncate the
# lineage after this many caches.
_PENDING_TREES = 16
# Probabilities that a bootstrap sample contains a row at least once, twice and so on.
_POISSON_TAIL_PROBS = tuple(
    1 - np.cumsum([1 / math.e / math.factorial(k) for k in range(11)])
)


@dataclass(frozen=True)
class BinnedRows:
    """Cached `blocks` whose targets still need `steps` applied and rounding to a `unit` multiple."""

    blocks: RDD
    bins: Bins
    unit: float
    steps: tuple[Step, ...] = ()

    def histograms(
        self, subset: int, requests: Sequence[tuple[int, Route, tuple]]
    ) -> np.ndarray:
        """Compute the histograms for every (node count, route, sampling) request in one pass.

        Each output row is one node's histogram, laid out as in `accumulate_histograms`.
        """
        bins = self.bins
        unit = self.unit
        steps = self.steps
        end_offsets = np.cumsum([num_nodes for num_nodes, *_ in requests])
        shape = (end_offsets[-1], len(bins.edges) + 1)
        num_partitions = self.blocks.getNumPartitions()

        def aggregate_partition(blocks: Iterable[Block]) -> Iterator[np.ndarray]:
            sums = np.zeros(shape, complex)
            for block in blocks:
                block = after_steps(block, bins, steps)
                block["targets"] = np.rint(block["targets"] / unit) * unit
                for request_sums, (_, route, sampling) in zip(
                    np.split(sums, end_offsets[:-1]), requests
                ):
                    accumulate_histograms(
                        request_sums, block, bins, subset, route, sampling
                    )
            yield sums

        partial_sums = self.blocks.mapPartitions(aggregate_partition)
        if math.prod(shape) * num_partitions <= _COLLECTED_SUMS:
            sums = sum(partial_sums.collect())
        else:
            num_chunks = min(num_partitions, 16)
            chunks = partial_sums.flatMap(
                lambda x: enumerate(np.array_split(x.ravel(), num_chunks))
            )
            chunk_sums = chunks.reduceByKey(np.add, num_chunks).collectAsMap()
            sums = np.concatenate([chunk_sums[i] for i in range(num_chunks)]).reshape(
                shape
            )
        stored_sums = np.add.reduceat(sums[:, :-1], bins.starts[:-1], axis=1)
        sums[:, bins.starts[:-1] + bins.usual] += sums[:, -1:] - stored_sums
        return sums


@dataclass(frozen=True)
class TreePlan:
    """Growth limits and sampling settings for one tree.

    `columns` is an optional mask of the features eligible for splits. `slots` is an optional mask
    of the bins whose upper edges are candidate thresholds.
    """

    seed: tuple[int, ...]
    depth: int
    min_leaf: int
    feature_share: float
    row_share: float = 1.0
    bootstrap: bool = False
    columns: np.ndarray | None = None
    slots: np.ndarray | None = None

    def draw(self) -> tuple[int, Sequence[float]]:
        """Return the seed and probabilities that tasks use to sample this tree's rows."""
        if not self.bootstrap and self.row_share == 1:
            return 0, (1.0,)
        seed = int(np.random.default_rng([*self.seed, 0]).integers(2**32))
        return seed, _POISSON_TAIL_PROBS if self.bootstrap else (self.row_share,)

    def open_features(self, node: int, width: int) -> np.ndarray:
        """Return a mask of the candidate split features for the given node number."""
        order = np.random.default_rng([*self.seed, node]).permutation(width)
        is_sampled = order < math.ceil(self.feature_share * width)
        return is_sampled if self.columns is None else is_sampled & self.columns


@dataclass(slots=True)
class Node:
    """A tree node. `total` holds its row count (real part) and target sum (imaginary part).

    The root's `number` is 1, and node n has children 2n and 2n+1.
    """

    number: int = 1
    total: complex = 0j
    feature: int = -1
    test: int | np.ndarray = 0
    gain: float = -1.0
    children: tuple["Node", ...] = ()

    @property
    def value(self) -> float:
        """The mean target of the node's rows."""
        return self.total.imag / max(self.total.real, 1)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def scale(self, factor: float) -> None:
        """Rescale the tree in place, as if its targets were multiplied by `factor`."""
        for node in self.walk():
            node.total = complex(node.total.real, node.total.imag * factor)
            if node.children:
                node.gain *= factor**2


def grow_trees(rows: BinnedRows, subset: int, plans: Sequence[TreePlan]) -> list[Node]:
    """Grow one tree per plan on a subset of the rows, sharing each pass across all trees.

    Nodes that contain the same rows, which is common without row sampling, share a histogram.
    """
    sampling_specs = [plan.draw() for plan in plans]
    roots = [Node() for _ in plans]
    nodes_per_pass = max(_PASS_SUMS // len(rows.bins.edges), 1)
    # Each pending node carries its larger sibling and their parent's histogram. LIFO order keeps
    # few parent histograms in memory, regardless of tree width.
    pending = [(tree_index, root, None, None) for tree_index, root in enumerate(roots)]
    while pending:
        batch = sorted(pending[-nodes_per_pass:], key=lambda x: x[0])
        pending = pending[:-nodes_per_pass]
        nodes_by_tree, index_by_key, histogram_indices = defaultdict(list), {}, []
        for tree_index, node, *_ in batch:
            dedup_key = sampling_specs[tree_index], _get_path_conditions(
                roots[tree_index], node.number
            )
            if dedup_key not in index_by_key:
                nodes_by_tree[tree_index].append(node)
            histogram_indices.append(
                index_by_key.setdefault(dedup_key, len(index_by_key))
            )
        requests = [
            (len(nodes), _build_route(roots[i], nodes), sampling_specs[i])
            for i, nodes in nodes_by_tree.items()
        ]
        histograms = rows.histograms(subset, requests)
        for (tree_index, node, sibling, parent_sums), histogram_index in zip(
            batch, histogram_indices
        ):
            plan, sums = plans[tree_index], histograms[histogram_index]
            for current, histogram in [
                (node, sums),
                *([(sibling, parent_sums - sums)] if sibling else []),
            ]:
                _split_node(current, histogram, rows.bins, plan)
                if current.children and current.number.bit_length() < plan.depth:
                    smaller, larger = sorted(
                        current.children, key=lambda child: child.total.real
                    )
                    if larger.total.real >= 2 * plan.min_leaf:
                        pending.append((tree_index, smaller, larger, histogram.copy()))
    return roots


def _split_node(node: Node, histogram: np.ndarray, bins: Bins, plan: TreePlan) -> None:
    """Apply the node's best split, if any reduces the error. Ties go to the first feature."""
    node.total = total = complex(histogram[-1])
    bin_sums = histogram[:-1]
    bin_features = bins.owners()
    order = np.arange(len(bins.edges))
    if bins.unordered.any():
        # The best categorical split is a prefix of the categories sorted by mean target.
        means = np.where(
            bin_sums.real > 0, bin_sums.imag / bin_sums.real.clip(1), np.inf
        )
        order = np.lexsort(
            (np.where(bins.unordered[bin_features], means, 0), bin_features)
        )
    left = bin_sums[order]
    left[bins.starts[1:] - 1] -= total
    left = left.cumsum()
    meets_min_leaf = np.minimum(left.real, total.real - left.real) >= max(
        plan.min_leaf, 1
    )
    candidates = np.flatnonzero(
        meets_min_leaf & plan.open_features(node.number, len(bins.usual))[bin_features]
    )
    if plan.slots is not None:
        candidates = candidates[plan.slots[candidates]]
    left, right = left[candidates], total - left[candidates]
    gains = (
        left.real * right.real * (left.imag / left.real - right.imag / right.real) ** 2
    )
    if not gains.any():
        return
    best = gains.argmax()
    node.feature, node.gain = int(bin_features[candidates[best]]), float(
        gains[best] / total.real**2
    )
    start, end = bins.starts[node.feature : node.feature + 2]
    node.test = int(candidates[best] - start)
    if bins.unordered[node.feature]:
        node.test = np.isin(np.arange(start, end), order[start : candidates[best] + 1])
    child_totals = enumerate((left[best], right[best]), 2 * node.number)
    node.children = tuple(
        Node(number, complex(child_total)) for number, child_total in child_totals
    )


def _get_path_conditions(root: Node, node_number: int) -> frozenset:
    """Return the (feature, test, side) conditions on the path from the root to the given node."""
    node, conditions = root, set()
    for side in map(int, f"{node_number:b}"[1:]):
        conditions.add((node.feature, np.asarray(node.test).tobytes(), side))
        node = node.children[side]
    return frozenset(conditions)


def _build_route(root: Node, destinations: Sequence[Node]) -> Route:
    """Build a route mapping rows to indices in `destinations`. Unmatched rows get the next index."""
    index_by_number = {node.number: index for index, node in enumerate(destinations)}
    ancestors = {
        number >> shift
        for number in index_by_number
        for shift in range(1, number.bit_length())
    }

    def build_subroute(node: Node) -> Route:
        if node.number in ancestors:
            return node.feature, node.test, *map(build_subroute, node.children)
        return index_by_number.get(node.number, len(destinations))

    return build_subroute(root)


def _build_boosting_step(tree: Node, weight: float) -> Step:
    leaves = [node for node in tree.walk() if not node.children]
    return _build_route(tree, leaves), weight * np.array(
        [leaf.value for leaf in leaves]
    )


def boost_trees(
    rows: BinnedRows,
    subset: int,
    make_plan: Callable[[int], TreePlan],
    weights: Sequence[float],
    side_by_side: int = 1,
) -> list[Node]:
    """Grow one tree per weight on the residuals of earlier rounds, using `make_plan(tree index)`."""
    trees, residuals, cached_rdds = [], rows, []
    try:
        for start in range(0, len(weights), side_by_side):
            if len(residuals.steps) >= _PENDING_TREES:
                blocks = residuals.blocks.map(
                    partial(after_steps, bins=residuals.bins, steps=residuals.steps)
                )
                blocks = blocks.mapPartitions(held_back)
                cached_rdds.append(blocks.persist(CACHE_STORAGE_LEVEL))
                if len(cached_rdds) % _PENDING_TREES == 0:
                    blocks.checkpoint()
                blocks.count()
                if residuals.blocks is not rows.blocks:
                    residuals.blocks.unpersist()
                residuals = replace(residuals, blocks=blocks, steps=())
            round_weights = weights[start : start + side_by_side]
            trees += grow_trees(
                residuals,
                subset,
                [make_plan(start + i) for i in range(len(round_weights))],
            )
            residuals = replace(
                residuals,
                steps=(
                    *residuals.steps,
                    *map(_build_boosting_step, trees[start:], round_weights),
                ),
            )
    finally:
        for blocks in cached_rdds[-2:]:
            blocks.unpersist()
    return trees
