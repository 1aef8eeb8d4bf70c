"""Lossless exclusive feature bundling (EFB) for wide sparse matrices (Ke et al., 2017).

Features that are never nonzero in the same row can share a *bundle*: a row then stores only the
*code* and value of its one nonzero feature in that bundle. Bundles are found by colouring the
conflict graph, whose edges connect co-occurring features. Spark computes the edges from the rows'
distinct sparsity patterns, and features are coloured greedily in batches, so the full graph is
never collected to the driver.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotecast import sizing
from quotecast.concurrency import run_concurrently
from quotecast.operators.joins import DimensionRole, join_dimension_roles
from quotecast.operators.matrix import (
    FEATURES_COL,
    get_feature_names_table,
    get_num_features,
    explode_nonzero_cells,
    build_sparse_vector,
    store_matrix,
    get_vector_arrays,
)
from quotecast.python_steps import with_computed_columns
from quotecast.workspace import materialize, create_small_df

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUNDLED_COL = "bundled"

# Number of features coloured per batch. Only conflict edges within the batch are collected.
_BATCH_FEATURES = 2048
# Up to this width the bundle assignments are inlined in the plan, so packing needs no shuffle.
_INLINE_FEATURES = 50_000

_ASSIGNMENT_DDL = "position int, n_rows bigint, bundle int, code int"
_BUNDLED_DDL = f"{BUNDLED_COL} array<struct<bundle int, code int, value double>>"
_VECTOR_DDL = "_positions array<int>, _values array<double>"
_BUNDLE_CODE_EXPR = "shiftleft(bigint(bundle), 32) + code"


@dataclass(frozen=True)
class FeatureBundles:
    """Bundle assignments for a matrix with `width` features.

    `table` has the `position`, `feature`, `n_rows`, `bundle` (0-based) and `code` (1-based) of every
    feature with a nonzero value. `sizes` holds the number of features per bundle, and `graded`
    lists the multi-feature bundles that contain a non-binary feature.
    """

    table: DataFrame
    width: int
    sizes: Sequence[int]
    graded: Sequence[int]

    def pack(self, matrix: DataFrame, key: str = "id") -> DataFrame:
        """Replace `features` with `bundled`: (`bundle`, `code`, `value`) for each bundle in use.

        Features that were 0 in every row during fitting have no assignment and are dropped.
        """
        lookup_df = self.table.selectExpr("position", _BUNDLE_CODE_EXPR)
        if self.width > _INLINE_FEATURES:
            roles = [DimensionRole("place", "position", lookup_df)]
            cells_df = join_dimension_roles(
                explode_nonzero_cells(matrix, [key]), roles, how="inner", row_id=key
            )
            entries = F.sort_array(
                F.collect_list(_build_bundle_entry(F.col("place"), F.col("value")))
            )
            packed_df = matrix.join(
                cells_df.groupBy(key).agg(entries.alias(BUNDLED_COL)), key, "left"
            )
            return packed_df.withColumn(
                BUNDLED_COL, F.coalesce(BUNDLED_COL, F.array())
            ).drop(FEATURES_COL)

        positions, bundle_codes = (
            column.to_numpy() for column in lookup_df.toArrow().columns
        )
        by_position = np.zeros(self.width, np.int64)
        by_position[positions] = bundle_codes
        pack_fn = partial(_bundle_batch, by_position)
        schema = StructType.fromDDL(_BUNDLED_DDL)
        return with_computed_columns(
            matrix,
            get_vector_arrays(matrix),
            pack_fn,
            schema,
            [FEATURES_COL, BUNDLED_COL],
        )

    def as_matrix(self, packed_df: DataFrame) -> DataFrame:
        """Convert packed rows to a stored matrix, with codes marked as categorical for tree models.

        A single-feature bundle is encoded as that feature's value. Other bundles are encoded as
        their code, and those in `graded` add the value as a second feature. If an unseen row has
        two features in the same bundle, the one with the lower code is used.
        """
        n_bundles = len(self.sizes)
        value_positions = np.zeros(n_bundles, int)
        value_positions[list(self.graded)] = n_bundles + np.arange(len(self.graded))
        encode_fn = partial(_encode_batch, np.array(self.sizes), value_positions)
        schema = StructType.fromDDL(_VECTOR_DDL)
        encoded_df = with_computed_columns(
            packed_df, [F.col(BUNDLED_COL)], encode_fn, schema, [BUNDLED_COL]
        )
        vector = build_sparse_vector(
            *map(F.col, schema.names),
            [
                *(f"bundle_{i}" for i in range(n_bundles)),
                *(f"value_{i}" for i in self.graded),
            ],
            {bundle: size + 1 for bundle, size in enumerate(self.sizes) if size > 1},
        )
        return store_matrix(
            encoded_df.select(*packed_df.drop(BUNDLED_COL).columns, vector)
        )


def _bundle_batch(
    by_position: np.ndarray, positions: pa.Array, values: pa.Array
) -> list[pa.Array]:
    """Convert a batch of sparse vectors to sorted bundle entries.

    `by_position` maps each feature position to its packed bundle and code, or 0 if unassigned.
    """
    rows = values.value_parent_indices().to_numpy()
    cells = values.flatten().to_numpy()
    bundle_codes = by_position[positions.flatten().to_numpy()]
    valid_idx = np.flatnonzero((cells != 0) & (bundle_codes != 0))
    # Sort by row, then bundle code: complex numbers sort by their real part first.
    valid_idx = valid_idx[
        np.argsort(rows[valid_idx] + 1j * bundle_codes[valid_idx], kind="stable")
    ]
    bundles, codes = (
        part.astype(np.int32) for part in np.divmod(bundle_codes[valid_idx], 2**32)
    )
    entries = pa.StructArray.from_arrays(
        [bundles, codes, cells[valid_idx]], ["bundle", "code", "value"]
    )
    return [_group_by_row(entries, rows[valid_idx], values)]


def _encode_batch(
    sizes: np.ndarray, second: np.ndarray, entries: pa.Array
) -> list[pa.Array]:
    """Convert a batch of bundle entries to sparse vector positions and values.

    `second` maps each bundle to the position of its extra value feature, or 0 if it has none.
    """
    rows = entries.value_parent_indices().to_numpy()
    bundles, codes, cells = (part.to_numpy() for part in entries.flatten().flatten())
    first_idx = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(bundles, prepend=-1))
    value_idx = first_idx[second[bundles[first_idx]] > 0]
    rows = np.concatenate([rows[first_idx], rows[value_idx]])
    positions = np.concatenate([bundles[first_idx], second[bundles[value_idx]]]).astype(
        np.int32
    )
    values = np.concatenate(
        [np.where(sizes[bundles] > 1, codes, cells)[first_idx], cells[value_idx]]
    )
    order = rows.argsort(kind="stable")
    return [
        _group_by_row(pa.array(part[order]), rows[order], entries)
        for part in (positions, values)
    ]


def _group_by_row(items: pa.Array, rows: np.ndarray, like: pa.Array) -> pa.ListArray:
    """Group items by their sorted row indices `rows` into one list for each row of `like`."""
    offsets = rows.searchsorted(np.arange(len(like) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items, mask=like.is_null())


def unbundle(
    packed_df: DataFrame, assignments_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Return (`key`, `feature`, `value`) for each nonzero cell, given a `FeatureBundles.table`."""
    feature_role = DimensionRole(
        "feature",
        _BUNDLE_CODE_EXPR,
        assignments_df.selectExpr(_BUNDLE_CODE_EXPR, "feature"),
    )
    cells_df = join_dimension_roles(
        packed_df.select(key, F.inline(BUNDLED_COL)), [feature_role], row_id=key
    )
    return cells_df.select(key, "feature", "value")


def fit_bundles(matrix: DataFrame, max_size: int = 254) -> FeatureBundles:
    """Group a matrix's mutually exclusive features into bundles, allowing no conflicts.

    Within a batch, features are assigned in descending order of frequency, each to the first bundle
    with no conflicting feature and fewer than `max_size` features. The result depends only on the
    rows' features. Tree models need `bins` greater than `max_size`.
    """
    spark = matrix.sparkSession
    width = get_num_features(matrix)
    agg_exprs = F.count("*").alias("n_rows"), F.max(F.col("value") != 1).alias(
        "is_graded"
    )
    stats_df, conflicts_df = run_concurrently(
        spark,
        lambda: materialize(
            explode_nonzero_cells(matrix).groupBy("position").agg(*agg_exprs)
        ),
        lambda: materialize(_find_conflicts(matrix)),
    )
    colouring = _GraphColouring(max_size)
    assignments_df = create_small_df(spark, [], _ASSIGNMENT_DDL)
    for start in range(0, width, _BATCH_FEATURES):
        in_batch = F.col("position").between(start, start + _BATCH_FEATURES - 1)
        previous_df = assignments_df.selectExpr("position AS rival", "bundle")
        neighbours = (
            conflicts_df.filter(in_batch)
            .join(previous_df, "rival", "left")
            .groupBy("position")
        )
        neighbours = neighbours.agg(
            F.collect_set("bundle").alias("taken"),
            F.collect_list(F.when(F.col("rival") >= start, F.col("rival"))).alias(
                "rivals"
            ),
        )
        batch = stats_df.filter(in_batch).join(neighbours, "position", "left").collect()
        assignments_df = materialize(
            assignments_df.union(
                create_small_df(spark, colouring.place(batch), _ASSIGNMENT_DDL)
            )
        )

    table = materialize(
        get_feature_names_table(matrix).join(assignments_df, "position")
    )
    non_binary = sorted(
        bundle for bundle in colouring.graded if colouring.sizes[bundle] > 1
    )
    return FeatureBundles(table, width, colouring.sizes, non_binary)


def _find_conflicts(matrix: DataFrame) -> DataFrame:
    """Return distinct (`position`, `rival`) pairs of co-occurring features, `rival` < `position`.

    Pairs are generated within each row, which has few nonzero features, and deduplicated map-side
    before the shuffle.
    """
    positions, values = get_vector_arrays(matrix)
    pattern = F.filter(positions, lambda _, i: F.get(values, i) != 0)
    patterns_df = matrix.select(pattern.alias("pattern")).distinct()
    exploded_df = sizing.spread(patterns_df, "pattern").selectExpr(
        "pattern", "posexplode(pattern)"
    )
    pairs_df = exploded_df.selectExpr(
        "col AS position", "explode(slice(pattern, 1, pos)) AS rival"
    )
    return pairs_df.distinct()


class _GraphColouring:
    """Incremental greedy colouring of the conflict graph. Sets of bundles are integer bitmasks."""

    def __init__(self, max_size: int):
        self.max_size = max_size
        self.sizes: list[int] = []
        self.graded: set[int] = set()
        self.full = 0

    def place(self, batch: Sequence[Row]) -> Iterator[tuple[int, int, int, int]]:
        """Assign each feature in a batch to a bundle; yield (position, row count, bundle, code)."""
        adjacency, conflict_masks = defaultdict(list), {}
        for feature in batch:
            conflict_masks[feature.position] = sum(
                1 << bundle for bundle in feature.taken or ()
            )
            for neighbour in feature.rivals or ():
                adjacency[feature.position].append(neighbour)
                adjacency[neighbour].append(feature.position)

        for feature in sorted(batch, key=lambda row: (-row.n_rows, row.position)):
            unavailable = conflict_masks[feature.position] | self.full
            bundle = (~unavailable & (unavailable + 1)).bit_length() - 1
            if bundle == len(self.sizes):
                self.sizes.append(0)
            self.sizes[bundle] += 1
            self.full |= (self.sizes[bundle] >= self.max_size) << bundle
            if feature.is_graded:
                self.graded.add(bundle)
            for neighbour in adjacency[feature.position]:
                conflict_masks[neighbour] |= 1 << bundle
            yield feature.position, feature.n_rows, bundle, self.sizes[bundle]


def _build_bundle_entry(place: Column, value: Column) -> Column:
    bundle = F.shiftright(place, 32).cast("int")
    code = (place % 2**32).cast("int")
    return F.struct(bundle.alias("bundle"), code.alias("code"), value.alias("value"))
