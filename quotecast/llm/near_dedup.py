"""Near-duplicate detection using the chosen-path similarity join.

Implements the method of Christiani, Pagh and Sivertsen (2018). Each tree node samples a few
MinHash positions and splits its documents by their tokens at those positions. The average
branching factor is 1 / threshold, so a similar pair tends to share at least one path, while other
pairs separate quickly. Small nodes are compared exhaustively, and independent trees improve recall.

Candidate pairs are never materialized. Neighbouring documents are assigned to bounded *blocks*.
Comparing a node's members yields the block pairs (*cells*) in which a document may have a match.
Each cell then compares full shingle sets and returns only a spanning forest of its edges.

Branching cannot split a large group of duplicates, so oversized nodes (the *crowd*) are first
linked block by block. After that, a node counts as small if few of its members (*strays*) are
outside its largest group. Only those are compared with the rest, so the cost of a large group is
linear. Documents that share a group and a block (a *party*) are assigned to a cell by a single row.

Branching also fails to separate templated pages, which overlap but fall below the threshold. Nodes
that are still oversized at maximum depth are therefore pruned with exact prefix and positional
filters (Xiao, Wang, Lin and Yu, 2008), which bucket documents by their rarest shingles.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.components import connected_components
from quotecast.llm.corpus import (
    nest_input_columns,
    select_id_and_text,
    stored,
    unnest_input_columns,
)
from quotecast.llm.shingles import (
    NUM_MINHASHES,
    JaccardSimilarity,
    minhash_agreement_pmf,
)
from quotecast.llm.shipping import ship_library
from quotecast.operators.joins import left_join_one_to_one, join_dimensions
from quotecast.operators.reshaping import stack

# Target number of shingles per block. Each document counts as at least 1/400 of a block.
_BLOCK_SHINGLES = 400_000
_MIN_WEIGHT = 1_000
# One in this many members is replicated to a random block of its area to connect the blocks.
_VISITOR_INTERVAL = 16
_TILE_ROWS = 256
_MAX_TREES = 1_000
# Broadcasting 8 MB of ids is cheaper than shuffling the text of every document.
_MAX_BROADCAST_IDS = 1_000_000
_MEMBER_COLUMNS = "node", "doc_id", "group"
# Relax the exact filters by this much so rounding errors cannot drop a pair at the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the chosen-path trees.

    Node sizes are checked every `stride` levels. A node stops branching once it has at most
    `leaf_size` members outside its largest group, or after `strides` strides. `recall` is the
    worst-case probability of finding a pair exactly at the threshold, when it has to reach maximum
    depth. Nearly all pairs stop after one stride, where the defaults miss about one such pair in
    200,000, and far fewer at higher similarities.
    """

    recall: float = 0.995
    leaf_size: int = 128
    stride: int = 3
    strides: int = 3
    seed: int = 0

    def trees(self, threshold: float) -> int:
        """Return the number of independent trees needed to reach `recall`."""
        agreement = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        branches, p_extra_branch = divmod(1 / threshold, 1)
        p_collision = np.ones_like(agreement)
        for _ in range(self.stride * self.strides):
            p_miss = 1 - agreement * p_collision
            p_collision = 1 - p_miss**branches * (
                1 - p_extra_branch + p_extra_branch * p_miss
            )
        pmf = minhash_agreement_pmf(threshold)
        for num_trees in range(1, _MAX_TREES):
            if pmf @ (1 - p_collision) ** num_trees <= 1 - self.recall:
                return num_trees
        raise ValueError(f"a recall of {self.recall} takes over {_MAX_TREES} trees")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: ForestConfig = ForestConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle produces
    one shingle; a null or blank text produces none and never matches.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the minimum id in its
    connected component) and `kept` (whether it has that id). Rows with the same id are
    deduplicated, keeping the text with the lowest hash. A text with a null id never matches: it has
    a null component and is kept. Long texts are not truncated, and the threshold is inclusive.
    Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingles need a word, and the threshold must lie in (0, 1]")
    ship_library(docs.sparkSession)
    similarity = JaccardSimilarity(shingle_words, threshold, forest.seed)
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "variant", F.xxhash64("text")
    )
    signatures = texts.mapInArrow(
        similarity.signatures,
        "doc_id bigint, variant bigint, n_shingles bigint, tokens array<int>, sketch binary",
    )
    signatures = stored(_deduplicate_by_id(signatures))
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    components = _SimilarityJoin(
        texts, valid_signatures, similarity, forest
    ).components()

    labelled = left_join_one_to_one(
        signatures.select("doc_id", "n_shingles"), components, on="doc_id"
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.isnull("component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **settings
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, preserving all columns.

    Rows with the same id are kept or dropped together. Rows with a null id are always kept.
    """
    clusters = find_near_duplicates(docs, id_col=id_col, **settings)
    duplicate_ids = stored(clusters.filter("NOT kept").select("doc_id"))
    rows = nest_input_columns(docs, doc_id=F.col(id_col).cast("bigint"))
    deduplicated = _filter_by_id(
        rows.dropna(subset="doc_id"), duplicate_ids, "left_anti"
    )
    return unnest_input_columns(deduplicated.unionByName(rows.filter("doc_id IS NULL")))


@dataclass(frozen=True)
class _SimilarityJoin:
    """A single run of the similarity join. A *member* is a (`node`, `doc_id`, `group`) row."""

    texts: DataFrame
    signed: DataFrame
    similarity: JaccardSimilarity
    forest: ForestConfig

    def components(self) -> DataFrame:
        """Return (`doc_id`, `component_id`) for documents connected to one with a smaller id."""
        tree_ids = F.sequence(
            F.lit(1), F.lit(self.forest.trees(self.similarity.threshold))
        )
        roots = F.transform(
            tree_ids, lambda tree_id: F.xxhash64(F.lit(self.forest.seed), tree_id)
        )
        root_docs = self.signed.withColumns({"nodes": roots, "group": F.col("doc_id")})
        members = _filter_multi_group_nodes(self._descend(root_docs), grouped=False)

        is_oversized = F.col("strays") > self.forest.leaf_size
        oversized = members.filter(is_oversized)
        if oversized.isEmpty():
            return connected_components(self._confirm(self._leaf_cells(members)))

        groups = connected_components(self._confirm(self._crowd_cells(oversized)))
        leaves = [_reassign_groups(members.filter(~is_oversized), groups)]
        members = _filter_multi_group_nodes(
            _reassign_groups(oversized, groups).select(*_MEMBER_COLUMNS)
        )
        for _ in range(1, self.forest.strides):
            oversized = members.filter(is_oversized)
            if oversized.isEmpty():
                break
            leaves.append(members.filter(~is_oversized))
            paths = oversized.groupBy("doc_id", "group").agg(
                F.collect_list("node").alias("nodes")
            )
            members = _filter_multi_group_nodes(
                self._descend(paths.join(self.signed, "doc_id"))
            )
        oversized = members.filter(is_oversized)
        leaves.append(members.filter(~is_oversized))
        if not oversized.isEmpty():
            groups, pruned_leaves = self._prune(oversized, groups)
            leaves += pruned_leaves
        edges = self._confirm(self._leaf_cells(stack(leaves)))
        return connected_components(edges.union(groups))

    def _prune(
        self, crowd: DataFrame, groups: DataFrame
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the groups after pruning, and leaves that cover every similar pair in `crowd`.

        Members of an oversized shingle node are first compared with its `lead`. Only documents
        whose shingle nodes are still oversized after that fall back to their original tree node.
        """
        is_oversized = F.col("strays") > self.forest.leaf_size
        prefix_members = _filter_multi_group_nodes(self._rare_nodes(crowd))
        if prefix_members.filter(is_oversized).isEmpty():
            return groups, [prefix_members.drop("lead")]
        cells = self._crowd_cells(
            prefix_members.filter(is_oversized).withColumn("hub", F.col("lead"))
        )
        groups = connected_components(self._confirm(cells).union(groups))
        prefix_members = _filter_multi_group_nodes(
            _reassign_groups(prefix_members, groups).select(*_MEMBER_COLUMNS)
        )
        fallback = crowd.join(
            prefix_members.filter(is_oversized).select("doc_id"), "doc_id", "left_semi"
        )
        fallback = _filter_multi_group_nodes(
            _reassign_groups(fallback, groups).select(*_MEMBER_COLUMNS)
        )
        return groups, [prefix_members.filter(~is_oversized), fallback]

    def _rare_nodes(self, crowd: DataFrame) -> DataFrame:
        """Return members keyed by prefix shingle, with each node's smallest document as `lead`.

        Shingles are ordered by document frequency within `crowd`. The overlap of two documents
        cannot exceed the number of shingles either has from their rarest common shingle onward
        (`rest`). A document therefore joins a shingle's node only if `rest` meets the minimum
        overlap with the lead. The lead must meet it for a document of its own size.
        """
        doc_groups = stored(crowd.select("doc_id", "group").distinct())
        schema = "doc_id bigint, n_shingles bigint, node bigint"
        shingles = stored(
            self._texts_of(doc_groups).mapInArrow(self.similarity.listed, schema)
        )
        counts = stored(shingles.groupBy("node").count().filter("count > 1"))
        shared = join_dimensions(
            shingles, counts, on="node", how="inner", row_id="doc_id", key_counts=counts
        )

        threshold = self.similarity.threshold - _TOLERANCE
        size = F.col("n_shingles")
        max_overlap = F.col("rest")
        frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "node")
        ranked = shared.withColumn("rest", F.row_number().over(frequency_window))
        prefixes = stored(ranked.filter(max_overlap >= threshold * size).drop("count"))

        def meets_min_overlap(other_size: Column) -> Column:
            return max_overlap >= (size + other_size) * threshold / (1 + threshold)

        smallest_doc = F.min(F.struct("n_shingles", "doc_id")).alias("lead")
        leads = stored(
            prefixes.filter(meets_min_overlap(size)).groupBy("node").agg(smallest_doc)
        )
        with_lead = join_dimensions(
            prefixes, leads, on="node", how="inner", row_id="doc_id"
        )
        candidates = with_lead.filter(meets_min_overlap(F.col("lead.n_shingles"))).join(
            doc_groups, "doc_id"
        )
        return stored(
            candidates.select(*_MEMBER_COLUMNS, F.col("lead.doc_id").alias("lead"))
        )

    def _descend(self, docs: DataFrame) -> DataFrame:
        """Return the members one stride below each document's `nodes`.

        A node's hash determines how many MinHash positions it samples, and which ones.
        """

        def expand_node(node: Column) -> Column:
            def hash_child(branch: Column) -> Column:
                position = F.pmod(F.xxhash64(node, branch), F.lit(NUM_MINHASHES)).cast(
                    "int"
                )
                return F.xxhash64(node, branch, F.get("tokens", position))

            uniform_sample = F.pmod(node, F.lit(2**20)) / 2**20
            num_branches = F.floor(uniform_sample + 1 / self.similarity.threshold).cast(
                "int"
            )
            return F.transform(F.sequence(F.lit(1), num_branches), hash_child)

        nodes = F.col("nodes")
        for _ in range(self.forest.stride):
            nodes = F.flatten(F.transform(nodes, expand_node))
        return docs.withColumn("node", F.explode(nodes)).select(*_MEMBER_COLUMNS)

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Group documents by `home`, the minimum id they share a node with, and split into blocks.

        Already linked documents get a separate blocking key (`area`). If unlinked documents were
        mixed in with them, every pair of blocks in a large group would have to be compared.
        """
        blocking_key = F.xxhash64(
            F.min("hub"), F.max(F.col("group") != F.col("doc_id"))
        )
        keyed_docs = members.groupBy("doc_id").agg(
            F.min("hub").alias("home"),
            F.min("group").alias("group"),
            blocking_key.alias("area"),
        )
        keyed_docs = stored(keyed_docs.join(self.signed.drop("tokens"), "doc_id"))
        weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT)))
        block_counts = keyed_docs.groupBy("area").agg(
            F.ceil(weight / _BLOCK_SHINGLES).alias("parts")
        )
        with_counts = join_dimensions(
            keyed_docs, stored(block_counts), on="area", row_id="doc_id"
        )
        return with_counts.withColumn(
            "block", F.xxhash64("area", F.pmod(F.xxhash64("doc_id"), "parts"))
        )

    def _crowd_cells(self, crowd: DataFrame) -> DataFrame:
        """Build one cell per block of `crowd`, adding its `home` and a few replicated documents."""
        blocks = self._blocks(crowd)
        row_hash = F.xxhash64("block", "doc_id")
        replicas = blocks.filter(
            F.pmod(F.xxhash64(row_hash), F.lit(_VISITOR_INTERVAL)) == 0
        )
        return (
            blocks.selectExpr("block AS cell", "doc_id")
            .union(blocks.select("block", "home"))
            .union(
                replicas.select(F.xxhash64("area", F.pmod(row_hash, "parts")), "doc_id")
            )
            .distinct()
        )

    def _leaf_cells(self, members: DataFrame) -> DataFrame:
        """Find candidate cells by comparing each `stray` member's sketch with the rest of its leaf.

        In a large leaf, `stray` and main-group members are hashed into separate buckets. Each
        `stray` bucket is paired with every bucket in a separate tile, so task size does not grow
        with the leaf. A `party` is never larger than a block and stays in one bucket, so it is
        compared with each `stray` member once per leaf.
        """
        blocks = self._blocks(members).withColumn("party", F.xxhash64("block", "group"))
        sketches = stored(
            blocks.select("doc_id", "block", "party", "n_shingles", "sketch")
        )
        stray_buckets = F.ceil(F.col("strays") / _TILE_ROWS)
        main_buckets = F.ceil((F.col("size") - F.col("strays")) / _TILE_ROWS)
        bucket_hash = F.xxhash64("node", "party")
        is_stray = F.col("stray")
        bucket = F.when(is_stray, F.pmod(bucket_hash, stray_buckets))
        bucket = bucket.otherwise(stray_buckets + F.pmod(bucket_hash, main_buckets))
        fits_one_tile = F.col("size") <= 2 * _TILE_ROWS
        num_tiles = (
            F.when(fits_one_tile, 1)
            .when(is_stray, stray_buckets + main_buckets)
            .otherwise(stray_buckets)
        )
        tile_id = F.xxhash64(
            "node", F.least(bucket, "partner"), F.greatest(bucket, "partner")
        )
        tiles = (
            members.join(sketches, "doc_id")
            .withColumn(
                "partner", F.explode(F.sequence(F.lit(0).cast("bigint"), num_tiles - 1))
            )
            .withColumn("tile", F.when(fits_one_tile, F.col("node")).otherwise(tile_id))
            .select("tile", "stray", "group", "block", "party", "n_shingles", "sketch")
        )
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
            "tile", is_stray.desc(), "block"
        )
        candidates = sorted_tiles.mapInArrow(
            self.similarity.screen, "cell bigint, party bigint"
        )
        return candidates.distinct().join(sketches, "party").select("cell", "doc_id")

    def _confirm(self, cells: DataFrame) -> DataFrame:
        """Return edges verified on full shingle sets, given distinct (`cell`, `doc_id`) rows."""
        cells = stored(cells)
        cell_texts = self._texts_of(cells).join(cells, "doc_id").repartition("cell")
        sorted_texts = cell_texts.sortWithinPartitions("cell", "doc_id")
        return sorted_texts.mapInArrow(
            self.similarity.links, "doc_id bigint, partner bigint"
        )

    def _texts_of(self, rows: DataFrame) -> DataFrame:
        """Return one text per document id in the materialized `rows`."""
        return _deduplicate_by_id(
            _filter_by_id(self.texts, rows.select("doc_id"), "left_semi")
        )


def _filter_multi_group_nodes(members: DataFrame, *, grouped: bool = True) -> DataFrame:
    """Keep members of nodes that contain multiple groups, and add per-node statistics.

    If `grouped` is False, each member is treated as a singleton group, which skips an aggregation.
    """
    singletons = members.withColumn("count", F.lit(1))
    group_counts = members.groupBy("node", "group").count() if grouped else singletons
    node_stats = group_counts.groupBy("node").agg(
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("strays"),
        F.min("group").alias("hub"),
        F.max_by("group", "count").alias("main"),
    )
    node_stats = stored(node_stats.filter("size > 1"))
    with_stats = join_dimensions(
        members,
        node_stats.filter("strays > 0"),
        on="node",
        how="inner",
        row_id="doc_id",
        key_counts=node_stats.select("node", "size"),
    )
    return stored(
        with_stats.withColumn("stray", F.expr("`group` != main")).drop("main")
    )


def _reassign_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = left_join_one_to_one(members, groups, on="doc_id")
    return labelled.withColumn("group", F.coalesce("component_id", "doc_id")).drop(
        "component_id"
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the row with the lowest `variant` per id, and one row per variant for null ids."""
    values = F.struct(*rows.drop("doc_id", "variant").columns)
    grouped_docs = rows.groupBy("doc_id", F.when(F.isnull("doc_id"), F.col("variant")))
    return grouped_docs.agg(F.min_by(values, "variant").alias("row")).select(
        "doc_id", "row.*"
    )


def _filter_by_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join wide rows to materialized ids, broadcast if small to avoid a shuffle."""
    return rows.join(
        F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids, "doc_id", how
    )
