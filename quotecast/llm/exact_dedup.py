"""Exact deduplication using an updatable index of text digests.

The index is partitioned by digest into buckets of bounded size. Each bucket has a cuckoo filter and
one entry per distinct text. A filter miss means the text is new and needs no lookup; a hit is
verified against the bucket's contents. A filter that overflows is rebuilt at twice the size from
the bucket's stored keys. Small updates write only the affected buckets, as a new layer.

To deduplicate a single table, its texts are hashed once and the digests indexed. Only texts with
duplicate digests are then fetched and verified, so unique texts are never stored in a bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.llm import digest_buckets
from quotecast.llm.corpus import (
    nest_input_columns,
    select_id_and_text,
    stored,
    text_or_empty,
    unnest_input_columns,
)
from quotecast.llm.digest_buckets import (
    DELETE,
    ENTRY,
    ENTRY_BYTES,
    FILTER,
    INSERT,
    ROW_DDL,
)
from quotecast.llm.shipping import ship_library
from quotecast.operators.joins import join_dimensions
from quotecast.sources.commits import CommitLog
from quotecast.workspace import create_small_df

_BUCKET_BYTES = 1 << 20
_TASK_BYTES = 64 << 20
_BUCKETS_PER_TASK = 8
_MAX_LAYERS = 8
# Broadcasting 8 MB of IDs or bucket numbers is cheaper than shuffling all the texts.
_BROADCAST_KEYS = 1_000_000

# Matches runs of ASCII whitespace, except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each row's `doc_id`, its normalised text as `content`, and that text's `digest`."""
    content = normalise_whitespace(F.col("text")).cast("binary").alias("content")
    normalised_df = select_id_and_text(docs, id_col, text_col).select("doc_id", content)
    return normalised_df.withColumn("digest", _digest(F.col("content")))


@dataclass(frozen=True)
class DigestIndex:
    """An index of distinct normalised texts, each with its minimum ID and occurrence count.

    `insert` and `delete` write to the shared directory without modifying this index, so a failed
    update is safe to retry. With `keep_text`, matches are verified byte for byte. Otherwise they
    are verified by SHA-256, and no text is shuffled or stored.

    Each of `layers` overrides some buckets of earlier layers. `saved` holds the paths of the
    leading layers that were loaded from a saved index.
    """

    spark: SparkSession
    layers: Sequence[DataFrame] = ()
    saved: Sequence[str] = ()
    buckets: int = 1
    keep_text: bool = True

    @classmethod
    def empty(cls, spark: SparkSession, *, keep_text: bool = True) -> "DigestIndex":
        """Return an empty index."""
        return cls(spark, keep_text=keep_text)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DigestIndex":
        """Load the latest committed index from `folder`."""
        commit = CommitLog(spark, folder).latest()
        if commit is None:
            raise FileNotFoundError(f"no index is saved at {folder}")
        paths = [f"{folder}/{version}" for version in commit.pop("layers")]
        return cls(
            spark,
            [spark.read.schema(ROW_DDL).parquet(path) for path in paths],
            paths,
            **commit,
        )

    def save(self, folder: str) -> None:
        """Commit this index as the latest in `folder`, reusing layers that were loaded from it."""
        log = CommitLog(self.spark, folder)
        prefix = f"{folder}/"
        versions = [
            path.removeprefix(prefix) for path in self.saved if path.startswith(prefix)
        ]
        for layer in self.layers[len(versions) :]:
            versions.append(log.new_version())
            layer.write.parquet(prefix + versions[-1])
        log.publish(
            {"layers": versions, "buckets": self.buckets, "keep_text": self.keep_text}
        )

    @property
    def rows(self) -> DataFrame:
        """Each bucket's filter and entries, from the latest layer containing that bucket."""
        merged_df, *newer_layers = self.layers or [
            create_small_df(self.spark, [], ROW_DDL)
        ]
        for layer in newer_layers:
            replaced_df = F.broadcast(
                layer.filter(F.col("kind") == FILTER).select("bucket")
            )
            merged_df = merged_df.join(replaced_df, "bucket", "left_anti").unionByName(
                layer
            )
        return merged_df

    @property
    def entries(self) -> DataFrame:
        """One row per currently indexed text: its SHA-256 `digest`, `keep_id` and `copies`."""
        return self.rows.filter(F.col("kind") == ENTRY).select(
            "digest", "keep_id", "copies"
        )

    def insert(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> "DigestIndex":
        """Upsert the texts in `docs`, counting each row as one more occurrence."""
        return self._updated(_keyed(docs, id_col, text_col), INSERT)

    def delete(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> "DigestIndex":
        """Delete all occurrences of the texts in `docs`, ignoring texts not in the index."""
        return self._updated(_keyed(docs, id_col, text_col), DELETE)

    def verdicts(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

        A row whose text is not in the index is kept, with a `group_size` of 0.
        """
        return _resolve_duplicates(
            stored(_keyed(docs, id_col, text_col).drop("content")), self.entries, 0
        )

    def _updated(self, keyed_df: DataFrame, kind: int) -> "DigestIndex":
        ship_library(self.spark)
        content = F.col("content") if self.keep_text else F.lit(b"").alias("content")
        combined_df = keyed_df.select("digest", content, "doc_id").mapInArrow(
            digest_buckets.combine,
            "digest binary, content binary, keep_id bigint, copies bigint",
        )
        changes_df = stored(combined_df)
        existing_df = self.rows
        sizes_df = changes_df.select(F.length("content") + ENTRY_BYTES).toDF("copies")
        sizes_df = sizes_df.union(
            existing_df.filter(F.col("kind") == FILTER).select("copies")
        )
        total_bytes = sizes_df.agg(F.sum("copies")).first()[0] or 0

        num_partitions = sizing.get_shuffle_partitions(self.spark)
        target_buckets = max(
            ceil(total_bytes / _BUCKET_BYTES), _BUCKETS_PER_TASK * num_partitions
        )
        # Rehash into more buckets only once the current ones would be twice the target size.
        num_buckets = (
            target_buckets if target_buckets >= 2 * self.buckets else self.buckets
        )
        bucket = F.pmod(F.xxhash64("digest"), F.lit(num_buckets))
        changes_df = changes_df.withColumns({"bucket": bucket, "kind": F.lit(kind)})
        affected_df = changes_df.select("bucket").distinct()

        index = replace(self, layers=(), saved=(), buckets=num_buckets)
        max_affected = num_buckets // 2
        if num_buckets != self.buckets:
            existing_df = existing_df.filter(F.col("kind") == ENTRY)
            existing_df = existing_df.withColumns(
                {"bucket": bucket, "kind": F.lit(INSERT)}
            )
        elif len(self.layers) < _MAX_LAYERS and affected_df.count() <= min(
            max_affected, _BROADCAST_KEYS
        ):
            index = self
            existing_df = existing_df.join(
                F.broadcast(affected_df), "bucket", "left_semi"
            )
        num_partitions = max(num_partitions, ceil(total_bytes / _TASK_BYTES))
        partitioned_df = existing_df.unionByName(changes_df).repartition(
            num_partitions, "bucket"
        )
        sorted_df = partitioned_df.sortWithinPartitions("bucket", "kind")
        layer = stored(sorted_df.mapInArrow(digest_buckets.update_buckets, ROW_DDL))
        return replace(index, layers=[*index.layers, layer])


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep_text: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Identify the document to keep for each row's text, in the `DigestIndex.verdicts` schema.

    Texts are compared in full after whitespace normalisation, with null treated as empty. The
    smallest ID is kept; a null ID is kept only if every ID in the group is null. Repeated rows
    count as duplicates and all get the same result. Other columns are ignored, and empty input
    returns no rows.
    """
    digests_df = stored(_keyed(docs, id_col, text_col).drop("content"))
    entries_df, ids = _index_digests(digests_df)
    if keep_text:
        texts_df = select_id_and_text(docs, id_col, text_col).withColumn(
            "id_hash", F.xxhash64("doc_id")
        )
        candidates_df = texts_df.join(
            F.broadcast(ids) if _can_broadcast(ids) else ids, "id_hash", "left_semi"
        )
        entries_df = DigestIndex.empty(docs.sparkSession).insert(candidates_df).entries
    return _resolve_duplicates(digests_df, entries_df, 1)


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep_text: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one full row per distinct text, as selected by `find_exact_duplicates`.

    Unique rows are shuffled only if there are too many duplicate IDs to broadcast, and then once.
    """
    entries_df, ids = _index_digests(
        stored(_keyed(docs, id_col, text_col).drop("content"))
    )
    doc_id = F.col(id_col).cast("bigint")
    candidate_ids_df = ids.withColumn("suspect", F.lit(True))
    df = nest_input_columns(docs, id_hash=F.xxhash64(doc_id))
    if _can_broadcast(ids):
        df = df.join(F.broadcast(candidate_ids_df), "id_hash", "left")
    else:
        df = stored(df.join(candidate_ids_df, "id_hash", "left"))
    candidates_df = unnest_input_columns(df.filter("suspect"))
    unique_df = unnest_input_columns(df.filter("suspect IS NULL"))
    if keep_text:
        index = DigestIndex.empty(docs.sparkSession)
        entries_df = index.insert(
            candidates_df, id_col=id_col, text_col=text_col
        ).entries

    def build_join_key(row_id: Column, digest: Column) -> Column:
        return F.concat(digest, F.concat_ws("", row_id).cast("binary")).alias("key")

    keep_keys_df = entries_df.select(build_join_key(F.col("keep_id"), F.col("digest")))
    keyed_df = nest_input_columns(
        candidates_df,
        key=build_join_key(
            doc_id, _digest(normalise_whitespace(text_or_empty(text_col)))
        ),
    )
    return unique_df.union(
        unnest_input_columns(
            keyed_df.join(keep_keys_df, "key", "left_semi").dropDuplicates(["key"])
        )
    )


def _index_digests(digests_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index materialized digests. Return the entries and the `id_hash` of rows with duplicates."""
    entries_df = (
        DigestIndex(digests_df.sparkSession, keep_text=False)
        ._updated(digests_df, INSERT)
        .entries
    )
    counts_df = entries_df.filter("copies > 1").select("digest", "copies")
    duplicates_df = join_dimensions(
        digests_df,
        counts_df,
        on="digest",
        how="left_semi",
        row_id="doc_id",
        key_counts=counts_df,
    )
    return entries_df, stored(
        duplicates_df.select(F.xxhash64("doc_id").alias("id_hash")).distinct()
    )


def _can_broadcast(ids: DataFrame) -> bool:
    return ids.count() <= _BROADCAST_KEYS


def _resolve_duplicates(
    digests_df: DataFrame, entries_df: DataFrame, default_group_size: int
) -> DataFrame:
    counts_df = entries_df.select("digest", "copies")
    joined_df = join_dimensions(
        digests_df, entries_df, on="digest", row_id="doc_id", key_counts=counts_df
    )
    keep_id = F.nvl2("copies", "keep_id", "doc_id")
    return joined_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(default_group_size)).alias("group_size"),
        F.equal_null("doc_id", keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
