"""Substring deduplication across a corpus using seed-and-extend matching.

1. Each word window selects its minimum-hash k-gram as its *anchor* (winnowing; Schleimer,
   Wilkerson and Aiken, 2003). Identical windows select the same anchor, and adjacent windows
   usually share one, so only about one word in fifteen is shuffled.
2. Anchors that occur more than once are *seeds*. Their occurrences are grouped together with their
   context, and each match is extended left and right until the words differ.
3. Matches at least one window long are merged into each document's maximal repeats and removed.

A hot seed's occurrences are never sent to a single task. The seed is expanded to every window that
selected it, and those windows are counted with partial aggregation before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm import batches
from quotecast.llm.corpus import select_id_and_text, stored
from quotecast.llm.shipping import ship_library
from quotecast.llm.words import Words, hash_combine, hash_ngrams, mix64
from quotecast.operators.joins import join_dimensions

Batches = Iterator[pa.RecordBatch]

# `variant` distinguishes texts with a duplicate or null id.
_ROW_KEY_COLUMNS = ["row_id", "variant"]
_ROW_KEY_DDL = "row_id bigint, variant int"
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_duplicate_substrings(
    docs_df: DataFrame,
    *,
    window: int = 50,
    anchor_words: int = 8,
    crowd: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. All
    occurrences are removed, including those within one document. `anchor_words` and `crowd` (the
    maximum occurrences of a seed compared in one task) affect only performance.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, `repeats` (the maximal removed
    spans as word positions, end exclusive) and `text` (remaining words joined by single spaces).
    Each row is a document regardless of its id: duplicate rows count as duplicate text, and null
    ids are preserved. Null and empty texts have no words, and long texts are searched in full.
    Other columns are ignored, and empty input yields empty output.
    """
    if min(window, anchor_words) < 1:
        raise ValueError("a window and an anchor need at least one word")
    ship_library(docs_df.sparkSession)
    processor = _PartitionProcessor(window, min(anchor_words, window))
    texts_df = select_id_and_text(docs_df, id_col, text_col).withColumns(
        {"row_id": F.coalesce("doc_id", F.xxhash64("text")), "variant": F.hash("text")}
    )
    anchor_ddl = f"anchor bigint, {_ROW_KEY_DDL}, first int"
    anchors_df = stored(
        texts_df.mapInArrow(processor.anchors, f"{anchor_ddl}, windows int, lead int")
    )
    seed_counts_df = stored(anchors_df.groupBy("anchor").count().filter("count > 1"))
    salted_df = anchors_df.withColumn("place", F.xxhash64(*_ROW_KEY_COLUMNS, "first"))
    seeds_df = join_dimensions(
        salted_df,
        seed_counts_df,
        on="anchor",
        how="inner",
        row_id="place",
        key_counts=seed_counts_df,
    )
    seeds_df = stored(seeds_df.drop("place"))
    regular_seeds_df = seeds_df.filter(F.col("count") <= crowd)
    hot_seeds_df = seeds_df.filter(F.col("count") > crowd)

    def join_to_texts(marks_df: DataFrame, *fields: str) -> DataFrame:
        # Use the same outer join each time so Spark reuses one shuffle of the texts for all three.
        # Duplicate rows produce identical marks, which collect_set deduplicates.
        doc_marks_df = marks_df.groupBy(*_ROW_KEY_COLUMNS).agg(
            F.collect_set(F.struct(*fields)).alias("marks")
        )
        return texts_df.join(doc_marks_df.hint("merge"), _ROW_KEY_COLUMNS, "left")

    contexts_df = join_to_texts(
        regular_seeds_df, "anchor", "first", "windows", "lead"
    ).mapInArrow(processor.contexts, f"{anchor_ddl}, lead int, text string")
    partitioned_df = contexts_df.repartition("anchor").sortWithinPartitions("anchor")
    matches_df = partitioned_df.mapInArrow(
        processor.matches, f"{_ROW_KEY_DDL}, first int, windows int"
    )

    hot_windows_df = join_to_texts(
        hot_seeds_df, "anchor", "first", "windows"
    ).mapInArrow(processor.lengthened, f"{anchor_ddl}, words bigint")
    window_counts_df = hot_windows_df.groupBy("anchor", "words").agg(
        F.count("*").alias("count"),
        *(F.min(name).alias(name) for name in [*_ROW_KEY_COLUMNS, "first"]),
    )
    # A unique window's aggregate retains its position, so subtracting it avoids a hot-key join.
    weighted_spans_df = (
        matches_df.selectExpr(*_ROW_KEY_COLUMNS, "first", "windows", "1 AS vote")
        .union(hot_seeds_df.selectExpr(*_ROW_KEY_COLUMNS, "first", "windows", "1"))
        .union(
            window_counts_df.filter("count = 1").selectExpr(
                *_ROW_KEY_COLUMNS, "first", "1", "-1"
            )
        )
    )
    return join_to_texts(weighted_spans_df, "first", "windows", "vote").mapInArrow(
        processor.cut,
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "repeats array<struct<start: bigint, end: bigint>>, text string",
    )


@dataclass(frozen=True)
class _PartitionProcessor:
    """The `mapInArrow` steps that run on executors.

    Each anchor occurrence represents the `windows` consecutive windows that selected it. They
    start at word `first` of the document, and the anchor starts `lead` words later.
    """

    window: int
    anchor_words: int

    @property
    def choices(self) -> int:
        """The number of k-grams in a window."""
        return self.window - self.anchor_words + 1

    def anchors(self, text_batches: Batches) -> Batches:
        """Select anchors by winnowing, breaking hash ties in a window by leftmost position."""
        for batch in batches.split_batches(text_batches):
            words = Words.of(batch["text"])
            ngram_hashes = hash_ngrams(words.hashes(), self.anchor_words)
            sort_keys = (ngram_hashes << 32) | np.arange(
                len(ngram_hashes), dtype=np.uint64
            )
            window_starts = words.gram_starts(self.window)
            min_positions = (
                _sliding_minimum(sort_keys, self.choices)[window_starts]
                & _POSITION_MASK
            )
            run_starts = np.flatnonzero(batches.mark_run_starts(min_positions))
            first_positions = window_starts[run_starts]
            anchor_positions = min_positions[run_starts].astype(np.int64)
            rows = words.owners[first_positions]
            yield _build_anchor_batch(
                batch,
                rows,
                ngram_hashes[anchor_positions].view(np.int64),
                first=np.int32(first_positions - words.bounds[rows]),
                windows=np.int32(np.diff(run_starts, append=len(window_starts))),
                lead=np.int32(anchor_positions - first_positions),
            )

    def contexts(self, marked_batches: Batches) -> Batches:
        """Yield each seed occurrence with the text span covered by its windows."""
        for batch in _filter_marked_rows(marked_batches):
            words = Words.of(batch["text"])
            rows, anchors, first_positions, window_counts, anchor_offsets = (
                batches.flatten_struct_lists(batch["marks"])
            )
            span_starts = words.bounds[rows] + first_positions
            byte_starts = words.starts[span_starts]
            byte_ends = words.ends[span_starts + window_counts + self.window - 2]
            for chunk in batches.slice_by_size(byte_ends - byte_starts):
                spans = map(
                    slice, byte_starts[chunk].tolist(), byte_ends[chunk].tolist()
                )
                text = pa.array([words.data[span] for span in spans], pa.string())
                yield _build_anchor_batch(
                    batch,
                    rows[chunk],
                    anchors[chunk],
                    first=first_positions[chunk],
                    lead=anchor_offsets[chunk],
                    text=text,
                )

    def matches(self, context_batches: Batches) -> Batches:
        """Extend the occurrences of each seed and yield the runs of matching windows."""
        for batch in batches.rebatch_by_key(
            batches.split_batches(context_batches), "anchor"
        ):
            words = Words.of(batch["text"])
            left_padding = self.choices - batch["lead"].to_numpy()
            # Pad with unique values so that a match cannot extend past the words.
            shape = len(batch), self.choices + self.window + 1
            hash_matrix = np.arange(np.prod(shape), dtype=np.uint64).reshape(shape)
            hash_matrix[
                words.owners, batches.concat_ranges(left_padding, words.counts)
            ] = words.hashes()
            is_match = self._extend(hash_matrix, batch["anchor"].to_numpy())
            rows, boundaries = np.nonzero(
                np.diff(is_match, axis=1, prepend=False, append=False)
            )
            rows = rows[::2]
            starts = boundaries[::2]
            ends = boundaries[1::2]
            first_positions = (
                batch["first"].to_numpy()[rows] + starts - left_padding[rows]
            )
            spans = (
                batch.select(_ROW_KEY_COLUMNS)
                .take(rows)
                .append_column("first", np.int32(first_positions))
            )
            yield spans.append_column("windows", np.int32(ends - starts))

    def _extend(self, hash_matrix: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Mark the window starts where a row of word hashes matches another with the same seed.

        Rows are aligned on their anchors. Each is extended against one pivot row per seed instead
        of all other rows. Two rows can match further only if both diverge from the pivot at the
        same word, so the anchor extended to that word, on either side, seeds the next iteration.
        """
        anchor_column = self.choices
        starts = np.arange(self.choices + 1)
        prefix_hashes = np.cumsum(
            mix64(hash_matrix + np.arange(hash_matrix.shape[1], dtype=np.uint64)),
            axis=1,
        )
        is_match = np.zeros((len(hash_matrix), len(starts)), bool)
        rows, anchors = np.arange(len(hash_matrix)), seeds
        seed_starts = seed_ends = np.full(len(hash_matrix), anchor_column)
        while len(rows):
            order = np.lexsort((rows, seeds))
            is_pivot = batches.mark_run_starts(seeds[order])
            is_candidate = ~is_pivot & batches.mark_run_starts(rows[order])
            pivots = rows[order][is_pivot][np.cumsum(is_pivot)[is_candidate] - 1]
            rows, seed_starts, seed_ends = (
                values[order[is_candidate]] for values in (rows, seed_starts, seed_ends)
            )

            mismatches = hash_matrix[rows] != hash_matrix[pivots]
            left_mismatch = (
                anchor_column
                - 1
                - mismatches[:, anchor_column - 1 :: -1].argmax(axis=1)
            )
            right_mismatch = anchor_column + mismatches[:, anchor_column:].argmax(
                axis=1
            )
            within_match = (starts > left_mismatch[:, None]) & (
                starts <= right_mismatch[:, None] - self.window
            )
            pairs, columns = np.nonzero(within_match)
            is_match[rows[pairs], columns] = is_match[pivots[pairs], columns] = True

            rows, seed_starts, seed_ends = (
                np.r_[rows, rows],
                np.r_[left_mismatch, seed_starts],
                np.r_[seed_ends, right_mismatch],
            )
            rows, seed_starts, seed_ends = (
                values[seed_ends - seed_starts < self.window]
                for values in (rows, seed_starts, seed_ends)
            )
            seeds = hash_combine(
                anchors[rows],
                prefix_hashes[rows, seed_ends]
                - prefix_hashes[rows, seed_starts - 1] * (seed_starts > 0),
            )
        return is_match

    def lengthened(self, marked_batches: Batches) -> Batches:
        """Expand each seed occurrence into one row per window, with a hash of its words."""
        for batch in _filter_marked_rows(marked_batches):
            words = Words.of(batch["text"])
            rows, anchors, first_positions, window_counts = (
                batches.flatten_struct_lists(batch["marks"])
            )
            rows = np.repeat(rows, window_counts)
            first_positions = batches.concat_ranges(first_positions, window_counts)
            hashes = hash_ngrams(words.hashes(), self.window)[
                words.bounds[rows] + first_positions
            ]
            anchors = np.repeat(anchors, window_counts)
            yield _build_anchor_batch(
                batch,
                rows,
                anchors,
                first=np.int32(first_positions),
                words=hashes.view(np.int64),
            )

    def cut(self, marked_batches: Batches) -> Batches:
        """Merge duplicate windows into maximal repeats and remove their words."""
        for batch in batches.split_batches(marked_batches):
            words = Words.of(batch["text"])
            rows, first_positions, window_counts, weights = (
                batches.flatten_struct_lists(batch["marks"])
            )
            span_starts = words.bounds[rows] + first_positions
            num_words = len(words.starts)
            duplicate_starts = np.flatnonzero(
                _coverage_mask(
                    span_starts, span_starts + window_counts, num_words, weights
                )
            )
            is_removed = _coverage_mask(
                duplicate_starts, duplicate_starts + self.window, num_words
            )

            removed_positions = np.flatnonzero(is_removed)
            doc_indices = words.owners[removed_positions]
            run_starts = np.flatnonzero(
                batches.mark_run_starts(
                    removed_positions - np.arange(len(removed_positions)) + doc_indices
                )
            )
            repeat_starts = (
                removed_positions[run_starts] - words.bounds[doc_indices[run_starts]]
            )
            repeats = batches.to_struct_array(
                start=repeat_starts,
                end=repeat_starts + np.diff(run_starts, append=len(removed_positions)),
            )
            repeat_offsets = np.searchsorted(
                doc_indices[run_starts], np.arange(len(batch) + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_removed": np.bincount(doc_indices, minlength=len(batch)),
                    "repeats": batches.to_list_array(repeat_offsets, repeats),
                    "text": words.joined(~is_removed),
                }
            )


def _filter_marked_rows(marked_batches: Batches) -> Batches:
    """Return the rows with non-null `marks`, in batches of bounded size."""
    chunks = batches.split_batches(marked_batches, limit=4 * batches.SLICE_BYTES)
    return batches.split_batches(
        chunk.filter(chunk["marks"].is_valid()) for chunk in chunks
    )


def _build_anchor_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    anchors: np.ndarray,
    **columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    keys = {name: batch[name].take(rows) for name in _ROW_KEY_COLUMNS}
    return pa.record_batch({"anchor": anchors, **keys, **columns})


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values


def _coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Mark positions where the covering spans' weights (1 each by default) have a positive sum."""
    deltas = np.bincount(starts, weights, size + 1) - np.bincount(
        ends, weights, size + 1
    )
    return np.cumsum(deltas[:size]) > 0
