"""Pack documents into fixed-capacity training sequences using best-two-fit bin packing.

Only documents longer than a sequence are split. Chunks of equal length are interchangeable, so
packing is planned on the length histogram, which has at most `capacity` rows for any corpus.
The plan lists bin patterns with their repeat counts, and each chunk is assigned a slot by its
rank. The result is as dense as a global packing of the corpus, with no per-partition waste.
"""

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm import batches
from quotecast.llm.corpus import (
    nest_input_columns,
    select_id_and_text,
    stored,
    unnest_input_columns,
)
from quotecast.llm.tokenization import broadcast_vocabulary, text_encoder
from quotecast.operators.numbering import add_row_numbers
from quotecast.reporting import report
from quotecast.workspace import create_small_df


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: str,
    *,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row with a `tokenizers` JSON file, append `end_id`, and chunk by `capacity`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). A null or empty text produces only `end_id`. Every
    row is tokenized, including duplicates and rows with a null id, and long texts produce multiple
    chunks. Other columns are ignored, and empty input returns no rows.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    run_id = uuid.uuid4().hex

    def chunk_partition(
        text_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(text_batches, limit=2 * batches.SLICE_BYTES):
            ids, bounds = text_encoder(vocab_broadcast.value, run_id).encode(
                batch["text"]
            )
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            token_counts = np.diff(bounds) + 1
            chunk_counts = -(-token_counts // capacity)
            row_idx = batches.lengths_to_parent_indices(chunk_counts)
            chunk_idx = batches.concat_ranges(0, chunk_counts)
            lengths = np.minimum(token_counts[row_idx] - chunk_idx * capacity, capacity)
            byte_offsets = (4 * batches.lengths_to_offsets(lengths)).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
                }
            )

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        chunk_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    chunks: DataFrame,
    *,
    capacity: int,
    length_col: str = "length",
    keys: Sequence[str] = ("doc_id", "piece"),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a `sequence_id` (consecutive from 0) and an `offset` in that sequence.

    Chunks of equal length are ordered by a hash of `seed` and `keys`; rows with duplicate keys
    still get separate slots. Raises ValueError if a length is null or outside [1, `capacity`].
    Existing `sequence_id` and `offset` columns are overwritten. Empty input returns no rows.
    """
    sort_key = F.xxhash64(F.lit(seed), *keys)
    rows = stored(
        nest_input_columns(
            chunks, length=F.col(length_col).cast("bigint"), draw=sort_key
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = list(best_two_fit(histogram, capacity))
    report(
        "packing",
        sequences=sum(num_bins for _, num_bins in plan),
        tokens=sum(length * count for length, count in histogram.items()),
    )

    slot_cols = (
        "size",
        "first_rank",
        "places",
        "per_bin",
        "first_sequence",
        "first_offset",
    )
    slots = create_small_df(
        chunks.sparkSession, _slots(plan), ", ".join(f"{n} bigint" for n in slot_cols)
    )
    ranked = add_row_numbers(rows, ["length", "draw"], into="rank")
    join_condition = F.expr(
        "length = size AND rank - first_rank BETWEEN 0 AND places - 1"
    )
    assigned = ranked.join(F.broadcast(slots), join_condition).selectExpr(
        "row",
        "first_sequence + (rank - first_rank) DIV per_bin AS sequence_id",
        "first_offset + (rank - first_rank) % per_bin * size AS offset",
    )
    return unnest_input_columns(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with `doc_ids`, `offsets` and `ids`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (lengths in a bin, number of such bins) for a histogram of chunk lengths.

    Based on Friesen and Langston (1991). Each bin is filled greedily with the longest chunk that
    fits. If it holds multiple chunks, the smallest is then replaced by the best-fitting pair of
    unpacked chunks, provided that this wastes less space. A pattern repeats until one of its
    lengths runs out, so the number of patterns depends on `capacity` rather than on the counts.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern, free_space, available = Counter(), capacity, remaining.copy()
        while len(candidates := np.flatnonzero(available[: free_space + 1])):
            length = int(candidates[-1])
            pattern[length] = min(int(available[length]), free_space // length)
            available[length] -= pattern[length]
            free_space -= pattern[length] * length
        smallest = min(pattern)
        if free_space and pattern.total() > 1:
            pair = _find_best_pair(available, free_space + smallest)
            if sum(pair) > smallest:
                pattern = pattern - Counter([smallest]) + Counter(pair)
        num_bins = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        remaining[list(pattern)] -= num_bins * np.array(list(pattern.values()))
        yield pattern, num_bins


def _find_best_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths that best fill `free_space`, or () if no pair fits.

    Ties go to the most balanced pair, which saves the shortest chunks for the smallest gaps.
    """
    lengths = np.flatnonzero(available[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = (shorter + longer) * ((shorter < longer) | (available[shorter] > 1))
    return (
        (int(shorter[sums.argmax()]), int(longer[sums.argmax()])) if sums.any() else ()
    )


def _slots(plan: Sequence[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Map each length in each pattern to a range of ranks among the chunks sorted by length."""
    slots, sequence_id = [], 0
    for pattern, num_bins in plan:
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            slots.append((length, sequence_id, offset, per_bin, num_bins))
            offset += length * per_bin
        sequence_id += num_bins
    rank = 0
    for length, sequence_id, offset, per_bin, num_bins in sorted(slots):
        yield length, rank, per_bin * num_bins, per_bin, sequence_id, offset
        rank += per_bin * num_bins
