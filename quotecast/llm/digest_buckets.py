"""Executor-side logic for reading, updating and writing digest index buckets."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotecast.llm import batches
from quotecast.llm.cuckoo import CuckooFilter

Batches = Iterator[pa.RecordBatch]

# Row kinds, in processing order within a bucket. A FILTER row stores the serialized filter in
# `content` and the total byte size of the bucket's entries in `copies`.
FILTER, ENTRY, INSERT, DELETE = range(4)
ROW_DDL = "bucket bigint, kind int, digest binary, content binary, keep_id bigint, copies bigint"
# Per-entry overhead in bytes, excluding content.
ENTRY_BYTES = 256

_ENTRY_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "copies": pa.int64(),
    }
)


def combine(rows: Batches) -> Batches:
    """Pre-aggregate duplicates map-side, so a very common text is shuffled once per batch."""
    for batch in batches.split_batches(rows, "content", 16 * batches.SLICE_BYTES):
        groups = pa.table(batch).group_by(["digest", "content"], use_threads=False)
        aggregated = groups.aggregate([("doc_id", "min"), ([], "count_all")])
        yield from aggregated.rename_columns(_ENTRY_SCHEMA.names).to_batches()


def update_buckets(queued: Batches) -> Batches:
    """Apply rows sorted by bucket and kind, one group at a time, and yield the updated buckets."""

    def iter_groups() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for batch in batches.split_batches(queued, "content"):
            bucket_ids = batch["bucket"].to_numpy()
            kinds = batch["kind"].to_numpy()
            rows = batch.select(_ENTRY_SCHEMA.names).cast(_ENTRY_SCHEMA)
            for group_slice in batches.iter_group_slices(4 * bucket_ids + kinds):
                yield bucket_ids[group_slice.start], kinds[group_slice.start], rows[
                    group_slice
                ]

    for bucket_id, bucket_groups in groupby(iter_groups(), lambda group: group[0]):
        bucket = DigestBucket()
        handlers = bucket.restore_filter, bucket.store, bucket.insert, bucket.delete
        for _, kind, rows in bucket_groups:
            handlers[kind](rows)
        yield bucket.as_rows(bucket_id)


class DigestBucket:
    """The entries of one bucket, with a cuckoo filter to skip lookups of absent keys."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.keys = np.zeros(0, np.uint64)
        self.entries = pa.RecordBatch.from_pylist([], _ENTRY_SCHEMA)

    def restore_filter(self, rows: pa.RecordBatch) -> None:
        """Deserialize the filter written by `as_rows`."""
        self.filter = CuckooFilter(rows["content"][0].as_py())

    def store(self, rows: pa.RecordBatch) -> None:
        """Append entries without updating the filter."""
        self.keys = np.append(self.keys, _extract_digest_keys(rows))
        self.entries = pa.concat_batches([self.entries, rows])

    def insert(self, rows: pa.RecordBatch) -> None:
        """Upsert rows: merge duplicates into their matching entries and insert the rest."""
        while len(rows):
            entry_indices = self._verified(rows)
            self._count(
                rows.filter(entry_indices >= 0), entry_indices[entry_indices >= 0]
            )
            rows = rows.filter(entry_indices < 0)
            # Insert the first new row for each key; the rest are looked up again on the next pass.
            keys, first_indices = np.unique(
                _extract_digest_keys(rows), return_index=True
            )
            self.store(rows.take(first_indices))
            if not self.filter.add(keys):
                self.filter = CuckooFilter.of(self.keys, 2 * self.filter.nests)
            rows = _drop_rows(rows, first_indices)

    def delete(self, rows: pa.RecordBatch) -> None:
        """Delete the entries that match `rows`."""
        entry_indices = np.setdiff1d(self._verified(rows), -1)
        self.filter.remove(self.keys[entry_indices])
        self.keys, self.entries = np.delete(self.keys, entry_indices), _drop_rows(
            self.entries, entry_indices
        )

    def as_rows(self, bucket_id: int) -> pa.RecordBatch:
        """Serialize the filter and entries as index rows for `bucket_id`."""
        size_bytes = self.entries["content"].total_values_length + ENTRY_BYTES * len(
            self.entries
        )
        header = [{"content": bytes(self.filter), "copies": size_bytes}]
        rows = pa.concat_batches(
            [pa.RecordBatch.from_pylist(header, _ENTRY_SCHEMA), self.entries]
        )
        kinds = np.append(FILTER, np.full(len(self.entries), ENTRY)).astype(np.int32)
        return rows.add_column(0, "kind", kinds).add_column(
            0, "bucket", np.full(len(rows), bucket_id)
        )

    def _verified(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return the index of the entry matching each row's digest and content, or -1 if none."""
        keys = _extract_digest_keys(rows)
        sort_order = np.argsort(self.keys)
        entry_indices = np.full(len(rows), -1)
        hits = np.flatnonzero(self.filter.holds(keys))
        low, high = (
            self.keys.searchsorted(keys[hits], side, sort_order)
            for side in ("left", "right")
        )
        row_indices = np.repeat(hits, high - low)
        candidates = sort_order[batches.concat_ranges(low, high - low)]
        for name in ("digest", "content"):
            is_match = np.asarray(
                pc.equal(
                    rows[name].take(row_indices), self.entries[name].take(candidates)
                ),
                bool,
            )
            row_indices = row_indices[is_match]
            candidates = candidates[is_match]
        entry_indices[row_indices] = candidates
        return entry_indices

    def _count(self, duplicates: pa.RecordBatch, entry_indices: np.ndarray) -> None:
        """Merge `duplicates` into the counts and minimum ids of the entries at `entry_indices`."""
        if not len(duplicates):
            return
        combined = pa.concat_batches(
            batch.select(["keep_id", "copies"]) for batch in (self.entries, duplicates)
        )
        indexed = pa.table(
            combined.append_column(
                "place", np.append(np.arange(len(self.keys)), entry_indices)
            )
        )
        aggregated = indexed.group_by("place", False).aggregate(
            [("keep_id", "min"), ("copies", "sum")]
        )
        agg_cols = (
            column.combine_chunks()
            for column in aggregated.sort_by("place").columns[1:]
        )
        self.entries = pa.record_batch(
            [*self.entries.columns[:2], *agg_cols], schema=_ENTRY_SCHEMA
        )


def _extract_digest_keys(rows: pa.RecordBatch) -> np.ndarray:
    """Return the first eight bytes of each digest as a uint64 key."""
    prefixes = pc.binary_slice(rows["digest"], 0, 8)
    return np.frombuffer(prefixes.buffers()[2] or b"", ">u8", len(rows)).astype(
        np.uint64
    )


def _drop_rows(rows: pa.RecordBatch, indices: np.ndarray) -> pa.RecordBatch:
    return rows.take(np.delete(np.arange(len(rows)), indices))
