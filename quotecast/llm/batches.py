"""Utilities for size-bounded Arrow batches and ragged lists stored as flat NumPy arrays."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the working arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds `limit` by at most the last row."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(mark_run_starts(offsets // limit))
    return (
        slice(int(start), int(end)) for start, end in pairwise([*starts, len(sizes)])
    )


def slice_texts_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group texts into slices of about `limit` bytes, without splitting any individual text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `limit` bytes of `text_col`.

    Unused memory is released after the last batch has been consumed.
    """
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_texts_by_bytes(batch[text_col], limit)
        )
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS; an idle Python worker would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `key_col` so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start or pending and pending[0][key_col][0].as_py() != keys[-1]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_group_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal keys."""
    offsets = [*np.flatnonzero(mark_run_starts(keys)).tolist(), len(keys)]
    return (slice(start, end) for start, end in pairwise(offsets))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than `np.unique` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of numeric structs into their parent row indices and one array per field."""
    row_indices = lengths_to_parent_indices(
        lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, *(field.to_numpy() for field in lists.flatten().flatten())
