"""A learned index that maps the rank of a token boundary to its offset in the text.

Offsets grow almost linearly with rank, so a piecewise linear model with a few segments predicts
every boundary to within a small error (Boffa, Ferragina and Vinciguerra, 2021). Each residual is
stored in one byte, which makes the index exact at a quarter of the size of the raw offsets.

Building the index takes one pass over the text in Python. The index is a regular column that can
be saved alongside the text, and lookups use only built-in Spark functions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotecast.llm import batches
from quotecast.llm.words import NON_WHITESPACE_CLASSES, get_bytes_and_offsets

# Maximum absolute residual. Also added to each residual so it can be stored as an unsigned byte.
MAX_ERROR = 127

_INDEX_DDL = (
    "segments array<struct<rank: int, offset: int, slope: double>>, residuals binary"
)
_IS_WORD_BYTE = np.frombuffer(NON_WHITESPACE_CLASSES, bool)


class LinearSegments(NamedTuple):
    """A piecewise linear fit: segment start indices (`firsts`), slopes and per-point residuals."""

    firsts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray


def build_boundary_index(text: Column, max_error: int = MAX_ERROR) -> Column:
    """Index a text's token boundaries with a prediction error of at most `max_error` code points.

    A token is a word plus its leading ASCII whitespace; trailing whitespace is a separate token. A
    text with n tokens has boundaries 0 to n, and null text is treated as empty. The index stores
    a hash of the text so that `validate_index` can detect a stale index.
    """
    if not 0 <= max_error <= MAX_ERROR:
        raise ValueError(f"max_error must lie between 0 and {MAX_ERROR}")

    @F.arrow_udf(_INDEX_DDL)
    def build_index_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            _build_index(texts[rows], max_error)
            for rows in batches.slice_texts_by_bytes(texts)
        )

    return build_index_udf(text).withField("text_hash", _text_hash(text))


def validate_index(index: Column, text: Column) -> Column:
    """Return a saved index, or fail the job if it is missing or was built from different text."""
    stale_error = F.raise_error(
        "a boundary index is missing, or its text has changed; fit it anew"
    )
    return F.when(index["text_hash"] == _text_hash(text), index).otherwise(stale_error)


def token_count(index: Column) -> Column:
    """Return the number of tokens in the indexed text."""
    return F.length(index["residuals"]).cast("bigint") - 1


def predicted_offset(index: Column, rank: Column) -> Column:
    """Return the predicted end offset of the first `rank` tokens."""
    segment = F.element_at(
        F.filter(index["segments"], lambda seg: seg["rank"] <= rank), -1
    )
    return segment["offset"] + F.floor(segment["slope"] * (rank - segment["rank"]))


def exact_offset(index: Column, rank: Column) -> Column:
    """Return the number of code points in the first `rank` tokens: prediction plus residual."""
    residual_byte = F.substring(index["residuals"], (rank + 1).cast("int"), 1)
    return (
        predicted_offset(index, rank)
        + F.conv(F.hex(residual_byte), 16, 10).cast("int")
        - MAX_ERROR
    )


def fit_segments(
    offsets: np.ndarray, bounds: np.ndarray, max_error: int
) -> LinearSegments:
    """Fit a piecewise linear model to the non-empty runs of `offsets` delimited by `bounds`.

    Each run starts as one segment through its endpoints. Each pass bisects all segments whose error
    exceeds `max_error`, so a run of n points takes at most log2(n) passes.
    """
    starts, lengths = bounds[:-1], np.diff(bounds)
    slopes = np.full(len(offsets), np.nan)
    residuals = np.empty(len(offsets), np.int64)
    while len(starts):
        slopes[starts] = (offsets[starts + lengths - 1] - offsets[starts]) / (
            lengths - 1
        ).clip(1)
        start_idx = np.repeat(starts, lengths)
        steps = batches.concat_ranges(0, lengths)
        errors = (
            offsets[start_idx + steps]
            - offsets[start_idx]
            - (slopes[start_idx] * steps).astype(np.int64)
        )
        residuals[start_idx + steps] = errors
        needs_split = (
            np.maximum.reduceat(
                np.abs(errors), batches.lengths_to_offsets(lengths)[:-1]
            )
            > max_error
        )
        starts, lengths, halves = (
            starts[needs_split],
            lengths[needs_split],
            lengths[needs_split] // 2,
        )
        starts = np.r_[starts, starts + halves]
        lengths = np.r_[halves, lengths - halves]
    starts = np.flatnonzero(~np.isnan(slopes))
    return LinearSegments(starts, slopes[starts], residuals)


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _find_token_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token boundaries in code points, and each text's bounds within it."""
    data, text_offsets = get_bytes_and_offsets(texts)
    in_word = _IS_WORD_BYTE[data]
    is_token_end = in_word & ~np.roll(in_word, -1)
    is_token_end[text_offsets[text_offsets > 0] - 1] = True
    token_ends = np.flatnonzero(is_token_end) + 1
    tokens_before = np.searchsorted(token_ends, text_offsets, side="right")
    offsets = np.insert(token_ends, tokens_before[:-1], text_offsets[:-1])
    # Convert byte offsets to code point offsets by subtracting UTF-8 continuation bytes (10xxxxxx).
    offsets -= np.searchsorted(np.flatnonzero(data >> 6 == 2), offsets)
    bounds = tokens_before + np.arange(len(text_offsets))
    return offsets - np.repeat(offsets[bounds[:-1]], np.diff(bounds)), bounds


def _build_index(texts: pa.Array, max_error: int) -> pa.StructArray:
    offsets, bounds = _find_token_boundaries(texts)
    starts, slopes, residuals = fit_segments(offsets, bounds, max_error)
    segment_bounds = np.searchsorted(starts, bounds)
    segments = batches.to_struct_array(
        rank=(starts - np.repeat(bounds[:-1], np.diff(segment_bounds))).astype(
            np.int32
        ),
        offset=offsets[starts].astype(np.int32),
        slope=slopes,
    )
    buffers = map(
        pa.py_buffer,
        (bounds.astype(np.int32), (residuals + MAX_ERROR).astype(np.uint8)),
    )
    return batches.to_struct_array(
        segments=batches.to_list_array(segment_bounds, segments),
        residuals=pa.Array.from_buffers(pa.binary(), len(texts), [None, *buffers]),
    )
