"""Token counts per field or section, from a single encoding of each document.

Encoding sections separately gives wrong totals because a token can span a section boundary.
Instead, each document is encoded once, token character spans are interval-joined to section
spans, and tokens that cross a boundary are allocated by an explicit attribution rule.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm import batches
from quotecast.llm.corpus import nest_input_columns, text_or_empty, unnest_input_columns
from quotecast.llm.tokenization import (
    BYTE_BPE_PATTERN,
    ByteEncoder,
    broadcast_vocabulary,
    byte_encoder,
)
from quotecast.llm.words import get_bytes_and_offsets

ATTRIBUTION_RULES = ("majority", "first", "last", "proportional")


def split_lines(text_col: str = "text") -> Column:
    """Split text into sections after every line break."""
    return F.split(text_or_empty(text_col), r"(?<=\n)(?!\z)")


def split_sentences(text_col: str = "text") -> Column:
    """Split text into sections after every line break and after the space following a sentence."""
    return F.split(text_or_empty(text_col), r"(?<=\n|[.!?] )(?!\z)")


def fields(*columns: str, separator: str = "\n") -> Column:
    """Build an array with one section per column, appending `separator` to all but the last."""
    leading_sections = (
        F.concat(text_or_empty(column), F.lit(separator)) for column in columns[:-1]
    )
    return F.array(*leading_sections, text_or_empty(columns[-1]))


def count_tokens(
    docs_df: DataFrame,
    sections: Column,
    vocabulary: str,
    *,
    rule: str = "majority",
    pattern: str = BYTE_BPE_PATTERN,
) -> DataFrame:
    """Add `n_tokens`, `n_crossing` (tokens spanning sections) and per-section counts in `sections`.

    `sections` is an array of strings that concatenate to the document, and `vocabulary` is a
    `.tiktoken` rank file. Each section is reported as (`start`, `end`, `tokens`), with offsets in
    code points. `rule` assigns a crossing token to the section with most of its characters (the
    earlier one on a tie), to its `first` or `last` section, or to all in `proportional` shares.
    Section counts sum to `n_tokens` under every rule.

    Null and empty sections have no tokens, and a null array has no sections. Rows are processed
    independently, so ids are ignored and duplicate rows get the same counts. Long texts are encoded
    in full. Input columns with the same names as the added ones are overwritten, and empty input
    yields empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    ranks_broadcast = broadcast_vocabulary(docs_df.sparkSession, vocabulary)

    @F.arrow_udf(
        "n_tokens bigint, n_crossing bigint, "
        "sections array<struct<start: bigint, end: bigint, tokens: double>>"
    )
    def count_tokens_udf(documents: pa.Array) -> pa.Array:
        encoder = byte_encoder(ranks_broadcast.value, pattern)
        doc_section_offsets = batches.lengths_to_offsets(
            documents.value_lengths().to_numpy()
        )
        doc_sizes = np.diff(
            get_bytes_and_offsets(documents.flatten())[1][doc_section_offsets]
        )
        chunks = batches.slice_by_size(doc_sizes)
        return pa.concat_arrays(
            [_count(documents[chunk], encoder, rule) for chunk in chunks]
        )

    counts_df = nest_input_columns(
        docs_df, counts=count_tokens_udf(F.coalesce(sections, F.array()))
    )
    return unnest_input_columns(
        counts_df.select("row", "counts.*"), "n_tokens", "n_crossing", "sections"
    )


def _count(documents: pa.ListArray, encoder: ByteEncoder, rule: str) -> pa.StructArray:
    """Count tokens for a batch of documents, using offsets into their concatenated text."""
    data, section_byte_offsets = get_bytes_and_offsets(documents.flatten())
    doc_section_offsets = batches.lengths_to_offsets(
        documents.value_lengths().to_numpy()
    )
    token_sizes = [
        encoder.token_sizes(data[start:end].tobytes().decode())
        for start, end in pairwise(section_byte_offsets[doc_section_offsets].tolist())
    ]
    token_byte_offsets = batches.lengths_to_offsets(np.concatenate(token_sizes))

    # A token containing part of a multi-byte character spans that whole character.
    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets, side="right"
        )

    section_char_offsets = to_char_offsets(section_byte_offsets)
    boundary_tokens = (
        np.searchsorted(token_byte_offsets, section_byte_offsets, side="right") - 1
    )
    splits_token = token_byte_offsets[boundary_tokens] != section_byte_offsets
    contained_counts = np.maximum(
        boundary_tokens[1:] - boundary_tokens[:-1] - splits_token[:-1], 0
    )
    crossing_tokens = batches.distinct(boundary_tokens[splits_token])
    starts = to_char_offsets(token_byte_offsets[crossing_tokens])
    ends = to_char_offsets(token_byte_offsets[crossing_tokens + 1] - 1) + 1
    token_counts = contained_counts + _allocate_tokens(
        starts, ends, section_char_offsets, rule
    )

    doc_token_offsets = batches.lengths_to_offsets(
        [len(sizes) for sizes in token_sizes]
    )
    doc_starts = np.repeat(
        section_char_offsets[doc_section_offsets[:-1]], np.diff(doc_section_offsets)
    )
    spans = batches.to_struct_array(
        start=section_char_offsets[:-1] - doc_starts,
        end=section_char_offsets[1:] - doc_starts,
        tokens=token_counts,
    )
    return batches.to_struct_array(
        n_tokens=np.diff(doc_token_offsets),
        n_crossing=np.diff(np.searchsorted(crossing_tokens, doc_token_offsets)),
        sections=batches.to_list_array(doc_section_offsets, spans),
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, section_offsets: np.ndarray, rule: str
) -> np.ndarray:
    """Interval-join token spans to sections and sum the token shares allocated to each section."""
    first_sections = np.searchsorted(section_offsets, starts, side="right") - 1
    sections_per_token = np.searchsorted(section_offsets, ends) - first_sections
    token_idx = batches.lengths_to_parent_indices(sections_per_token)
    section_idx = batches.concat_ranges(first_sections, sections_per_token)
    overlap_starts = np.maximum(starts[token_idx], section_offsets[section_idx])
    overlap = (
        np.minimum(ends[token_idx], section_offsets[section_idx + 1]) - overlap_starts
    )
    if rule == "proportional":
        shares = overlap / (ends - starts)[token_idx]
    else:
        sort_key = {"majority": -overlap, "first": section_idx, "last": -section_idx}[
            rule
        ]
        shares = np.zeros(len(token_idx))
        shares[
            np.lexsort((sort_key, token_idx))[batches.mark_run_starts(token_idx)]
        ] = 1
    return np.bincount(section_idx, shares, len(section_offsets) - 1).astype(float)
