"""Threshold retrieval from an inverted index by block-max WAND (Ding and Suel, 2011)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from quotecast.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
)

POSTINGS_PER_BLOCK = 16

# Bounds are loosened by this much, so that rounding never prunes a score at the threshold.
_SCORE_TOLERANCE = 1e-7


class InvertedIndex:
    """Posting lists of (entry, impact), with per-list and per-block upper bounds on impact.

    Entry IDs start at 0, and impacts lie between 0 and 1. Internally, entries are ranked by
    descending mean impact, so the upper bound on a list's remaining postings decreases as its
    cursor advances. All lists are stored in one array, sorted by `term * stride + rank`, and each
    ends in a sentinel posting with the rank `end`.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        term_ids, vocabulary = pd.factorize(terms)
        self.vocabulary = pd.Index(vocabulary)
        mean_impacts = np.bincount(entries, impacts) / np.maximum(
            np.bincount(entries), 1
        )
        self.entry_of_rank = np.argsort(-mean_impacts)
        self.end = len(mean_impacts)
        self.stride = self.end + 1
        postings = term_ids * self.stride + np.argsort(self.entry_of_rank)[entries]
        keys = np.concatenate(
            [postings, np.arange(len(vocabulary)) * self.stride + self.end]
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.impacts = np.concatenate([impacts, np.zeros(len(vocabulary))])[order]
        list_ids, self.ranks = np.divmod(self.keys, self.stride)

        lengths = np.bincount(term_ids) + 1
        self.heads = lengths_to_offsets(lengths)[:-1]
        self.rest_max = (
            np.maximum.accumulate((self.impacts - list_ids)[::-1])[::-1] + list_ids
        )
        is_block_start = concat_ranges(0, lengths) % POSTINGS_PER_BLOCK == 0
        block_starts = np.flatnonzero(is_block_start)
        block_ids = np.cumsum(is_block_start) - 1
        self.block_max = np.maximum.reduceat(self.impacts, block_starts)[block_ids]
        self.block_end = np.maximum.reduceat(self.ranks, block_starts)[block_ids] + 1

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the ID of each term, or -1 for an out-of-vocabulary term."""
        return self.vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all (query, entry, score) whose impacts sum to `threshold` or more.

        `query_ids` and `term_ids` are parallel arrays listing the terms of a batch of queries;
        duplicate terms in a query count once. Each cursor is packed into one integer, with the
        query ID in the high bits and the posting position in the low bits. The cursors of all
        queries advance in lockstep.
        """
        cursors = np.sort((query_ids << 32) | self.heads[term_ids])
        cursors = cursors[mark_run_starts(cursors)]
        query, pos = cursors >> 32, cursors & 0xFFFFFFFF
        while len(query):
            order = np.argsort(query * self.stride + self.ranks[pos], kind="stable")
            query, pos = query[order], pos[order]
            starts = np.flatnonzero(mark_run_starts(query))
            ends = np.append(starts[1:], len(query))
            rank = np.append(self.ranks[pos], self.end)

            # No entry before the pivot is in enough lists to reach the threshold.
            cum_bounds = np.concatenate([[0], np.cumsum(self.rest_max[pos])])
            pivot_idx = (
                np.searchsorted(
                    cum_bounds, cum_bounds[starts] + threshold - _SCORE_TOLERANCE
                )
                - 1
            )
            has_pivot = pivot_idx < ends
            pivot = np.where(has_pivot, rank[pivot_idx], -1)
            query_idx = lengths_to_parent_indices(ends - starts)
            to_seek = np.flatnonzero(rank[:-1] <= pivot[query_idx])
            seek_query = query_idx[to_seek]
            seek_pos = self._seek(pos[to_seek], pivot[seek_query])

            # The blocks at the pivot give a tighter upper bound, valid until the first block ends.
            is_candidate = (
                np.bincount(seek_query, self.block_max[seek_pos], len(starts))
                >= threshold - _SCORE_TOLERANCE
            )
            next_cursor = starts + np.bincount(seek_query, minlength=len(starts))
            target = np.where(next_cursor < ends, rank[next_cursor], self.end)
            np.minimum.at(target, seek_query, self.block_end[seek_pos])
            target[is_candidate] = pivot[is_candidate] + 1

            to_score = np.flatnonzero(
                is_candidate[seek_query] & (self.ranks[seek_pos] == pivot[seek_query])
            )
            score = np.bincount(
                seek_query[to_score], self.impacts[seek_pos[to_score]], len(starts)
            )
            hits = np.flatnonzero(score >= threshold - _SCORE_TOLERANCE)
            yield query[starts[hits]], self.entry_of_rank[pivot[hits]], score[hits]

            pos[to_seek] = self._seek(seek_pos, target[seek_query])
            is_active = has_pivot[query_idx] & (self.ranks[pos] != self.end)
            query, pos = query[is_active], pos[is_active]

    def _seek(self, pos: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Advance cursors to the first posting at or after `ranks`. Most need only one step."""
        pos = pos + (self.ranks[pos] < ranks)
        pending = np.flatnonzero(self.ranks[pos] < ranks)
        pos[pending] = np.searchsorted(
            self.keys,
            self.keys[pos[pending]] - self.ranks[pos[pending]] + ranks[pending],
        )
        return pos
