"""Shingle sets, MinHash signatures, and pairwise comparison of both within bounded groups."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotecast.llm import batches
from quotecast.llm.words import Words, hash_combine, hash_ngrams

Batches = Iterator[pa.RecordBatch]

NUM_MINHASHES = 128

# Probability that a pair at the threshold has too few matching MinHashes to be compared exactly.
_PREFILTER_FALSE_NEGATIVE_RATE = 1e-6
_MATRIX_CELLS = 1 << 22


def minhash_agreement_pmf(similarity: float) -> np.ndarray:
    """Return the probability of 0, 1, 2, ... matching MinHashes for two sets of this similarity."""
    counts = np.arange(NUM_MINHASHES + 1)
    binomial_coeffs = np.array([float(comb(NUM_MINHASHES, count)) for count in counts])
    return (
        binomial_coeffs
        * similarity**counts
        * (1 - similarity) ** (NUM_MINHASHES - counts)
    )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose `words`-word shingle sets have Jaccard similarity >= `threshold`."""

    words: int
    threshold: float
    seed: int = 0

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes; a short text is one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        ngram_hashes = hash_ngrams(word_hashes, self.words)
        return [
            (
                batches.distinct(ngram_hashes[start : end - self.words + 1])
                if end - start >= self.words
                else hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def listed(self, text_batches: Batches) -> Batches:
        """Explode each text into one (`doc_id`, `n_shingles`, `node`) row per distinct shingle."""
        for batch in batches.split_batches(text_batches):
            shingle_sets = self.sets(batch["text"])
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            rows = batches.lengths_to_parent_indices(sizes)
            shingles = np.concatenate(shingle_sets).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "n_shingles": sizes[rows],
                    "node": shingles,
                }
            )

    def signatures(self, text_batches: Batches) -> Batches:
        """Replace `text` with `n_shingles`, `tokens` (MinHashes) and `sketch` (their low bytes)."""
        hash_seeds = hash_combine(
            np.full(NUM_MINHASHES, self.seed), np.arange(1, NUM_MINHASHES + 1)
        )
        multipliers = hash_seeds.astype(np.uint32) | 1
        for batch in batches.split_batches(text_batches):
            shingle_sets = self.sets(batch["text"])
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            shingles = np.concatenate(shingle_sets).astype(np.uint32)
            nonempty_rows = np.flatnonzero(sizes)
            permuted = np.empty_like(shingles)
            starts = batches.lengths_to_offsets(sizes)[nonempty_rows]
            minhashes = np.zeros((len(batch), NUM_MINHASHES), np.uint32)
            for column, multiplier in enumerate(multipliers):
                np.multiply(shingles, multiplier, out=permuted)
                minhashes[nonempty_rows, column] = np.minimum.reduceat(permuted, starts)
            offsets = np.arange(len(batch) + 1) * NUM_MINHASHES
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", sizes)
                .append_column(
                    "tokens",
                    batches.to_list_array(offsets, minhashes.view(np.int32).ravel()),
                )
                .append_column(
                    "sketch", pa.array(map(bytes, minhashes.astype(np.uint8)))
                )
            )

    def screen(self, signature_batches: Batches) -> Batches:
        """Compare signatures within each `tile` to select block pairs for exact comparison.

        Input is sorted by tile with `stray` rows first; the rest already share one `group`. For
        each candidate pair from different groups, both documents' `party` values are assigned to
        the `cell` of their block pair, once per cell rather than once per member or match.
        """
        min_matches = np.searchsorted(
            np.cumsum(minhash_agreement_pmf(self.threshold)),
            _PREFILTER_FALSE_NEGATIVE_RATE,
        )
        for batch in batches.rebatch_by_key(
            batches.split_batches(signature_batches, "sketch"), "tile"
        ):
            tiles, groups, blocks, sizes = (
                batch[name].to_numpy()
                for name in ("tile", "group", "block", "n_shingles")
            )
            sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8)
            sketches = sketches.reshape(len(batch), NUM_MINHASHES)
            assignments = [np.zeros((2, 0), np.int64)]
            last_cells_by_side = np.zeros((2, len(batch)), np.int64)
            rows = np.flatnonzero(batch["stray"].to_numpy(zero_copy_only=False))
            tile_ends = np.searchsorted(tiles, tiles, side="right")
            offset = 1
            while len(rows := rows[rows + offset < tile_ends[rows]]):
                pairs = np.stack([rows, rows + offset])
                passes_size_filter = sizes[pairs].min(
                    axis=0
                ) + 1 > self.threshold * sizes[pairs].max(axis=0)
                pairs = pairs[
                    :, passes_size_filter & (groups[rows] != groups[rows + offset])
                ]
                match_counts = (sketches[pairs[0]] == sketches[pairs[1]]).sum(
                    axis=1, dtype=np.uint8
                )
                pairs = pairs[:, match_counts >= min_matches]
                cells = hash_combine(
                    blocks[pairs].min(axis=0), blocks[pairs].max(axis=0)
                ).view(np.int64)
                for side_rows, last_cells in zip(
                    pairs, last_cells_by_side, strict=True
                ):
                    assignments.append(
                        np.stack([cells, side_rows])[:, last_cells[side_rows] != cells]
                    )
                    last_cells[side_rows] = cells
                offset += 1
            cells, rows = np.concatenate(assignments, axis=1)
            candidates = pa.table({"cell": cells, "party": batch["party"].take(rows)})
            yield from candidates.group_by(candidates.column_names, False).aggregate(
                []
            ).to_batches()

    def links(self, text_batches: Batches) -> Batches:
        """Compare full sets within each `cell`; link documents to their component's first row."""
        for batch in batches.rebatch_by_key(
            batches.split_batches(text_batches), "cell"
        ):
            chunks = batches.slice_texts_by_bytes(batch["text"])
            shingle_sets = [
                shingle_set
                for chunk in chunks
                for shingle_set in self.sets(batch["text"][chunk])
            ]
            roots = np.arange(len(batch))
            for cell_slice in batches.iter_group_slices(batch["cell"].to_numpy()):
                roots[cell_slice] = cell_slice.start + _label_components(
                    self._similar(shingle_sets[cell_slice])
                )
            non_roots = np.flatnonzero(roots != np.arange(len(batch)))
            doc_ids = batch["doc_id"]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(non_roots),
                    "partner": doc_ids.take(roots[non_roots]),
                }
            )

    def _similar(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the adjacency matrix of pairs meeting the threshold, using exact integer math."""
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = (doc_freqs > 1)[shingle_ids]
        rows = batches.lengths_to_parent_indices(sizes)[is_shared]
        columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
        num_shared = np.count_nonzero(doc_freqs > 1)
        chunk_size = _MATRIX_CELLS // len(shingle_sets)
        intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        for start in range(0, num_shared, chunk_size):
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            incidence = np.zeros(
                (len(shingle_sets), min(chunk_size, num_shared - start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersections * threshold.denominator
            >= (sizes[:, None] + sizes - intersections) * threshold.numerator
        )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with its connected component's first row."""
    roots = np.arange(len(adjacency))
    while True:
        min_neighbor_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_neighbor_roots >= roots).all():
            return roots
        roots = np.minimum(roots, min_neighbor_roots)
        roots = roots[roots]
