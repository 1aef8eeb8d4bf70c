"""Benchmark contamination detection using BM25 retrieval and n-gram overlap.

Benchmark items are indexed, and each document passage queries the index for all items above a score
threshold. BM25 ignores word order, so each candidate is then verified by measuring how many of its
question and answer word n-grams occur in and around the passage.

The index is broadcast in size-bounded shards, with one corpus scan per shard. A single shard needs
no corpus shuffle. For additional shards, only the hits are stored, then joined back once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quotecast.llm import batches
from quotecast.llm.corpus import (
    nest_input_columns,
    stored,
    text_or_empty,
    unnest_input_columns,
)
from quotecast.llm.shipping import ship_library
from quotecast.llm.wand import InvertedIndex
from quotecast.llm.words import ALNUM_CLASSES, Words, hash_ngrams
from quotecast.operators.joins import join_dimensions
from quotecast.operators.reshaping import stack

# Standard BM25 parameters: term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Non-ASCII spaces and punctuation, which would otherwise be tokenized as part of a word.
_UNICODE_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}\x{3008}-\x{3011}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
)
# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_HITS_DDL = (
    "array<struct<item_id: bigint, score: double, "
    "answered: boolean, question_overlap: double, answer_overlap: double>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting a leaked benchmark item.

    Items are indexed in chunks of at most `chunk_words`. Passages are twice that long with 50%
    overlap, so a copied chunk is fully contained in one of them. A chunk is retrieved if the
    passage's BM25 score, normalised by the chunk's self-score, reaches `min_score`. The item has
    leaked if the passage, extended by the item's length on both sides, contains at least
    `min_overlap` of both the question's and the answer's n-grams (n = `gram_words`). Items shorter
    than `phrase_words` require an exact phrase match, because partial matches occur by chance.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    gram_words: int = 3
    chunk_words: int = 64
    phrase_words: int = 5


class _PassageMatch(NamedTuple):
    """An item's n-gram overlap with the window around a passage that matches its question."""

    answered: bool
    question_overlap: float | None
    answer_overlap: float | None


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    matching: MatchConfig = MatchConfig(),
    shard_words: int = 1_000_000,
    text_col: str = "text",
    item_id_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Add `contaminated`, `leaks` and `questions` columns to `docs`.

    `leaks` lists the items whose question and answer both match, with their best score and
    overlaps. `questions` lists question-only matches, which do not count as contamination.

    Matching ignores case, punctuation and whitespace, and covers every item with at least one word.
    Without `answer_col`, an item is a completion task whose answer is the last quarter of its
    words. A missing question or answer has a null overlap and is not required to match.
    `shard_words` limits how much is collected and broadcast at once without affecting the result.

    Rows are evaluated independently, so document ids are ignored and duplicate rows get the same
    result. Null and empty texts are never flagged, and nothing is flagged if there are no items.
    Long texts are not truncated. Duplicate items count once. Added columns replace input columns of
    the same name, and empty input gives empty output.
    """
    if not 0 < matching.min_score <= 1:
        raise ValueError("min_score must lie in (0, 1]")
    ship_library(docs.sparkSession)
    items = _tokenize_items(items, item_id_col, question_col, answer_col)
    items = stored(items.where(F.size("words") > 0))
    postings, total_words = _build_postings(items, matching.chunk_words)
    num_shards = ceil(total_words / shard_words)

    def broadcast_shard(shard: int) -> Broadcast:
        in_shard = F.pmod("item", F.lit(num_shards)) == shard
        searcher = _ShardSearcher(
            items.where(in_shard).toArrow(),
            postings.where(in_shard).toArrow(),
            matching,
        )
        return docs.sparkSession.sparkContext.broadcast(searcher)

    df = nest_input_columns(docs, text=text_or_empty(text_col))
    digest = F.sha2("text", 256)
    shard_hit_dfs = []
    for searcher in map(broadcast_shard, range(1, num_shards)):
        hits_df = df.select(
            digest.alias("digest"), _search_text(F.col("text"), searcher).alias("hits")
        )
        shard_hit_dfs.append(
            stored(hits_df.select("digest", F.explode("hits").alias("hit")).distinct())
        )
        searcher.destroy()

    empty_hits = F.array().cast(_HITS_DDL)
    df = df.withColumn(
        "hits",
        _search_text(F.col("text"), broadcast_shard(0)) if num_shards else empty_hits,
    )
    if shard_hit_dfs:
        extra_hits_df = stored(
            stack(shard_hit_dfs)
            .groupBy("digest")
            .agg(F.collect_list("hit").alias("more"))
        )
        key_cols = {"digest": digest, "serial": F.monotonically_increasing_id()}
        digest_counts_df = docs.groupBy(F.sha2(text_or_empty(text_col), 256)).count()
        keyed_df = df.withColumns(key_cols).drop("text")
        df = join_dimensions(
            keyed_df,
            extra_hits_df,
            on="digest",
            row_id="serial",
            key_counts=digest_counts_df,
        )
        df = df.withColumn("hits", F.concat("hits", F.coalesce("more", empty_hits)))
    added_cols = {
        "contaminated": F.exists("hits", lambda hit: hit.answered),
        "leaks": F.sort_array(F.filter("hits", lambda hit: hit.answered)),
        "questions": F.sort_array(F.filter("hits", lambda hit: ~hit.answered)),
    }
    return unnest_input_columns(df.withColumns(added_cols), *added_cols)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, text_col: str = "text", **kwargs
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all input columns."""
    flagged_df = find_leaks(
        nest_input_columns(docs, text=text_or_empty(text_col)), items, **kwargs
    )
    return unnest_input_columns(flagged_df.where("NOT contaminated"))


def _tokenize_normalised(texts: pa.Array) -> Words:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return Words.of(
        pc.replace_substring_regex(normalised, _UNSPACED_SCRIPTS, r" \0 "),
        ALNUM_CLASSES,
    )


def _tokenize_items(
    items: DataFrame, id_col: str, question_col: str, answer_col: str | None
) -> DataFrame:
    """Return (`item`, `item_id`, `words`, `asked`): the first `asked` words are the question."""

    @F.arrow_udf("array<bigint>")
    def hash_words(texts: pa.Array) -> pa.Array:
        words = _tokenize_normalised(texts)
        return batches.to_list_array(words.bounds, words.hashes().view(np.int64))

    tokenized_df = items.select(
        F.col(id_col).cast("bigint").alias("item_id"),
        hash_words(text_or_empty(question_col)).alias("question"),
        hash_words(text_or_empty(answer_col) if answer_col else F.lit("")).alias(
            "answer"
        ),
    )
    question_length = (
        F.size("question") if answer_col else F.ceil(F.size("question") * 0.75)
    )
    return tokenized_df.distinct().select(
        F.xxhash64("item_id", "question", question_length, "answer").alias("item"),
        "item_id",
        F.concat("question", "answer").alias("words"),
        question_length.alias("asked"),
    )


def _build_postings(items: DataFrame, chunk_words: int) -> tuple[DataFrame, int]:
    """Return the postings (`term`, `item`, `chunk`, `impact`) and the items' total word count.

    `impact` is the term's BM25 weight divided by the chunk's score when queried with its own text.
    """
    num_words = F.size("words")
    num_chunks = F.ceil(num_words / chunk_words)
    totals = items.agg(F.sum(num_chunks), F.sum(num_words)).first()
    total_chunks, total_words = (total or 0 for total in totals)
    exploded_df = items.select(
        "item", F.ceil(num_words / num_chunks).alias("span"), F.posexplode("words")
    )
    terms_df = exploded_df.selectExpr("item", "pos DIV span AS chunk", "col AS term")
    term_freq_df = stored(terms_df.groupBy(*terms_df.columns).count())
    doc_freq_df = stored(
        term_freq_df.groupBy("term").agg(F.count("*").alias("holders"))
    )
    term_stats_df = join_dimensions(
        term_freq_df, doc_freq_df, on="term", row_id="item", key_counts=doc_freq_df
    )

    chunk_window = Window.partitionBy("item", "chunk")
    term_freq = F.col("count")
    doc_freq = F.col("holders")
    idf = F.log1p((total_chunks - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = F.sum(term_freq).over(chunk_window) * (
        total_chunks / max(total_words, 1)
    )
    saturated_tf = (
        term_freq * (_K1 + 1) / (term_freq + _K1 * (1 - _B + _B * relative_length))
    )
    scored_df = term_stats_df.withColumn("bm25", idf * saturated_tf)
    impact = F.col("bm25") / F.sum("bm25").over(chunk_window)
    return (
        scored_df.select("term", "item", "chunk", impact.alias("impact")),
        total_words,
    )


def _search_text(text: Column, searcher: Broadcast) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_HITS_DDL))

    @F.arrow_udf(_HITS_DDL)
    def find_hits(texts: pa.Array) -> pa.Array:
        hit_batches = (
            searcher.value.hits(texts[rows])
            for rows in batches.slice_texts_by_bytes(texts)
        )
        return pa.array(
            [row_hits for batch in hit_batches for row_hits in batch], arrow_type
        )

    # Mark the UDF nondeterministic so Spark does not rerun the search for a filter on its result.
    return find_hits.asNondeterministic()(text)


class _ShardSearcher:
    """Searches texts against the inverted index of one shard of benchmark items."""

    def __init__(self, items: pa.Table, postings: pa.Table, matching: MatchConfig):
        self.matching = matching
        self.item_ids = items["item_id"].to_pylist()
        self.asked = items["asked"].to_numpy()
        self.words = pc.list_flatten(items["words"]).to_numpy().view(np.uint64)
        self.bounds = batches.lengths_to_offsets(
            pc.list_value_length(items["words"]).to_numpy()
        )

        item_indices = pd.Index(items["item"].to_numpy()).get_indexer(
            postings["item"].to_numpy()
        )
        chunk_keys = (item_indices << 32) | postings["chunk"].to_numpy()
        unique_chunk_keys, entries = np.unique(chunk_keys, return_inverse=True)
        self.item_of_entry = unique_chunk_keys >> 32
        terms = postings["term"].to_numpy().view(np.uint64)
        self.index = InvertedIndex(terms, entries, postings["impact"].to_numpy())

    def hits(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, per text, the best score and match for each item whose question it contains."""
        words = _tokenize_normalised(texts)
        hashes, scores, matches = words.hashes(), {}, {}
        for row, start, item, score in self._retrieve(words, hashes):
            scores[row, item] = max(score, scores.get((row, item), 0))
            best_match = matches.get((row, item))
            if best_match and set(best_match) <= {1, None}:
                continue
            item_length = self.bounds[item + 1] - self.bounds[item]
            end = min(
                start + 2 * self.matching.chunk_words + item_length,
                words.bounds[row + 1],
            )
            if match := self._verify(
                hashes[max(start - item_length, words.bounds[row]) : end], item
            ):
                matches[row, item] = max(match, best_match or match)

        hits: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, item), match in matches.items():
            hits[row].append((self.item_ids[item], round(scores[row, item], 9), *match))
        return hits

    def _retrieve(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Query the index with each passage, yielding (row, start offset, item, score) candidates.

        Passages are sliding windows of `2 * chunk_words` words with a stride of `chunk_words`.
        """
        stride = self.matching.chunk_words
        window_counts = -(-words.counts // stride)
        window_rows = batches.lengths_to_parent_indices(window_counts)
        starts = words.bounds[window_rows] + stride * batches.concat_ranges(
            0, window_counts
        )
        lengths = np.minimum(words.bounds[window_rows + 1] - starts, 2 * stride)
        passages = np.flatnonzero(
            (lengths > stride) | batches.mark_run_starts(window_rows)
        )
        term_ids = self.index.term_numbers(hashes)
        for batch_slice in batches.slice_by_size(
            lengths[passages], batches.SLICE_BYTES // 8
        ):
            batch = passages[batch_slice]
            terms = term_ids[batches.concat_ranges(starts[batch], lengths[batch])]
            queries = np.repeat(batch, lengths[batch])[terms >= 0]
            for query_ids, entries, scores in self.index.search(
                queries, terms[terms >= 0], self.matching.min_score
            ):
                items = self.item_of_entry[entries]
                yield from zip(
                    window_rows[query_ids],
                    starts[query_ids],
                    items,
                    scores,
                    strict=True,
                )

    def _verify(self, passage_hashes: np.ndarray, item: int) -> _PassageMatch | None:
        """Return a passage's n-gram overlap with an item, or None if the question doesn't match."""

        def compute_overlap(part: np.ndarray, ngram_size: int) -> float | None:
            if not len(part):
                return None
            item_ngrams = batches.distinct(
                hash_ngrams(part, min(len(part), ngram_size))
            )
            passage_ngrams = np.sort(
                hash_ngrams(passage_hashes, min(len(part), ngram_size))
            )
            return np.mean(
                passage_ngrams.searchsorted(item_ngrams, "right")
                > passage_ngrams.searchsorted(item_ngrams)
            )

        words = self.words[self.bounds[item] : self.bounds[item + 1]]
        if len(words) < self.matching.phrase_words and not compute_overlap(
            words, len(words)
        ):
            return None
        parts = np.split(words, [self.asked[item]])
        overlaps = [compute_overlap(part, self.matching.gram_words) for part in parts]
        meets_threshold = [
            overlap >= self.matching.min_overlap
            for overlap in overlaps
            if overlap is not None
        ]
        return (
            _PassageMatch(all(meets_threshold), *overlaps)
            if meets_threshold[0]
            else None
        )
