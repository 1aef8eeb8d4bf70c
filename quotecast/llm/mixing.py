"""Mix sources to target weights, interleaving them evenly throughout the training order.

Each source's documents are reshuffled every epoch, concatenated and split into *blocks* with a
fixed number of tokens. The training order is a sequence of *slots*. Slot i maps to the golden-ratio
point frac(i / 1.618...), which falls in one source's interval of the cumulative weights, and a
source's k-th slot is assigned its k-th block.

Points and weights are both measured in blocks, and the points are a permutation of the block
indices. Each source therefore gets exactly one slot per block, and any contiguous range of slots is
within a few blocks of the target mixture. Sources stay in a DataFrame and all sorts are
range-partitioned, which handles both heavy skew and one source per document. Building the plan
does not shuffle any text.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.llm.corpus import stored, text_or_empty, split_words
from quotecast.llm.running_totals import with_exclusive_prefix_sums
from quotecast.operators.joins import join_dimensions
from quotecast.operators.numbering import add_row_numbers
from quotecast.workspace import create_small_df

Weights = Mapping[str | None, float] | Sequence[float]
_Conversion = Callable[[Column], Column]

# Number of integers to search on either side of the ideal golden-ratio step.
_STEP_SEARCH_RADIUS = 64
# Matches a word and its leading whitespace. The last word also includes trailing whitespace.
_WORD_WITH_WHITESPACE = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++\z)?"


@dataclass(frozen=True)
class MixturePlan:
    """The assignment of document spans to training slots for a source mixture.

    `sources` has one row per `source` with its `source_size`, `weight` and `target`. `spans` has
    one row per document chunk in a block: `length` tokens starting at document token `start` are
    placed at `offset` in `slot`, during the source's `epoch`. `sized` has one row per input row,
    with its token count.
    """

    sized: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return every input row's `doc_id`, `size`, `source_size`, `target`, `taken`, `source`."""
        tokens_used_df = self.spans.groupBy("row").agg(F.sum("length").alias("taken"))
        joined_df = _join_source_columns(
            self.sized, self.sources, "source_size", "target"
        )
        usage_df = joined_df.join(tokens_used_df, "row", "left").fillna(0, "taken")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(
        self, docs_df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each block's `slot`, `source` and `text`, for a plan based on word counts.

        Whitespace is preserved, so a document's chunks from one epoch concatenate to its exact
        text. Chunks within a block are separated by newlines. It is an error if a planned document
        is missing from `docs_df`.
        """

        def tokenize(text: Column) -> Column:
            return F.regexp_extract_all(text, F.lit(_WORD_WITH_WHITESPACE), 0)

        text = text_or_empty(text_col)
        content_df = docs_df.select(_content_hash(id_col, text), text)
        blocks_df = self._filled(
            content_df, tokenize, lambda words: F.array_join(words, "")
        )
        return blocks_df.select(
            "slot", "source", F.array_join("pieces.value", "\n").alias("text")
        )

    def token_blocks(
        self,
        docs_df: DataFrame,
        tokens_col: str,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return the token blocks of a plan whose `size_col` held the lengths of `tokens_col`.

        Each block has a `slot`, `source` and `tokens`. `doc_ids` and `offsets` give each chunk's
        document and start position, as needed for an attention mask. It is an error if a planned
        document is missing from `docs_df` or has fewer tokens than the plan requires.
        """
        content_df = docs_df.select(
            _content_hash(id_col, text_or_empty(text_col)), tokens_col
        )
        return self._filled(
            content_df, lambda tokens: tokens, lambda tokens: tokens
        ).select(
            "slot",
            "source",
            F.flatten("pieces.value").alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )

    def _filled(
        self, content_df: DataFrame, tokenize: _Conversion, merge_tokens: _Conversion
    ) -> DataFrame:
        """Return each block's ordered `pieces`, sliced from (content hash, document) rows.

        `tokenize` converts a document to a token array, and `merge_tokens` converts a slice of it
        to a chunk's `value`. Each document is fetched once, however many epochs and blocks use it.
        """
        deduped_df = content_df.toDF("content", "document").dropDuplicates(["content"])
        doc_spans_df = self.spans.groupBy("row", "doc_id", "content", "source").agg(
            F.collect_list(F.struct("slot", "offset", "start", "length")).alias("spans")
        )
        joined_df = join_dimensions(
            stored(doc_spans_df), deduped_df, on="content", row_id="row"
        )
        error_message = F.format_string(
            "document %s is not as it was when the mix was planned", "doc_id"
        )

        def extract_chunk(span: Column, tokens: Column) -> Column:
            is_in_bounds = F.size(tokens) >= span.start + span.length
            value = F.when(
                is_in_bounds, merge_tokens(F.slice(tokens, span.start + 1, span.length))
            )
            return span.withField(
                "value", value.otherwise(F.raise_error(error_message))
            )

        # Bind the tokens to a lambda variable to tokenize once per document, not once per chunk.
        chunks = F.transform(
            F.array(tokenize(F.col("document"))),
            lambda tokens: F.transform(
                "spans", lambda span: extract_chunk(span, tokens)
            ),
        )
        grouped_chunks = joined_df.select(
            "source", "doc_id", F.inline(chunks[0])
        ).groupBy("slot", "source")
        sorted_chunks = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "value"))
        )
        return grouped_chunks.agg(sorted_chunks.alias("pieces"))


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    size_col: str | None = None,
) -> MixturePlan:
    """Plan a mixture of `share` times the corpus token count, allocated to sources by `weights`.

    `weights` is either a mapping from source to weight, defaulting to 0, or a list assigned
    round-robin to the sources sorted by code point, nulls last. Each target is capped at
    `max_epochs` epochs of its source. The excess is redistributed by weight, and if every source
    is capped the mixture is smaller. Each source contributes its target, rounded to a whole token,
    and only its last block may be partial. Tokens are words unless `size_col` provides the counts.

    A null source is treated as a separate source. Null or empty texts, and null or negative sizes,
    count as zero tokens and are never selected; long texts span multiple blocks. Duplicate rows and
    rows with null ids each count, and rows with the same id and text may appear in either order.
    The plan is deterministic given the rows and `seed`. Other columns are ignored, and empty input
    returns an empty plan.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, share) < 0
        or min(max_epochs, block_tokens) < 1
    ):
        raise ValueError(
            "weights and share must be 0 or more, epochs and block size 1 or more"
        )
    text = text_or_empty(text_col)
    token_count = (
        F.greatest(F.col(size_col), F.lit(0)) if size_col else F.size(split_words(text))
    )
    doc_sizes_df = sizing.spread(docs_df, id_col).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        _content_hash(id_col, text).alias("content"),
        token_count.cast("bigint").alias("size"),
    )
    doc_sizes_df = stored(doc_sizes_df)

    sources_df = _with_targets(
        _compute_source_weights(doc_sizes_df, weights), share, max_epochs
    )
    sources_df = _with_quotas_and_offsets(sources_df, block_tokens)
    blocks_df = _build_shuffled_blocks(doc_sizes_df, sources_df, block_tokens, seed)
    spans_df = blocks_df.join(_schedule(blocks_df, seed), "block").drop(
        "block", "first_block"
    )
    return MixturePlan(doc_sizes_df, sources_df, spans_df)


def find_golden_ratio_step(num_points: int) -> int:
    """Return a step near `num_points` / 1.618... whose multiples cover all positions evenly.

    Their discrepancy is bounded by the sum of the continued fraction terms of step / num_points
    (Niederreiter, 1992). The golden ratio's terms are all 1; this picks the nearby coprime step
    with the smallest sum.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, num_points
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = (math.isqrt(5 * num_points**2) - num_points) // 2
    candidates = range(
        max(ideal_step - _STEP_SEARCH_RADIUS, 1), ideal_step + _STEP_SEARCH_RADIUS
    )
    coprime_steps = (step for step in candidates if math.gcd(step, num_points) == 1)
    return min(
        coprime_steps,
        key=lambda step: (sum_partial_quotients(step), abs(step - ideal_step)),
    )


def _content_hash(id_col: str, text: Column) -> Column:
    return F.xxhash64(F.col(id_col).cast("bigint"), text)


def _compute_source_weights(doc_sizes_df: DataFrame, weights: Weights) -> DataFrame:
    """Return each `source` with its number of `documents`, `source_size` and `weight`."""
    agg_exprs = F.count("*").alias("documents"), F.sum("size").alias("source_size")
    sources_df = stored(doc_sizes_df.groupBy("source").agg(*agg_exprs))
    if isinstance(weights, Mapping):
        weights_df = create_small_df(
            doc_sizes_df.sparkSession, weights.items(), "name string, weight double"
        )
        joined_df = sources_df.join(
            F.broadcast(weights_df), F.equal_null("source", "name"), "left"
        )
        return joined_df.drop("name").fillna(0, "weight")
    flagged_df = sources_df.withColumn("unnamed", F.isnull("source"))
    numbered_df = add_row_numbers(flagged_df, ["unnamed", "source"], into="turn")
    weight = F.lit([float(value) for value in weights])[F.col("turn") % len(weights)]
    return numbered_df.select(*sources_df.columns, weight.alias("weight"))


def _with_targets(sources_df: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add `target`: the weight times a common scale factor, capped at the source's token limit.

    The scale grows until the targets fill the token budget (water-filling). Each iteration
    redistributes the excess of capped sources to the others. This is Newton's method on a concave
    function, and converges in a few iterations.
    """
    weight = F.col("weight")
    token_limit = F.col("source_size") * max_epochs
    token_budget = share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale > token_limit
        agg_exprs = F.sum(F.when(is_capped, token_limit)), F.sum(
            F.when(~is_capped, weight)
        )
        num_capped, capped_tokens, uncapped_weight = sources_df.agg(
            F.count_if(is_capped), *agg_exprs
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(weight * scale, token_limit.cast("double"))
            )
        scale = (token_budget - (capped_tokens or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _with_quotas_and_offsets(sources_df: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's integer token `quota` and its starting token and block offsets."""
    quotas_df = sources_df.selectExpr(
        "*",
        "CAST(round(target) AS bigint) AS quota",
        "(quota + source_size - 1) DIV greatest(source_size, 1) AS epochs",
        "epochs * source_size AS tokens",
        f"(quota + {block_tokens - 1}) DIV {block_tokens} AS blocks",
    )
    offset_cols = {"first_token": "tokens", "first_block": "blocks"}
    return with_exclusive_prefix_sums(quotas_df, ["source"], offset_cols)


def _join_source_columns(
    doc_sizes_df: DataFrame, sources_df: DataFrame, *columns: str
) -> DataFrame:
    """Join source-level `columns` onto each row, handling null and skewed sources."""
    join_key = F.concat_ws("=", F.lit(""), "source").alias("key")
    lookup_df = sources_df.select(join_key, *columns)
    counts_df = sources_df.select(join_key, "documents")
    return join_dimensions(
        doc_sizes_df.select("*", join_key),
        lookup_df,
        on="key",
        row_id="row",
        key_counts=counts_df,
    )


def _build_shuffled_blocks(
    doc_sizes_df: DataFrame, sources_df: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Shuffle each source per epoch and split it, up to its quota, into spans of numbered blocks."""
    layout_cols = "quota", "first_token", "first_block"
    eligible_df = _join_source_columns(
        doc_sizes_df, sources_df, "epochs", *layout_cols
    ).filter("size > 0 AND quota > 0")
    epochs_df = eligible_df.selectExpr(
        *doc_sizes_df.columns, *layout_cols, "explode(sequence(0, epochs - 1)) AS epoch"
    )
    keyed_df = epochs_df.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "content"))
    offsets_df = with_exclusive_prefix_sums(
        keyed_df, ["first_block", "epoch", "draw", "row"], {"before": "size"}
    )
    ranges_df = offsets_df.selectExpr(
        "*", "before - first_token AS low", "least(low + size, quota) AS high"
    )
    block_rank_expr = f"explode(sequence(low DIV {block_tokens}, (high - 1) DIV {block_tokens})) AS rank"
    spans_df = ranges_df.filter("low < high").selectExpr("*", block_rank_expr)

    block_start = F.col("rank") * block_tokens
    span_start = F.greatest("low", block_start)
    span_end = F.least("high", block_start + block_tokens)
    return spans_df.select(
        *doc_sizes_df.drop("size").columns,
        "epoch",
        "first_block",
        (F.col("first_block") + F.col("rank")).alias("block"),
        (span_start - block_start).alias("offset"),
        (span_start - F.col("low")).alias("start"),
        (span_end - span_start).alias("length"),
    )


def _schedule(blocks_df: DataFrame, seed: int) -> DataFrame:
    """Assign a `block` to every `slot`.

    Blocks are numbered consecutively by source, so their indices act as cumulative weights: point p
    maps to the source of block p. Numbering the slots by (source, slot) yields the same indices.
    """
    point_sources_df = blocks_df.filter("offset = 0").selectExpr(
        "block AS point", "first_block"
    )
    num_slots = max(point_sources_df.count(), 1)
    point_expr = f"(CAST(id AS decimal(19)) * {find_golden_ratio_step(num_slots)} + {seed % num_slots}) % {num_slots}"
    slots_df = blocks_df.sparkSession.range(num_slots).selectExpr(
        "id AS slot", f"bigint({point_expr}) AS point"
    )
    slot_sources_df = slots_df.join(point_sources_df, "point").drop("point")
    return add_row_numbers(slot_sources_df, ["first_block", "slot"], into="block").drop(
        "first_block"
    )
