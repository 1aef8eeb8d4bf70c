"""Jobs that run each corpus operator on an input directory with production settings.

The directory contains `documents.parquet` (`doc_id`, `text`, `source`), `labels.parquet` (`doc_id`,
`quality`, `toxic`) and `benchmark.parquet` (`item_id`, `text`). The jobs return audit tables with
digests in place of texts and token ids; the underlying operators return the full values.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.llm import packing, token_counts
from quotecast.llm.corpus import text_or_empty
from quotecast.llm.decontamination import MatchConfig, find_leaks
from quotecast.llm.exact_dedup import find_exact_duplicates
from quotecast.llm.fill_in_middle import apply_fill_in_middle, restore_text
from quotecast.llm.filter_audit import HeuristicThresholds, audit_heuristics
from quotecast.llm.linear_text import LinearTextModel, SamplingConfig, held_out
from quotecast.llm.mixing import Weights, mix_sources
from quotecast.llm.near_dedup import ForestConfig, find_near_duplicates
from quotecast.llm.pii import find_pii
from quotecast.llm.quality import fit_quality
from quotecast.llm.sharding import assign_shards
from quotecast.llm.substring_dedup import remove_duplicate_substrings
from quotecast.llm.toxicity import TOXICITY_SAMPLE, fit_toxicity

SCORE_THRESHOLD = 0.3
# Labels excluded from classifier training, as (number of folds, held-out fold).
QUALITY_HOLDOUT = 5, 0
TOXICITY_HOLDOUT = 4, 2
BASE_PII_KINDS = "email", "ip", "card", "phone"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` from the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def substring_dedup(
    spark: SparkSession, input_dir: str, *, window: int = 35
) -> DataFrame:
    """Count the words that substring deduplication removes from each document."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, input_dir, "documents"), window=window
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        F.size("repeats").cast("bigint").alias("n_repeats"),
    )


def near_dedup(
    spark: SparkSession,
    input_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.8,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Cluster near-duplicates and keep the document with the smallest id in each cluster."""
    docs_df = read_table(spark, input_dir, "documents")
    return find_near_duplicates(
        docs_df, shingle_words=shingle_words, threshold=threshold, forest=forest
    )


def decontamination(
    spark: SparkSession, input_dir: str, *, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report the benchmark items found in each document, with overlap scores."""
    benchmark_df = read_table(spark, input_dir, "benchmark")
    return find_leaks(
        _read_texts(spark, input_dir), benchmark_df, matching=matching
    ).selectExpr(
        "doc_id",
        "contaminated",
        "CAST(size(leaks) AS bigint) AS n_items",
        "concat_ws(',', CAST(leaks.item_id AS array<string>)) AS items",
        "coalesce(array_max(leaks.score), 0) AS score",
        "coalesce(array_max(leaks.question_overlap), 0) AS question_overlap",
        "coalesce(array_max(leaks.answer_overlap), 0) AS answer_overlap",
        "concat_ws(',', CAST(questions.item_id AS array<string>)) AS unanswered_items",
    )


def best_fit_packing(
    spark: SparkSession, input_dir: str, *, capacity: int = 2048
) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_packing_plan(
        read_table(spark, input_dir, "documents"), capacity=capacity
    )


def build_packing_plan(
    docs_df: DataFrame,
    *,
    capacity: int = 2048,
    vocabulary: str = "word_bpe_49k.json",
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and pack `docs_df`, replacing each chunk's token ids with their CRC-32."""
    chunks_df = packing.tokenize_and_chunk(
        docs_df, vocabulary, capacity=capacity, end_id=end_id
    )
    checksums_df = chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(
        checksums_df, capacity=capacity, keys=["doc_id", "piece", "ids_crc32"]
    )


def token_attribution(
    spark: SparkSession,
    input_dir: str,
    *,
    vocabulary: str = "byte_bpe_50k.tiktoken",
    rule: str = "majority",
) -> DataFrame:
    """Count each document's tokens and attribute them to its sentences."""
    sections = token_counts.split_sentences()
    counts_df = token_counts.count_tokens(
        _read_texts(spark, input_dir), sections, vocabulary, rule=rule
    )
    return counts_df.drop("text")


def stratified_shards(
    spark: SparkSession, input_dir: str, *, shards: int = 40, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot, stratified by source."""
    text = text_or_empty("text")
    checksums_df = read_table(spark, input_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("bigint") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(
        checksums_df, shards, keys=["doc_id", "text_crc32"], seed=seed
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "source",
    )


def toxicity_scores(
    spark: SparkSession, input_dir: str, *, sample: SamplingConfig = TOXICITY_SAMPLE
) -> DataFrame:
    """Score each document for toxicity, with a quarter of the labels held out."""
    return _classify_documents(
        spark, input_dir, fit_toxicity, held_out(*TOXICITY_HOLDOUT), sample
    )


def quality_scores(
    spark: SparkSession, input_dir: str, *, sample: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Score each document for quality, with a fifth of the labels held out."""
    return _classify_documents(
        spark, input_dir, fit_quality, held_out(*QUALITY_HOLDOUT), sample
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end and count the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_pii(_read_texts(spark, input_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def exact_dedup(
    spark: SparkSession, input_dir: str, *, keep_text: bool = True
) -> DataFrame:
    """Group exact duplicates after normalizing whitespace, keeping the smallest id per group."""
    return find_exact_duplicates(
        read_table(spark, input_dir, "documents"), keep_text=keep_text
    )


def source_mixture(
    spark: SparkSession,
    input_dir: str,
    *,
    weights: Weights = (5, 2, 1),
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources by weight and count the words each document contributes."""
    docs_df = read_table(spark, input_dir, "documents")
    return mix_sources(
        docs_df, weights, share=share, max_epochs=max_epochs, seed=seed
    ).usage()


def infilling_examples(
    spark: SparkSession,
    input_dir: str,
    *,
    percent: int = 50,
    spm_percent: int = 80,
    seed: int = 42,
) -> DataFrame:
    """Apply fill-in-the-middle to a sample of documents, with digests to verify the round trip."""
    docs_df = _read_texts(spark, input_dir)
    return apply_fill_in_middle(
        docs_df, percent=percent, spm_percent=spm_percent, seed=seed
    ).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def filter_interactions(
    spark: SparkSession,
    input_dir: str,
    *,
    heuristics: HeuristicThresholds = HeuristicThresholds(),
) -> DataFrame:
    """Count the documents removed by five common filters, per source, ordering and step."""
    docs_df, labels_df = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    return audit_heuristics(docs_df, labels_df, heuristics)


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    docs_df = read_table(spark, input_dir, "documents")
    return sizing.spread(docs_df.select("doc_id", "text"), "doc_id")


def _classify_documents(
    spark: SparkSession,
    input_dir: str,
    fit_model: Callable[..., LinearTextModel],
    is_held_out: Column,
    sample: SamplingConfig,
) -> DataFrame:
    train_labels_df = read_table(spark, input_dir, "labels").filter(~is_held_out)
    model = fit_model(
        read_table(spark, input_dir, "documents"), train_labels_df, sample=sample
    )
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    scored_df = model.score(_read_texts(spark, input_dir))
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


JOBS = (
    substring_dedup,
    near_dedup,
    decontamination,
    best_fit_packing,
    token_attribution,
    stratified_shards,
    toxicity_scores,
    personal_data,
    quality_scores,
    exact_dedup,
    source_mixture,
    infilling_examples,
    filter_interactions,
)
