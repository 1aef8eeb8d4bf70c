"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input directory that also contains the
labels and the benchmark. All stages but the last filter `docs` and preserve its schema. Each result
is written to the shared directory as Parquet and read back by the next stage.
Every stage treats null text as empty, never truncates long text, and returns no rows for empty
input. Extra columns may have any name: the filters pass them through, and packing ignores them.
"""

from pyspark.sql import DataFrame, SparkSession

from quotecast.llm import jobs
from quotecast.llm.corpus import stored
from quotecast.llm.decontamination import drop_contaminated
from quotecast.llm.exact_dedup import drop_exact_duplicates
from quotecast.llm.linear_text import held_out
from quotecast.llm.near_dedup import drop_near_duplicates
from quotecast.llm.quality import drop_low_quality, fit_quality


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled documents in `sf_dir`.

    Rows are scored on their text only. If there are no labels, all rows are kept.
    """
    labels = jobs.read_table(spark, sf_dir, "labels").filter(
        ~held_out(*jobs.QUALITY_HOLDOUT)
    )
    model = fit_quality(jobs.read_table(spark, sf_dir, "documents"), labels)
    return drop_low_quality(docs, model, jobs.SCORE_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingle similarity >= 0.8).

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. An empty benchmark drops nothing."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences. Empty text counts as one EOS token."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the resulting packing plan."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
