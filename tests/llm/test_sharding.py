"""Tests that shards are balanced, stratified by source, and deterministic for a given seed."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotecast.llm.sharding import assign_shards, write_shards
from tests.helpers import to_pandas
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    create_edge_case_documents,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def mixture(spark):
    cases = "WHEN id < 2500 THEN 'web' WHEN id < 3600 THEN 'books' WHEN id < 3640 THEN 'law'"
    return spark.range(4003).selectExpr("id AS doc_id", f"CASE {cases} END AS source")


def assert_balanced_shards(sharded_pdf, num_shards):
    sizes = sharded_pdf.shard.value_counts().reindex(range(num_shards), fill_value=0)
    assert sizes.sum() == len(sharded_pdf) and sizes.max() - sizes.min() <= 1
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.usefixtures("either_plan")
def test_each_shard_and_its_first_half_preserve_source_proportions(mixture):
    sharded_pdf = to_pandas(assign_shards(mixture, 13)).fillna({"source": "none"})
    assert sorted(sharded_pdf.doc_id) == list(range(4003))
    assert_balanced_shards(sharded_pdf, 13)
    proportions = sharded_pdf.source.value_counts(normalize=True)
    for subset_pdf in (sharded_pdf, sharded_pdf[sharded_pdf.slot < 150]):
        counts = pd.crosstab(subset_pdf.shard, subset_pdf.source)
        for source, proportion in proportions.items():
            assert (counts[source] - proportion * counts.sum(axis=1)).abs().max() < 2
    web_pdf = sharded_pdf[sharded_pdf.source == "web"]
    assert abs(web_pdf.doc_id.corr(web_pdf.shard)) < 0.1


def test_order_depends_on_seed_but_not_partitioning(mixture):
    baseline = collect_sorted_rows(assign_shards(mixture, 5), "*")
    assert (
        collect_sorted_rows(assign_shards(mixture.repartition(7), 5), "*") == baseline
    )
    assert collect_sorted_rows(assign_shards(mixture, 5, seed=1), "*") != baseline


def test_single_document_sources_are_spread_evenly_across_shards(spark):
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id < 2000, -1, id) AS source"
    )
    sharded_pdf = to_pandas(assign_shards(docs_df, 4))
    assert (
        sharded_pdf[sharded_pdf.source >= 0]
        .shard.value_counts()
        .between(450, 550)
        .all()
    )


def test_written_shards_are_in_slot_order(mixture, tmp_path):
    write_shards(assign_shards(mixture, 3), str(tmp_path / "out"))
    for shard, size in enumerate([1335, 1334, 1334]):
        files = sorted(Path(tmp_path, "out", f"shard={shard}").glob("*.parquet"))
        assert pd.concat(map(pd.read_parquet, files)).slot.tolist() == list(range(size))


@pytest.mark.parametrize("shards", [5, 40])
def test_handles_edge_case_rows(spark, shards):
    sharded_df = assign_shards(create_edge_case_documents(spark), shards)
    assert collect_sorted_rows(sharded_df, "doc_id", "text", "draw") == sort_rows(
        (*row, "mine") for row in EDGE_CASE_ROWS
    )
    assert_balanced_shards(to_pandas(sharded_df.select("shard", "slot")), shards)


def test_handles_empty_input(mixture):
    assert assign_shards(mixture.limit(0), 3).collect() == []


def test_shards_match_reference_implementation(spark):
    docs_df = spark.range(1003).selectExpr(
        "id AS doc_id", "nullif(least(id % 23, 4), 2) AS source"
    )
    seed = F.lit(0)
    hashes = F.xxhash64(seed, "source", F.isnull("source")), F.xxhash64(seed, "doc_id")
    shuffled = sorted(docs_df.select(*hashes, "doc_id").collect())
    fractional_ranks = []
    for stratum in {row[0] for row in shuffled}:
        ids, offset = [
            row[2] for row in shuffled if row[0] == stratum
        ], stratum % 2**30 / 2**30
        fractional_ranks += [
            ((rank + offset) / len(ids), doc_id) for rank, doc_id in enumerate(ids)
        ]
    shards = [[] for _ in range(7)]
    for global_rank, (_, doc_id) in enumerate(sorted(fractional_ranks)):
        shards[global_rank * 7 // 1003].append(doc_id)
    actual = sorted(
        assign_shards(docs_df, 7).select("shard", "slot", "doc_id").collect()
    )
    assert actual == [
        (shard, *entry) for shard, ids in enumerate(shards) for entry in enumerate(ids)
    ]
