"""Integration tests for the jobs and the pipeline on the sample corpus."""

import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from quotecast.llm import jobs, statements
from quotecast.llm.corpus import stored
from tests.helpers import to_pandas, assert_same_rows
from tests.llm.corpora import create_edge_case_documents, collect_sorted_rows
from tests.llm.test_mixing import assert_on_target
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.llm.test_packing import get_sequence_lengths, reference_token_ids
from tests.llm.test_pii import reference_spans
from tests.llm.test_sharding import assert_balanced_shards


@pytest.fixture(scope="module")
def corpus_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return (
        pd.read_parquet(f"{corpus_dir}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )


def index_by_doc_id(df):
    return to_pandas(df).set_index("doc_id").sort_index()


def flag_contaminated_texts(texts, data_dir):
    """Flag texts that contain a benchmark item verbatim after whitespace normalisation."""
    items = [
        " ".join(text.split())
        for text in pd.read_parquet(f"{data_dir}/benchmark.parquet").text
    ]
    normalised = texts.str.split().str.join(" ")
    return normalised.map(lambda text: any(item in text for item in items))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(jobs.exact_dedup, statements.EXACT_DEDUP, id="exact"),
        pytest.param(jobs.near_dedup, statements.NEAR_DEDUP, id="near"),
        pytest.param(jobs.substring_dedup, statements.SUBSTRING_DEDUP, id="substring"),
        pytest.param(
            jobs.infilling_examples, statements.INFILLING_EXAMPLES, id="infilling"
        ),
        pytest.param(
            jobs.filter_interactions, statements.FILTER_INTERACTIONS, id="filters"
        ),
    ],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(job(spark, corpus_dir).toArrow(), expected)


def test_decontamination_flags_documents_with_benchmark_items(spark, corpus_dir, texts):
    expected = flag_contaminated_texts(texts, corpus_dir)
    assert expected.sum() > 10
    assert index_by_doc_id(jobs.decontamination(spark, corpus_dir)).contaminated.equals(
        expected
    )


def test_packing_is_within_two_sequences_of_lower_bound(spark, corpus_dir, texts):
    packed = jobs.best_fit_packing(spark, corpus_dir)
    lengths = get_sequence_lengths(packed)
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) / 2048 + 2
    expected = {
        (doc_id, start): zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in chunk)
        )
        for doc_id, token_ids in zip(
            texts.index, reference_token_ids(texts), strict=True
        )
        for start in range(0, len(token_ids) + 1, 2048)
        for chunk in [[*token_ids, 0][start : start + 2048]]
    }
    assert {
        (row.doc_id, row.start): row.ids_crc32 for row in packed.collect()
    } == expected


def test_sentence_token_counts_sum_to_document_totals(spark, corpus_dir, texts):
    result = index_by_doc_id(jobs.token_attribution(spark, corpus_dir))
    assert [
        sum(section["tokens"] for section in sections) for sections in result.sections
    ] == list(result.n_tokens)
    assert [sections[-1]["end"] for sections in result.sections] == list(
        texts.str.len()
    )


def test_shard_assignments_include_sizes_and_checksums(spark, corpus_dir, texts):
    assignments = index_by_doc_id(jobs.stratified_shards(spark, corpus_dir))
    encoded = texts.str.encode("utf-8")
    assert_balanced_shards(assignments, 40)
    assert assignments["size"].equals(encoded.map(len) + 16)
    assert assignments.text_crc32.equals(encoded.map(zlib.crc32))


def test_mixture_meets_source_targets(spark, corpus_dir, texts):
    usage = index_by_doc_id(jobs.source_mixture(spark, corpus_dir))
    assert list(usage["size"]) == [len(text.encode().split()) for text in texts]
    assert_on_target(usage, (5, 2, 1))


def test_pii_spans_and_digests_match_reference(spark, corpus_dir, texts):
    result = index_by_doc_id(jobs.personal_data(spark, corpus_dir))
    expected_spans = [
        ",".join("{}:{}:{}".format(*span) for span in reference_spans(text))
        for text in texts
    ]
    secret_matches = [
        [*re.finditer('(?<=token = ")[0-9a-f]{40}(?=")', text)] for text in texts
    ]
    assert any(secret_matches)
    for spans, base_spans, matches in zip(
        result.spans, expected_spans, secret_matches, strict=True
    ):
        secret_spans = ["secret:{}:{}".format(*match.span()) for match in matches]
        assert spans == ",".join(filter(None, [base_spans, *secret_spans]))
    assert list(result.base_sha256) == [
        hashlib.sha256(doc_spans.encode()).hexdigest() for doc_spans in expected_spans
    ]
    assert list(result.n_card) == [
        doc_spans.count("card") for doc_spans in expected_spans
    ]


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(jobs.quality_scores, "quality", 5, 0), (jobs.toxicity_scores, "toxic", 4, 2)],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, corpus_dir, tmp_path, job, label, folds, fold
):
    scored = index_by_doc_id(job(spark, corpus_dir))
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in scored.index
    ]
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet").set_index("doc_id")
    held_out_ids = labels.index[scored.held_out[labels.index]]
    assert (
        scored.predicted[held_out_ids] == labels[label][held_out_ids]
    ).mean() >= 0.95

    labels.loc[held_out_ids, label] ^= 1
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    docs[::-1].to_parquet(tmp_path / "documents.parquet", index=False)
    assert index_by_doc_id(job(spark, str(tmp_path))).equals(scored)


def test_each_stage_filters_previous_stage_output(spark, corpus_dir, texts):
    source = docs = jobs.read_table(spark, corpus_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, corpus_dir))
        assert docs.dtypes == source.dtypes
        stage_outputs.append(index_by_doc_id(docs).text)
    high_quality, exact_deduped, near_deduped, decontaminated = stage_outputs

    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    assert (labels.doc_id.isin(high_quality.index) == labels.quality).mean() > 0.98
    assert exact_deduped.equals(
        high_quality[
            ~high_quality.str.replace(r"[ \t-\r]+", " ", regex=True).duplicated()
        ]
    )
    assert near_deduped.equals(
        exact_deduped[
            [row[-1] for row in sorted(brute_force_near_dedup(list(exact_deduped), 5))]
        ]
    )
    assert decontaminated.equals(
        near_deduped[~flag_contaminated_texts(near_deduped, corpus_dir)]
    )
    assert (
        len(texts)
        > len(high_quality)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    assert set(to_pandas(corpus_pipeline.run(spark, corpus_dir)).doc_id) == set(
        decontaminated.index
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage
):
    docs = create_edge_case_documents(spark)
    result = stored(stage(spark, docs, sample_dir))
    if name == "best_fit_packing":
        assert set(collect_sorted_rows(result, "doc_id")) == set(
            collect_sorted_rows(docs, "doc_id")
        )
    else:
        assert result.dtypes == docs.dtypes
        assert set(collect_sorted_rows(result, "*")) <= set(
            collect_sorted_rows(docs, "*")
        )
    assert stage(spark, docs.limit(0), sample_dir).collect() == []
