"""Tests that seed-and-extend deduplication matches brute-force counting of every window."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from quotecast.llm.substring_dedup import remove_duplicate_substrings
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_edge_case_documents,
    generate_words,
)


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]

    def hash_windows(words):
        return [
            hash(tuple(words[i : i + window])) for i in range(len(words) - window + 1)
        ]

    hash_counts = Counter(
        window_hash for words in tokenized_docs for window_hash in hash_windows(words)
    )
    for (doc_id, _), words in zip(rows, tokenized_docs, strict=True):
        starts = [
            i
            for i, window_hash in enumerate(hash_windows(words))
            if hash_counts[window_hash] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], deduped_text


def assert_matches_brute_force(deduped_df, rows, window):
    actual = [
        (*row[:3], list(map(tuple, row.repeats)), row.text)
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, window))


@pytest.mark.parametrize(
    ("window", "anchor_words", "crowd", "vocabulary"),
    [(8, 2, 10**6, 3), (12, 3, 10**6, 2), (8, 4, 12, 3), (6, 6, 2, 4), (1, 8, 3, 3000)],
)
def test_handles_partial_matches_from_small_vocabularies(
    spark, window, anchor_words, crowd, vocabulary
):
    rows = [
        (doc_id, " ".join(generate_words(doc_id, doc_id % 70, vocabulary)))
        for doc_id in range(120)
    ]
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows), window=window, anchor_words=anchor_words, crowd=crowd
    )
    assert_matches_brute_force(deduped_df, rows, window)


@pytest.mark.usefixtures("either_plan")
def test_removes_overlapping_excerpts_and_frequent_boilerplate(spark):
    rng = random.Random(0)
    book = generate_words("book", 3000)
    boilerplate = generate_words("notice", 40)
    rows = []
    for doc_id in range(300):
        start = rng.randrange(2950)
        shared_words = (
            boilerplate
            if doc_id % 3 == 0
            else book[start : start + rng.randrange(30, 50)]
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *generate_words(doc_id, 20),
                        *shared_words,
                        *generate_words(f"{doc_id}.", 9),
                    ]
                ),
            )
        )
    rows += [(300, "echo " * 35), (301, "again\n" * 36), (302, "ab cd ef\t" * 500)]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, rows), window=35), rows, 35
    )


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(
        remove_duplicate_substrings(create_edge_case_documents(spark), window=35),
        EDGE_CASE_ROWS,
        35,
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


@pytest.mark.usefixtures("large_dimensions")
def test_text_column_is_shuffled_once(spark, tmp_path):
    documents(spark, ["same words " * 99, "other words"]).write.parquet(
        str(tmp_path / "docs")
    )
    plan = get_executed_plan(
        remove_duplicate_substrings(spark.read.parquet(str(tmp_path / "docs")))
    )
    assert len(re.findall(r"FileScan parquet \[doc_id\S*,text", plan)) == 1


def test_scales_linearly_with_identical_rows(spark):
    # Emitting a match for every pair of these rows would produce billions of records.
    rows = [(7, " ".join(generate_words("same", 80)))] * 20_000
    deduped_df = remove_duplicate_substrings(documents(spark, rows), window=35)
    assert deduped_df.groupBy("doc_id", "n_removed").count().collect() == [
        (7, 80, 20_000)
    ]
