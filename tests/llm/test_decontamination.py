"""Test that pruned retrieval is lossless and verification separates leaks from incidental overlap."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotecast.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from quotecast.llm.wand import InvertedIndex
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_edge_case_documents,
    generate_words,
    collect_sorted_rows,
    sentence,
)

OVERLAP_COLUMNS = "question_overlap", "answer_overlap"


def create_benchmark_items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def collect_leaked_item_ids(result_df):
    return {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in result_df.collect()
    }


@pytest.mark.parametrize("threshold", [0.15, 0.4, 0.7])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    term_probs = 0.9 / np.arange(1, 301) ** 0.8
    entry_has_term = rng.random((700, 300)) < term_probs
    impacts = rng.random((700, 300)) ** 3 * entry_has_term / term_probs**0.3
    impacts /= impacts.sum(axis=1, keepdims=True)
    query_has_term = rng.random((150, 300)) < 2 * term_probs
    entries, terms = np.nonzero(impacts)
    index = InvertedIndex(terms, entries, impacts[entries, terms])

    queries, terms = np.nonzero(query_has_term)
    term_ids = index.term_numbers(terms)
    hit_batches = index.search(
        queries[term_ids >= 0], term_ids[term_ids >= 0], threshold
    )
    query_ids, entry_ids, actual_scores = map(
        np.concatenate, zip(*hit_batches, strict=True)
    )
    expected_scores = query_has_term @ impacts.T
    assert sorted(zip(query_ids, entry_ids)) == list(
        zip(*np.nonzero(expected_scores >= threshold))
    )
    assert len(actual_scores) > 100
    np.testing.assert_allclose(actual_scores, expected_scores[query_ids, entry_ids])


@pytest.mark.parametrize("shard_words", [10**6, 700])
def test_finds_items_at_every_offset_and_length(spark, shard_words):
    items = [sentence(f"item {item_id}", 5 + item_id * 7) for item_id in range(20)]
    texts = [
        f"{sentence(i, i)} {items[i % 20]} {sentence('end', i % 3)}" for i in range(200)
    ]
    docs_df = documents(
        spark, [*texts, sentence("clean", 900), f"{items[3]}\n{items[17]}"]
    )
    result_df = find_leaks(
        docs_df, create_benchmark_items(spark, items), shard_words=shard_words
    )
    assert collect_leaked_item_ids(result_df) == {
        **{i: [i % 20] for i in range(200)},
        200: [],
        201: [3, 17],
    }


def test_verifies_questions_and_answers_separately(spark):
    question = generate_words("question", 30)
    answer = generate_words("answer", 6)
    items_df = spark.createDataFrame(
        [(7, " ".join(question), " ".join(answer))],
        "item_id int, text string, answer string",
    )
    texts = [
        " ".join(question + answer),
        "“" + "”,\n“".join(question + answer).upper() + "”",
        " ".join([*question[:12], "reworded", *question[13:], *answer]),
        " ".join(question),
        " ".join(answer),
        " ".join(random.Random(0).sample(question + answer, 36)),
        " ".join(question + generate_words("between", 400) + answer),
    ]
    result_df = find_leaks(documents(spark, texts), items_df, answer_col="answer")
    leaks, questions = (
        collect_sorted_rows(
            result_df.select("doc_id", F.inline(column)), "doc_id", *OVERLAP_COLUMNS
        )
        for column in ("leaks", "questions")
    )
    assert leaks == [(0, 1, 1), (1, 1, 1), (2, 25 / 28, 1)] and questions == [
        (3, 1, 0),
        (6, 1, 0),
    ]
    assert collect_sorted_rows(result_df.filter("contaminated"), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_finds_short_and_cjk_items_and_ignores_common_prefixes(spark):
    items = [
        "Capital of Burkina? Ouagadougou",
        "世界上最高的山峰叫什么名字，它位于哪两个国家之间？珠穆朗玛峰",
        "Which of the following is true? Enzymes catalyse",
    ]
    texts = [
        "So: capital of Burkina - OUAGADOUGOU!",
        f"今天的问题是{items[1].replace('？', ' ')}谢谢",
        "Ouagadougou is the capital of Burkina Faso",
        "Tax quiz. Which of the following is deductible for you",
    ]
    clean_df = drop_contaminated(
        documents(spark, texts), create_benchmark_items(spark, items)
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(2,), (3,)]


def brute_force_leaks(texts, items, chunk_words):
    """Score every passage against every chunk, then verify matches by n-gram overlap in context."""
    chunks = []
    for item_id, words in enumerate(items):
        span = math.ceil(len(words) / math.ceil(len(words) / chunk_words))
        chunks += [
            (item_id, Counter(words[i : i + span])) for i in range(0, len(words), span)
        ]
    doc_freq = Counter(word for _, counts in chunks for word in counts)
    avg_chunk_length = sum(map(len, items)) / len(chunks)

    def bm25(counts, words):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_chunk_length)
        idf = {
            term: math.log((len(chunks) + 1) / (doc_freq[term] + 0.5))
            for term in counts
        }
        return sum(
            idf[term] * counts[term] / (counts[term] + length_norm)
            for term in counts
            if term in words
        )

    def ngram_overlap(target, words, n):
        target_ngrams, doc_ngrams = (
            set(zip(*(tokens[i:] for i in range(n)))) for tokens in (target, words)
        )
        return len(target_ngrams & doc_ngrams) / len(target_ngrams) if target else None

    best_matches = {}
    for (doc_id, words), (item_id, counts) in product(enumerate(texts), chunks):
        item = items[item_id]
        question_len = math.ceil(0.75 * len(item))
        for start in range(0, max(len(words) - chunk_words, 1), chunk_words):
            if (
                bm25(counts, words[start : start + 2 * chunk_words])
                < 0.5 * bm25(counts, counts) - 1e-9
            ):
                continue
            context = words[
                max(start - len(item), 0) : start + 2 * chunk_words + len(item)
            ]
            overlaps = [
                ngram_overlap(part, context, min(len(part), 3))
                for part in (item[:question_len], item[question_len:])
            ]
            if overlaps[0] >= 0.5 and (
                len(item) >= 5 or ngram_overlap(item, context, len(item))
            ):
                match = overlaps[1] is None or overlaps[1] >= 0.5, *overlaps
                best_matches[doc_id, item_id] = max(
                    match, best_matches.get((doc_id, item_id), match)
                )
    return sort_rows((*pair, *match) for pair, match in best_matches.items())


@pytest.mark.usefixtures("large_dimensions")
@pytest.mark.parametrize("shard_words", [10**6, 500])
def test_matches_brute_force_on_edited_partial_and_short_items(spark, shard_words):
    rng = random.Random(0)
    items = [generate_words(f"item {n}", 1 + 2 * n, 400) for n in range(30)]
    texts = []
    for seed in range(300):
        item, edit_rate = rng.choice(items), rng.choice([0, 0.1, 0.3])
        excerpt = item[
            rng.choice([0, 0, 3]) : math.ceil(len(item) * rng.choice([1, 1, 0.85, 0.6]))
        ]
        edited = ["other" if rng.random() < edit_rate else word for word in excerpt]
        texts.append(
            generate_words(seed, seed % 70, 400)
            + edited
            + generate_words(-seed, seed % 23, 400)
        )
    docs_df = documents(spark, map(" ".join, texts))
    items_df = create_benchmark_items(spark, map(" ".join, items))
    result_df = find_leaks(
        docs_df, items_df, matching=MatchConfig(chunk_words=16), shard_words=shard_words
    )
    matches_df = result_df.select("doc_id", F.inline(F.concat("leaks", "questions")))
    expected = brute_force_leaks(texts, items, 16)
    assert (
        collect_sorted_rows(
            matches_df, "doc_id", "item_id", "answered", *OVERLAP_COLUMNS
        )
        == expected
    )
    assert min(Counter(row[2] for row in expected).values()) > 50


def test_leak_score_is_normalised_bm25(spark):
    items = ["a b c d e f a", "a b g h i"]
    result_df = find_leaks(
        documents(spark, ["a b c d e"]), create_benchmark_items(spark, items)
    )

    def bm25(term_freq, doc_freq):
        idf = np.log(1 + (2 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * 7 / 6))

    matched_score = bm25(2, 2) + bm25(1, 2) + 3 * bm25(1, 1)
    [leak] = result_df.first().leaks
    assert leak.score == pytest.approx(matched_score / (matched_score + bm25(1, 1)))


def test_handles_edge_case_rows_and_items(spark):
    long_doc_suffix = " ".join(dict(EDGE_CASE_ROWS)[4].split()[-30:])
    items = [
        (1, long_doc_suffix),
        (1, long_doc_suffix),
        (None, sentence("nameless", 20)),
        (2, None),
        (3, "text"),
    ]
    docs_df = create_edge_case_documents(spark)
    result_df = find_leaks(docs_df, create_benchmark_items(spark, items))
    assert result_df.count() == len(EDGE_CASE_ROWS)
    leaks = collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "leaks.item_id"
    )
    assert leaks == [(-8, [3]), (4, [1]), (None, [None])]

    clean_df = drop_contaminated(docs_df, create_benchmark_items(spark, items))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "leaks") == [("mine",)] * (
        len(EDGE_CASE_ROWS) - 3
    )
    assert get_executed_plan(clean_df).count("ArrowEvalPython") == 1


def test_handles_empty_tables(spark):
    texts = ["one two three four five"]
    assert (
        find_leaks(documents(spark, []), create_benchmark_items(spark, texts)).collect()
        == []
    )
    clean_df = drop_contaminated(
        documents(spark, texts), create_benchmark_items(spark, [])
    )
    assert collect_sorted_rows(clean_df, "*") == sort_rows(enumerate(texts))
