"""Tests for the learned token boundary index and the fill-in-the-middle (FIM) transform."""

import hashlib
import random
import re
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quotecast.llm import rank_index
from quotecast.llm.corpus import stored
from quotecast.llm.fill_in_middle import Sentinels, apply_fill_in_middle, restore_text
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_edge_case_documents,
    collect_sorted_rows,
    sentence,
)

TOKEN_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
RESULT_COLUMNS = "doc_id", "n", "form", "prefix_chars", "middle_chars", "output"


def reference_fill_in_middle(doc_id, text, percent=50, seed=42):
    text = text or ""
    tokens = TOKEN_PATTERN.findall(text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= percent:
        return doc_id, len(tokens), "plain", None, None, text
    start, end = sorted(split_hash % (len(tokens) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    form = "spm" if form_hash % 100 < 80 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, len(tokens), form, len(prefix), len(middle), f"{context}<M>{middle}"


def generate_irregular_texts(count):
    rng = random.Random(0)
    fragments = [
        "a",
        "word",
        "é",
        "😀",
        "日本",
        "\u00a0",
        "\0",
        " ",
        " ",
        "\t\r\n",
        "<",
        "P>",
        "<M",
        ">",
    ]
    fragments += ["x" * 400, " " * 300]
    return ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(count)]


def assert_round_trip(result, sentinels=Sentinels()):
    restored_col = restore_text(F.col("output"), F.col("form"), sentinels)
    assert all(
        restored == (text or "")
        for restored, text in result.select(restored_col, "text").collect()
    )


@given(
    st.lists(st.lists(st.integers(1, 2000), max_size=80), min_size=1, max_size=5),
    st.integers(0, rank_index.MAX_ERROR),
)
def test_segments_respect_error_bound_and_residuals_restore_offsets(
    token_lengths, max_error
):
    offsets = np.concatenate(
        [list(accumulate(lengths, initial=0)) for lengths in token_lengths]
    )
    doc_bounds = np.cumsum([0, *(len(lengths) + 1 for lengths in token_lengths)])
    starts, slopes, residuals = rank_index.fit_segments(offsets, doc_bounds, max_error)
    points = np.arange(len(offsets))
    segment_ids = np.searchsorted(starts, points, side="right") - 1
    predicted = offsets[starts[segment_ids]] + np.floor(
        slopes[segment_ids] * (points - starts[segment_ids])
    )
    assert set(doc_bounds[:-1]) <= set(starts) and np.abs(residuals).max() <= max_error
    assert list(predicted + residuals) == list(offsets)


@pytest.mark.parametrize("max_error", [0, 5, 127])
def test_index_predicts_within_max_error_and_recovers_exact_offsets(spark, max_error):
    texts = generate_irregular_texts(200)
    index = F.col("index")
    rank = F.col("rank")
    fitted_index = rank_index.build_boundary_index(F.col("text"), max_error)
    ranks = F.explode(F.sequence(F.lit(0), rank_index.token_count(index)))
    boundaries = (
        documents(spark, texts)
        .withColumn("index", fitted_index)
        .withColumn("rank", ranks)
    )
    predicted = rank_index.predicted_offset(index, rank)
    offset = rank_index.exact_offset(index, rank)
    actual = boundaries.select(
        "doc_id", rank, offset, F.abs(predicted - offset) <= max_error
    )
    assert sorted(actual.collect()) == [
        (doc_id, i, end, True)
        for doc_id, text in enumerate(texts)
        for i, end in enumerate(
            accumulate(map(len, TOKEN_PATTERN.findall(text)), initial=0)
        )
    ]


def test_prose_needs_few_segments(spark):
    docs = documents(spark, [sentence("long", 100_000)])
    [index] = docs.select(rank_index.build_boundary_index(F.col("text"), 15)).first()
    assert len(index.residuals) == 100_001 and 1 < len(index.segments) < 500


def test_transform_matches_reference_and_round_trips(spark):
    texts = generate_irregular_texts(1500)
    result = apply_fill_in_middle(stored(documents(spark, texts)))
    rows = collect_sorted_rows(result, *RESULT_COLUMNS)
    assert rows == sort_rows(reference_fill_in_middle(*row) for row in enumerate(texts))
    assert {row[2] for row in rows} == {"plain", "psm", "spm"}
    assert_round_trip(result)
    plan = get_executed_plan(result)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_reuses_saved_index_with_new_seed_without_python_udf(spark):
    texts = [*generate_irregular_texts(100), None]
    docs = documents(spark, texts).withColumn(
        "saved", rank_index.build_boundary_index(F.col("text"))
    )
    result = apply_fill_in_middle(stored(docs), index_col="saved", percent=100, seed=7)
    expected = (
        reference_fill_in_middle(*row, percent=100, seed=7) for row in enumerate(texts)
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == sort_rows(expected)
    assert "Python" not in get_executed_plan(result)


@pytest.mark.parametrize(
    ("column", "change"),
    [("text", "'on etwo'"), ("saved", "if(doc_id = 0, NULL, saved)")],
)
def test_rejects_stale_or_null_index(spark, column, change):
    index = rank_index.build_boundary_index(F.col("text"))
    docs = stored(documents(spark, ["one two"]).withColumn("saved", index))
    with pytest.raises(SparkRuntimeException, match="fit it anew"):
        apply_fill_in_middle(
            docs.withColumn(column, F.expr(change)), index_col="saved"
        ).collect()


def test_custom_sentinels(spark):
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    docs = documents(spark, ["a <P> b <|", "a <|mid|> b"])
    result = apply_fill_in_middle(docs, percent=100, spm_percent=0, sentinels=sentinels)
    assert collect_sorted_rows(result, "doc_id", "form") == [(0, "psm"), (1, "plain")]
    assert_round_trip(result, sentinels)
    for ambiguous in (
        ("##", "<S>", "<M>"),
        ("<P>", "<P>", "<M>"),
        ("ab", "bc", "x"),
        ("", "a", "b"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            Sentinels(*ambiguous)


def test_edge_case_rows(spark):
    result = apply_fill_in_middle(create_edge_case_documents(spark), percent=100)
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == sort_rows(
        reference_fill_in_middle(*row, 100) for row in EDGE_CASE_ROWS
    )
    assert set(collect_sorted_rows(result, "index", "digest", "row", "`a.b`")) == {
        ("mine",) * 4
    }
    assert_round_trip(result)


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_empty_input(spark, texts):
    result = apply_fill_in_middle(documents(spark, texts))
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
        reference_fill_in_middle(*row) for row in enumerate(texts)
    ]
