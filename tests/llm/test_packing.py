"""Tests that chunks reconstruct their documents and are packed densely without overlap."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotecast.llm import tokenization
from quotecast.llm.packing import (
    best_two_fit,
    pack,
    assemble_sequences,
    tokenize_and_chunk,
)
from quotecast.llm.tokenization import TextEncoder, resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_edge_case_documents,
    collect_sorted_rows,
    sentence,
)

WORD_BPE_FILE = "word_bpe_49k.json"


def reference_token_ids(texts, vocabulary=WORD_BPE_FILE):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@pytest.mark.parametrize("vocabulary", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 2_000)
    encoder = TextEncoder(resolve_vocabulary_path(vocabulary).read_text())
    rng = random.Random(0)
    fragments = [
        *"aAΣİé😀1.'s \t\n\v\x1c\x85\u00a0\u0301\u2028",
        " ",
        "<|endoftext|>",
        "'ll",
        "the",
    ]
    for _ in range(12):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(100)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        ids_by_text = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert ids_by_text == reference_token_ids(texts, vocabulary)


def test_best_two_fit_swaps_smallest_chunk_for_pair_to_save_a_bin():
    plan = list(best_two_fit({4: 2, 3: 4}, 10))
    assert plan == [(Counter({4: 1, 3: 2}), 2)]


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6) | st.integers(1, 10**12)))
def test_packing_plan_is_compact_and_uses_each_chunk_once(histogram):
    plan = list(best_two_fit(histogram, 40))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert repeats > 0 and sum(pattern.elements()) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram
    assert len(plan) <= 3 * len(histogram)


def test_sequences_reconstruct_documents_with_minimal_waste(spark):
    texts = [sentence(seed, seed % 40) for seed in range(400)]
    chunks_df = tokenize_and_chunk(
        documents(spark, texts), WORD_BPE_FILE, capacity=128, end_id=0
    )
    packed_df = pack(chunks_df, capacity=128)
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) == 128 and len(lengths) <= 1.01 * sum(lengths) / 128 + 1

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(ids_by_doc[row.doc_id]) == 128 * row.piece
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert list(ids_by_doc.values()) == [
        [*ids, 0] for ids in reference_token_ids(texts)
    ]
    assert collect_sorted_rows(
        pack(chunks_df.repartition(7), capacity=128), "*"
    ) == collect_sorted_rows(packed_df, "*")


def test_document_at_exact_capacity_is_not_split(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, ["a " * 7, "a " * 8]), WORD_BPE_FILE, capacity=8, end_id=0
    )
    assert collect_sorted_rows(chunks_df, "doc_id", "piece", "length") == [
        (0, 0, 8),
        (1, 0, 8),
        (1, 1, 1),
    ]


def test_handles_edge_case_rows(spark):
    chunks_df = tokenize_and_chunk(
        create_edge_case_documents(spark), WORD_BPE_FILE, capacity=2048, end_id=0
    )
    packed_df = pack(
        chunks_df.selectExpr("*", "'mine' AS rank", "'mine' AS offset"), capacity=2048
    )
    assert max(get_sequence_lengths(packed_df)) == 2048
    expected = [
        (doc_id, np.array([*ids, 0][start : start + 2048], "<u4").tobytes(), "mine")
        for (doc_id, _), ids in zip(
            EDGE_CASE_ROWS,
            reference_token_ids(text for _, text in EDGE_CASE_ROWS),
            strict=True,
        )
        for start in range(0, len(ids) + 1, 2048)
    ]
    assert collect_sorted_rows(packed_df, "doc_id", "ids", "rank") == sort_rows(
        expected
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_lengths(spark, length):
    chunks_df = spark.createDataFrame(
        [(1, 0, length)], "doc_id int, piece int, length int"
    )
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack(chunks_df, capacity=8)


def test_handles_empty_input(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), WORD_BPE_FILE, capacity=8, end_id=0
    )
    assert pack(chunks_df, capacity=8).collect() == []


def reference_best_two_fit(lengths, capacity):
    """Fill bins sequentially, one chunk at a time, searching all pairs for the best swap."""
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        available_space = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= available_space
        ]
        if pairs and len(current_bin) > 1:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(sorted(current_bin))
    return bins


@pytest.mark.parametrize("longest", [30, 60, 100])
def test_packing_matches_reference_best_two_fit(spark, longest):
    lengths = random.Random(longest).choices(range(5, longest + 1), k=250)
    chunks_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id bigint, length bigint"
    )
    bins = pack(chunks_df, capacity=100, keys=["doc_id"]).groupBy("sequence_id")
    actual = sorted(bins.agg(F.sort_array(F.collect_list("length"))).collect())
    assert actual == list(enumerate(reference_best_two_fit(lengths, 100)))
