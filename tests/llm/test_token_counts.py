"""Tests that token attribution matches the per-token offsets from a reference tokenizer library."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotecast.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    fields,
    split_lines,
    split_sentences,
)
from quotecast.llm.tokenization import resolve_vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, create_edge_case_documents

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))


def brute_force_token_counts(tokenizer, parts, rule):
    spans = list(pairwise(accumulate(map(len, parts), initial=0)))
    offsets = tokenizer.encode("".join(parts), add_special_tokens=False).offsets
    counts, num_crossing = [0.0] * len(parts), 0
    for start, end in offsets:
        overlap_sizes = (
            min(end, span_end) - max(start, span_start)
            for span_start, span_end in spans
        )
        overlaps = {
            section: size for section, size in enumerate(overlap_sizes) if size > 0
        }
        num_crossing += len(overlaps) > 1
        section_by_rule = {
            "majority": max(overlaps, key=overlaps.get),
            "first": min(overlaps),
        }
        assigned_section = section_by_rule.get(rule, max(overlaps))
        for section, size in overlaps.items():
            counts[section] += (
                size / (end - start)
                if rule == "proportional"
                else section == assigned_section
            )
    return len(offsets), num_crossing, spans, counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_brute_force_on_random_splits(spark, tokenizer, rule):
    rng, split_texts = random.Random(0), []
    fragments = [" the", " international", "é", "😀", "日本語", "\n\n"]
    fragments += ["  ", "it's", "2024", "...", " ça"]
    for _ in range(300):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        boundaries = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(12)))
        split_texts.append(
            [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]
        )
    docs_df = spark.createDataFrame(
        [(parts,) for parts in split_texts], "parts array<string>"
    )
    rows = count_tokens(docs_df, F.col("parts"), BPE_RANKS_FILE, rule=rule).collect()
    assert sum(row.n_crossing for row in rows) > 300
    for row in rows:
        num_tokens, num_crossing, spans, counts = brute_force_token_counts(
            tokenizer, row.parts, rule
        )
        assert (row.n_tokens, row.n_crossing) == (num_tokens, num_crossing)
        assert [(section.start, section.end) for section in row.sections] == spans
        assert [section.tokens for section in row.sections] == pytest.approx(counts)


def test_sections_reconstruct_document(spark):
    docs_df = spark.createDataFrame(
        [("One. Two!\n\nThree\n", None)], "text string, note string"
    )
    sections_df = docs_df.select(
        split_lines(), split_sentences(), fields("note", "text", separator=":")
    )
    assert tuple(sections_df.first()) == (
        ["One. Two!\n", "\n", "Three\n"],
        ["One. ", "Two!\n", "\n", "Three\n"],
        [":", "One. Two!\n\nThree\n"],
    )


def test_handles_edge_case_rows(spark, tokenizer):
    rows = count_tokens(
        create_edge_case_documents(spark), split_lines(), BPE_RANKS_FILE
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        expected = len(tokenizer.encode(row.text or "", add_special_tokens=False))
        assert (
            row.n_tokens == sum(section.tokens for section in row.sections) == expected
        )
        assert row["a.b"] == row["row"] == "mine"


def test_handles_null_sections_and_long_whitespace_runs(spark):
    split_texts = [None, [], [None, "a"], [" " * 2_000_000, "x"]]
    docs_df = spark.createDataFrame(
        [(parts,) for parts in split_texts], "parts array<string>"
    )
    counts_df = count_tokens(docs_df, F.col("parts"), BPE_RANKS_FILE)
    assert [row[0] for row in counts_df.select("sections.tokens").collect()] == [
        [],
        [],
        [0, 1],
        [2_000_000, 0],
    ]


def test_long_newline_run_is_merged_as_single_pretoken(spark, tokenizer):
    run_lengths = 4095, 4096, 4097, 8192, 65_537, 70_001
    texts = [
        prefix + "\n" * n + suffix
        for n in run_lengths
        for prefix in ("", " ")
        for suffix in ("", "x")
    ]
    for row in count_tokens(
        documents(spark, texts), F.array("text"), BPE_RANKS_FILE
    ).collect():
        assert row.n_tokens == len(tokenizer.encode(row.text, add_special_tokens=False))


def test_handles_empty_input(spark):
    assert (
        count_tokens(documents(spark, []), split_lines(), BPE_RANKS_FILE).collect()
        == []
    )
