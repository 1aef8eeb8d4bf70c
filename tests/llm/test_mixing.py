"""Check that mixtures meet source targets and stay near those proportions in any slot range."""

import random
from fractions import Fraction
from itertools import accumulate, cycle

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotecast.llm.mixing import find_golden_ratio_step, mix_sources
from quotecast.llm.running_totals import with_exclusive_prefix_sums
from quotecast.workspace import create_small_df
from tests.helpers import to_pandas, session_settings
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_ROWS,
    create_edge_case_documents,
    collect_sorted_rows,
)

BLOCK = 16
NULL_SOURCE_KEY = "\U0010ffff"
DOCS_SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes, weights, share=1, max_epochs=3):
    """Compute targets with exact fractions, redistributing tokens over the epoch cap by weight."""
    if not isinstance(weights, dict):
        weights = dict(zip(sorted(sizes), cycle(weights)))
    targets = dict.fromkeys(sizes, Fraction(0))
    excess = Fraction(share) * sum(sizes.values())
    while excess:
        below_cap = [
            name
            for name in sizes
            if weights.get(name) and targets[name] < max_epochs * sizes[name]
        ]
        total_weight = sum(weights[name] for name in below_cap)
        budget = excess
        excess = 0
        for source in below_cap:
            uncapped_target = targets[source] + budget * weights[source] / total_weight
            targets[source] = min(uncapped_target, max_epochs * sizes[source])
            excess += uncapped_target - targets[source]
    return {source: float(target) for source, target in targets.items()}


def assert_on_target(usage, weights, share=1, max_epochs=3):
    sources = usage.groupby(usage.source.fillna(NULL_SOURCE_KEY))
    targets = reference_targets(
        sources["size"].sum().to_dict(), weights, share, max_epochs
    )
    for source, rows in sources:
        np.testing.assert_allclose(rows.target, targets[source], rtol=1e-12)
        assert set(rows.source_size) == {rows["size"].sum()}
        assert abs(rows.taken.sum() - targets[source]) <= 0.5 + 1e-9
        epochs = (rows.taken / rows["size"]).dropna()
        assert epochs.empty or np.ceil(epochs.max()) - np.floor(epochs.min()) <= 1
    assert (usage.taken <= max_epochs * usage["size"]).all()


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents in which each word encodes its document ID and position."""
    rng = random.Random(0)
    names = "web", "Zines", "books", "émail", "code", None
    sources = rng.choices(names, [40, 2, 9, 5, 4, 3], k=600)
    rows = [
        (doc_id, source, " ".join(f"{doc_id}:{i}" for i in range(rng.randrange(60))))
        for doc_id, source in enumerate(sources)
    ]
    return create_small_df(spark, rows, DOCS_SCHEMA)


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, (5, 2, 1), block_tokens=BLOCK)


def test_targets_are_capped_redistributed_and_met(mixture):
    usage = to_pandas(mixture.usage())
    assert sorted(usage.doc_id) == list(range(600))
    assert (usage.target == 3 * usage.source_size).any() and (
        usage.target < usage.source_size
    ).any()
    assert_on_target(usage, (5, 2, 1))


def test_blocks_match_reference_schedule_over_shuffled_streams(docs, mixture):
    shuffle_keys = (
        F.xxhash64(F.lit(0), F.lit(epoch).cast("bigint"), "content")
        for epoch in range(3)
    )
    rows = to_pandas(mixture.sized.withColumn("draws", F.array(*shuffle_keys))).fillna(
        {"source": ""}
    )
    blocks = {}
    for source, target in sorted(
        mixture.sources.fillna("").select("source", "target").collect()
    ):
        source_rows = list(rows[rows.source == source].itertuples())
        shuffled_rows = [
            row
            for epoch in range(3)
            for row in sorted(source_rows, key=lambda doc: doc.draws[epoch])
        ]
        stream = [f"{row.doc_id}:{i}" for row in shuffled_rows for i in range(row.size)]
        stream = stream[: int(target + 0.5)]
        blocks[source] = [
            stream[start : start + BLOCK] for start in range(0, len(stream), BLOCK)
        ]

    cumulative = list(accumulate(map(len, blocks.values())))
    points = (
        np.arange(cumulative[-1])
        * find_golden_ratio_step(cumulative[-1])
        % cumulative[-1]
    )
    slot_sources = [
        list(blocks)[i] for i in np.searchsorted(cumulative, points, side="right")
    ]
    expected = [
        (slot, source, blocks[source].pop(0))
        for slot, source in enumerate(slot_sources)
    ]
    actual = sorted(mixture.texts(docs).fillna("").collect())
    assert [(slot, source, text.split()) for slot, source, text in actual] == expected


def test_blocks_preserve_indentation_and_line_breaks(spark):
    code = "  def f(x):\r\n\tif x:\n\t\treturn  1\n\n\treturn\u00a02 \n"
    docs = create_small_df(spark, [(1, "code", code)], DOCS_SCHEMA)
    mixed = mix_sources(docs, [1], block_tokens=3)
    blocks = [block.text for block in sorted(mixed.texts(docs).collect())]
    assert [len(block.encode().split()) for block in blocks] == [3, 3, 1]
    assert "".join(blocks) == code


def test_token_blocks_contain_planned_tokens_and_document_boundaries(docs, mixture):
    tokenized = docs.withColumn("document", F.split("text", " "))
    texts = {block.slot: block.text for block in mixture.texts(docs).collect()}
    blocks = mixture.token_blocks(tokenized, "document").collect()
    assert sorted(block.slot for block in blocks) == sorted(texts)
    for block in blocks:
        spans = [line.split() for line in texts[block.slot].split("\n")]
        assert block.tokens == [token for span in spans for token in span]
        assert block.offsets == list(accumulate(map(len, spans[:-1]), initial=0))
        assert block.doc_ids == [int(span[0].partition(":")[0]) for span in spans]


def test_rejects_corpus_modified_after_planning(docs, mixture):
    truncated = docs.withColumn("tokens", F.slice(F.split("text", " "), 1, 5))
    for blocks in (
        mixture.texts(docs.limit(300)),
        mixture.token_blocks(truncated, "tokens"),
    ):
        with pytest.raises(Exception, match="not as it was when the mix was planned"):
            blocks.collect()


def test_source_drift_is_bounded_in_every_slot_range(mixture):
    slot_sources = to_pandas(
        mixture.spans.where("offset = 0").orderBy("slot")
    ).source.fillna(NULL_SOURCE_KEY)
    one_hot = pd.get_dummies(slot_sources)
    drift = (one_hot - one_hot.mean()).cumsum()
    assert len(slot_sources) > 1000 and (drift.max() - drift.min()).max() < 5


@pytest.mark.parametrize("points", [1, 2, 30_030, 2**20, 832_040])
def test_golden_ratio_step_generates_permutation(points):
    assert (
        len(np.unique(np.arange(points) * find_golden_ratio_step(points) % points))
        == points
    )
    assert find_golden_ratio_step(points) == pytest.approx(
        points * 0.6180339887, abs=65
    )


def test_plan_depends_on_seed_but_not_partitioning(spark, docs, mixture):
    columns = "slot", "offset", "doc_id", "start", "length"
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned = mix_sources(docs.repartition(7), (5, 2, 1), block_tokens=BLOCK)
    reseeded = mix_sources(docs, (5, 2, 1), block_tokens=BLOCK, seed=1)
    assert collect_sorted_rows(repartitioned.spans, *columns) == collect_sorted_rows(
        mixture.spans, *columns
    )
    assert collect_sorted_rows(reseeded.spans, *columns) != collect_sorted_rows(
        mixture.spans, *columns
    )


def test_named_weights_and_size_column_with_unreachable_budget(docs):
    sized_docs = docs.withColumn("tokens", F.expr("nullif(doc_id % 9 - 1, 3)"))
    weights = {"code": 1, "books": 3, "absent": 5}
    usage = to_pandas(
        mix_sources(sized_docs, weights, share=4, size_col="tokens").usage()
    )
    assert set(usage["size"]) == {0, 1, 2, 4, 5, 6, 7}
    assert usage.taken.equals(3 * usage["size"] * usage.source.isin(weights))


@pytest.mark.usefixtures("large_dimensions")
def test_skewed_high_cardinality_sources(spark):
    rows = [
        (n, "hot" if n % 3 else f"site {n}", "word " * (n % 11)) for n in range(3000)
    ]
    mixed = mix_sources(
        create_small_df(spark, rows, DOCS_SCHEMA), (5, 2, 1), share=0.5, max_epochs=2
    )
    assert_on_target(to_pandas(mixed.usage()), (5, 2, 1), share=0.5, max_epochs=2)


def test_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    mixed = mix_sources(docs, [1], share=2)
    usage = to_pandas(mixed.usage())
    assert (
        len(usage) == len(EDGE_CASE_ROWS) and usage["size"].max() == LONG_DOC_WORD_COUNT
    )
    assert usage.taken.equals(2 * usage["size"])
    output_words = [
        word
        for row in mixed.texts(docs).collect()
        for word in row.text.encode().split()
    ]
    input_words = " ".join(text or "" for _, text in EDGE_CASE_ROWS).encode().split()
    assert sorted(output_words) == sorted(2 * input_words)


@pytest.mark.parametrize(
    "rows", [[], [(1, "", None), (2, None, " ")]], ids=["no rows", "no words"]
)
def test_empty_input(spark, rows):
    mixed = mix_sources(create_small_df(spark, rows, DOCS_SCHEMA), (5, 2, 1))
    assert collect_sorted_rows(mixed.usage(), "*") == [
        (doc_id, 0, 0, 0, 0, source) for doc_id, source, _ in rows
    ]


def test_rejects_invalid_settings(docs):
    for weights, settings in (([], {}), ([1, -1], {}), ([1], {"block_tokens": 0})):
        with pytest.raises(ValueError, match="must be"):
            mix_sources(docs, weights, **settings)


def test_prefix_sums_span_batches_and_range_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS value", "1 AS one")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        result = with_exclusive_prefix_sums(
            df, ["id"], {"total": "value", "rank": "one"}
        )
    totals = accumulate((n % 7 for n in range(499)), initial=0)
    assert sorted(result.select("rank", "total").collect()) == list(enumerate(totals))
