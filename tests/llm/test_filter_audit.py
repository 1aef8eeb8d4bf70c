"""Check the bitmask-based filter audit against applying filters sequentially in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quotecast.llm.filter_audit import (
    audit_filters,
    audit_heuristics,
    rank_filter_orders,
)
from quotecast.workspace import create_small_df
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    create_edge_case_documents,
    collect_sorted_rows,
    sentence,
)

DOCS_SCHEMA = "doc_id bigint, source string, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def get_failed_filters(doc_id, text, rows):
    words = text.encode().split()
    matching_ids = [
        other_id
        for other_id, _, other_text in rows
        if other_id is not None and (other_text or "") == text
    ]
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": doc_id is not None and min(matching_ids) < doc_id,
    }
    return {name for name, failed in failures.items() if failed}


def brute_force_audit(rows, labels):
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    result = []
    for part in {source or "" for _, source, _ in rows}:
        doc_failures = [
            (doc_id, get_failed_filters(doc_id, text or "", rows))
            for doc_id, source, text in rows
            if (source or "") == part
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = doc_failures
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                redundant = sum(name in failed for _, failed in doc_failures) - len(
                    removed
                )
                unique = sum(failed == {name} for _, failed in doc_failures)
                losses = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (high_quality_ids, toxic_ids)
                )
                counts = len(remaining), len(removed), redundant, unique, *losses
                steps.append((name, (part, "".join(order), step, *counts)))
                shapley[name] += len(removed)
        result += [(*row, shapley[name]) for name, row in steps]
    return sort_rows(result)


def run_audit(spark, rows, labels=()):
    return audit_heuristics(
        create_small_df(spark, rows, DOCS_SCHEMA),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.usefixtures("either_plan")
def test_matches_brute_force_for_every_failure_mask(spark):
    rng, texts = random.Random(0), ["the same"] * 150
    for seed in range(160):
        text = sentence(seed, 40 if seed & 1 else 220, 9 if seed & 2 else 50_000)
        texts += [(text.upper() if seed & 4 else text) + ("|" if seed & 8 else "")] * 2
    rng.shuffle(texts)
    rows = [
        (doc_id, rng.choice(["web", "web", "code", "", None]), doc_text)
        for doc_id, doc_text in enumerate(texts)
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, 2]))
        for doc_id in range(0, 600, 2)
    ]
    assert (
        len(
            {
                frozenset(get_failed_filters(doc_id, text, rows))
                for doc_id, _, text in rows
            }
        )
        == 32
    )

    result = run_audit(spark, rows, labels)
    assert collect_sorted_rows(result, "*") == brute_force_audit(rows, labels)
    assert not re.search(
        "Python|Cartesian|NestedLoop|Window", get_executed_plan(result)
    )


def test_texts_at_filter_thresholds_pass(spark):
    distinct = [f"w{i:03}" for i in range(200)]
    cases_by_filter = {
        "": [distinct, distinct[:100] * 2, [*["WWWW"] * 5, *distinct[5:], ""]],
        "A": [distinct[:199], [*distinct[:198], "no\u00a0break"]],
        "B": [distinct[:100] * 2 + ["w000"]],
        "C": [[*["WWWW"] * 5, "😀😀😀😀", *distinct[6:]]],
    }
    source_texts = [
        (name, " ".join(words))
        for name, cases in cases_by_filter.items()
        for words in cases
    ]
    result = run_audit(
        spark, [(doc_id, *row) for doc_id, row in enumerate(source_texts)]
    )
    failing = result.filter("step = 1 AND removed > 0")
    actual = collect_sorted_rows(
        failing, "part", F.expr("left(filter_order, 1)"), "removed"
    )
    assert set(actual) == {("A", "A", 2), ("B", "B", 1), ("C", "C", 1)}


def test_custom_filters_and_losses(spark):
    df = spark.range(12).selectExpr("id AS mask", "nullif(id, 0) AS part")
    failures = {"even": F.col("part") % 2 == 0, "large": F.col("mask") >= 8}
    result = audit_filters(
        df, failures, part=F.lit(7), losses={"tens": F.col("mask") == 10}, separator=">"
    )
    assert collect_sorted_rows(result, "*") == [
        ("7", "even>large", 1, 7, 5, 0, 3, 1, 8),
        ("7", "even>large", 2, 5, 2, 2, 2, 0, 6),
        ("7", "large>even", 1, 8, 4, 0, 2, 1, 6),
        ("7", "large>even", 2, 5, 3, 2, 3, 0, 8),
    ]
    with pytest.raises(ValueError, match="1 to 6"):
        audit_filters(df, dict.fromkeys("ABCDEFG", F.lit(True)), part=F.lit(""))


def test_ranks_filter_orders_by_execution_cost(spark):
    divisors = {"two": 2, "three": 3, "four": 4, "six": 6}
    costs = {"two": 5, "three": 2.5, "four": 1, "six": 1}

    def reference_cost(numbers, order):
        total = 0
        for name in order:
            total += costs[name] * len(numbers)
            numbers = [number for number in numbers if number % divisors[name]]
        return total

    expected = []
    for part, numbers in (("true", range(7)), ("false", range(7, 200))):
        ranked_orders = sorted(
            (reference_cost(numbers, perm), ">".join(perm))
            for perm in permutations(costs)
        )
        expected += [
            (part, order, cost, rank)
            for rank, (cost, order) in enumerate(ranked_orders, 1)
        ]

    failures = {name: F.col("id") % divisor == 0 for name, divisor in divisors.items()}
    audit = audit_filters(
        spark.range(200), failures, part=F.col("id") < 7, separator=">"
    )
    assert collect_sorted_rows(
        rank_filter_orders(audit, costs, separator=">"), "*"
    ) == sort_rows(expected)
    assert rank_filter_orders(audit.filter("false"), costs).collect() == []
    with pytest.raises(SparkRuntimeException, match="do not fit"):
        rank_filter_orders(audit, {"two": 1}, separator=">").collect()


def test_edge_case_rows_and_labels(spark):
    labels = [(6, 0, 1), (6, 1, 0), (None, 1, 1), (2, None, None), (99, 1, 1)]
    result = audit_heuristics(
        create_edge_case_documents(spark), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(result, "*") == brute_force_audit(
        [(doc_id, None, text) for doc_id, text in EDGE_CASE_ROWS], labels
    )


def test_empty_input(spark):
    assert run_audit(spark, []).collect() == []
