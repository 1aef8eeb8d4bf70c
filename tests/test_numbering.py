"""Test distributed row numbering, prefix sums and top-N filters against sorted Python lists."""

import random

import pytest
from pyspark.sql import functions as F

from quotecast.operators.numbering import (
    build_top_n_filters,
    add_row_numbers,
    add_prefix_sums,
)
from quotecast.workspace import create_small_df
from tests.helpers import get_executed_plan, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_rows_are_numbered_across_range_partitions(spark):
    keys = random.Random(1).sample(range(10**9), 3000)
    with session_settings(spark, NO_COALESCE_CONF):
        df = create_small_df(spark, [(key,) for key in keys], "key bigint")
        numbered_df = add_row_numbers(df, ["key"], into="n")
    assert sorted(numbered_df.collect()) == [
        (key, n) for n, key in enumerate(sorted(keys))
    ]
    assert "SinglePartition" not in get_executed_plan(numbered_df)


@pytest.mark.usefixtures("either_plan")
def test_rows_are_numbered_per_group_in_code_point_order(spark):
    groups = {
        "big": [f"v{n}" for n in range(2000)],
        "odd": ["\U0001f527", "～", "a", "B", " ", ""],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    with session_settings(spark, NO_COALESCE_CONF):
        df = create_small_df(spark, rows, "kind string, value string")
        numbered_df = add_row_numbers(df, ["value"], into="n", within="kind")
    assert sorted(numbered_df.collect()) == [
        (group, value, n)
        for group, values in groups.items()
        for n, value in enumerate(sorted(values))
    ]


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), ["id"], into="n").collect() == []


def test_prefix_sums_follow_hash_order(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 3 AS draw", "xxhash64(id DIV 6) AS hashed"
    )
    prefix_sums_df = add_prefix_sums(
        df, {"before": F.col("id")}, within="draw", hashed="hashed", tiebreak="id"
    )
    running_totals = [0, 0, 0]
    for row in sorted(prefix_sums_df.collect(), key=lambda row: (row.hashed, row.id)):
        assert row.before == running_totals[row.draw]
        running_totals[row.draw] += row.id


@pytest.mark.parametrize(
    "values",
    [
        random.Random(2).sample(range(-(2**61), 2**61), 5000),
        [*range(5000), 2**63 - 1, -(2**63)],
        [2**power + offset for power in range(4, 62) for offset in range(9)],
        [7] * 400 + list(range(600)),
        [5],
    ],
    ids=["spread", "outliers", "clusters", "ties", "single"],
)
def test_top_n_filters_are_exact(spark, values):
    def get_limits(n):
        return [0, 1, n // 3, n // 2 + 1, n - 1, n, n + 5]

    df = create_small_df(spark, [(value,) for value in values], "x bigint")
    [conditions] = build_top_n_filters(df, [F.col("x")], get_limits)
    top_n_sets = [set(sorted(values)[:limit]) for limit in get_limits(len(values))]
    expected = [sum(value in top_n for value in values) for top_n in top_n_sets]
    assert list(df.agg(*map(F.count_if, conditions)).first()) == expected


def test_top_n_filter_from_empty_input_matches_no_rows(spark):
    [[condition]] = build_top_n_filters(
        spark.range(0), [F.col("id")], lambda n: [n + 1]
    )
    assert spark.range(3).filter(condition).count() == 0
