"""Dimension joins match a plain join and keep partitions balanced under key skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.operators.joins import (
    DimensionRole,
    left_join_one_to_one,
    join_dimensions,
    join_dimension_roles,
)
from quotecast.workspace import materialize, create_small_df
from tests.helpers import get_executed_plan, session_settings


@pytest.fixture(scope="module")
def facts(spark):
    """Skewed fact table: one third hot key, one third null keys, and some unmatched keys."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN NULL ELSE string(id % 1000) END AS key"
    )
    return materialize(spark.range(12_000).selectExpr("id", key_expr))


@pytest.fixture(scope="module")
def dimension(spark):
    return materialize(
        spark.range(900).selectExpr("string(id) AS key", "id * 2 AS payload")
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimensions_matches_plain_join(facts, dimension, how):
    joined = join_dimensions(facts, dimension, on="key", how=how)
    expected = facts.join(dimension, "key", how).select(joined.columns)
    assert joined.columns[:2] == facts.columns
    assert Counter(joined.collect()) == Counter(expected.collect())


@pytest.mark.usefixtures("large_dimensions")
def test_hot_and_null_keys_are_balanced_across_partitions(spark, facts, dimension):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    with session_settings(spark, conf):
        joined = join_dimensions(facts, dimension, on="key").select(
            "payload", F.spark_partition_id()
        )
        partition_sizes = Counter(partition_id for _, partition_id in joined.collect())
    assert max(partition_sizes.values()) < 0.12 * sum(partition_sizes.values())


@pytest.mark.usefixtures("large_dimensions")
def test_facts_are_shuffled_once_for_several_large_dimensions(facts, dimension):
    other_dimension = materialize(dimension.toDF("key", "other"))
    plan = get_executed_plan(
        join_dimensions(facts, dimension, other_dimension, on="key")
    )
    assert plan.count("Exchange hashpartitioning(_salt") == 3


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_fact_table_prefilters_large_dimension_with_semi_join(spark, how):
    small_facts = spark.range(-2, 8).selectExpr("id", "id AS key")
    large_dimension = spark.range(2_000_000).selectExpr("id AS key", "-id AS payload")
    joined = join_dimensions(small_facts, large_dimension, on="key", how=how)
    assert sorted(joined.collect()) == sorted(
        small_facts.join(large_dimension, "key", how).collect()
    )
    assert "LeftSemi, BuildRight" in get_executed_plan(joined)


def test_small_dimensions_cause_no_shuffle(facts, dimension):
    assert "hashpartitioning" not in get_executed_plan(
        join_dimensions(facts, dimension, on="key")
    )


@pytest.mark.usefixtures("large_dimensions")
@pytest.mark.parametrize(
    ("fact_type", "dimension_type"), [("int", "bigint"), ("bigint", "int")]
)
def test_int_and_bigint_join_keys_match(spark, fact_type, dimension_type):
    fact_df = spark.range(50).selectExpr("id", f"{fact_type}(id % 5) AS key")
    dimension_df = spark.range(5).selectExpr(f"{dimension_type}(id) AS key")
    assert join_dimensions(fact_df, dimension_df, on="key", how="inner").count() == 50


@pytest.mark.usefixtures("either_plan")
def test_joins_role_playing_dimension(spark):
    fact_df = create_small_df(
        spark,
        [(1, "a", "b"), (2, None, "a"), (3, "z", "z")],
        "id int, x string, y string",
    )
    names_df = create_small_df(
        spark, [("a", "A"), ("b", None)], "code string, name string"
    )
    joined = join_dimension_roles(
        fact_df,
        [DimensionRole("of_x", "x", names_df), DimensionRole("of_y", "y", names_df)],
    )
    assert sorted(joined.select("id", "of_x", "of_y").collect()) == [
        (1, "A", None),
        (2, None, "A"),
        (3, None, None),
    ]


def test_dimension_roles_reuse_broadcast_exchange(facts, dimension):
    roles = [
        DimensionRole(f"role_{n}", f"string(id % {n})", dimension) for n in (5, 7, 9)
    ]
    assert (
        get_executed_plan(join_dimension_roles(facts, roles)).count("ReusedExchange")
        == 2
    )


def test_narrow_projection_of_large_table_is_not_broadcast(spark):
    wide_df = materialize(
        spark.range(5000).selectExpr("id", *(f"id + {n} c{n}" for n in range(15)))
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(
            sizing.estimate_input_bytes(wide_df) // 2
        )
    }
    with session_settings(spark, conf):
        plan = get_executed_plan(
            left_join_one_to_one(spark.range(5000), wide_df.select("id", "c1"), on="id")
        )
    assert "BroadcastHashJoin" not in plan
