"""Sort stages use more partitions as their input grows, keeping task sizes bounded."""

import pytest
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.operators.joins import join_dimensions
from quotecast.plans.star import Star
from quotecast.plans.stored_members import merge_members
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.workspace import materialize
from tests.helpers import session_settings

pytestmark = pytest.mark.usefixtures("large_dimensions")


def assert_bounded_tasks(spark, monkeypatch, transform):
    """Assert that the largest output partition grows by less than 50% when the input quadruples."""
    monkeypatch.setattr(sizing, "_ROW_GROUP_BYTES", 4096)
    max_partition_sizes = []
    base_row_count = 2000 * max(spark.sparkContext.defaultParallelism, 8)
    for row_count in (base_row_count, 4 * base_row_count):
        df = transform(
            materialize(spark.range(row_count).selectExpr("id", f"id AS {ASSEMBLY_ID}"))
        )
        partition_sizes = dict(
            df.groupBy(F.spark_partition_id()).count().collect()
        ).values()
        assert sum(partition_sizes) == row_count
        max_partition_sizes.append(max(partition_sizes))
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]


def test_large_dimension_join_has_bounded_task_size(spark, monkeypatch):
    assert_bounded_tasks(
        spark,
        monkeypatch,
        lambda df: join_dimensions(df, df.drop("id"), on=ASSEMBLY_ID),
    )


def test_star_assemblies_have_bounded_task_size(spark, monkeypatch):
    assert_bounded_tasks(
        spark, monkeypatch, lambda df: Star.of(df, df.drop("id")).assemblies
    )


def test_merging_predictions_has_bounded_task_size(spark, monkeypatch):
    exprs = "id AS row_id", "'test' AS set_name", "id / 7 AS member"
    assert_bounded_tasks(
        spark, monkeypatch, lambda df: merge_members([df.selectExpr(*exprs)])
    )


def test_narrow_projection_of_large_dimension_is_not_broadcast(spark):
    extra_columns = (f"id * {i} AS other_{i}" for i in range(12))
    wide_df = materialize(
        spark.range(5000).selectExpr("id", f"id AS {ASSEMBLY_ID}", *extra_columns)
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(
            sizing.estimate_input_bytes(wide_df) - 1
        )
    }
    with session_settings(spark, conf):
        joined_df = join_dimensions(
            wide_df.select("id", ASSEMBLY_ID),
            wide_df.select(ASSEMBLY_ID, "other_2"),
            on=ASSEMBLY_ID,
        )
        assert (
            "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
        )
        assert sorted(joined_df.collect()) == [(i, i, 2 * i) for i in range(5000)]
