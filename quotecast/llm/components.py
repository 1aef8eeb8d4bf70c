"""Connected components of an edge list, computed by iterative aggregations and salted joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.corpus import stored
from quotecast.operators.joins import join_dimensions


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (`doc_id`, `component_id`) for each ID that is connected to a smaller one.

    `pairs` has two ID columns, and `component_id` is the smallest ID in the component. In each
    iteration a node keeps only its smallest neighbour as its parent, reattaches its other parents
    to that one, and then jumps to its grandparent (pointer jumping). Path lengths halve each time,
    until every component is a star centred on its smallest ID.
    """
    valid_pairs = pairs.toDF("one", "other").filter("one != other")
    edges = valid_pairs.selectExpr(
        "greatest(one, other) AS child", "least(one, other) AS parent"
    )
    edges = stored(edges.distinct())
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("child").agg(F.min("parent").alias("least"))
        joined_df = join_dimensions(edges, min_parents, on="child", row_id="parent")
        joined_df = join_dimensions(
            joined_df,
            min_parents.toDF("parent", "grandparent"),
            on="parent",
            row_id="child",
            key_counts=edges.groupBy("parent").count(),
        )
        edges = joined_df.selectExpr(
            "if(parent = least, child, parent) AS child",
            "if(parent = least, coalesce(grandparent, parent), least) AS parent",
        )
        edges = stored(edges.distinct())
    return edges.toDF("doc_id", "component_id")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (id, is_child)"
    )
    node_flags = endpoints.groupBy("id").agg(
        F.expr("max(is_child) AND count(*) > 1 AS tangled")
    )
    return not node_flags.filter("tangled").count()
