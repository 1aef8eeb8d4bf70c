"""Trees from `histogram_trees` as ordinary Spark ML models, by way of the format it saves."""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from quotecast.learning.histogram_trees import Node
from quotecast.learning.row_blocks import Bins
from quotecast.workspace import new_scratch_path, create_small_df

_NODE_DDL = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


def to_spark_ensemble(
    spark: SparkSession,
    trees: Sequence[tuple[Node, Bins]],
    parameters: Mapping[str, object],
    weights: Sequence[float] | None = None,
) -> GBTRegressionModel | RandomForestRegressionModel:
    """Return a model that predicts the trees' sum by `weights` or, without any, their mean.

    Nodes keep their rows, mean and gain. Their variance is not gathered, and is NaN.
    """
    kind = RandomForestRegressionModel if weights is None else GBTRegressionModel

    def described(name: str, own: Mapping[str, object], **more: int) -> str:
        about = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "sparkVersion": spark.version,
        }
        about |= {
            "uid": f"trees_{uuid.uuid4().hex}",
            "timestamp": 0,
            "defaultParamMap": {},
        }
        return json.dumps(about | {"paramMap": {**own, "impurity": "variance"}, **more})

    if weights is None:
        parameters = {**parameters, "numTrees": len(trees)}
    width = len(trees[0][1].usual)
    whole = described(kind.__name__, parameters, numFeatures=width, numTrees=len(trees))
    listed = [
        (at, described("DecisionTreeRegressionModel", {}), float(weight))
        for at, weight in enumerate(weights or [1] * len(trees))
    ]
    nodes = (
        (at, node) for at, tree in enumerate(trees) for node in _iter_node_rows(*tree)
    )
    tables = {
        "treesMetadata": create_small_df(
            spark, listed, "treeID int, metadata string, weights double"
        ),
        "data": create_small_df(spark, nodes, _NODE_DDL),
    }
    path = new_scratch_path(spark)
    create_small_df(spark, [(whole,)], "value string").write.text(f"{path}/metadata")
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{path}/{name}")
    return kind.load(path)


def _iter_node_rows(root: Node, bins: Bins) -> Iterator[tuple]:
    ids = {node.number: place for place, node in enumerate(root.walk())}
    for place, node in enumerate(root.walk()):
        if not node.children:
            split = -1, [], -1
        elif bins.unordered[node.feature]:
            split = (
                node.feature,
                np.flatnonzero(node.test).astype(float).tolist(),
                len(node.test),
            )
        else:
            split = node.feature, [float(bins.edges_of(node.feature)[node.test])], -1
        children = [ids[child.number] for child in node.children] or [-1, -1]
        sums = [node.total.real, node.total.imag, np.nan]
        yield place, node.value, np.nan, sums, int(
            node.total.real
        ), node.gain, *children, split
