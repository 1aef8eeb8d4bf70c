"""Tests for random-threshold splits and splits that distinguish missing values from 0."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quotecast.learning.trees import BoostedTrees
from quotecast.learning.validation import evaluate_holdout
from quotecast.operators.matrix import pack_dense, store_matrix
from tests.test_learners import predictions


def validate_tree_and_predict(nodes, features, labels):
    """Traverse a tree, check each node's row count and mean label, and return the predictions."""
    ids_by_path = {"": features.index}
    predicted = pd.Series(np.nan, features.index)
    for path, node in nodes.sort_index().iterrows():
        ids = ids_by_path.pop(path)
        assert node.n_rows == labels[ids].count() >= 2
        assert node.value == pytest.approx(labels[ids].mean())
        if pd.isna(node.feature):
            assert pd.isna(node.threshold)
            predicted[ids] = node.value
        else:
            left_mask = features.loc[ids, node.feature] <= node.threshold
            ids_by_path |= {f"{path}L": ids[left_mask], f"{path}R": ids[~left_mask]}
    assert not ids_by_path
    return predicted


@pytest.mark.parametrize(
    "rule", ["x IS NULL", "coalesce(x > 2, true)", "coalesce(x > -3, false)"], ids=str
)
def test_single_split_routes_missing_values_to_correct_branch(spark, rule):
    df = spark.range(900).selectExpr(
        "id", "double(nullif(id % 10 - 4, 5)) AS x", f"double({rule}) AS label"
    )

    def compute_train_rmsle(train_df):
        stump = BoostedTrees(rounds=1, rate=1.0, depth=1).fit(train_df)
        return evaluate_holdout(
            train_df, stump, truth=F.col("label"), held_out=F.lit(False)
        ).fit_rmsle

    assert compute_train_rmsle(pack_dense(df, ["x"])) > 0.2
    assert compute_train_rmsle(pack_dense(df, ["x"], routed=["x"])) == 0
    assert (
        compute_train_rmsle(pack_dense(df.fillna(float("nan")), ["x"], routed=["x"]))
        == 0
    )
