"""Tests that feature bundling is conflict-free, lossless, and gives tree models fewer columns."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from quotecast.learning.trees import ExtraTrees
from quotecast.operators import bundles
from quotecast.operators.bundles import fit_bundles, unbundle
from quotecast.operators.matrix import (
    fit_layout,
    matrix_to_long,
    pack_dense,
    store_matrix,
)
from quotecast.plans.modelling import bundled
from tests.helpers import to_pandas, assert_same_rows, get_executed_plan
from tests.test_large_fits import track_calls


def assert_exclusive_bundles(mapping_pdf, cells_pdf):
    """Validate a feature-to-bundle mapping against the nonzero (id, feature) cells used to fit it."""
    counts = mapping_pdf.set_index("feature").filter(like="n_").squeeze(axis=1)
    assert (
        counts.to_dict() == cells_pdf.feature.value_counts().to_dict()
        and mapping_pdf.feature.is_unique
    )
    assert (
        not cells_pdf.merge(mapping_pdf, on="feature")
        .duplicated(["id", "bundle"])
        .any()
    )
    assert set(mapping_pdf.bundle) == set(range(mapping_pdf.bundle.nunique()))
    assert all(
        sorted(codes) == [*range(1, len(codes) + 1)]
        for _, codes in mapping_pdf.groupby("bundle").code
    )


@pytest.fixture(scope="module")
def scattered(spark):
    """Sparse matrix with frequent to absent features, fractions, negatives and all-zero rows."""
    rng = np.random.default_rng(0)
    nonzero_mask = rng.random((400, 60)) < 0.5 / np.arange(1, 61) ** 1.2
    pdf = pd.DataFrame(
        nonzero_mask * rng.choice([1, 1, 0.25, -3], nonzero_mask.shape)
    ).add_prefix("x")
    return store_matrix(
        pack_dense(spark.createDataFrame(pdf.assign(id=pdf.index)), [*pdf])
    )


@pytest.mark.parametrize("very_wide", [False, True])
def test_packing_is_lossless(scattered, monkeypatch, very_wide):
    if very_wide:
        monkeypatch.setattr(bundles, "_BATCH_FEATURES", 25)
        monkeypatch.setattr(bundles, "_INLINE_FEATURES", 25)
    bundler = fit_bundles(scattered, max_size=7)
    cells_df = matrix_to_long(scattered).drop("position")
    assert_exclusive_bundles(to_pandas(bundler.table), to_pandas(cells_df))
    assert max(bundler.sizes) == 7 and len(bundler.sizes) < 20

    packed_df = bundler.pack(scattered)
    assert packed_df.count() == 400 > packed_df.where("size(bundled) = 0").count() > 0
    assert_same_rows(unbundle(packed_df, bundler.table).toArrow(), cells_df.toArrow())
    assert ("Exchange" in get_executed_plan(packed_df)) == very_wide


def test_bundles_do_not_depend_on_partitioning(scattered):
    expected_df, actual_df = (
        fit_bundles(df).table for df in (scattered, scattered.repartition(7))
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect())


def test_single_split_selects_any_subset_of_codes(spark):
    df = spark.range(800).selectExpr(
        "id", "string(id % 8) AS kind", "double(id % 2) AS label"
    )
    layout = fit_layout([df], numeric=[], one_hot=["kind"])
    matrix_df = store_matrix(layout.pack(layout.index(df)))
    bundler = fit_bundles(matrix_df)
    bundled_df = bundler.as_matrix(bundler.pack(matrix_df))
    stump = ExtraTrees(trees=1, depth=1).fit(bundled_df)
    assert (
        bundler.sizes == [8]
        and stump.predict(bundled_df).where("prediction != label").isEmpty()
    )


def test_preserves_values_and_resolves_new_conflict_to_lower_code(spark):
    def create_matrix(*rows):
        df = spark.createDataFrame(
            rows, "id bigint, all double, a double, b double, c double"
        )
        return pack_dense(df, ["all", "a", "b", "c"])

    train_df = create_matrix(
        (1, 7.0, 2.0, 0.0, 0.0), (2, 8.0, 1.0, 0.0, 0.0), (3, 9.0, 0.0, 4.0, 0.0)
    )
    bundler = fit_bundles(train_df)
    bundled_df = bundler.as_matrix(
        bundler.pack(train_df.union(create_matrix((4, 0.0, 5.0, 6.0, 1.0))))
    )
    assert [
        list(row.features.toArray()) for row in bundled_df.orderBy("id").collect()
    ] == [[7, 1, 2], [8, 1, 1], [9, 2, 4], [0, 1, 5]]
    assert fit_bundles(train_df.limit(0)).sizes == []


def test_rows_are_packed_and_encoded_in_batches(scattered, monkeypatch):
    # Fit on a small subset so that other rows have unmapped features and conflicts within a bundle.
    bundler = fit_bundles(scattered.where("id < 60"), max_size=7)
    store_calls = track_calls(monkeypatch, bundles, "store_matrix")
    encoded_by_id = dict(bundler.as_matrix(bundler.pack(scattered)).collect())
    assert "lambdafunction" not in get_executed_plan(*store_calls[0])

    mapping = {row.position: (row.bundle, row.code) for row in bundler.table.collect()}
    num_bundles = len(bundler.sizes)
    for row_id, vector in scattered.collect():
        expected = np.zeros(num_bundles + len(bundler.graded))
        entries = [
            (*assignment, vector[i]) for i, assignment in mapping.items() if vector[i]
        ]
        for bundle, code, value in sorted(entries, reverse=True):
            expected[bundle] = code if bundler.sizes[bundle] > 1 else value
            if bundle in bundler.graded:
                expected[num_bundles + bundler.graded.index(bundle)] = value
        np.testing.assert_array_equal(encoded_by_id[row_id].toArray(), expected)
