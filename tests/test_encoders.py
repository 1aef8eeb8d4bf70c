"""Tests for categorical, target and slot encoders against hand-computed examples."""

import numpy as np
import pandas as pd
import pytest

from quotecast.operators import slots, target_encoding
from quotecast.operators.cleaning import (
    fill_by_type,
    estimate_cardinality,
    null_counts,
    find_sparse_columns,
)
from quotecast.operators.encoding import (
    Encoder,
    fit_codes,
    fit_count_encoder,
    fit_one_hot_encoder,
)
from quotecast.operators.reshaping import cells
from quotecast.plans.encodings.targets import target_oof_encode
from quotecast.plans.preparation.missing_values import approx_category_cardinality
from quotecast.workspace import create_small_df
from tests.helpers import to_pandas, read_rows


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        (1, "a", 10.0),
        (2, "a", 20.0),
        (3, "b", 60.0),
        (4, "a", None),
        (5, "c", None),
    ]
    return create_small_df(spark, values, "id bigint, x string, cost double")


def encoded(spark, encoder, values):
    """Apply the encoder and return a tuple of its output columns for each value."""
    df = create_small_df(spark, enumerate(values), "id bigint, x string")
    return [tuple(row)[2:] for row in encoder.apply(df, ["x"]).orderBy("id").collect()]


def approx_rows(*expected_rows):
    return [pytest.approx(row) for row in expected_rows]


@pytest.mark.usefixtures("either_plan")
def test_null_and_empty_string_are_distinct_categories(spark):
    train_values = [None, None, None, "", "", " "]
    cells_df = cells(
        create_small_df(spark, [(value,) for value in train_values], "x string"), ["x"]
    )
    test_values = [None, "", " ", "new"]
    assert encoded(spark, fit_count_encoder(cells_df), test_values) == [
        (3,),
        (2,),
        (1,),
        (0,),
    ]
    assert encoded(spark, fit_codes(cells_df), test_values) == [
        (-1,),
        (0,),
        (1,),
        (-1,),
    ]


def test_one_hot_positions_skip_all_null_column(spark):
    df = create_small_df(
        spark, [("a", None, "q"), ("b", None, "p")], "x string, y string, z string"
    )
    levels_df = fit_one_hot_encoder(cells(df, df.columns), df.columns).levels
    assert sorted(
        levels_df.select("value", "position", "position_drop_first").collect()
    ) == [
        ("a", 0, None),
        ("b", 1, 0),
        ("p", 2, None),
        ("q", 3, 1),
    ]


def test_mean_encoder_uses_sentinel_for_categories_without_cost(spark, rows):
    encoder = target_encoding.fit_means_and_counts(rows, ["x"], "cost")
    assert encoded(spark, encoder, "abcd") == [(15, 3), (60, 1), (-999, 1), (-999, 0)]


def test_spread_encoder_falls_back_only_for_categories_without_cost(spark, rows):
    assert encoded(
        spark, target_encoding.fit_spreads(rows, ["x"], "cost"), "abcd"
    ) == approx_rows(
        (15, 7.071068, 3), (60, None, 1), (30, 26.457513, 1), (30, 26.457513, 0)
    )


def test_smoothed_means(spark, rows):
    encoder = target_encoding.fit_smoothed_means(rows, ["x"], "cost", 10)
    assert encoded(spark, encoder, "abcd") == approx_rows(
        (27.5, 2), (32.727273, 1), (30, 0), (30, 0)
    )


def test_encoder_handles_empty_training_set(spark, rows):
    encoder = target_encoding.fit_smoothed_means(rows.limit(0), ["x"], "cost", 10)
    assert encoded(spark, encoder, "a") == [(None, 0)]


def test_encoder_save_and_load_preserves_fallbacks(spark, rows, tmp_path):
    encoder = target_encoding.fit_spreads(rows, ["x"], "cost").with_codes()
    encoder.save(f"{tmp_path}/encoder")
    loaded = Encoder.load(spark, f"{tmp_path}/encoder")
    assert encoded(spark, loaded, "abcd") == encoded(spark, encoder, "abcd")


@pytest.mark.usefixtures("either_plan")
def test_out_of_fold_encoding_matches_per_fold_refit(spark, awkward_dir):
    result_pdf = (
        to_pandas(target_oof_encode(spark, awkward_dir))
        .set_index("row_no")
        .sort_index()
    )
    train_pdf = pd.DataFrame(read_rows(awkward_dir, "train_set")).set_index("row_no")
    train_pdf = train_pdf.dropna(subset="cost").fillna({"supplier": " "})
    assert result_pdf.index.equals(train_pdf.index)
    assert list(np.bincount(result_pdf.fold)[:9]) == [len(train_pdf) // 10] * 9
    for column in ("supplier", "tube_assembly_id"):
        for row_no, row in result_pdf.iterrows():
            out_of_fold_pdf = train_pdf[result_pdf.fold != row.fold]
            category_costs = out_of_fold_pdf.cost[
                out_of_fold_pdf[column] == train_pdf[column][row_no]
            ]
            smoothed_mean = (
                category_costs.sum() + 10 * out_of_fold_pdf.cost.mean()
            ) / (len(category_costs) + 10)
            assert (row[f"mean_{column}"], row[f"count_{column}"]) == pytest.approx(
                (smoothed_mean, len(category_costs))
            )


def test_extreme_cost_does_not_leak_into_its_own_fold(spark):
    df = create_small_df(
        spark, [(0, "a", 1e300), (1, "a", 3.0)], "id int, x string, cost double"
    )
    result_df = target_encoding.encode_out_of_fold(
        df, ["x"], "cost", fold="id", folds=2, smoothing=1
    )
    assert result_df.where("id = 0").first().mean_x == 3


@pytest.mark.parametrize(
    ("combine", "amounts"),
    [
        (slots.total_quantity, [5, 0]),
        (slots.last_quantity, [3, 0]),
        (slots.slot_count, [2, 1]),
        (slots.presence, [1, 1]),
    ],
)
def test_slots_with_the_same_item_are_combined(spark, combine, amounts):
    group = slots.RepeatingGroup("part", list("abcd"), list("wxyz"))
    df = create_small_df(
        spark,
        [("C-1", None, "C-2", "C-1", 2.0, 9.0, None, 3.0), (None,) * 8],
        "a string, b string, c string, d string, w double, x double, y double, z double",
    )
    [(populated,), (empty,)] = df.select(group.amounts(combine)).collect()
    assert (populated, empty) == (list(zip(["C-1", "C-2"], amounts, strict=True)), [])


def test_sparse_columns_with_null_fraction_at_threshold(spark):
    df = create_small_df(spark, [(1, None), *[(None, None)] * 3], "at int, above int")
    counts = null_counts(df, df.columns)
    assert find_sparse_columns(counts, 0.75, inclusive=True) == ["at", "above"]
    assert find_sparse_columns(counts, 0.75, inclusive=False) == ["above"]


def test_fill_by_type_skips_excluded_columns(spark):
    df = create_small_df(
        spark, [(None,) * 4], "text string, n bigint, cost double, day date"
    )
    assert fill_by_type(df, ["cost"]).collect() == [(" ", 0, None, None)]
    assert fill_by_type(df, df.columns).collect() == df.collect()


def test_estimates_high_and_zero_cardinality(spark):
    df = spark.range(500_000).selectExpr("string(id) AS many", "string(null) AS none")
    assert estimate_cardinality(df, df.columns).collect() == [
        ("many", 500_000, pytest.approx(500_000, rel=0.03)),
        ("none", 0, 0),
    ]
