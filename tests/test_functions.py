"""Tests for column expressions against hand-computed examples."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from quotecast.functions import blends, parsing
from quotecast.functions.dates import calendar_fields
from quotecast.functions.flags import nonzero_flag, text_flag
from quotecast.functions.geometry import ratio_features, volume_features
from quotecast.functions.labels import LOG, ROOT, per_unit_transform
from quotecast.functions.statistics import rmse, sample_stddev
from quotecast.workspace import create_small_df


def evaluate_expression(spark, expression, values, data_type):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_calendar_fields_around_new_year(spark):
    fields = calendar_fields(
        "x", ["dayofweek", "dayofyear", "iso_week", "week", "cum_month"]
    )
    dates = [
        date(2013, 7, 7),
        date(2015, 12, 31),
        date(2016, 1, 1),
        date(2016, 1, 7),
        None,
    ]
    assert evaluate_expression(spark, F.array(*fields.values()), dates, "date") == [
        [6, 188, 27, 27, 24163],
        [3, 365, 53, 53, 24192],
        [4, 1, 53, 1, 24193],
        [3, 7, 1, 1, 24193],
        [None] * 5,
    ]


def test_flags_ignore_case_but_not_spaces(spark):
    texts = ["yes", "YES", "Yes ", "", None]
    assert evaluate_expression(spark, text_flag("x", "Yes"), texts, "string") == [
        1,
        1,
        0,
        0,
        0,
    ]
    assert evaluate_expression(spark, nonzero_flag("x"), [-2, 0, None], "bigint") == [
        1,
        0,
        0,
    ]


def test_volumes_omit_pi_and_division_by_zero_returns_null(spark):
    tube_df = spark.sql(
        "SELECT 10d AS diameter, 1d AS wall, 100d AS length, 0L AS quantity"
    )
    row = tube_df.withColumns(
        volume_features() | ratio_features(["walldia", "length_quant"])
    ).first()
    assert (row.volume, row.volume_full, row.walldia, row.length_quant) == (
        3600,
        2500,
        0.1,
        None,
    )


def test_label_transforms(spark):
    x = F.col("x")
    assert evaluate_expression(
        spark, ROOT.label(x), [65536.0, 0.0, -1.0, None], "double"
    ) == [2, 0, None, None]
    assert evaluate_expression(spark, ROOT.price(x), [-2.0], "double") == [65536]
    assert evaluate_expression(spark, LOG.price(x), [-2.0, None], "double") == [0, None]
    assert evaluate_expression(
        spark, per_unit_transform("x").label(F.lit(6.0)), [3, 0, None], "bigint"
    ) == [2, None, None]


@pytest.mark.parametrize(
    ("members", "expected"),
    [
        (
            [4.0, None, 1.0, 2.0],
            [6.389056, 9.312259, 6.389056, 4.552708, 20.568496, 9.312259],
        ),
        ([None, -3.0, 2.0, None], [1.718282, 1.718282, 0, 0, 3.194528, 0]),
        ([None] * 4, [None] * 6),
    ],
)
def test_blends_skip_null_predictions(spark, members, expected):
    member_predictions = blends.elements("x", 4)
    prices = F.array(
        *blends.blended_prices(member_predictions).values(),
        blends.bag_in_price_space(member_predictions),
        blends.bag_then_clamp(member_predictions),
    )
    assert evaluate_expression(spark, prices, [members], "array<double>") == [
        pytest.approx(expected)
    ]


def test_rmse_ignores_rows_with_nulls(spark):
    rmse_expr = rmse(F.log1p("x"), F.log1p(F.lit(3.0)))
    assert evaluate_expression(spark, rmse_expr, [1.0, 3.0, None], "double") == [
        pytest.approx(0.490129)
    ]


def test_stddev_of_constant_column_is_exactly_zero(spark):
    df = spark.range(0, 1003, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert df.select(sample_stddev("x")).first()[0] == 0
    assert df.limit(1).select(sample_stddev("x")).first()[0] is None


def test_fields_are_split_outside_quotes(spark):
    fields = F.transform(parsing.split_fields(F.col("x")), parsing.unquote)
    lines = ['a,"b,c","d""e",', ",", '""""', '3/8" bore,x']
    assert evaluate_expression(spark, fields, lines, "string") == [
        ["a", "b,c", 'd"e', ""],
        ["", ""],
        ['"'],
        ['3/8" bore', "x"],
    ]


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            parsing.parse_integer,
            {"-07": -7, "+0": 0},
            ["1.0", " 1", "1\n", "٣", str(2**63)],
        ),
        (
            parsing.parse_decimal,
            {".5": 0.5, "-2E2": -200},
            ["NaN", "inf", "1e999", "1,5", "1f", "."],
        ),
        (
            parsing.parse_date,
            {"2016-02-29": date(2016, 2, 29)},
            ["2015-02-29", "2015-2-1", "2015", "0000-01-01", "2015-01-01T00"],
        ),
    ],
)
def test_parsers_are_strict(spark, parse, good, bad):
    parsed = evaluate_expression(spark, parse(F.col("x")), [*good, *bad], "string")
    assert parsed == [*good.values()] + [None] * len(bad)
