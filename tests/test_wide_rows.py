"""Wide rows are encoded, joined and stored without processing every column per fact row."""

import re
from functools import partial

import pytest

from quotecast import sizing
from quotecast.operators import encoding
from quotecast.operators.matrix import (
    fit_layout,
    prepack_columns,
    pack_dense,
    store_matrix,
)
from quotecast.operators.reshaping import cells
from quotecast.operators.target_encoding import encode_out_of_fold, fit_spreads
from quotecast.plans.modelling import inspection
from quotecast.workspace import materialize
from tests.helpers import get_executed_plan

NUMERIC_COLUMNS = [f"n{i}" for i in range(12)]


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def create_fact_and_dimension_tables(spark):
    """Return a fact table with some null or unmatched join keys and a dimension with null values."""
    numeric_exprs = (
        f"nullif(id * {i} % 5, 3) AS {name}" for i, name in enumerate(NUMERIC_COLUMNS)
    )
    dim_df = spark.range(6).selectExpr(
        "id AS key", *numeric_exprs, "nullif(string(id % 3), '1') kind"
    )
    fact_df = spark.range(40).selectExpr(
        "id", "nullif(id % 8, 2) AS key", "id / 4 AS own"
    )
    return materialize(fact_df), materialize(dim_df)


def test_prepacked_dimension_joins_as_arrays_and_produces_same_features(spark):
    fact_df, dim_df = create_fact_and_dimension_tables(spark)
    layout = fit_layout([dim_df], numeric=["own", *NUMERIC_COLUMNS], one_hot=["kind"])
    indexed_df = layout.index(dim_df)
    for pack, unpacked_df, prepacked_df in (
        (layout.pack, indexed_df, layout.gathered(indexed_df)),
        (
            lambda df: pack_dense(df, [*NUMERIC_COLUMNS, "own"]),
            dim_df,
            prepack_columns(dim_df, NUMERIC_COLUMNS),
        ),
    ):
        expected_df, packed_df = (
            pack(fact_df.join(df, "key", "left")) for df in (unpacked_df, prepacked_df)
        )
        assert not re.search(r"\bn\d+#", get_optimized_plan(packed_df).split("Join")[0])
        assert packed_df.columns == expected_df.columns
        results = (
            store_matrix(df).orderBy("id").collect() for df in (packed_df, expected_df)
        )
        assert next(results) == next(results)


def test_prepacked_array_is_ignored_when_columns_differ(spark):
    _, dim_df = create_fact_and_dimension_tables(spark)
    for columns in (NUMERIC_COLUMNS[::-1], NUMERIC_COLUMNS[1:], NUMERIC_COLUMNS[:-1]):
        packed_dfs = (
            pack_dense(df, columns)
            for df in (dim_df, prepack_columns(dim_df, NUMERIC_COLUMNS))
        )
        assert (
            next(packed_dfs).orderBy("key").collect()
            == next(packed_dfs).orderBy("key").collect()
        )


@pytest.mark.parametrize(
    "kind", ["codes", "pooled", "indicators", "spreads", "empty", "folds"]
)
def test_wide_encoding_avoids_per_column_joins(
    spark, monkeypatch, large_dimensions, kind
):
    columns = [f"c{i}" for i in range(5)]
    categories_sql = "array(NULL, '', ' ', 'a', 'A', 'a=b', 'é')"
    exprs = (
        f"{categories_sql}[int((id + {i}) % 7)] AS {name}"
        for i, name in enumerate(columns)
    )
    df = materialize(
        spark.range(21).selectExpr("id", "id / 2 cost", "int(id % 2) f", *exprs)
    )
    train_df = df.filter("id % 7 < 4 AND id < 9")
    encode = {
        "codes": lambda: encoding.fit_codes(cells(train_df, columns)).apply(
            df, columns, name="{column}"
        ),
        "pooled": lambda: encoding.fit_count_encoder(
            cells(train_df, columns[:2], pool="all")
        ).apply(df, columns, pool="all"),
        "indicators": lambda: encoding.fit_one_hot_encoder(
            cells(train_df, columns), columns
        ).apply(df, columns),
        "spreads": lambda: fit_spreads(train_df, columns, "cost").apply(df, columns),
        "empty": lambda: fit_spreads(df.filter("id < 0"), columns, "cost").apply(
            df, columns
        ),
        "folds": lambda: encode_out_of_fold(
            df, columns, "cost", fold="f", folds=2, smoothing=2
        ),
    }[kind]
    joined_df = encode()
    monkeypatch.setattr(encoding, "_JOINED_BYTES", 0)
    mapped_df = encode()
    assert "Join" in get_optimized_plan(joined_df) and "Join" not in get_optimized_plan(
        mapped_df
    )
    assert mapped_df.dtypes == joined_df.dtypes
    assert sorted(mapped_df.collect()) == sorted(joined_df.collect())


def test_values_repeated_in_adjacent_rows_compress_well(spark):
    columns = [f"x{i}" for i in range(41)]
    numeric_exprs = (
        f"sin(id div 8 * 41 + {i}) AS {name}" for i, name in enumerate(columns)
    )
    matrix_df = pack_dense(
        spark.range(0, 8000, 1, 1).selectExpr("id", *numeric_exprs), columns
    )
    stored_df = store_matrix(matrix_df)
    assert stored_df.orderBy("id").collect() == matrix_df.collect()
    assert sizing.estimate_input_bytes(stored_df) < 1.25 * 8 * 1000 * len(columns)


def assert_assembly_features_packed(monkeypatch, module, run_job):
    """Run a job up to `store_matrix` and assert that assembly features are packed before the join."""

    def raise_with_plan(matrix_df):
        raise InterruptedError(get_optimized_plan(matrix_df).split("Join")[0])

    monkeypatch.setattr(module, "store_matrix", raise_with_plan)
    with pytest.raises(InterruptedError, match="annual_usage#") as exc_info:
        run_job()
    assert "diameter#" not in str(exc_info.value)


def test_split_count_importance_packs_features_once_per_assembly(
    spark, awkward_dir, monkeypatch
):
    run_job = partial(inspection.split_count_importance, spark, awkward_dir)
    assert_assembly_features_packed(monkeypatch, inspection, run_job)


def test_stored_vectors_use_vectorized_reader(spark):
    _, dim_df = create_fact_and_dimension_tables(spark)
    layout = fit_layout([dim_df], numeric=NUMERIC_COLUMNS, one_hot=["kind"])
    for matrix_df in (
        pack_dense(dim_df, NUMERIC_COLUMNS),
        layout.pack(layout.index(dim_df)),
    ):
        assert "Batched: true" in get_executed_plan(store_matrix(matrix_df))
