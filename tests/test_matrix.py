"""Tests for feature matrix packing and the features included in each view."""

import pyarrow.parquet as pq
import pytest

from quotecast.operators import matrix
from quotecast.operators.slots import RepeatingGroup, total_quantity
from quotecast.plans.features import tables as feature_jobs
from quotecast.plans.features import views
from quotecast.plans.quotes import get_all_quotes, with_label
from quotecast.sources.feature_tables import load_or_rebuild_features
from quotecast.sources.schemas import TABLE_SCHEMAS
from quotecast.sources.tables import InputTables
from quotecast.statements import get_job_statements
from quotecast.workspace import create_small_df
from tests.helpers import to_pandas, assert_same_rows, run_duckdb_query

HIGH_CARDINALITY = 200_001


@pytest.fixture(scope="module")
def rows(spark):
    return create_small_df(
        spark,
        [
            (1, 2.5, "b", "y", "x", 1.0, 4.0),
            (2, None, "a", "x", "x", 1.0, 2.0),
            (3, *[None] * 6),
        ],
        "id int, size double, kind string, p1 string, p2 string, q1 double, q2 double",
    )


@pytest.fixture(scope="module")
def layout(rows):
    parts = matrix.MultiHot(
        "part_", RepeatingGroup("part", ["p1", "p2"], ["q1", "q2"]), total_quantity
    )
    return matrix.fit_layout(
        [rows], numeric=["size"], one_hot=["kind"], multi_hot=[parts]
    )


def get_feature_names(df):
    positions, names = zip(
        *sorted(matrix.get_feature_names_table(df).collect()), strict=True
    )
    assert positions == tuple(range(matrix.get_num_features(df)))
    return list(names)


def collect_feature_vectors(df):
    return [row.features.toArray().tolist() for row in df.orderBy("id").collect()]


def test_sparse_and_dense_matrices_match(rows, layout):
    sparse_df = matrix.store_matrix(layout.pack(layout.index(rows)))
    dense_df = matrix.to_dense(sparse_df)
    assert (
        collect_feature_vectors(sparse_df)
        == collect_feature_vectors(dense_df)
        == [[2.5, 0, 1, 4, 1], [0, 1, 0, 3, 0], [0] * 5]
    )
    assert get_feature_names(sparse_df) == [
        "size",
        "kind_a",
        "kind_b",
        "part_x",
        "part_y",
    ]
    assert sorted(matrix.matrix_to_long(dense_df).collect()) == sorted(
        matrix.matrix_to_long(sparse_df).collect()
    )


def test_features_can_be_selected_in_any_order(rows, layout):
    selected_layout = layout.select(["part_y", "kind_b", "size", "part_x"])
    matrix_df = matrix.store_matrix(selected_layout.pack(selected_layout.index(rows)))
    assert collect_feature_vectors(matrix.to_dense(matrix_df)) == [
        [1, 1, 2.5, 4],
        [0, 0, 0, 3],
        [0] * 4,
    ]


def test_feature_names_are_persisted_with_matrix(spark, rows, layout, tmp_path):
    path = str(tmp_path / "features")
    load_or_rebuild_features(
        spark, path, lambda: layout.pack(layout.index(rows)), rebuild=True
    )
    reloaded_df = load_or_rebuild_features(spark, path, None, rebuild=False)
    assert get_feature_names(reloaded_df) == [
        "size",
        "kind_a",
        "kind_b",
        "part_x",
        "part_y",
    ]
    assert all(
        path in file
        for file in matrix.get_feature_names_table(reloaded_df).inputFiles()
    )


def test_unseen_levels_are_encoded_as_zeros(rows, layout):
    unseen_df = rows.replace({"a": "new", "x": "new"})
    assert (
        collect_feature_vectors(
            matrix.store_matrix(layout.pack(layout.index(unseen_df)))
        )[1]
        == [0] * 5
    )


def test_features_are_selected_by_name_or_prefix(spark):
    df = create_small_df(
        spark,
        [(1, 1, "b", "Y"), (2, 2, "B", "Y")],
        "id int, wall int, end string, end_1 string",
    )
    full_layout = matrix.fit_layout([df], numeric=["wall"], one_hot=["end", "end_1"])
    selected_layout = full_layout.select(
        ["wall", matrix.PrefixSelector("end", ("end_1",)), matrix.PrefixSelector("end")]
    )
    assert get_feature_names(selected_layout.pack(selected_layout.index(df))) == [
        "wall",
        "end_B",
        "end_b",
        "end_1_Y",
    ]
    with pytest.raises(ValueError, match="no feature"):
        full_layout.select(["length"])


@pytest.fixture(scope="module")
def many_levels_dir(sample_dir, tmp_path_factory):
    """Sample tables with a test set of HIGH_CARDINALITY quotes, each from a distinct supplier."""
    output_dir = tmp_path_factory.mktemp("levels")
    for name in TABLE_SCHEMAS.keys() - {"test_set"}:
        (output_dir / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    quotes_sql = f"""
        SELECT n AS id, 'N' || n AS supplier, tube_assembly_id
        FROM range(1, {HIGH_CARDINALITY} + 1) AS numbers(n), (
            SELECT min(tube_assembly_id) AS tube_assembly_id FROM test_set
            WHERE id IN (SELECT id FROM ({get_job_statements()["join_star_inner"]}))
        )
    """
    pq.write_table(
        run_duckdb_query(sample_dir, quotes_sql), output_dir / "test_set.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        feature_jobs.quote_features_one_hot,
        feature_jobs.quote_features_master_list,
        feature_jobs.quote_features_per_slot,
        feature_jobs.feature_matrix_by_prefix,
    ],
)
def test_matrix_supports_high_cardinality_columns(spark, many_levels_dir, job):
    supplier_features = job(spark, many_levels_dir).where(
        "id > 0 AND startswith(feature, 'supplier_')"
    )
    counts = supplier_features.selectExpr(
        "count(*)", "count_if(feature = 'supplier_N' || id)"
    ).first()
    assert tuple(counts) == (HIGH_CARDINALITY, HIGH_CARDINALITY)


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


def assert_one_hot_encoding(view, source_pdf, *, drop_first):
    """Assert that a view's one-hot features match the string columns of its source data."""
    categoricals = source_pdf.set_index("id").select_dtypes(object).fillna(" ")
    categoricals = categoricals.drop(columns=["tube_assembly_id", "quote_date"])
    levels = {
        f"{name}_{level}"
        for name in categoricals
        for level in sorted(set(categoricals[name]))[drop_first:]
    }
    feature_names = set(get_feature_names(view))
    assert {
        name for name in feature_names if name.startswith(tuple(categoricals))
    } == levels
    assert not feature_names & {"id", "cost", "label", "count_tube_assembly_id"}

    nonzero_entries = {
        (quote_id, f"{name}_{level}")
        for (quote_id, name), level in categoricals.stack().items()
        if quote_id
    }
    actual = to_pandas(matrix.matrix_to_long(view)).query("feature in @levels")
    assert set(zip(actual.id, actual.feature, strict=True)) == {
        entry for entry in nonzero_entries if entry[1] in levels
    }


@pytest.mark.usefixtures("large_dimensions")
def test_unmatched_dimension_rows_add_levels_but_no_rows(tables):
    joined = run_duckdb_query(
        tables.folder, get_job_statements()["join_full_outer"]
    ).to_pandas()
    view = views.build_all_levels_view(with_label(get_all_quotes(tables)), tables)
    assert_one_hot_encoding(view, joined, drop_first=True)
    assert view.count() == (joined.id != 0).sum()


def test_cost_statistics_view(tables):
    expected = run_duckdb_query(
        tables.folder, get_job_statements()["target_stats_encode"]
    )
    view = feature_jobs.quote_features_cost_stats(tables.spark, tables.folder)
    assert sum(column.startswith("sdev_") for column in view.columns) == 29
    assert_same_rows(view.select(expected.column_names).toArrow(), expected)


def test_ratios_replace_month_and_full_volume(tables):
    star = views.build_main_star(get_all_quotes(tables), tables)
    label_encoded_df = views.label_view(star, with_ratios=True)
    expected_sql = f"""
        SELECT id, coalesce(COLUMNS(['dsq', 'wtqty', 'length_quant']), 0)
        FROM ({get_job_statements()["geometry_ratio_features"]})
    """
    ratios_df = label_encoded_df.select("id", "dsq", "wtqty", "length_quant")
    assert_same_rows(ratios_df.toArrow(), run_duckdb_query(tables.folder, expected_sql))
    for view in (
        views.dense_matrix(label_encoded_df),
        views.build_one_hot_view(star, with_ratios=True),
    ):
        feature_names = set(get_feature_names(view))
        assert "wtqty" in feature_names and not feature_names & {"month", "volume_full"}
