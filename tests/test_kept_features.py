"""Consecutive runs reuse a saved feature matrix unless it is stale or incomplete."""

import pytest

from quotecast.operators import matrix
from quotecast.plans.features import views
from quotecast.plans.quotes import get_all_quotes
from quotecast.sources import feature_tables
from quotecast.sources.tables import InputTables
from quotecast.workspace import create_small_df
from tests.test_large_fits import TREES, track_calls


def test_resumed_stack_packs_features_once(run, monkeypatch):
    pack_calls = track_calls(monkeypatch, matrix.Layout, "pack")
    run("resumed_stack_submission", one_hot=TREES, label=TREES, folds=2)
    assert len(pack_calls) == 1


def test_saved_matrix_is_reused_only_if_complete_and_source_is_unchanged(
    spark, tmp_path, monkeypatch
):
    pack_calls = track_calls(monkeypatch, matrix, "pack_dense")

    def load_and_count_builds(*rows):
        source_df = create_small_df(spark, rows, "id bigint, x double")
        matrix_df = feature_tables.load_or_build_matrix(
            spark,
            str(tmp_path),
            [source_df],
            lambda: matrix.pack_dense(source_df, ["x"]),
        )
        assert sorted((row.id, *row.features) for row in matrix_df.collect()) == sorted(
            rows
        )
        return len(pack_calls)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(matrix, "save_table", lambda *_: 1 / 0)
        load_and_count_builds((1, 2.0), (1, 2.0), (2, 5.0))
    assert load_and_count_builds((1, 2.0), (1, 2.0), (2, 5.0)) == 2
    assert load_and_count_builds((2, 5.0), (1, 2.0), (1, 2.0)) == 2
    assert load_and_count_builds((1, 3.0), (1, 3.0), (2, 5.0)) == 3


def test_staleness_check_covers_all_main_view_source_tables(spark, sample_dir):
    tables = InputTables(spark, sample_dir)
    views.build_main_star(get_all_quotes(InputTables(spark, sample_dir)), tables)
    assert set(tables._opened) == set(views._MAIN_TABLES)


def test_chained_stack_packs_once_and_fits_forests_on_one_hot_view(
    run, monkeypatch, tmp_path, reports
):
    pack_calls = track_calls(monkeypatch, matrix.Layout, "pack")
    run("chained_stack_submission", one_hot=TREES, label=TREES, state_dir=str(tmp_path))
    assert len(pack_calls) == 1
    # A fit is reused only if its feature matrix is identical.
    run("forest_stack_submission", state_dir=str(tmp_path))
    assert reports("fits")[-1] == {"reused": 4, "made": 0, "missing": 0}
