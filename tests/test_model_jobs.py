"""Test model jobs on the sample tables for complete output, consistent metrics and accuracy.

Accuracy is RMSLE divided by the label's standard deviation, so predicting the mean scores 1.
"""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from quotecast.cli import discover_jobs
from quotecast.sources.schemas import QUOTE_COLUMNS
from quotecast.statements import get_job_statements
from quotecast.workspace import materialize
from tests.helpers import run_duckdb_query

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def complete_ids(sample_dir):
    return sorted(
        run_duckdb_query(sample_dir, get_job_statements()["join_star_inner"])[
            "id"
        ].to_pylist()
    )


def error(costs, quotes):
    return np.sqrt(((np.log1p(costs) - quotes.label).dropna() ** 2).mean())


def relative_error(costs, quotes):
    return error(costs, quotes) / quotes.label.reindex(costs.index).std(ddof=0)


def assert_cost_predictions(
    costs, quotes, max_relative_error, output_dir, ids=None, *, by_features=True
):
    """Check prediction IDs, accuracy, consistency across duplicate quotes, and the CSV output."""
    assert list(costs.index) == list(quotes.index if ids is None else ids)
    assert np.isfinite(costs).all()
    if by_features:
        grouped_costs = costs.groupby(
            [quotes[name] for name in QUOTE_COLUMNS], dropna=False
        )
        assert (
            grouped_costs.size().max() > 1
            and (grouped_costs.max() - grouped_costs.min()).max() < 1e-9
        )
    assert relative_error(costs, quotes) <= max_relative_error
    assert_costs_written(costs, output_dir)


def assert_costs_written(costs, output_dir):
    written = pd.concat(
        pd.read_csv(part_file)
        for part_file in Path(output_dir).glob("*.csv")
        if has_rows(part_file)
    )
    assert list(written.columns) == ["id", "cost"]
    written = written.set_index("id").cost.sort_index()
    expected = costs[costs.index > 0]
    assert list(written.index) == list(expected.index)
    np.testing.assert_allclose(written, expected)


def has_rows(part_file):
    return len(part_file.read_text().splitlines()) > 1


def get_members(result, column="members"):
    member_predictions = np.stack(result[column])
    assert (
        len(np.unique(member_predictions, axis=1).T) == member_predictions.shape[1] >= 2
    )
    return member_predictions


def assert_assembly_holdout(result, quotes, max_relative_error):
    labelled = quotes.dropna(subset="label")
    held_out = labelled.index.isin(-result.index)
    quotes_per_assembly = labelled[held_out].tube_assembly_id.value_counts()
    assert held_out.sum() == len(result)
    assert (
        not labelled[~held_out].tube_assembly_id.isin(quotes_per_assembly.index).any()
    )
    assert len(result) - quotes_per_assembly.max() <= 0.3 * len(labelled) < len(result)

    costs = result.cost.set_axis(-result.index)
    np.testing.assert_allclose(result.rmsle, error(costs, quotes))
    assert relative_error(costs, quotes) <= max_relative_error


def test_out_of_fold_meta_features_with_overlapping_holdouts(run):
    result = run("oof_meta_features", ["member", "id"], overlapping=True).loc["label_1"]
    train = result[result.index < 0]
    assert train.prediction.isna().equals(train.fold.isna())
    assert 0.1 < train.prediction.isna().mean() < 0.5 < (train.fold == 1).mean()
    assert result[result.index > 0].prediction.notna().all()


def test_forest_importance(run):
    result = run("forest_importance", "rank")
    assert list(result.index) == list(range(1, 11)) and result.feature.is_unique
    assert (
        result.importance.is_monotonic_decreasing and 2 < result.importance.sum() <= 3
    )
    assert "quantity" in set(result.feature[:3]) and "min_order_quantity" in set(
        result.feature
    )


def test_split_count_importance(run, tmp_path):
    result = run("split_count_importance", "feature", writes=True)
    np.testing.assert_allclose(result.share, result.splits / result.splits.sum())
    assert (result.splits > result.splits["quantity"]).sum() < 10
    assert len(pd.read_parquet(tmp_path / "importance")) == len(result)
