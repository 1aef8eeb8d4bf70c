"""Streaming jobs match their batch results regardless of micro-batch boundaries and restarts."""

import os
from functools import partial

import numpy as np
import pytest

from quotecast.sources.schemas import TABLE_SCHEMAS
from quotecast.statements import get_job_statements
from quotecast.streaming import jobs, sinks
from quotecast.streaming.arrivals import TriggerConfig
from quotecast.workspace import create_small_df
from tests.helpers import (
    to_pandas,
    assert_same_rows,
    run_duckdb_query,
    read_rows,
    write_rows,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one third of a table to the stream's input directory."""

    def write_part(source_dir, table, part, name=None):
        path = tmp_path / "in" / f"{table}.parquet" / f"{name or part}.parquet"
        write_rows(path, table, read_rows(source_dir, table)[part::3])
        return path

    return write_part


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a job runner. With `crash`, the job fails just after saving a batch, then restarts."""

    def run_job(job, *, crash=False):
        args = (spark, str(tmp_path / "in"), str(tmp_path / "out"))
        if crash:
            save_table = sinks.save_table

            def save_and_fail(*save_args):
                save_table(*save_args)
                raise RuntimeError("stopped before the batch was committed")

            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped before"
            ):
                patch.setattr(sinks, "save_table", save_and_fail)
                job(*args, pace=ONE_FILE_PER_BATCH)
        return job(*args, pace=ONE_FILE_PER_BATCH)

    return run_job


def test_target_stats_recover_after_crash(awkward_dir, deliver, run):
    deliver(awkward_dir, "train_set", 2)
    run(jobs.stream_target_stats)
    deliver(awkward_dir, "train_set", 0)
    late_file = deliver(awkward_dir, "train_set", 1)
    os.utime(late_file, (1e9, 1e9))
    expected = run_duckdb_query(
        awkward_dir, get_job_statements()["stream_target_stats"]
    )
    assert_same_rows(run(jobs.stream_target_stats, crash=True).toArrow(), expected)
    assert_same_rows(run(jobs.stream_target_stats).toArrow(), expected)


def test_redelivered_member_predictions_are_deduplicated(
    awkward_dir, deliver, run, monkeypatch
):
    monkeypatch.setattr(
        jobs, "UpsertTable", partial(sinks.UpsertTable, snapshot_every=2)
    )
    deliver(awkward_dir, "meta_boosted", 0)
    deliver(awkward_dir, "meta_forest", 2)
    run(jobs.stream_member_blend)
    for part in (0, 1):
        deliver(awkward_dir, "meta_boosted", part + 1)
        deliver(awkward_dir, "meta_forest", part)
    deliver(awkward_dir, "meta_boosted", 0, name="again")
    assert_same_rows(
        run(jobs.stream_member_blend, crash=True).toArrow(),
        run_duckdb_query(awkward_dir, get_job_statements()["stream_member_blend"]),
    )


def test_upsert_table_reads_from_latest_snapshot_onward(spark, tmp_path):
    batches = [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(1, None)]]
    batch_dfs = [
        create_small_df(spark, rows, "id int, value string") for rows in batches
    ]
    table = sinks.UpsertTable(
        spark, str(tmp_path), batch_dfs[0].schema, ["id"], snapshot_every=2
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.write(batch_dfs[batch_id], batch_id)
    (tmp_path / "batch=4" / "_temporary").mkdir(parents=True)

    current_df = table.read()
    assert sorted(current_df.collect()) == [(1, None), (2, "b"), (3, "c")]
    assert {file.split("/")[-2] for file in current_df.inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_small_appended_batches_are_compacted(spark, tmp_path):
    table = sinks.AppendTable(
        spark, str(tmp_path), spark.range(0).schema, snapshot_every=3
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7):
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    current_df = table.read()
    assert sorted(row.id for row in current_df.collect()) == list(range(8))
    batch_dirs = {file.split("/")[-2] for file in current_df.inputFiles()}
    assert batch_dirs == {"batch=0", "batch=3", "batch=6", "batch=7"}


def test_read_avoids_directory_listing_despite_missing_commit_records(
    spark, tmp_path, monkeypatch
):
    table = sinks.AppendTable(
        spark, str(tmp_path), spark.range(0).schema, snapshot_every=2
    )
    for batch_id in range(6):
        if batch_id == 3:
            monkeypatch.setattr(sinks.CommitLog, "publish", lambda *_: None)
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    monkeypatch.delattr(sinks.filesystem, "matching_names")
    assert sorted(row.id for row in table.read().collect()) == list(range(6))


def test_stream_reads_csv_files(tmp_path, run):
    (tmp_path / "in").mkdir()
    lines = [
        ",".join(TABLE_SCHEMAS["train_set"]),
        "1,TA-1,NA,2015-01-31,0,0,Yes,1,2",
        "2,TA-1,,,,,,,4",
    ]
    (tmp_path / "in" / "train_set.csv").write_text("\n".join(lines))
    means_df = run(jobs.stream_target_stats).select("value", "mean_cost")
    assert sorted(means_df.collect()) == [(" ", 3), ("TA-1", 3)]


def test_empty_stream_returns_no_rows(tmp_path, run):
    (tmp_path / "in" / "train_set.parquet").mkdir(parents=True)
    assert run(jobs.stream_target_stats).count() == 0


def test_streaming_predictions_match_least_squares(sample_dir, tmp_path, deliver, run):
    static_tables = ("train_set", "tube", "bill_of_materials", "comp_families")
    write_tables(
        tmp_path / "in",
        **{table: read_rows(sample_dir, table) for table in static_tables},
    )
    deliver(sample_dir, "test_set", 1)
    run(jobs.stream_quote_scoring)
    write_tables(tmp_path / "in", train_set=[])
    deliver(sample_dir, "test_set", 0)
    deliver(sample_dir, "test_set", 2)
    predictions_pdf = to_pandas(run(jobs.stream_quote_scoring, crash=True)).sort_values(
        "id"
    )

    quotes_pdf = (
        run_duckdb_query(sample_dir, get_job_statements()["quote_features_label"])
        .to_pandas()
        .sort_values("id")
    )
    design_matrix = quotes_pdf[list(jobs.SCORING_FEATURES)].assign(intercept=1.0)
    weights = np.linalg.lstsq(
        design_matrix[quotes_pdf.label.notna()], quotes_pdf.label.dropna(), rcond=None
    )[0]
    assert list(predictions_pdf.id) == list(quotes_pdf.id[quotes_pdf.id > 0])
    np.testing.assert_allclose(
        predictions_pdf.cost,
        np.expm1(design_matrix[quotes_pdf.id > 0] @ weights).clip(0),
        1e-8,
    )
