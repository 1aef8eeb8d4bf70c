"""Tests for the CLI, checkpoint directory, size estimation and concurrent jobs."""

import inspect
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from quotecast import cli, sizing, workspace
from quotecast.concurrency import parallel_map
from tests.helpers import session_settings

JOBS = cli.discover_jobs()


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help_and_valid_full_size_settings(name, capsys):
    for size in ("medium", "full"):
        settings = cli.resolve_job_settings(JOBS[name], size)
        inspect.signature(JOBS[name].run).bind_partial(None, "input", **settings)
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert JOBS[name].run.__doc__.splitlines()[0] in capsys.readouterr().out


def test_settings_are_overridden_by_dotted_path():
    overrides = ["trees.depth=2", "grid.rate=(0.2, 0.4)", "rebuild=false"]
    settings = cli.resolve_job_settings(
        JOBS["grid_search_submission"], "full", overrides
    )
    assert (settings["trees"].rounds, settings["trees"].depth) == (400, 2)
    assert (settings["grid"], settings["rebuild"]) == ({"rate": (0.2, 0.4)}, False)
    for invalid_override in ("trees.colour=1", "seed"):
        with pytest.raises(ValueError, match="colour|NAME=VALUE"):
            cli.resolve_job_settings(
                JOBS["grid_search_submission"], "quick", [invalid_override]
            )


def test_run_saves_result_and_removes_only_its_own_temp_files(
    spark, sample_dir, tmp_path
):
    checkpoint_dir = tmp_path / "shared"
    (checkpoint_dir / "someone else's").mkdir(parents=True)
    args = [
        "--input",
        sample_dir,
        "--output",
        str(tmp_path),
        "--seed",
        "4",
        "--set",
        "folds=3",
    ]
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(checkpoint_dir)}):
            cli.main(["target_oof_encode", *args])
    assert set(pd.read_parquet(tmp_path / "result").fold) == {0, 1, 2}
    assert [path.name for path in checkpoint_dir.iterdir()] == ["someone else's"]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    [file, *_] = workspace.materialize(spark.range(3)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_size_checks_use_file_size_and_broadcast_threshold(spark, sample_dir):
    path = Path(sample_dir) / "tube.parquet"
    tubes_df = spark.read.parquet(str(path))
    file_size = path.stat().st_size
    assert (
        sizing.estimate_input_bytes(tubes_df.join(tubes_df, "tube_assembly_id"))
        == file_size
    )
    for threshold, expected in ((file_size, True), (file_size - 1, False)):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
        ):
            assert sizing.is_small(tubes_df) is expected


def test_is_small_returns_false_for_unknown_size(spark):
    assert not sizing.is_small(spark.sparkContext.parallelize([(1,)]).toDF("id int"))


def test_parallel_map_preserves_order_and_propagates_properties_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "tests")
    try:
        results = parallel_map(
            spark, lambda n: (n, sc.getLocalProperty("owner")), range(20)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(n, "tests") for n in range(20)]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda n: 1 / n, [1, 0])
