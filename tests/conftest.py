"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import logging
import os

import numpy as np
import pandas as pd
import pytest

from quotecast import sizing
from quotecast.cli import discover_jobs
from quotecast.operators.matrix import pack_dense, store_matrix
from quotecast.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import to_pandas, load_enriched_quotes, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def quotes(sample_dir):
    return load_enriched_quotes(sample_dir)


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    """Run a job and return its rows, indexed and sorted by their unique `key`."""

    def run_job(name, key="id", *, writes=False, **settings):
        job_dirs = (sample_dir, str(tmp_path)) if writes else (sample_dir,)
        result_pdf = to_pandas(discover_jobs()[name].run(spark, *job_dirs, **settings))
        return result_pdf.set_index(key, verify_integrity=True).sort_index()

    return run_job


@pytest.fixture(scope="module")
def curved(spark):
    """Feature matrix whose label is nonlinear in `a` and `b` and independent of `noise` and `rare`."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.uniform(-2, 2, (3000, 3)), columns=["a", "b", "noise"])
    pdf = pdf.assign(
        id=pdf.index, rare=(pdf.index == 1) * 1.0, kind=(pdf.a // 0.01).astype(str)
    )
    pdf["label"] = pdf.a**2 + np.sin(2 * pdf.b) / 2 + rng.normal(0, 0.05, len(pdf))
    feature_cols = ["rare", "a", "b", "noise"]
    return store_matrix(
        pack_dense(spark.createDataFrame(pdf), feature_cols, keep=feature_cols)
    )


@pytest.fixture
def large_dimensions(spark):
    """Disable automatic broadcast joins to force the plans used for large dimension tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, monkeypatch):
    """Run a test once with the defaults and once with small-table optimizations disabled."""
    if request.param == "shuffled":
        request.getfixturevalue("large_dimensions")
        monkeypatch.setattr(sizing, "TINY_BYTES", -1)


@pytest.fixture
def reports(caplog):
    """Return a function that lists the metrics logged so far for a given event."""
    caplog.set_level(logging.INFO, "quotecast")
    return lambda event: [
        record.figures
        for record in caplog.records
        if getattr(record, "event", None) == event
    ]
