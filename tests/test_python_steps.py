"""Python workers consume a whole partition before yielding, so I/O never blocks both ways."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotecast import python_steps
from quotecast.learning import binning
from quotecast.learning.kernel import KernelModel
from quotecast.operators import encoding
from quotecast.operators.reshaping import cells
from tests.helpers import session_settings
from tests.test_histogram_trees import force_large_data_path
from tests.test_large_fits import TREES, track_calls


@pytest.mark.parametrize("held_bytes", [1, 10**6])
def test_buffering_consumes_all_input_and_preserves_order(monkeypatch, held_bytes):
    monkeypatch.setattr(python_steps, "_HELD_BYTES", held_bytes)
    items = [{"at": i, "text": "x" * i} for i in range(50)]
    results = python_steps.held_back(source := iter(items))
    first = next(results)
    assert not list(source) and [first, *results] == items
    assert not list(python_steps.held_back([]))


def test_binning_consumes_all_input_before_yielding(curved, monkeypatch):
    force_large_data_path(monkeypatch)

    def run_on_driver(df, map_fn, _):
        batches = iter(df.toArrow().to_batches(100))
        next(map_fn(batches))
        raise InterruptedError(f"{len(list(batches))} batches unread")

    monkeypatch.setattr(type(curved), "mapInArrow", run_on_driver)
    with pytest.raises(InterruptedError, match="^0 batches unread"):
        binning.LargeMatrix(curved, [F.lit(True)]).by_quantiles(8)


def assert_consumes_input_first(map_fn, batches):
    batch_iter = iter(batches)
    next(map_fn(batch_iter))
    assert len(batches) > 1 and not list(batch_iter)


def capture_arrow_udfs(monkeypatch):
    """Patch `F.arrow_udf` and return a list that records every function it wraps."""
    udf_fns, arrow_udf = [], F.arrow_udf

    def record_udf(return_type, fn):
        udf_fns.append(fn)
        return arrow_udf(fn, return_type)

    monkeypatch.setattr(
        F, "arrow_udf", lambda return_type: partial(record_udf, return_type)
    )
    return udf_fns


def test_kernel_udf_consumes_all_input_before_yielding(curved, monkeypatch):
    udf_fns = capture_arrow_udfs(monkeypatch)
    KernelModel(np.zeros((1, 4)), 1.0, np.array([1.0, 2.0])).predict(curved)
    batches = [pa.array([[0.0] * 4]), pa.array([[9.0] * 4])]
    assert_consumes_input_first(udf_fns[0], batches)
    assert [batch.to_pylist() for batch in udf_fns[0](iter(batches))] == [[3.0], [1.0]]


def test_encoding_consumes_all_input_before_yielding(spark, curved, monkeypatch):
    columns = [f"c{i}" for i in range(5)]
    df = curved.selectExpr("*", *(f"string(id % {i + 2}) AS c{i}" for i in range(5)))
    encoder = encoding.fit_codes(cells(df, columns))
    joined_df = encoder.apply(df, columns, name="{column}")
    monkeypatch.setattr(encoding, "_JOINED_BYTES", 0)
    map_calls = track_calls(monkeypatch, type(df), "mapInArrow")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mapped_df = encoder.apply(df, columns, name="{column}")
    assert mapped_df.schema["features"] == df.schema["features"]
    assert mapped_df.orderBy("id").collect() == joined_df.orderBy("id").collect()
    [(input_df, map_fn, _)] = map_calls
    assert_consumes_input_first(map_fn, input_df.toArrow().to_batches(100))


def test_learning_curve_udf_consumes_all_input_before_yielding(curved, monkeypatch):
    udf_fns = capture_arrow_udfs(monkeypatch)
    TREES.fit(curved).with_stages(curved, "stages")
    assert_consumes_input_first(udf_fns[0], [pa.array([[0] * TREES.rounds])] * 3)
