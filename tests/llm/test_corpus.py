"""Test that materializing a table limits the Arrow batch size and restores the session config."""

from threading import Event

import pyarrow as pa

from quotecast.concurrency import run_concurrently
from quotecast.llm import corpus
from quotecast.llm.corpus import stored

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)], "bytes": [batch.nbytes]})

    original_limit = spark.conf.get(BATCH_BYTES_KEY)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('word ', 20000 + id) AS text"
    )
    batch_stats = stored(
        texts_df.mapInArrow(measure_batches, "texts bigint, bytes bigint")
    ).collect()
    assert sum(batch.texts for batch in batch_stats) == 200
    assert max(batch.bytes for batch in batch_stats) < 5_000_000
    assert spark.conf.get(BATCH_BYTES_KEY) == original_limit


def test_batch_limit_persists_until_last_concurrent_write_finishes(spark, monkeypatch):
    original_limit = spark.conf.get(BATCH_BYTES_KEY)
    first_df = spark.range(1)
    second_df = spark.range(2)
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def fake_materialize(df):
        started, wait_for = (
            (first_started, second_started)
            if df is first_df
            else (second_started, first_finished)
        )
        started.set()
        assert wait_for.wait(30)
        return spark.conf.get(BATCH_BYTES_KEY)

    def write_first():
        limit = stored(first_df)
        first_finished.set()
        return limit

    def write_second():
        assert first_started.wait(30)
        return stored(second_df)

    monkeypatch.setattr(corpus, "materialize", fake_materialize)
    assert run_concurrently(spark, write_first, write_second) == ["4m", "4m"]
    assert spark.conf.get(BATCH_BYTES_KEY) == original_limit
