"""Tests that streaming and batch blend prices match across model updates, rollbacks and crashes."""

from pathlib import Path

import numpy as np
import pytest

from quotecast.concurrency import run_concurrently
from quotecast.functions.blends import BLENDS
from quotecast.streaming.blend_scoring import stream_blend_scoring
from quotecast.workspace import materialize, new_scratch_path, temporary_scratch

COST_COLUMNS = [f"cost_{blend}" for blend in BLENDS]


def list_scratch_tables(spark):
    return set(Path(new_scratch_path(spark)).parent.glob("*"))


def test_temporary_scratch_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    tables_before = list_scratch_tables(spark)
    with pytest.raises(RuntimeError, match="step failed"), temporary_scratch(spark):
        [outer_df] = run_concurrently(spark, lambda: materialize(spark.range(2)))
        with temporary_scratch(spark):
            materialize(outer_df)
        assert (
            outer_df.count() == 2
            and len(list_scratch_tables(spark) - tables_before) == 1
        )
        raise RuntimeError("step failed")
    assert list_scratch_tables(spark) == tables_before and existing_df.count() == 3
