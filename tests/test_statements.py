"""Every job with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from quotecast.cli import discover_jobs
from quotecast.statements import get_job_statements
from tests.helpers import assert_same_rows, run_duckdb_query

JOBS = discover_jobs()
STATEMENTS = get_job_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_duckdb_on_sample_data(spark, sample_dir, name):
    result_df = JOBS[name].run(spark, sample_dir)
    assert_same_rows(
        result_df.toArrow(), run_duckdb_query(sample_dir, STATEMENTS[name])
    )


@pytest.mark.usefixtures("large_dimensions")
@pytest.mark.parametrize("name", STATEMENTS)
def test_large_data_plan_matches_duckdb_on_edge_cases(spark, awkward_dir, name):
    result_df = JOBS[name].run(spark, awkward_dir)
    assert_same_rows(
        result_df.toArrow(), run_duckdb_query(awkward_dir, STATEMENTS[name])
    )

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
