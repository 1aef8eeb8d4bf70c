"""Helpers for building small test inputs and comparing results."""

import os
import subprocess
import sys
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from quotecast.sources.schemas import TABLE_SCHEMAS
from quotecast.statements import get_job_statements

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}


def write_rows(path, table, rows):
    """Write dicts to a Parquet file using an input table's schema; missing keys become null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table].items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, **tables):
    """Write each input table's rows to `data_dir` and return the directory path."""
    for table, rows in tables.items():
        write_rows(Path(data_dir) / f"{table}.parquet", table, rows)
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_pandas(df):
    return df.toArrow().to_pandas()


def run_duckdb_query(data_dir, query):
    """Run SQL over the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(query).to_arrow_table()


def load_enriched_quotes(data_dir):
    """Return all quotes indexed by id, with their dimension columns and label."""
    pdf = (
        run_duckdb_query(data_dir, get_job_statements()["join_star_left"])
        .to_pandas()
        .set_index("id")
    )
    return pdf.assign(label=np.log1p(pdf.cost.where(pdf.cost >= 0))).sort_index()


def assert_same_rows(actual, expected):
    """Assert that Arrow tables are equal, ignoring row order, with a 1e-9 tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    left, right = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            left[name].combine_chunks(), right[name].combine_chunks(), name
        )


def _assert_same_values(actual, expected, name):
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        actual = actual.flatten()
        expected = expected.flatten()
    assert actual.type == expected.type, f"types differ in {name}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        assert actual.equals(expected), f"values differ in {name}"


def run_job_in_subprocess(job, input_dir, output_dir, *overrides):
    """Run a job through the CLI in a separate Spark session."""
    command = [
        sys.executable,
        "-m",
        "quotecast",
        job,
        "--input",
        input_dir,
        "--output",
        output_dir,
    ]
    submit_args = (
        "--master local[2] --conf spark.sql.shuffle.partitions=3 pyspark-shell"
    )
    subprocess.run(
        [*command, *(f"--set={override}" for override in overrides)],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        check=True,
        timeout=900,
    )
    return (
        pq.read_table(f"{output_dir}/result").to_pandas().set_index("id").sort_index()
    )


def get_executed_plan(df):
    """Execute `df` and return its final physical plan as a string."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
