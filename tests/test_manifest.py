"""Tests for input file manifests and for scanning many CSV files with mixed column layouts."""

import gzip
import random
from pathlib import Path

import pytest

from quotecast import filesystem
from quotecast.plans.predictions import price_lists
from quotecast.plans.preparation import ingest
from quotecast.plans.preparation.manifest import csv_file_manifest
from quotecast.sources import csv_files
from quotecast.sources.csv_files import HeadedFiles
from quotecast.sources.stores import load_table, save_table
from quotecast.statements import get_job_statements
from tests.awkward_tables import CSV_FILES
from tests.helpers import (
    to_pandas,
    assert_same_rows,
    run_duckdb_query,
    session_settings,
    write_tables,
)
from tests.test_sources import SMALL_PARTITIONS_CONF, write_files


@pytest.fixture
def no_file_opened_here(monkeypatch):
    monkeypatch.setattr(
        filesystem, "first_line", lambda _, path: pytest.fail(f"opened {path}")
    )


@pytest.fixture
def plans_for_many_files(monkeypatch, no_file_opened_here):
    monkeypatch.setattr(csv_files, "_FEW_FILES", 0)
    monkeypatch.setattr(csv_files, "_FEW_LAYOUTS", 0)


def test_manifest_from_files_matches_manifest_from_inbox_table(
    spark, awkward_dir, tmp_path
):
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        manifest_df = csv_file_manifest(spark, write_files(tmp_path, CSV_FILES))
    assert_same_rows(
        manifest_df.toArrow(),
        run_duckdb_query(awkward_dir, get_job_statements()["csv_file_manifest"]),
    )


def test_manifest_lists_empty_compressed_and_malformed_files(spark, tmp_path):
    # Synthetic data: the last line of the first file has an unterminated quote.
    files = {
        "a b/x [1]+%.csv": ['\ufeff"i,d","c""ost"', "1,2", "", '"3,4'],
        "c/none.csv": [],
    }
    write_files(tmp_path, files)
    (tmp_path / "c/test_set.csv.gz").write_bytes(gzip.compress(b"id\r\n1\r\n"))
    manifest_df = csv_file_manifest(spark, str(tmp_path), pattern="*/*")
    manifest_df = manifest_df.select(
        "file_name", "kind", "header", "n_lines", "n_bad_width"
    )
    assert sorted(manifest_df.collect()) == [
        ("a b/x [1]+%.csv", "unknown", ["i,d", 'c"ost'], 2, 1),
        ("c/none.csv", "unknown", [], 0, 0),
        ("c/test_set.csv.gz", "test_set", ["id"], 1, 0),
    ]


@pytest.mark.usefixtures("no_file_opened_here")
def test_thousands_of_files_in_mixed_layouts(spark, tmp_path):
    rng, files = random.Random(0), {}
    for i in range(2000):
        fields = {"quantity": i, "cost": i / 2, "supplier": f"S{i}", "a": 0, "b": 0}
        columns = rng.sample(list(fields), 5)
        lines = [",".join(columns), ",".join(str(fields[name]) for name in columns)]
        files[f"train_set-{i:04}.csv"] = lines
    input_dir = write_files(tmp_path / "inbox", files)

    manifest_pdf = to_pandas(csv_file_manifest(spark, input_dir, str(tmp_path)))
    first_file_by_header = {
        lines[0]: name for name, lines in sorted(files.items(), reverse=True)
    }
    assert dict(zip(manifest_pdf.file_name, manifest_pdf.layout)) == {
        file_name: first_file_by_header[files[file_name][0]] for file_name in files
    }
    assert len(first_file_by_header) == 120 and set(
        manifest_pdf.extra_columns.map(tuple)
    ) == {("a", "b")}

    manifest_df = load_table(spark, f"{tmp_path}/manifest")
    assert HeadedFiles.find(spark, input_dir) == HeadedFiles.listed_in(manifest_df)
    train, test = ingest.read_quote_files(
        spark, input_dir, manifest=f"{tmp_path}/manifest"
    )
    rows = sorted(
        train.select("quantity", "cost", "supplier", "annual_usage").collect()
    )
    assert rows == [(n, n / 2, f"S{n}", None) for n in range(2000)] and test.isEmpty()


def test_shared_scan_matches_per_layout_scans(spark, tmp_path, request):
    files = {
        "a.csv": [
            "id,name,day",
            '007,"x, ""y""",2015-01-31',
            "",
            '008,"",NA',
            ",,",
            "9, b ,",
        ],
        "b [1]+%.csv": ["day,extra,id", *(f"2016-02-29,?,{n}" for n in range(900))],
        "c.csv": ["id"],
    }
    input_dir = write_files(tmp_path, files)
    column_types = {"id": "string", "name": "string", "day": "date"}

    def read_sorted_rows():
        with session_settings(spark, SMALL_PARTITIONS_CONF):
            df = HeadedFiles.find(spark, input_dir).read(column_types)
            return df.orderBy("file_name", "place").drop("place").collect()

    expected = read_sorted_rows()
    request.getfixturevalue("plans_for_many_files")
    assert read_sorted_rows() == expected and len(expected) == 904


@pytest.mark.usefixtures("plans_for_many_files")
@pytest.mark.parametrize(
    ("line", "fault"), [("heavy", "MALFORMED"), ("1,2", "does not fit")]
)
def test_shared_scan_fails_on_malformed_line(spark, tmp_path, line, fault):
    files = HeadedFiles.find(spark, write_files(tmp_path, {"a.csv": ["weight", line]}))
    with pytest.raises(Exception, match=fault):
        files.read({"weight": "double"}).collect()


@pytest.mark.parametrize("from_files", [True, False])
def test_quote_and_component_scans_read_only_files_in_manifest(
    spark, awkward_dir, tmp_path, from_files
):
    input_dir = (
        write_files(tmp_path / "inbox", CSV_FILES) if from_files else awkward_dir
    )
    csv_file_manifest(spark, input_dir, str(tmp_path))
    file_filter = "file_name NOT LIKE '%-1.csv'"
    save_table(
        load_table(spark, f"{tmp_path}/manifest").where(file_filter),
        f"{tmp_path}/chosen",
    )
    for job in (ingest.csv_quote_ingest, ingest.csv_component_scan):
        expected = run_duckdb_query(
            awkward_dir,
            f"FROM ({get_job_statements()[job.__name__]}) WHERE {file_filter}",
        )
        assert len(expected) == 3
        assert_same_rows(
            job(spark, input_dir, manifest=f"{tmp_path}/chosen").toArrow(), expected
        )


@pytest.mark.usefixtures("no_file_opened_here")
def test_price_scans_read_only_files_in_manifest(spark, tmp_path):
    files = {
        "results/a.csv": ["id,cost", "1,10"],
        "results/b.csv/part-0.csv": ["cost,id", "20,1"],
    }
    input_dir = write_tables(write_files(tmp_path / "in", files), test_set=[{"id": 1}])
    csv_file_manifest(spark, input_dir, str(tmp_path), pattern="results/*.csv")
    write_files(Path(input_dir), {"results/late.csv": ["id,cost", "1,999"]})

    manifest_path = f"{tmp_path}/manifest"
    averaged_df = price_lists.average_prediction_files(
        spark, input_dir, manifest=manifest_path
    )
    assert averaged_df.collect() == [(1, 2, 15)]
    audit_df = price_lists.prediction_files_audit(
        spark, input_dir, manifest=manifest_path
    )
    assert sorted(row.file_name for row in audit_df.collect()) == [
        "results/a.csv",
        "results/b.csv",
    ]
    assert ingest.csv_component_scan(spark, input_dir, manifest=manifest_path).isEmpty()
