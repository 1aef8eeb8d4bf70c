"""Tests for CSV ingestion and persisted job outputs."""

import csv
import gzip
from pathlib import Path

import pandas as pd
import pytest

from quotecast.plans.encodings.targets import saved_encoders_apply
from quotecast.plans.features.tables import feature_checkpoint, quote_features_label
from quotecast.plans.modelling.single_models import starter_boosted_submission
from quotecast.plans.predictions import members, price_lists
from quotecast.plans.preparation import deliveries, enrichment, ingest
from quotecast.sources.csv_files import HeadedFiles
from quotecast.sources.csv_lines import read_lines
from quotecast.sources.schemas import TABLE_SCHEMAS
from quotecast.sources.stores import IncompleteTableError, MemberStore
from quotecast.sources.tables import InputTables
from quotecast.statements import get_job_statements
from quotecast.workspace import create_small_df
from tests.awkward_tables import CSV_FILES
from tests.helpers import (
    assert_same_rows,
    run_duckdb_query,
    read_rows,
    session_settings,
    write_tables,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "8",
}


def write_files(directory, files):
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def write_csv(path, columns, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def read_output_lines(output_dir):
    return [
        part.read_text().splitlines() for part in sorted(Path(output_dir).glob("*.csv"))
    ]


def test_columns_are_resolved_by_name_in_each_file(spark, tmp_path):
    files = {
        "a.csv": ["id,name,weight", '007,"x, ""y""",1.5', '008,"",NA'],
        "b [1]+%.csv": ["weight,extra,id", "2,?,009"],
        "c.csv": ["id"],
    }
    csv_source = HeadedFiles.find(spark, write_files(tmp_path, files))
    rows = (
        csv_source.read({"id": "string", "name": "string", "weight": "double"})
        .orderBy("id")
        .collect()
    )
    assert [
        (Path(row.file_name).name, row.id, row.name, row.weight) for row in rows
    ] == [
        ("a.csv", "007", 'x, "y"', 1.5),
        ("a.csv", "008", None, None),
        ("b [1]+%.csv", "009", None, 2.0),
    ]
    assert dict(csv_source.read().dtypes).items() >= {
        ("weight", "double"),
        ("extra", "string"),
    }


def test_read_fails_on_type_mismatch(spark, tmp_path):
    csv_source = HeadedFiles.find(
        spark, write_files(tmp_path, {"a.csv": ["weight", "heavy"]})
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        csv_source.read({"weight": "double"}).collect()


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(4000)],
        "short.csv": ["a"],
    }
    write_files(tmp_path, files)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"x\r\ny\r\n"))
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        lines = read_lines(spark, str(tmp_path)).collect()
    files["packed.csv.gz"] = ["x", "y"]
    assert sorted(lines) == sorted(
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    )


def test_csv_and_parquet_inputs_produce_same_features(spark, sample_dir, tmp_path):
    for table in (
        "train_set",
        "test_set",
        "tube",
        "bill_of_materials",
        "tube_end_form",
    ):
        write_csv(
            tmp_path / f"{table}.csv",
            list(TABLE_SCHEMAS[table])[::-1],
            read_rows(sample_dir, table),
        )
    components = read_rows(sample_dir, "comp_families")
    for family in {row["family"] for row in components}:
        family_rows = [row for row in components if row["family"] == family]
        write_csv(
            tmp_path / f"comp_{family}.csv", ["weight", "component_id"], family_rows
        )
    assert_same_rows(
        quote_features_label(spark, str(tmp_path)).toArrow(),
        run_duckdb_query(sample_dir, get_job_statements()["quote_features_label"]),
    )


def test_missing_row_numbers_are_assigned_in_file_order(spark, tmp_path):
    lines = ["tube_assembly_id,quantity", *(f"TA-1,{n}" for n in range(1, 3001))]
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        train_df = InputTables(spark, write_files(tmp_path, {"train_set.csv": lines}))[
            "train_set"
        ]
    assert train_df.where("row_no = quantity").count() == 3000


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="tube.parquet"):
        InputTables(spark, str(tmp_path))["tube"]


def test_quote_ingestion_is_idempotent(spark, awkward_dir, tmp_path, reports):
    input_dir = write_files(tmp_path / "inbox", CSV_FILES)
    expected = run_duckdb_query(awkward_dir, get_job_statements()["csv_quote_ingest"])
    for _ in range(2):
        assert_same_rows(
            ingest.csv_quote_ingest(spark, input_dir, str(tmp_path)).toArrow(), expected
        )

    status_counts = expected.to_pandas().status.value_counts().to_dict()
    train_pdf, test_pdf, rejected_pdf = (
        pd.read_parquet(tmp_path / name)
        for name in ("train_quotes", "test_quotes", "rejected_lines")
    )
    assert reports("quote lines")[-1] == status_counts
    assert (len(train_pdf), list(test_pdf.id)) == (status_counts.pop("ok") - 1, [5])
    assert rejected_pdf.status.value_counts().to_dict() == status_counts
    assert all(
        row.line_text == CSV_FILES[row.file_name][row.line_no - 1]
        for row in rejected_pdf.itertuples()
    )


def test_dirty_csv_files_produce_valid_training_tables(spark, tmp_path):
    # Synthetic data: the last three training lines have malformed CSV quoting.
    train_lines = ["tube_assembly_id,supplier,cost", 'TA-2,5" pipe,2', 'TA-3,"S-1","3"']
    files = {
        "train_set.csv": ["row_no,tube_assembly_id,cost", "40,TA-1,1"],
        "train_set-1.csv": [
            *train_lines,
            'TA-4,S-1,"125',
            'TA-4,"S-0066,1',
            'TA-4,"S"-1,1',
        ],
        "test_set.csv": ["id,tube_assembly_id", "1,TA-1"],
        "test_set-1.csv": [
            "id,tube_assembly_id",
            "1,TA-2",
            "0,TA-2",
            "2,TA-2",
            "2,TA-3",
            "x,TA-3",
        ],
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "tables"
    for _ in range(2):
        quotes_df = deliveries.extend_quote_tables(spark, input_dir, str(output_dir))
        assert sorted(
            quotes_df.select("id", "tube_assembly_id", "supplier", "cost").collect()
        ) == [
            (-42, "TA-3", "S-1", 3),
            (-41, "TA-2", '5" pipe', 2),
            (-40, "TA-1", None, 1),
            (1, "TA-1", None, None),
            (2, "TA-2", None, None),
        ]
    rejected_pdf = pd.read_parquet(output_dir / "rejected_lines").sort_values(
        ["file_name", "line_no"]
    )
    invalid_id_statuses = ["taken_id", "bad_id", "taken_id", "bad_number"]
    assert list(rejected_pdf.status) == invalid_id_statuses + ["bad_width"] * 3
    assert (
        starter_boosted_submission(spark, str(output_dir)).where("cost > 0").count()
        == 5
    )
    with pytest.raises(ValueError, match="apart from the input"):
        deliveries.extend_quote_tables(spark, input_dir, f"{input_dir}/")


@pytest.mark.parametrize(("infer", "quantity_type"), [(False, "bigint"), (True, "int")])
def test_clean_quote_files_are_read_directly(spark, tmp_path, infer, quantity_type):
    files = {
        "train_set-1.csv": ["quantity,quote_date", "1,2015-01-31"],
        "train_set-2.csv": ["quote_date,quantity", "2015-02-01,2"],
        "test_set.csv": ["id,quantity", "9,3"],
    }
    train_df, test_df = ingest.read_quote_files(
        spark, write_files(tmp_path, files), infer_schema=infer
    )
    assert dict(train_df.dtypes).items() >= {
        ("quantity", quantity_type),
        ("quote_date", "date"),
    }
    assert train_df.where("month(quote_date) = quantity").count() == 2
    assert test_df.select("id", "quantity").collect() == [(9, 3)]


def test_component_scan_reports_skipped_lines_and_missing_weights(
    spark, tmp_path, reports
):
    assert (
        ingest.csv_component_scan(spark, write_files(tmp_path, CSV_FILES)).count() == 5
    )
    assert reports("component lines") == [{"left_out": 1, "missing_weights": 4}]


@pytest.mark.parametrize("job", [ingest.csv_quote_ingest, ingest.csv_component_scan])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, csv_inbox=[])).count() == 0


def test_prediction_files_are_averaged_regardless_of_column_order(spark, tmp_path):
    files = {
        "results/a b.csv": ["id,cost", "10,4", "1,10", "3,"],
        "results/parts.csv/part-0.csv": ["cost,id", "20,1"],
        "results/parts.csv/part-1.csv": ["cost,id", "1,2"],
        "results/empty.csv": ["id,cost"],
        "results/old/c.csv": ["id,cost", "1,999"],
    }
    input_dir = write_tables(
        write_files(tmp_path, files), test_set=[{"id": 1}, {"id": 2}]
    )
    price_lists.average_prediction_files(
        spark, input_dir, f"{input_dir}/out", single_file=True
    )
    assert read_output_lines(tmp_path / "out/prices") == [
        ["id,cost", "1,10.000000", "2,0.333333", "3,0.000000", "10,1.333333"]
    ]
    audit_df = price_lists.prediction_files_audit(spark, input_dir)
    assert sorted(
        audit_df.select("file_name", "missing_ids", "complete").collect()
    ) == [
        ("results/a b.csv", 1, False),
        ("results/empty.csv", 2, False),
        ("results/parts.csv", 0, True),
    ]


def test_template_fill_overwrites_previous_output(
    spark, awkward_dir, tmp_path, reports
):
    (tmp_path / "notes.txt").write_text("kept")
    price_lists.template_fill(
        spark, awkward_dir, str(tmp_path), file_name="results/whole.csv"
    )
    filled_df = price_lists.template_fill(
        spark, awkward_dir, str(tmp_path), single_file=True
    )
    [[header, *lines]] = read_output_lines(tmp_path / "prices")
    assert header == "id,cost" and [int(line.split(",")[0]) for line in lines] == list(
        range(1, 61)
    )
    assert reports("template") == [
        {"unpriced": 0},
        {"unpriced": filled_df.where("cost IS NULL").count()},
    ]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_refuses_to_overwrite_directory_not_written_by_a_job(
    spark, awkward_dir, tmp_path
):
    write_files(tmp_path, {"prices/agreed.csv": ["id,cost"]})
    with pytest.raises(FileExistsError, match="no job wrote"):
        price_lists.template_fill(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "prices/agreed.csv").exists()


def test_saved_features_are_reloaded_without_source_tables(
    spark, sample_dir, awkward_dir, tmp_path
):
    feature_checkpoint(spark, sample_dir, str(tmp_path))
    rebuilt = feature_checkpoint(spark, awkward_dir, str(tmp_path)).toArrow()
    reloaded = feature_checkpoint(
        spark, "no such folder", str(tmp_path), rebuild=False
    ).toArrow()
    assert_same_rows(reloaded, rebuilt)
    assert_same_rows(
        reloaded,
        run_duckdb_query(awkward_dir, get_job_statements()["feature_checkpoint"]),
    )


def test_empty_feature_tables_can_be_reloaded(spark, tmp_path):
    features_df = feature_checkpoint(
        spark, write_tables(tmp_path, train_set=[], test_set=[], tube=[])
    )
    assert features_df.count() == 0 and "volume" in features_df.columns


def test_reloading_partially_written_table_fails(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/features/set_name=train")
    with pytest.raises(IncompleteTableError):
        feature_checkpoint(spark, "no such folder", str(tmp_path), rebuild=False)


def test_saved_encoders_apply_without_training_data(spark, awkward_dir, tmp_path):
    expected = saved_encoders_apply(spark, awkward_dir, str(tmp_path)).toArrow()
    inference_dir = write_tables(
        tmp_path / "new",
        **{table: read_rows(awkward_dir, table) for table in ("test_set", "tube")},
    )
    assert_same_rows(
        saved_encoders_apply(
            spark, inference_dir, str(tmp_path), refit=False
        ).toArrow(),
        expected,
    )


def test_writing_a_member_overwrites_only_that_member(spark, tmp_path):
    store = MemberStore(spark, str(tmp_path))
    schema = "id bigint, member string, prediction double"
    store.write(
        create_small_df(
            spark, [(1, "a", 1.0), (2, "a", 2.0), (1, "b", 3.0), (1, "c", 4.0)], schema
        )
    )
    store.write(create_small_df(spark, [(5, "a", -5.0), (1, "c", None)], schema))
    assert sorted(store.read().collect()) == [(1, "b", 3.0), (5, "a", -5.0)]
    assert store.read(["b"]).collect() == [(1, "b", 3.0)]
    with pytest.raises(IncompleteTableError, match="no member d"):
        store.read(["b", "d"])


def test_meta_feature_store_returns_selected_members(spark, awkward_dir):
    selected_df = members.meta_feature_store(
        spark, awkward_dir, members=("extra_1", "label_2")
    )
    assert {row.member for row in selected_df.collect()} == {"extra_1", "label_2"}


def test_unioned_quotes_split_back_into_train_and_test(spark, awkward_dir):
    train_df, test_df = enrichment.split_train_test(
        enrichment.union_signed_ids(spark, awkward_dir)
    )
    assert_same_rows(
        train_df.toArrow(), run_duckdb_query(awkward_dir, "SELECT * FROM train_set")
    )
    assert_same_rows(
        test_df.toArrow(), run_duckdb_query(awkward_dir, "SELECT * FROM test_set")
    )


def test_quotes_dropped_by_inner_joins_are_reported(spark, awkward_dir, reports):
    matched_count = enrichment.join_star_inner(spark, awkward_dir).count()
    total_count = len(read_rows(awkward_dir, "train_set")) + len(
        read_rows(awkward_dir, "test_set")
    )
    assert reports("inner lookups") == [{"dropped": total_count - matched_count}]
