"""Test CSV parsing against Python's csv module. The malformed sheets here are synthetic test data."""

import csv
import io
import random
from pathlib import Path

import pytest
from py4j.java_collections import JavaArray
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from cytoloom.plans.records import parse_numbers
from cytoloom.plans.uploads import compute_file_statuses
from cytoloom.schema import SHEET_COLUMNS
from cytoloom.session import changed_settings
from cytoloom.sources.sheets import Sheets, parse_sheets, spool_sheets
from tests.awkward import make_edge_case_tables
from tests.support import VALID_RECORD, assert_same_rows, make_dataframe

UPLOADS = make_edge_case_tables()["sheet_files"] + [
    {"file_id": 1000 + index, "file_name": "extra.csv", "content": content}
    for index, content in enumerate(
        [
            "\nsample,subject\ns1,u1\n",
            'sample,condition\ns1,"'
            + 'a ""long"", note\n' * 3000
            + '"\ns2,'
            + "x" * 200_000,
            'condition,sample\n"\n\n",s1\n"""",s2\n",",""\n,\n',
        ]
    )
]

SMALL_BLOCK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "900",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.sources.binaryFile.maxLength": "20",
}


def reference_csv_records(uploads: list[dict]) -> list[tuple]:
    return sorted(
        (
            upload["file_id"],
            record_no,
            *(record.get(column) for column in SHEET_COLUMNS),
        )
        for upload in uploads
        for record_no, record in enumerate(
            csv.DictReader(io.StringIO(upload["content"], newline="")), 1
        )
    )


def collect_records(df) -> list[tuple]:
    return sorted(
        map(
            tuple,
            df.filter("record_no > 0")
            .select("file_id", "record_no", *SHEET_COLUMNS)
            .collect(),
        )
    )


@pytest.fixture(autouse=True)
def long_fields():
    original_limit = csv.field_size_limit(10**6)
    yield
    csv.field_size_limit(original_limit)


def test_parse_sheets_matches_python_csv_module(spark):
    unescaped_quotes = 'sample,condition\ns1,5" tube\ns2,7" tube\n'
    uploads = [
        *UPLOADS,
        {"file_id": 2000, "file_name": "inch.csv", "content": unescaped_quotes},
    ]
    assert collect_records(
        parse_sheets(make_dataframe(spark, "sheet_files", uploads))
    ) == reference_csv_records(uploads)


@pytest.mark.parametrize("root", ["{folder}", "file:{folder}", "viewfs://tests/shared"])
def test_spool_round_trips_all_uploads(spark, tmp_path, root):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./shared", tmp_path.as_uri()
    )
    records_df = spool_sheets(
        make_dataframe(spark, "sheet_files", UPLOADS),
        root.format(folder=tmp_path) + "/50% é",
    ).records()
    assert collect_records(records_df) == reference_csv_records(UPLOADS)
    assert records_df.filter("record_no = 0").count() == len(UPLOADS)


def test_consecutive_uploads_share_partition_and_preserve_file_ids(spark, tmp_path):
    file_ids = [*range(-3, 70), 72, 73, 75, 10**12, 2**63 - 1, -(2**63)]
    uploads = [
        {"file_id": file_id, "file_name": "a.csv", "content": f"sample\n{file_id}"}
        for file_id in file_ids
    ]
    sheets = spool_sheets(
        make_dataframe(spark, "sheet_files", uploads[::-1]).repartition(5),
        f"{tmp_path}/spool",
    )
    actual = (
        sheets.records().filter("record_no = 1").select("file_id", "sample").collect()
    )
    assert sorted(actual) == [(file_id, str(file_id)) for file_id in sorted(file_ids)]
    assert len(list(tmp_path.glob("spool/first_id=*"))) == 8


def test_spool_to_mounted_path_writes_same_files_without_hadoop_writer(
    spark, tmp_path, monkeypatch
):
    def read_parts(directory: str) -> dict[tuple, bytes]:
        parts = tmp_path.glob(f"{directory}/*/part-*")
        return {(part.parent.name, *part.suffixes): part.read_bytes() for part in parts}

    uploads_df = make_dataframe(
        spark, "sheet_files", [*UPLOADS, {"file_id": 2000, "file_name": "none.csv"}]
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.spools.link./shared", tmp_path.as_uri()
    )
    spool_sheets(uploads_df, "viewfs://spools/shared/viewed")
    monkeypatch.delattr(DataFrameWriter, "text")
    spool_sheets(uploads_df, f"{tmp_path}/mounted")
    with pytest.raises(FileExistsError):
        spool_sheets(uploads_df.limit(1), f"{tmp_path}/mounted")
    assert (
        read_parts("mounted") == read_parts("viewed")
        and len(read_parts("mounted")) == len(UPLOADS) + 1
    )


def test_file_listing_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    for file_id in range(30):
        (tmp_path / f"{file_id}.csv").write_text("sample\n" * (file_id % 2))
    calls, getitem = [], JavaArray.__getitem__
    monkeypatch.setattr(
        JavaArray,
        "__getitem__",
        lambda array, index: calls.append(index) or getitem(array, index),
    )
    assert Sheets(spark, str(tmp_path)).records().count() == 30
    assert len(calls) < 30


def test_duplicate_file_ids_are_rejected(spark):
    uploads = [
        {"file_id": 7, "file_name": name, "content": "sample"}
        for name in ("a.csv", "b.csv")
    ]
    with pytest.raises(PySparkException, match="Two uploads have the id 7"):
        spool_sheets(make_dataframe(spark, "sheet_files", uploads))


def test_splitting_large_files_across_tasks_preserves_records(spark):
    sheets = spool_sheets(make_dataframe(spark, "sheet_files", UPLOADS))
    with changed_settings(spark, SMALL_BLOCK_SETTINGS):
        assert collect_records(
            sheets.records(whole_file_bytes=20)
        ) == reference_csv_records(UPLOADS)


def test_split_and_whole_file_reads_match_for_malformed_quotes_and_bom(spark, tmp_path):
    header = f"{','.join(VALID_RECORD)},notes"
    record = ",".join(VALID_RECORD.values())
    second_record = record.replace("s1", "s2")
    expected = {
        f'{header}\n{record},5" tube\n{second_record},"two\nlines"': (2, "loaded"),
        f"\ufeff{header}\r\n{record}\r\n": (1, "loaded"),
        f'{header}\n{record},"never closed\n{second_record}\n': (1, "bad_value"),
        f'"{header}\n{record}\n': (1, "missing_column"),
    }
    rng = random.Random(0)
    fuzz_inputs = [
        "".join(rng.choices(['"', '"', ",", "\n", "\r\n", "a"], k=60))
        for _ in range(40)
    ]
    for file_id, content in enumerate(
        [*expected, *(f"sample,subject\n{text}" for text in fuzz_inputs)]
    ):
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    (tmp_path / "50% é [1].csv").write_text(f"{header}\n{record}")
    (tmp_path / "50% é [2].csv").touch()

    whole_file_records = Sheets(spark, str(tmp_path)).records().toArrow()
    with changed_settings(
        spark, SMALL_BLOCK_SETTINGS | {"spark.sql.files.maxPartitionBytes": "40"}
    ):
        split_df = Sheets(spark, str(tmp_path)).records(whole_file_bytes=20)
    assert_same_rows(split_df, whole_file_records)
    statuses_df = (
        compute_file_statuses(parse_numbers(split_df))
        .orderBy("file_id", "file_name")
        .select("n_records", "status")
    )
    assert statuses_df.take(6) == [(1, "loaded"), (0, "loaded"), *expected.values()]


def test_file_names_are_relative_to_input_path(spark, tmp_path):
    for site in ("7", "north"):
        (tmp_path / site).mkdir()
        (tmp_path / site / "counts.csv").write_text("subject,sample\nu1,s1\n")
    (tmp_path / "notes.txt").write_text("not a sheet")

    def list_files(path: Path) -> list[tuple]:
        return sorted(
            map(
                tuple,
                Sheets(spark, path)
                .records()
                .select("file_name", "file_id")
                .distinct()
                .collect(),
            )
        )

    assert list_files(tmp_path) == [("7/counts.csv", None), ("north/counts.csv", None)]
    assert list_files(tmp_path / "north/counts.csv") == [("counts.csv", None)]
    assert list_files(tmp_path / "notes.txt") == [("notes.txt", None)]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV sheet"):
        Sheets(spark, str(tmp_path / "nowhere"))


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    (tmp_path / "1.csv").write_text("sample\n")
    original_fingerprint = Sheets(spark, str(tmp_path)).fingerprint()
    assert Sheets(spark, str(tmp_path)).fingerprint() == original_fingerprint
    (tmp_path / "1.csv").write_text("sample\ns1\n")
    assert Sheets(spark, str(tmp_path)).fingerprint() != original_fingerprint


def test_hidden_sheets_are_detected_at_depths_without_visible_sheets(spark, tmp_path):
    upload_dir = tmp_path / "uploads [1]"
    hidden_files = ["site/_b.csv", "site/week/day/.c.CSV"]
    for name in ["a.csv", "site/_notes.md", "site/_folder.csv/notes.md", *hidden_files]:
        (upload_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (upload_dir / name).write_text("subject,sample\n")
    assert sorted(Sheets(spark, str(upload_dir)).hidden) == hidden_files
