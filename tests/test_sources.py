"""Tests for raw file readers and synthetic data generation. All malformed files are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    TODAY,
    assert_same_rows,
    august,
    land,
    make_json_line,
    create_lines_df,
    plan,
    values,
)
from wardledger.facilities.records import get_eligible_records
from wardledger.facilities.schema import RECORD_SCHEMA
from wardledger.facilities.states import US_STATES
from wardledger.sources import bronze, file_reading, synthetic, text_files
from wardledger.sources.csv_records import read_csv_records
from wardledger.sources.text_files import list_files, read_lines, with_line_numbers


def read_all_lines(spark, root):
    return read_lines(list_files(spark, str(root)), str(root))


def test_bronze_table_contains_json_objects_from_all_files(spark, tmp_path):
    non_object_lines = "", make_json_line()[:-9], f"[{make_json_line()}]"
    land(
        tmp_path,
        "batch/2025-08-10/a.jsonl",
        make_json_line(facility_id="A"),
        *non_object_lines,
    )
    land(
        tmp_path,
        "batch/2025-08-10/deep/b 1+1%.jsonl.gz",
        make_json_line(facility_id="B"),
        make_json_line() * 2,
    )
    land(tmp_path, "notes.txt", "{}", f"{make_json_line()} junk")
    bronze.register_bronze_table(spark, "raw_records", str(tmp_path))
    result_df = spark.sql(
        "SELECT source_key, facility_id, labs[0].certifications FROM raw_records"
    )
    expected = [
        ("batch/2025-08-10/a.jsonl", "A", ["LQM"]),
        ("batch/2025-08-10/deep/b 1+1%.jsonl.gz", "B", ["LQM"]),
        ("notes.txt", None, None),
    ]
    assert_same_rows(result_df.collect(), expected)
    assert spark.table("raw_records").drop("source_key").schema == RECORD_SCHEMA


def test_counts_and_dates_are_parsed_strictly(spark):
    raw_values = [
        (12, "2025-8-1"),
        ("12", " 2025-08-02\t"),
        (12.0, "2025-08"),
        (True, 20250801),
    ]
    lines = (
        make_json_line(employee_count=count, snapshot_date=day)
        for count, day in raw_values
    )
    parsed_df = bronze.parse_records(create_lines_df(spark, *lines))
    actual = values(parsed_df, "line_no", "employee_count", "snapshot_date")
    assert actual == [
        (1, 12, august(1)),
        (2, 12, august(2)),
        (3, None, None),
        (4, None, None),
    ]


def test_missing_root_returns_no_records(spark, tmp_path):
    assert bronze.read_bronze(spark, str(tmp_path / "missing")).count() == 0


def test_lines_are_numbered_across_splits(spark, tmp_path, as_if_large):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no} \xe9" for line_no in range(1, 5001)
    ]
    for key in ("plain.jsonl", "zipped.jsonl.gz"):
        land(tmp_path, key, *lines)
    lines_df = read_all_lines(spark, tmp_path)
    assert lines_df.select("split_start").distinct().count() > 10
    result_df = with_line_numbers(lines_df).select("line_no", "line_text")
    assert_same_rows(result_df.collect(), list(enumerate(lines, 1)) * 2)


def test_large_gzip_file_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "LARGE_GZIP_BYTES", 500)
    lines = [str(line_no) for line_no in range(1, 2001)]
    land(tmp_path, "large.jsonl.gz", *lines)
    land(tmp_path, "small.jsonl.gz", "1")
    land(tmp_path, "plain.jsonl", *lines)
    lines_df = read_all_lines(spark, tmp_path)
    large_file_df = lines_df.withColumn("task", F.spark_partition_id()).filter(
        "source_key LIKE 'large%'"
    )
    assert (
        len(set(values(large_file_df, "task"))) == spark.sparkContext.defaultParallelism
    )
    numbered_lines = values(with_line_numbers(lines_df), "line_no", "line_text")
    assert len(numbered_lines) == 4001 and all(
        str(line_no) == text for line_no, text in numbered_lines
    )


def test_list_files_excludes_only_uncommitted_writes_and_checksums(spark, tmp_path):
    root = tmp_path / "raw 100% +1"
    expected_keys = [
        "batch/.d/.own.crc",
        "batch/_temporary/a:b",
        "batch/d/_SUCCESS",
        "batch/d/e/f/g",
        "z",
    ]
    excluded_keys = [
        "batch/d/._SUCCESS.crc",
        f"_staging-{'0' * 32}/x",
        "batch/_temporary/0/_temporary/x",
    ]
    for key in expected_keys + excluded_keys:
        land(root, key)
    assert values(list_files(spark, str(root)), "source_key") == expected_keys
    assert (
        values(list_files(spark, str(root), "batch"), "source_key")
        == expected_keys[:-1]
    )
    assert read_all_lines(spark, root).count() == 0


def test_lines_spanning_block_boundaries_are_read_intact(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_reading, "_BLOCK_BYTES", 7)
    lines = ["x" * (i % 23) + "\r" * (i % 2) for i in range(900)] + ["y" * 5000, "z"]
    for key in ("plain", "zipped.gz"):
        land(tmp_path, key, *lines)
    result_df = with_line_numbers(read_all_lines(spark, tmp_path)).select(
        "line_no", "line_text"
    )
    assert_same_rows(result_df.collect(), list(enumerate(map(str.strip, lines), 1)) * 2)


def test_csv_records_may_span_lines_and_splits(spark, tmp_path, as_if_large):
    multiline_record = '"' + 'a ""b""\r\n' * 1500 + '"'
    records = [f'{n},"x\r\n\r\n""y"""' if n % 3 else f"{n},\n" for n in range(1500)] + [
        multiline_record,
        "end",
    ]
    (tmp_path / "report.csv").write_bytes(
        "".join(f"{text}\r\n" for text in records).encode()
    )
    result_df = read_csv_records(spark, str(tmp_path), "\r\n")
    assert values(result_df, "record_no", "record_text") == list(enumerate(records, 1))


def test_read_snapshots_prunes_folders_outside_date_range(spark, tmp_path):
    for folder in (
        "2025-08-10",
        "2025-08-11/retry",
        "2025-8-11",
        "2023-12-31",
        "2025-08-16",
        "x",
    ):
        land(
            tmp_path,
            f"batch/{folder}/feed.txt",
            make_json_line(snapshot_date=august(1)),
        )
    land(tmp_path, "batch/2025-08-14/feed.jsonl.gz", make_json_line())
    bronze.register_snapshot_table(spark, "by_folder", str(tmp_path), TODAY)
    result_df = bronze.read_snapshots(spark, "by_folder", date(2020, 1, 1), august(13))
    assert len(re.findall(r"^\(\d+\) BatchScan", plan(result_df), re.MULTILINE)) == 2
    dates = values(result_df, "snapshot_date", "record_snapshot_date")
    assert dates == [("2025-08-10", august(1)), ("2025-08-11", august(1))]
    assert (
        bronze.read_snapshots(spark, "by_folder", august(15), august(31)).count() == 0
    )

    land(tmp_path, "batch/2025-08-10/late.jsonl", make_json_line())
    land(tmp_path, "batch/2025-08-12/feed.jsonl.gz", make_json_line())
    bronze.register_snapshot_table(spark, "by_folder", str(tmp_path), TODAY)
    assert (
        bronze.read_snapshots(spark, "by_folder", august(10), august(12)).count() == 4
    )


def test_synthetic_records_are_valid_and_within_expected_ranges(spark):
    records_df = synthetic.generate_facilities(spark, 2000, TODAY, start_index=99_000)
    assert records_df.schema.simpleString() == RECORD_SCHEMA.simpleString()
    assert get_eligible_records(records_df, US_STATES).count() == 2000
    rows = records_df.collect()
    assert [row.facility_id for row in rows] == [
        f"FAC{n}" for n in range(99_000, 101_000)
    ]
    assert {row.location.state for row in rows} == set(US_STATES)
    assert all(20 <= row.employee_count <= 1000 for row in rows)
    assert all(
        row.services == sorted(set(row.services) & set(synthetic.SERVICES))
        for row in rows
    )
    assert {len(row.services) for row in rows} == {1, 2, 3, 4, 5, 6}
    assert {len(row.labs) for row in rows} == {0, 1, 2}
    assert {len(row.accreditations) for row in rows} == {1, 2}
    expiry_dates = [
        date.fromisoformat(entry.valid_until)
        for row in rows
        for entry in row.accreditations
    ]
    assert (
        -90
        <= (min(expiry_dates) - TODAY).days
        < 0
        < (max(expiry_dates) - TODAY).days
        <= 900
    )


def test_synthetic_records_depend_only_on_seed_snapshot_and_index(spark):
    def generate_rows(count: int, **options) -> list:
        return synthetic.generate_facilities(spark, count, TODAY, **options).collect()

    assert (
        generate_rows(20)[10:]
        == generate_rows(10, start_index=11)
        != generate_rows(10, start_index=11, seed=1)
    )
    with pytest.raises(ValueError):
        generate_rows(0)
