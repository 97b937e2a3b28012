"""Tests for incremental curation: late-arriving files, reruns, failure recovery and corrections."""

import os
import shutil

import pytest

from tests.support import (
    august,
    land,
    make_json_line,
    record,
    create_records_df,
    overwrite_with_sentinel,
    values,
    read_visible_files,
)
from wardledger import storage
from wardledger.plans import curation
from wardledger.plans.change_feed import build_correction_change_feed
from wardledger.plans.current_facilities import merge_delivery, read_current_facilities
from wardledger.session import changed_settings


class Lake:
    def __init__(self, spark, folder):
        self.spark = spark
        self.raw = folder / "raw"
        self.tables = folder / "tables"
        self.metrics = curation.metrics_table(spark, str(self.tables / "metrics"))
        self.rejects = curation.rejects_table(spark, str(self.tables / "rejects"))

    def land(self, filename: str, day: int, *ids):
        lines = (
            make_json_line(facility_id=facility_id, snapshot_date=august(day))
            for facility_id in ids
        )
        return land(self.raw, f"batch/{august(day)}/{filename}", *lines)

    def run(self, **options):
        paths = str(self.raw), self.metrics.path, self.rejects.path
        curation.run_curation(self.spark, *paths, **options)
        return self.content()

    def content(self):
        dfs = self.metrics.read(), self.rejects.read()
        return tuple(values(df, "facility_id") for df in dfs)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


def test_each_table_appends_only_missing_partitions(lake):
    lake.land("a.jsonl", 10, "FAC1", "FAC1")
    lake.land("a.jsonl", 11, "BAD1", "BAD1")
    assert lake.run() == (["FAC1"], ["BAD1", "BAD1"])
    first_run_files = read_visible_files(lake.tables)

    lake.land("late.jsonl", 10, "FAC2", "BAD2")
    lake.land("late.jsonl.gz", 11, "FAC3", "BAD3")
    lake.land("old.jsonl", 1, "FAC4", None)
    expected = ["FAC1", "FAC3", "FAC4"], [None, "BAD1", "BAD1", "BAD2"]
    assert lake.run() == expected
    second_run_files = read_visible_files(lake.tables)
    assert first_run_files.items() < second_run_files.items()

    assert lake.run() == lake.run(rescan=True) == expected
    assert read_visible_files(lake.tables) == second_run_files


def test_processed_files_are_not_reread(lake):
    processed_file = lake.land("a.jsonl.gz", 10, "FAC1")
    lake.run()
    overwrite_with_sentinel(processed_file)
    os.utime(lake.land("moved in.jsonl", 11, "FAC2"), (1000, 1000))
    assert lake.run() == (["FAC1", "FAC2"], [])
    assert lake.run(rescan=True) == (["FAC", "FAC1", "FAC2"], [])


def test_rerun_recovers_partially_written_partition(lake, monkeypatch):
    ids = [f"FAC{i}" for i in range(4)]
    original_move = storage.move

    def move_one_file_then_fail(spark, source: str, target: str) -> None:
        filename = storage.children(spark, source)[0]
        original_move(spark, f"{source}/{filename}", f"{target}/{filename}")
        raise ZeroDivisionError

    lake.land("a.jsonl", 10, *ids)
    with (
        changed_settings(lake.spark, {"spark.sql.files.maxRecordsPerFile": "1"}),
        monkeypatch.context() as patch,
        pytest.raises(ZeroDivisionError),
    ):
        patch.setattr(storage, "move", move_one_file_then_fail)
        lake.run()
    assert lake.metrics.read().count() == 1
    assert lake.run() == lake.run() == (ids, [])


def test_detects_backdated_and_rewritten_files(lake):
    rewritten_file = lake.land("a.jsonl", 10, "FAC1")
    lake.run()
    os.utime(lake.land("moved in.jsonl", 11, "FAC2"), (1000, 1000))
    assert lake.run() == (["FAC1", "FAC2"], [])
    rewritten_file.write_text(
        make_json_line(facility_id="FAC3", snapshot_date=august(12))
    )
    assert lake.run() == (["FAC1", "FAC2", "FAC3"], [])


def test_deleted_partition_is_reloaded(lake):
    lake.land("a.jsonl", 10, "FAC1")
    lake.run()
    lake.land("late.jsonl", 10, "FAC2")
    assert lake.run() == (["FAC1"], [])
    shutil.rmtree(lake.tables / "metrics/snapshot_date=2025-08-10")
    assert lake.run() == (["FAC1", "FAC2"], [])


@pytest.mark.parametrize("step", ["append_metrics", "append_rejects"])
def test_rerun_recovers_from_failure_between_table_writes(lake, monkeypatch, step):
    assert lake.run() == ([], [])
    lake.land("a.jsonl", 11, "FAC2", "BAD2")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(curation, step, lambda *_: 1 / 0)
        lake.run()
    assert lake.run() == (["FAC2"], ["BAD2"])


def test_corrected_file_refreshes_old_and_new_partitions(spark, lake):
    records_df = create_records_df(
        spark,
        record(facility_id="BAD1", source_key="wrong"),
        record(facility_id="FAC2", source_key="right"),
        record(facility_id="BAD3", source_key="right", snapshot_date=august(3)),
    )
    curation.create_metrics(lake.metrics, curation.compute_metrics(records_df))
    curation.create_rejects(lake.rejects, curation.compute_metrics(records_df))
    unaffected_files = read_visible_files(
        lake.tables / "rejects/snapshot_date=2025-08-03"
    )

    corrected_record = record(
        facility_id="FAC1", source_key="wrong", snapshot_date=august(11)
    )
    for _ in range(2):
        resent_df = create_records_df(spark, corrected_record)
        dates = curation.refresh_snapshots(
            lake.metrics, lake.rejects, records_df, resent_df
        )
        assert dates == [august(10), august(11)]
        assert lake.content() == (["FAC1", "FAC2"], ["BAD3"])
    assert (
        read_visible_files(lake.tables / "rejects/snapshot_date=2025-08-03")
        == unaffected_files
    )


def test_out_of_order_merges_keep_latest_record(spark, tmp_path):
    latest = create_records_df(spark, record(facility_name="as sent")), False
    late_arrival = (
        create_records_df(spark, record(facility_name="old", snapshot_date=august(1))),
        False,
    )
    correction = create_records_df(spark, record(facility_name="corrected")), True
    for delivery_df, is_correction in (latest, correction, late_arrival, latest):
        merge_delivery(str(tmp_path), delivery_df, is_correction)
    current_df = read_current_facilities(spark, str(tmp_path))
    actual = values(current_df, "facility_name", "snapshot_date", "first_snapshot_date")
    assert actual == [("corrected", august(10), august(1))]


def test_change_feed_includes_only_changed_curated_rows(spark):
    def make_records(source_key: str, **employee_counts) -> list[dict]:
        return [
            record(facility_id=k, employee_count=n, source_key=source_key)
            for k, n in employee_counts.items()
        ]

    original = make_records(
        "fixed", FAC1=1, FAC2=1, FAC3=1, FAC4=1, FAC5=1
    ) + make_records("other", FAC4=1, FAC5=9)
    resent = make_records("fixed", FAC1=1, FAC2=2, FAC3=-1) + make_records(
        "new", FAC6=6
    )
    changes_df = build_correction_change_feed(
        create_records_df(spark, *original), create_records_df(spark, *resent)
    )
    assert values(
        changes_df, "facility_id", "change", "old_employee_count", "new_employee_count"
    ) == [
        ("FAC2", "update", 1, 2),
        ("FAC3", "delete", 1, None),
        ("FAC5", "update", 1, 9),
        ("FAC6", "insert", None, 6),
    ]
