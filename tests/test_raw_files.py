"""Tests that every job accounts for every landed raw file. Corrupt inputs are synthetic."""

import hashlib
import os

import pytest

from tests.support import (
    TODAY,
    assert_matches_sql,
    august,
    land,
    make_json_line,
    overwrite_with_sentinel,
    values,
)
from wardledger.plans import curation, expiry_rules
from wardledger.plans.archive import archive_raw_files
from wardledger.plans.expiry_sweep import run_expiry_sweep
from wardledger.plans.inventory import inventory_table, update_inventory
from wardledger.plans.queries import raw_file_inventory
from wardledger.plans.state_report import PROCESSED
from wardledger.plans.state_rows import COUNT_COLUMN
from wardledger.plans.warehouse import load_summary, load_warehouse
from wardledger.sinks.parquet_table import ParquetTable
from wardledger.sources import bronze
from wardledger.sources.tables import read_archived_lines, read_records, read_table
from wardledger.sql import statement
from wardledger.streaming.arrivals import report_on_arrival

NAMES = [".x.jsonl", "_late.jsonl", "_retry/b.jsonl.gz", "v~001.jsonl"]
KEYS = [f"batch/2025-08-10/{name}" for name in NAMES]
EMPTY_FILE_KEY = "batch/2025-08-10/zero.jsonl"


@pytest.fixture
def raw(tmp_path):
    for index, key in enumerate(KEYS):
        land(tmp_path / "raw", key, make_json_line(facility_id=f"FAC{index}"), "{cut")
    land(tmp_path / "raw", EMPTY_FILE_KEY)
    return tmp_path / "raw"


def test_bronze_tables_include_hidden_files_and_track_file_and_root_changes(
    spark, tmp_path, raw
):
    def register_tables(root) -> None:
        bronze.register_bronze_table(spark, "as_landed", str(root))
        bronze.register_snapshot_table(spark, "by_date", str(root), TODAY)

    def get_source_keys() -> list:
        return [
            values(spark.table(name), "source_key") for name in ("as_landed", "by_date")
        ]

    register_tables(raw)
    assert get_source_keys() == [KEYS, KEYS]
    land(raw, "w.jsonl", make_json_line())
    assert get_source_keys() == [[*KEYS, "w.jsonl"], KEYS]
    land(tmp_path / "other", "batch/2025-08-11/a.jsonl", make_json_line())
    register_tables(tmp_path / "other")
    assert get_source_keys() == [["batch/2025-08-11/a.jsonl"]] * 2


def test_curation_loads_hidden_files(spark, tmp_path, raw):
    curation.run_curation(spark, str(raw), f"{tmp_path}/metrics", f"{tmp_path}/rejects")
    assert curation.metrics_table(spark, f"{tmp_path}/metrics").read().count() == 4


def test_expiry_sweep_names_quarantine_files_after_original_files(spark, tmp_path, raw):
    summary = run_expiry_sweep(spark, str(raw), f"{tmp_path}/out", TODAY)
    assert (summary.processed_files, summary.expiring, summary.rejected) == (5, 4, 4)
    file_names = sorted(
        path.name for path in (tmp_path / "out/quarantine/2025-08-10").iterdir()
    )
    assert file_names == [
        f"{stem}_rejects.jsonl" for stem in (".x", "_late", "b", "v~001")
    ]


def test_single_hidden_file_triggers_state_report(spark, tmp_path):
    land(tmp_path / "raw", "batch/_retry/_late.jsonl", make_json_line())
    report_on_arrival(spark, f"{tmp_path}/raw", f"{tmp_path}/out", TODAY)
    assert values(PROCESSED.table(spark, f"{tmp_path}/out").read(), COUNT_COLUMN) == [1]


def test_archive_keeps_empty_files_and_resumes_failed_incremental_load(
    spark, tmp_path, raw, monkeypatch
):
    archive_dir = f"{tmp_path}/archive"
    original_append = ParquetTable.append
    archive_raw_files(spark, str(raw), archive_dir)
    land(raw, "second.jsonl", make_json_line())

    def fail_on_landed_files(table, df):
        return 1 / 0 if "landed_files" in table.path else original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ParquetTable, "append", fail_on_landed_files)
        archive_raw_files(spark, str(raw), archive_dir)
    archive_raw_files(spark, str(raw), archive_dir)
    files_df = read_table(spark, archive_dir, "landed_files")
    assert values(files_df, "source_key") == [*KEYS, EMPTY_FILE_KEY, "second.jsonl"]
    assert values(read_records(spark, archive_dir), "source_key") == [
        *KEYS,
        "second.jsonl",
    ]
    assert read_archived_lines(spark, archive_dir).count() == 9


def test_bom_and_truncated_gzip_counts_match_between_raw_and_archive(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    archive_dir = f"{tmp_path}/archive"
    land(
        raw_dir,
        "batch/d/marked.jsonl",
        f"\N{BYTE ORDER MARK}{make_json_line()}",
        make_json_line(),
    )
    gzip_path = land(
        raw_dir,
        "batch/d/cut.jsonl.gz",
        *(make_json_line(facility_id=f"FAC{n}") for n in range(500)),
    )
    gzip_path.write_bytes(gzip_path.read_bytes()[:1000])
    summary = run_expiry_sweep(spark, str(raw_dir), f"{tmp_path}/out", TODAY)
    assert 10 < summary.expiring < 500 and summary.rejected == 2
    quarantine_text = (tmp_path / "out/quarantine/d/cut_rejects.jsonl").read_text()
    assert f'"json_decode_error","line_no":{summary.expiring},' in quarantine_text

    archive_raw_files(spark, str(raw_dir), archive_dir)
    evaluated_df = expiry_rules.evaluate_lines(
        read_archived_lines(spark, archive_dir), TODAY, 180
    )
    assert expiry_rules.expiring_rows(evaluated_df, TODAY).count() == summary.expiring
    assert expiry_rules.quarantine_rows(evaluated_df, TODAY).count() == summary.rejected


def test_inventory_reads_only_new_files_regardless_of_mtime(spark, tmp_path, raw):
    def refresh_inventory() -> dict:
        update_inventory(spark, str(raw), f"{tmp_path}/inventory")
        rows = inventory_table(spark, f"{tmp_path}/inventory").read().collect()
        assert len(rows) == len(entries := {row[0]: row[1:] for row in rows})
        return entries

    initial_entries = refresh_inventory()
    assert sorted(initial_entries) == [*KEYS, EMPTY_FILE_KEY]
    assert initial_entries[EMPTY_FILE_KEY] == (1, 0, 0, hashlib.sha256().hexdigest())
    overwrite_with_sentinel(raw / KEYS[2])
    os.utime(land(raw, "old.txt", "x"), (1000, 1000))
    land(raw, "broken.gz").write_bytes(b"no gzip")
    digest = hashlib.sha256(b"x\n").hexdigest()
    new_entries = {"old.txt": (2, 2, 2, digest), "broken.gz": (2, 7, None, None)}
    assert refresh_inventory() == refresh_inventory() == initial_entries | new_entries


def test_inventory_query_covers_content_of_every_listed_file(spark, data_dir):
    inventory_df = raw_file_inventory(spark, data_dir)
    assert inventory_df.filter(
        "stored_bytes <> content_bytes AND source_key NOT LIKE '%.gz'"
    ).isEmpty()
    sql = statement("plans", "raw_file_contents")
    assert_matches_sql(inventory_df.drop("stored_bytes"), sql, data_dir)


def test_warehouse_rejects_second_raw_root_for_same_database(spark, tmp_path, raw):
    target_args = f"{tmp_path}/out 100%", "one_root_only"
    load_warehouse(spark, str(raw), *target_args, TODAY)
    land(
        tmp_path / "other",
        "batch/2025-08-11/a.jsonl",
        make_json_line(snapshot_date=august(11)),
    )
    with pytest.raises(ValueError, match="in use"):
        load_warehouse(spark, f"{tmp_path}/other", *target_args, TODAY)
    assert load_summary(spark, "one_root_only").collect() == [
        (august(10), 4, 4, 0, 1, 0, 4, 0)
    ]
