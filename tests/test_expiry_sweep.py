"""End-to-end tests for the expiry sweep, from raw files to outputs. Malformed lines are synthetic."""

import json

import pytest

from tests.support import (
    TODAY,
    august,
    land,
    make_json_line,
    make_location,
    make_accreditation,
    values,
    read_visible_files,
)
from wardledger.plans import expiry_sweep
from wardledger.plans.expiry_sweep import SweepSummary, report_table, run_expiry_sweep
from wardledger.plans.report_changes import compare_reports

CSV_KEY = "expiring_csv/run_date=2025-08-15/expiring_soon.csv"
PARQUET_PATH = "expiring_parquet/run_date=2025-08-15/"


@pytest.fixture
def sweep(spark, tmp_path):
    def run(run_date=TODAY, **options) -> SweepSummary:
        root_dirs = str(tmp_path / "raw"), str(tmp_path / "out")
        return run_expiry_sweep(spark, *root_dirs, run_date, **options)

    return run


def test_sweep_writes_report_and_one_quarantine_file_per_input(spark, tmp_path, sweep):
    raw_dir = tmp_path / "raw"
    out_dir = tmp_path / "out"
    special_chars_line = make_json_line(
        facility_name=' "Oak", Inc. ',
        location=make_location("mi ", "1\nElm\\", "", None),
    )
    multi_accreditation_line = make_json_line(
        accreditations=[
            make_accreditation("2026-01-01"),
            make_accreditation("s\xf3on"),
            make_accreditation("2025-09-01"),
        ]
    )
    land(
        raw_dir,
        "batch/2025-08-11/b.jsonl.gz",
        special_chars_line,
        "",
        "{cut",
        make_json_line(facility_id=" X "),
    )
    land(raw_dir, "batch/2025-08-10/a.jsonl", multi_accreditation_line)
    land(raw_dir, "batch/backfill/empty.jsonl")
    for ignored_key in (
        "batch/2025-08-12/c.txt",
        "batch/2025-08-12/C.JSONL",
        "manual/d.jsonl",
    ):
        land(raw_dir, ignored_key, make_json_line())

    snapshots = ["2025-08-10", "2025-08-11", "backfill"]
    assert sweep() == SweepSummary(3, 3, 3, snapshots, CSV_KEY, PARQUET_PATH)
    assert (out_dir / CSV_KEY).read_bytes().decode().split("\r\n") == [
        "facility_id,facility_name,address,city,state,zip,employee_count,accreditation_body,"
        "accreditation_id,valid_until,days_until_expiry,run_date,snapshot_date",
        "FAC00007,Elmton Clinic,1 Elm St,Elmton,MI,49503,12,Board,B-1,2026-01-01,139,"
        "2025-08-15,2025-08-10",
        "FAC00007,Elmton Clinic,1 Elm St,Elmton,MI,49503,12,Board,B-1,2025-09-01,17,"
        "2025-08-15,2025-08-10",
        'FAC00007,"""Oak"", Inc.","1\nElm\\",,mi ,,12,Board,B-1,2025-11-15,92,'
        "2025-08-15,2025-08-11",
        "",
    ]
    assert values(
        spark.read.parquet(str(out_dir / PARQUET_PATH)), "days_until_expiry"
    ) == [17, 92, 139]

    quarantine_files = read_visible_files(out_dir / "quarantine")
    assert list(quarantine_files) == [
        "2025-08-10/a_rejects.jsonl",
        "2025-08-11/b_rejects.jsonl",
    ]
    assert quarantine_files["2025-08-10/a_rejects.jsonl"].decode() == (
        '{"reject_reason":"invalid_or_missing_valid_until","facility_id":"FAC00007",'
        '"accreditation_id":"B-1","accreditation_body":"Board","raw_valid_until":"s\xf3on",'
        '"source_key":"batch/2025-08-10/a.jsonl","snapshot_date":"2025-08-10"}\n'
    )
    source_metadata = {
        "source_key": "batch/2025-08-11/b.jsonl.gz",
        "snapshot_date": "2025-08-11",
    }
    assert list(
        map(json.loads, quarantine_files["2025-08-11/b_rejects.jsonl"].splitlines())
    ) == [
        {"reject_reason": "json_decode_error", "line_no": 3} | source_metadata,
        {"reject_reason": "bad_facility_id_prefix", "facility_id": " X "}
        | source_metadata,
    ]


def test_rerun_overwrites_only_its_run_date_partition(spark, tmp_path, sweep):
    raw_dir = tmp_path / "raw"
    out_dir = tmp_path / "out"
    land(raw_dir, "batch/d/a.jsonl", make_json_line(facility_id="FAC1"), "{cut", "{cut")
    sweep(august(14))
    sweep()
    land(raw_dir, "batch/d/a.jsonl", make_json_line(facility_id="FAC2"), "{cut")
    sweep()
    reports_df = report_table(spark, str(out_dir)).read()
    stored_rows = values(reports_df, "run_date", "facility_id")
    assert stored_rows == [("2025-08-14", "FAC1"), ("2025-08-15", "FAC2")]
    assert "FAC1" not in (out_dir / CSV_KEY).read_text()
    assert (out_dir / "quarantine/d/a_rejects.jsonl").read_text().count("\n") == 1
    changes = values(
        compare_reports(reports_df, august(14), TODAY, 180), "facility_id", "change"
    )
    assert changes == [("FAC1", "withdrawn"), ("FAC2", "newly_reported")]


def test_rerun_moves_stale_outputs_to_superseded(tmp_path, sweep):
    raw_dir = tmp_path / "raw"
    out_dir = tmp_path / "out"
    land(raw_dir, "batch/d/a.jsonl", make_json_line(), "{cut")
    land(raw_dir, "batch/d/b.jsonl", "{cut")
    sweep()
    files_before = read_visible_files(out_dir)
    land(
        raw_dir,
        "batch/d/a.jsonl",
        make_json_line(accreditations=[make_accreditation("2030-01-01")]),
    )
    assert sweep() == SweepSummary(2, 0, 1, ["d"], None, None)
    files_after = read_visible_files(out_dir)
    assert [key for key in files_after if "superseded/" not in key] == [
        "quarantine/d/b_rejects.jsonl"
    ]
    assert sorted(files_after.values()) == sorted(files_before.values())


def test_lines_without_findings_are_dropped_but_count_toward_line_numbers(
    tmp_path, sweep, monkeypatch
):
    row_counts = []
    original_fn = expiry_sweep.with_line_numbers
    monkeypatch.setattr(
        expiry_sweep,
        "with_line_numbers",
        lambda df: row_counts.append(df.count()) or original_fn(df),
    )
    filler_lines = [
        make_json_line(accreditations=[make_accreditation("2030-01-01")]),
        "",
    ] * 500
    land(tmp_path / "raw", "batch/d/a.jsonl", *filler_lines, "{cut", *filler_lines)
    assert sweep().rejected == 1 and row_counts[0] < 50
    rejected_record = json.loads(
        (tmp_path / "out/quarantine/d/a_rejects.jsonl").read_text()
    )
    assert rejected_record["line_no"] == 1001


def test_handles_crlf_line_endings_and_invalid_utf8(tmp_path, sweep):
    content = (
        make_json_line(facility_name="Caf\xe9").encode("latin-1")
        + b"\r\n\r\n\xff\xfe\r\n"
    )
    land(tmp_path / "raw", "batch/d/a.jsonl").write_bytes(content)
    summary = sweep()
    assert (summary.expiring, summary.rejected) == (1, 1)
    assert "Caf\N{REPLACEMENT CHARACTER}," in (tmp_path / "out" / CSV_KEY).read_text(
        "utf-8"
    )


def test_nothing_is_written_without_findings(tmp_path, sweep):
    assert sweep() == SweepSummary(0, 0, 0, [], None, None)
    land(tmp_path / "raw", "batch/2025-08-10/a.jsonl", make_json_line())
    assert sweep(window_days=91) == SweepSummary(1, 0, 0, ["2025-08-10"], None, None)
    assert not (tmp_path / "out").exists()


def test_csv_output_is_optional_and_negative_window_raises(tmp_path, sweep):
    land(tmp_path / "raw", "batch/2025-08-10/a.jsonl", make_json_line())
    assert sweep(window_days=92, with_csv=False).csv_key is None
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["expiring_parquet"]
    with pytest.raises(ValueError):
        sweep(window_days=-1)
