"""Tests that streaming output is consistent across micro-batch boundaries, restarts and replays."""

import os
import re
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    TODAY,
    append_part_file,
    assert_same_rows,
    august,
    make_file_lines,
    land,
    make_json_line,
    plan,
    record,
    create_records_df,
    values,
    read_visible_files,
    write_tables,
)
from wardledger.plans.queries import expiring_accreditations
from wardledger.plans.state_report import REJECTED, run_state_report
from wardledger.plans.state_rows import COUNT_COLUMN
from wardledger.sources.tables import stream_table
from wardledger.sql import statement
from wardledger.streaming import ingest, notice_runs, queries

STREAMED_TABLES = {
    "arrival_trigger_filter": "arrival_notices",
    "stream_bronze_ingest": "facility_lines",
    "stream_delivery_sessions": "arrival_notices",
    "stream_expiry_alerts": "facility_records",
    "stream_expiry_index": "facility_lines",
    "stream_reject_windows": "facility_records",
    "stream_state_counts_refresh": "facility_records",
    "stream_status_changes": "facility_records",
}


def notice(number: int, key: str | None = None) -> dict:
    """Build a notice sent `number` minutes after midnight. Omit `key` for a manual trigger."""
    sent_at = datetime(2025, 8, 10, 0, number, tzinfo=UTC)
    return {
        "notice_id": number,
        "sent_at": sent_at,
        "records": key and [{"source_key": key}],
    }


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    commit_dirs = list(output_dir.rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"))
        for path in commit_dir.glob(f"*{last_commit.name}*"):
            path.unlink()


def test_ingest_reads_lines_before_parallel_writes_and_not_on_replay(
    spark, tmp_path, monkeypatch
):
    # The truncated and blank lines are synthetic test data.
    lines = [
        make_json_line(),
        make_json_line(),
        make_json_line(snapshot_date=None),
        '{"facility_id": ',
        " ",
        "",
        None,
    ]
    data_dir = write_tables(
        tmp_path / "data", facility_lines=make_file_lines(None, lines)
    )
    output_dir = tmp_path / "output"
    rows_read = spark.sparkContext.accumulator(0)
    rows_read_before_writes = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def spy_in_parallel(*jobs, in_parallel=ingest.in_parallel):
        rows_read_before_writes.append(rows_read.value)
        return in_parallel(*jobs)

    def run_stream() -> None:
        lines_df = stream_table(spark, data_dir, "facility_lines")
        ingest.ingest_lines(
            lines_df.mapInArrow(count_rows, lines_df.schema), str(output_dir)
        ).awaitTermination()

    monkeypatch.setattr(ingest, "in_parallel", spy_in_parallel)
    run_stream()
    delete_last_commit(output_dir)
    run_stream()
    assert rows_read_before_writes == [len(lines)] * 2 and rows_read.value == len(lines)
    records_df = ingest.records_table(spark, str(output_dir)).read()
    dates = values(records_df, "line_no", "snapshot_date")
    assert dates == [(1, august(10)), (2, august(10)), (3, None)]
    quarantined_df = ingest.quarantine_table(spark, str(output_dir)).read()
    assert values(quarantined_df, *quarantined_df.columns) == [
        (None, 4, lines[3]),
        (None, 5, " "),
    ]


def test_expiry_index_matches_batch_query_and_prunes_partitions(
    spark, tmp_path, odd_dir
):
    queries.stream_expiry_index(spark, odd_dir, output=str(tmp_path))
    for run_date in (date(2025, 7, 15), date(2025, 11, 15)):
        query_params = {"run_date": run_date, "window_days": 92}
        indexed_df = queries.stream_expiry_index(
            spark, odd_dir, output=str(tmp_path), **query_params
        )
        expected_df = expiring_accreditations(spark, odd_dir, **query_params)
        assert_same_rows(indexed_df.collect(), expected_df.collect())
    assert re.search(
        r"PartitionFilters: .*>= 2025-10-01.*<= 2026-02-15", plan(indexed_df)
    )


def test_notice_batch_reads_stored_state_only_for_its_own_folders(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    output_dir = tmp_path / "output"
    for number, folder in enumerate("ab"):
        for state_file in output_dir.glob("_checkpoint/announced/**/*.parquet"):
            state_file.write_bytes(b"made-up damage, so that reading this file fails")
        append_part_file(
            Path(data_dir),
            "arrival_notices",
            [notice(number, f"batch/{folder}/x.jsonl")],
        )
        sessions_df = queries.stream_delivery_sessions(spark, data_dir, str(output_dir))
    assert values(sessions_df, "folder", "files") == [("a", 1), ("b", 1)]


def test_notices_trigger_runs_and_restart_completes_pending_exports(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path / "data")

    def process_notices(*notices: dict) -> list:
        append_part_file(Path(data_dir), "arrival_notices", list(notices))
        notices_df = stream_table(spark, data_dir, "arrival_notices")
        notice_runs.report_on_notice(notices_df, str(raw_dir), str(output_dir))
        report_df = notice_runs.read_report_tables_with_notice_id(
            spark, str(output_dir)
        )
        return values(report_df, "notice_id", "snapshot_date", COUNT_COLUMN)

    for minute, day in enumerate((10, 10, 11, 12)):
        line = make_json_line(facility_id=f"FAC{minute}", snapshot_date=august(day))
        os.utime(
            land(raw_dir, f"{minute}.gz", line),
            (0, notice(minute)["sent_at"].timestamp()),
        )
    assert process_notices(notice(9, "batch/a/skipped.txt")) == []
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(notice_runs, "write_sorted_files", lambda *_: 1 / 0)
        process_notices(notice(2, "batch/a/unlisted.jsonl"), notice(0))
    assert process_notices(notice(0)) == [(0, "2025-08-10", 1), (2, "2025-08-11", 1)]
    run_names = ["2025-08-10-00-00-00-notice0", "2025-08-10-00-02-00-notice2"]
    assert read_visible_files(output_dir / "staging") == {
        f"processed/run_ts={run_name}/part-0.csv": f"Michigan,MI,1,{august(day)},{run_name}\n".encode()
        for run_name, day in zip(run_names, (10, 11))
    }
    assert len(list(output_dir.glob("staging/*/*/_SUCCESS"))) == 2


def answer_one_reject_each(spark, folder: Path, numbers: range) -> None:
    """Write one file per notice with the invalid id `X<number>`, then process the notices."""
    raw_dir = folder / "raw"
    for number in numbers:
        path = land(
            raw_dir, f"{number}.jsonl", make_json_line(facility_id=f"X{number}")
        )
        os.utime(path, (0, notice(number)["sent_at"].timestamp()))
    data_dir = write_tables(folder / "data", arrival_notices=list(map(notice, numbers)))
    notices_df = stream_table(spark, data_dir, "arrival_notices")
    notice_runs.report_on_notice(notices_df, str(raw_dir), str(folder / "out"))


def test_backlogged_runs_share_table_files_but_export_separately(spark, tmp_path):
    answer_one_reject_each(spark, tmp_path, range(40))
    rejected_df = REJECTED.table(spark, str(tmp_path / "out")).read()
    assert len(rejected_df.inputFiles()) == 1
    expected = [
        (f"2025-08-10-00-{number:02d}-00-notice{number}", f"X{number}")
        for number in range(40)
    ]
    assert values(rejected_df, "run_ts", "facility_id") == expected
    reject_fields = "MI,facility_id_does_not_start_with_FAC,2025-08-10"
    assert read_visible_files(tmp_path / "out/staging") == {
        f"rejected/run_ts={run_name}/part-0.csv": f"{facility_id},{reject_fields},{run_name}\n".encode()
        for run_name, facility_id in expected
    }


@pytest.mark.parametrize("notices_first", [True, False])
def test_notice_triggered_and_manual_runs_share_tables(spark, tmp_path, notices_first):
    output_dir = str(tmp_path / "out")
    records_df = create_records_df(
        spark, record(facility_id="X1"), record(facility_id="X2")
    )
    manual_job = partial(run_state_report, records_df, output_dir, TODAY, "by-hand")
    notice_job = partial(answer_one_reject_each, spark, tmp_path, range(2))
    for job in (notice_job, manual_job) if notices_first else (manual_job, notice_job):
        job()
    actual = values(
        notice_runs.read_report_tables_with_notice_id(spark, output_dir),
        "facility_id",
        "notice_id",
    )
    assert actual == [("X0", 0), ("X1", 1 if notices_first else None), ("X2", None)]
    assert (
        b"".join(read_visible_files(tmp_path / "out/staging").values()).count(b"\n")
        == 3
    )
