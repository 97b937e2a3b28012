"""Tests for the state report: manual and file-triggered runs, failure recovery and promotion."""

import re

import pytest

from tests.support import (
    TODAY,
    august,
    inject_failure,
    land,
    make_json_line,
    make_location,
    record,
    create_records_df,
    overwrite_with_sentinel,
    values,
    read_visible_files,
)
from wardledger.plans import promotion, state_report
from wardledger.plans.state_report import (
    PROCESSED,
    read_report_tables,
    run_state_report,
)
from wardledger.plans.state_rows import COUNT_COLUMN
from wardledger.streaming.arrivals import report_on_arrival

NULL_KEY_RECORD = record(facility_id=None, location=None, snapshot_date=None)


def read_exported_lines(folder) -> list[str]:
    return sorted(b"".join(read_visible_files(folder).values()).decode().splitlines())


def test_first_write_wins_and_each_run_exports_only_inserted_rows(spark, tmp_path):
    initial_records = [record(), record(snapshot_date=None), NULL_KEY_RECORD]
    late_records = [
        record(facility_id="FAC8"),
        record(location=make_location("OH")),
        record(facility_id='a,"b"'),
    ]
    summaries = [
        run_state_report(
            create_records_df(spark, *records), str(tmp_path), TODAY, run_name
        )
        for run_name, records in (
            ("one", initial_records),
            ("two", initial_records + late_records),
            ("three", initial_records + late_records),
        )
    ]
    inserted_counts = [
        (summary.inserted_processed, summary.inserted_rejects) for summary in summaries
    ]
    assert inserted_counts == [(2, 1), (1, 1), (0, 0)]
    first_run, second_run, third_run = summaries
    assert read_exported_lines(tmp_path / first_run.csv_processed_prefix) == [
        "Michigan,MI,1,,one",
        "Michigan,MI,1,2025-08-10,one",
    ]
    assert read_exported_lines(tmp_path / second_run.csv_processed_prefix) == [
        "Ohio,OH,1,2025-08-10,two"
    ]
    assert read_exported_lines(tmp_path / second_run.csv_rejected_prefix) == [
        '"a,""b""",MI,facility_id_does_not_start_with_FAC,2025-08-10,two'
    ]
    assert not (tmp_path / third_run.csv_processed_prefix).exists()


def test_run_names_are_unique_and_path_traversal_is_rejected(spark, tmp_path):
    run_names = {state_report.generate_run_name() for _ in range(3)}
    assert len(run_names) == 3
    assert all(
        re.fullmatch(r"\d{4}(-\d\d){5}-[0-9a-f]{6}", run_name) for run_name in run_names
    )
    with pytest.raises(ValueError):
        run_state_report(
            create_records_df(spark, record()), str(tmp_path), run_ts="x/../.."
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("step", ["with_new_keys", "export_csv_once"])
def test_resumed_run_writes_and_exports_each_row_exactly_once(
    spark, tmp_path, monkeypatch, step
):
    def run_report():
        records_df = create_records_df(spark, record(), NULL_KEY_RECORD)
        return run_state_report(records_df, str(tmp_path), TODAY, "r")

    def fail_on_rejects(df, *args, original_step=getattr(state_report, step)):
        return 1 / 0 if "reject_reason" in df.columns else original_step(df, *args)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(state_report, step, fail_on_rejects)
        run_report()
    summary = run_report()
    assert (summary.inserted_processed, summary.inserted_rejects) == (1, 1)
    assert (
        read_report_tables(spark, str(tmp_path)).count()
        == len(read_exported_lines(tmp_path / "staging"))
        == 2
    )


def test_rerunning_completed_run_defers_new_records_to_next_run(spark, tmp_path):
    run_state_report(create_records_df(spark, record()), str(tmp_path), TODAY, "one")
    updated_df = create_records_df(
        spark, record(), record(location=make_location("OH"))
    )
    for run_name in ("one", "two"):
        assert (
            run_state_report(
                updated_df, str(tmp_path), TODAY, run_name
            ).inserted_processed
            == 1
        )
    assert len(read_exported_lines(tmp_path / "staging")) == 2


def test_only_non_empty_exports_are_promoted(spark, tmp_path):
    records_df = create_records_df(spark, record())
    for run_name in ("one", "one", "two"):
        promotion.run_and_promote(records_df, "feed", str(tmp_path), TODAY, run_name)
    production_files = read_visible_files(tmp_path / "production")
    assert production_files == read_visible_files(tmp_path / "staging")
    assert {path.rsplit("/", 1)[0] for path in production_files} == {
        "processed/run_ts=one"
    }
    assert not promotion.alerts_table(spark, str(tmp_path)).exists()


def test_failed_run_writes_alert_and_skips_promotion(spark, tmp_path):
    failing_df = inject_failure(create_records_df(spark, record()))
    with pytest.raises(Exception, match="made-up failure"):
        promotion.run_and_promote(failing_df, "feed", str(tmp_path), TODAY, "one")
    (alert,) = promotion.alerts_table(spark, str(tmp_path)).read().collect()
    assert (alert.source, alert.run_ts) == (
        "feed",
        "one",
    ) and "made-up failure" in alert.error
    assert not (tmp_path / "production").exists()


@pytest.fixture
def catch_up(spark, tmp_path):
    def run_stream() -> list:
        raw_dir = str(tmp_path / "raw")
        output_dir = str(tmp_path / "out")
        report_on_arrival(spark, raw_dir, output_dir, TODAY)
        return values(
            PROCESSED.table(spark, output_dir).read(), "snapshot_date", COUNT_COLUMN
        )

    return run_stream


def test_only_trigger_files_start_a_run_but_all_files_are_processed(tmp_path, catch_up):
    raw_dir = tmp_path / "raw"
    assert catch_up() == []
    gzip_path = land(
        raw_dir, "batch/2025-08-10/a.jsonl.gz", make_json_line(facility_id="FAC1")
    )
    land(raw_dir, "manual/b.jsonl", make_json_line(facility_id="FAC2"))
    assert catch_up() == []
    land(raw_dir, "batch/2025-08-10/empty.jsonl")
    assert catch_up() == [("2025-08-10", 2)]

    overwrite_with_sentinel(gzip_path)
    land(
        raw_dir,
        "batch/2025-08-11/c.jsonl",
        make_json_line(),
        make_json_line(snapshot_date=august(1)),
    )
    assert catch_up() == catch_up() == [("2025-08-01", 1), ("2025-08-10", 2)]
    assert len(list((tmp_path / "out/staging/processed").iterdir())) == 2


def test_restarted_stream_completes_pending_export(tmp_path, catch_up, monkeypatch):
    land(tmp_path / "raw", "batch/2025-08-10/a.jsonl", make_json_line())
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(state_report, "export_csv_once", lambda *_: 1 / 0)
        catch_up()
    assert catch_up() == [("2025-08-10", 1)]
    assert len(read_exported_lines(tmp_path / "out/staging")) == 1


def test_files_arriving_during_downtime_are_exported_after_restart(
    tmp_path, catch_up, monkeypatch
):
    land(tmp_path / "raw", "batch/2025-08-10/a.jsonl", make_json_line())
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(state_report, "RunSummary", lambda *_: 1 / 0)
        catch_up()
    land(
        tmp_path / "raw",
        "batch/2025-08-11/b.jsonl",
        make_json_line(snapshot_date=august(11)),
    )
    catch_up()
    assert catch_up() == [("2025-08-10", 1), ("2025-08-11", 1)]
    assert len(read_exported_lines(tmp_path / "out/staging")) == 2
