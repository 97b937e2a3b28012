"""Tests for the CLI, using synthetic snapshots from the `generate` command."""

import json

import pytest

from tests.support import land, make_json_line, read_visible_files
from wardledger.catalog import QUERIES
from wardledger.cli import main


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to `tmp_path` and returns captured stdout."""

    def run_command(command: str, *extra_args: str) -> str:
        main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
            + list(extra_args),
            spark,
        )
        return capsys.readouterr().out

    run_command("generate @raw --snapshot 2025-08-10 --count 25 --chunk-size 10")
    return run_command


def test_generate_curate_and_reload(spark, tmp_path, run):
    expected_files = [f"batch/2025-08-10/facilities_000{n}.jsonl" for n in (1, 2, 3)]
    assert list(read_visible_files(tmp_path / "raw")) == expected_files
    run("curate @raw @metrics @rejects")
    assert spark.read.parquet(f"{tmp_path}/metrics").count() == 25
    land(
        tmp_path / "raw",
        "batch/2025-08-10/late.jsonl",
        make_json_line(facility_id="FAC99"),
    )
    run("reload @raw @metrics @rejects 2025-08-10")
    assert spark.read.parquet(f"{tmp_path}/metrics").count() == 26


def test_sweep_prints_summary(run):
    summary = json.loads(run("sweep @raw @out --run-date 2025-08-15 --window-days 900"))
    assert (summary["processed_files"], summary["rejected"]) == (3, 0) and summary[
        "expiring"
    ] > 20


def test_report_and_watch_row_counts_match(tmp_path, run):
    summary = json.loads(run("report @raw @manual --today 2025-08-15 --run-ts first"))
    run("watch @raw @watched --today 2025-08-15 --promote")
    promoted = b"".join(read_visible_files(tmp_path / "watched/production").values())
    assert promoted.count(b"\n") == summary["inserted_processed"] > 0


def test_sql_exposes_bronze_and_snapshots_tables(run):
    query = "SELECT (SELECT count(*) FROM bronze) * count(*) AS n FROM snapshots"
    assert "|625|" in run("sql @raw", query)


def test_sql_joins_raw_files_with_loaded_results(run):
    run("load @raw @lake demo --today 2025-08-15")
    query = "SELECT count(*) AS nn FROM bronze JOIN demo.facility_metrics USING (facility_id)"
    assert "| 25|" in run("sql --results @lake demo @raw", query)


def test_named_query_runs_on_archive_with_options(spark, tmp_path, run):
    run("archive @raw @tables")
    run(
        "query accreditation_runoff @tables --set today=2025-09-01 --set days=1 --save @result"
    )
    result = spark.read.parquet(f"{tmp_path}/result").toPandas()
    assert sorted(set(map(str, result.on_date))) == ["2025-09-01", "2025-09-02"]
    assert result.still_accredited.sum() > 0
    with pytest.raises(SystemExit, match="no option"):
        run("query accreditation_runoff @tables --set weeks=1")


def test_list_does_not_require_spark_session(capsys):
    main(["list"])
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines[::2]] == list(QUERIES)
