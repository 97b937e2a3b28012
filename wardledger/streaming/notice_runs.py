"""Notice-driven state report: each raw file notice or manual request triggers a run.

A run covers the files that had landed when its notice was sent, and appends only the keys missing
from the tables. Each key therefore belongs to the first run that sees any of its records, and its
row is computed from the files that were new to that run. This allows a backlog of thousands of
notices to be processed in one pass over the new files, with the same output as sequential runs.

There is roughly one run per raw file, and most runs add only a few rows. The tables created by this
job therefore store `run_ts` as a regular column, and only the exports are partitioned by run.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.facilities.states import US_STATES, States
from wardledger.functions.dates import utc_date, format_utc_timestamp
from wardledger.functions.text import format_csv_record
from wardledger.operators.joins import (
    skew_aware_join,
    materialize_and_join,
    with_new_keys,
)
from wardledger.operators.timelines import find_next_timestamps
from wardledger.plans import state_report
from wardledger.plans.file_ledger import FileLedger
from wardledger.plans.state_report import OUTPUTS, RAW_FIELDS, STAGING, ReportOutput
from wardledger.plans.state_rows import aggregate_counts_and_rejects
from wardledger.session import in_parallel, materialize
from wardledger.sinks.batch_tables import UpsertTable
from wardledger.sinks.exports import EXPORT_LINE_END
from wardledger.sinks.named_files import write_named_files, write_sorted_files
from wardledger.sinks.parquet_table import ParquetTable
from wardledger.sources.bronze import read_bronze
from wardledger.sources.text_files import list_files
from wardledger.streaming import runner
from wardledger.streaming.notices import SKIP, classify_notice

_RUN_REQUESTS_SCHEMA = "sent_at timestamp, notice_id bigint"


def report_on_notice(
    notices: DataFrame,
    raw_root: str,
    output_root: str,
    states: States = US_STATES,
    landing_times: DataFrame | None = None,
    interval: str | None = None,
) -> None:
    """Run the report once per new triggering notice, ordered by `sent_at` and `notice_id`.

    Each run uses its notice's UTC date as the report date. A file's landing time defaults to its
    modification time. If `landing_times` (`source_key`, `landed_at`) is given, it is used instead,
    and files missing from it are treated as not landed.

    Without an `interval`, all available notices are ingested before any run starts. Call this again
    to resume after an interruption: runs keep their names, write only missing rows, and re-export.
    """
    spark = notices.sparkSession
    requested, completed = (
        UpsertTable(
            spark,
            storage.join(output_root, "notices", name),
            _RUN_REQUESTS_SCHEMA,
            ["notice_id"],
        )
        for name in ("called", "answered")
    )

    def run_pending_requests() -> None:
        pending = materialize(
            requested.read().join(completed.read(), "notice_id", "left_anti")
        )
        if not pending.isEmpty():
            _execute_runs(pending, raw_root, output_root, states, landing_times)
            completed.write(pending)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= requested.batch_count():
            requested.write(batch_df.distinct())
        if interval:
            run_pending_requests()

    run_requests = notices.filter(classify_notice() != SKIP).select(
        "sent_at", "notice_id"
    )
    runner.await_all(
        [
            runner.start(
                run_requests.writeStream.foreachBatch(process_batch),
                requested.path,
                interval,
            )
        ]
    )
    run_pending_requests()


def read_report_tables_with_notice_id(
    spark: SparkSession, output_root: str
) -> DataFrame:
    """Read both report tables, adding the `notice_id` of the run that appended each row."""
    report_rows = state_report.read_report_tables(spark, output_root)
    notice_id = F.regexp_extract("run_ts", r"-notice(-?\d+)$", 1).try_cast("bigint")
    return report_rows.select(
        *report_rows.columns[:-1], notice_id.alias("notice_id"), "run_ts"
    )


def _run_name_column(run: Column) -> Column:
    return F.concat(
        format_utc_timestamp(run["sent_at"]), F.lit("-notice"), run["notice_id"]
    )


def _execute_runs(
    run_requests: DataFrame,
    raw_root: str,
    output_root: str,
    states: States,
    landing_times: DataFrame | None,
) -> None:
    spark = run_requests.sparkSession
    files = list_files(spark, raw_root)
    if landing_times is not None:
        landing_overrides = landing_times.select("source_key", "landed_at")
        files = files.drop("landed_at").join(landing_overrides, "source_key")
    (last_request_micros,) = run_requests.agg(F.unix_micros(F.max("sent_at"))).first()
    landed_files = files.filter(F.unix_micros("landed_at") <= last_request_micros)
    runs = run_requests.select(F.struct("sent_at", "notice_id").alias("run"))

    tables = [output.table(spark, output_root, by_run=False) for output in OUTPUTS]
    with FileLedger(tables, landed_files).covering() as input_files:
        records = read_bronze(spark, raw_root, RAW_FIELDS, input_files)
        run_records = materialize_and_join(
            records, _assign_files_to_runs(input_files, runs), ["source_key"]
        )
        tallied = materialize(
            aggregate_counts_and_rejects(
                run_records, utc_date("run.sent_at"), states, by=["run"]
            )
        )
        write_output = partial(_append_and_export, tallied, runs, output_root, states)
        in_parallel(
            spark,
            *(
                partial(write_output, *pair)
                for pair in zip(OUTPUTS, tables, strict=True)
            ),
        )


def _assign_files_to_runs(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Map each file's `source_key` to the first `run` requested at or after its landing time."""
    first_runs = runs.groupBy("run.sent_at").agg(F.min("run").alias("run"))
    next_run_times = find_next_timestamps(
        files.select("landed_at"), first_runs.select("sent_at"), "sent_at"
    )
    runs_by_landing = next_run_times.join(first_runs, "sent_at").select(
        "landed_at", "run"
    )
    return materialize_and_join(files, runs_by_landing, ["landed_at"]).select(
        "source_key", "run"
    )


def _append_and_export(
    tallied: DataFrame,
    runs: DataFrame,
    output_root: str,
    states: States,
    output: ReportOutput,
    table: ParquetTable,
) -> None:
    """Append the earliest run's row for each new key, then export each run's rows to CSV."""
    run_ts = _run_name_column(F.col("run"))
    key_window = Window.partitionBy(
        "state_code", "snapshot_date", "reject_reason", "rejected_id"
    )
    run_rank = F.row_number().over(key_window.orderBy("run"))
    earliest = tallied.withColumn("turn", run_rank).filter(F.col("turn") == 1)
    table.append(
        with_new_keys(output.rows(earliest, run_ts, states), table.read(), output.keys)
    )

    run_names = runs.select(run_ts.alias("run_ts"))
    run_rows = materialize(
        skew_aware_join(table.read(), run_names, ["run_ts"], "left_semi")
    )

    def build_path(file_name: str) -> Column:
        return F.concat(
            F.lit(f"{STAGING}/{output.name}/run_ts="), "run_ts", F.lit(f"/{file_name}")
        )

    csv_path = build_path("part-0.csv")
    csv_record = format_csv_record(*output.export_fields)
    write_sorted_files(
        run_rows, output_root, csv_path, csv_record, output.keys, EXPORT_LINE_END
    )
    exported_runs = run_rows.select("run_ts").distinct()
    write_named_files(
        exported_runs,
        output_root,
        build_path(storage.SUCCESS_MARKER),
        F.lit(None),
        F.lit(0),
    )
