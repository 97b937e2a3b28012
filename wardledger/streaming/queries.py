"""Streaming jobs exposed as named queries over a directory of input tables.

Each query streams all available data from a table and returns the job's output. Pass the `output`
directory of an earlier call to resume from its checkpoint; otherwise the query starts in a new
scratch directory.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.defaults import FIRST_LOAD_AT, REPORT_DATE, WINDOW_DAYS
from wardledger.facilities.records import split_by_landing_time
from wardledger.functions.arrays import length_or_null
from wardledger.plans import state_report
from wardledger.plans.expiry_rules import SOURCE_ORDER
from wardledger.session import new_scratch_path
from wardledger.sinks.named_files import restore_raw_files
from wardledger.sources.tables import (
    read_archived_lines,
    read_states,
    read_table,
    stream_table,
    table_path,
)
from wardledger.streaming import (
    arrivals,
    expiry_index,
    ingest,
    monitors,
    notice_runs,
    notices,
)


def state_report_on_arrival(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    first_load_at: datetime = FIRST_LOAD_AT,
) -> DataFrame:
    """Load files in two batches, restarting in between, and return both state report tables."""
    raw_root = new_scratch_path(spark, "raw")
    output_root = new_scratch_path(spark, "state-report")
    lines = read_archived_lines(spark, data_dir)
    files = read_table(spark, data_dir, "landed_files")
    states = read_states(spark, data_dir)
    for file_batch in split_by_landing_time(files, first_load_at):
        restore_raw_files(lines, raw_root, file_batch)
        arrivals.report_on_arrival(spark, raw_root, output_root, today, states)
    return state_report.read_report_tables(spark, output_root)


def state_report_on_notice(
    spark: SparkSession, data_dir: str, first_load_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Load notices in two batches, restarting in between, and return both state report tables."""
    raw_root, inbox, root = (
        new_scratch_path(spark, name) for name in ("raw", "inbox", "report")
    )
    files = read_table(spark, data_dir, "landed_files")
    states = read_states(spark, data_dir)
    restore_raw_files(read_archived_lines(spark, data_dir), raw_root, files)
    arrival_notices = read_table(spark, data_dir, "arrival_notices")
    is_early = F.col("sent_at") < first_load_at
    for notice_batch in (
        arrival_notices.filter(is_early),
        arrival_notices.filter(~is_early),
    ):
        notice_batch.write.parquet(table_path(inbox, "arrival_notices"), "append")
        stream = stream_table(spark, inbox, "arrival_notices")
        notice_runs.report_on_notice(
            stream, raw_root, root, states, landing_times=files
        )
    return notice_runs.read_report_tables_with_notice_id(spark, root)


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return every ingested line from the typed records table and the quarantine table."""
    root = output or new_scratch_path(spark, "ingest")
    ingest.ingest_lines(
        stream_table(spark, data_dir, "facility_lines"), root
    ).awaitTermination()
    records = (
        ingest.records_table(spark, root)
        .read()
        .select(
            "source_key",
            "line_no",
            F.lit("records").alias("target"),
            "facility_id",
            "location.state",
            "employee_count",
            "snapshot_date",
            length_or_null("accreditations").alias("accreditation_count"),
        )
    )
    quarantined = (
        ingest.quarantine_table(spark, root)
        .read()
        .select("source_key", "line_no", F.lit("quarantine").alias("target"))
    )
    return records.unionByName(quarantined, allowMissingColumns=True)


def stream_expiry_index(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    window_days: int = WINDOW_DAYS,
    output: str = "",
) -> DataFrame:
    """Return the expiry report from an incrementally updated index."""
    path = output or new_scratch_path(spark, "expiry-index")
    lines = stream_table(spark, data_dir, "facility_lines")
    expiry_index.index_lines(lines, path).awaitTermination()
    return expiry_index.read_report_from_index(spark, path, run_date, window_days).drop(
        *SOURCE_ORDER
    )


def stream_state_counts_refresh(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE, output: str = ""
) -> DataFrame:
    """Return accredited facility counts per state and snapshot, including all late records."""
    path = output or new_scratch_path(spark, "state-counts")
    states = read_states(spark, data_dir)
    records = stream_table(spark, data_dir, "facility_records")
    monitors.refresh_state_counts(records, path, today, states).awaitTermination()
    return monitors.state_counts_table(spark, path).read()


def stream_expiry_alerts(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    window_days: int = WINDOW_DAYS,
    output: str = "",
) -> DataFrame:
    """Return one alert per expiring accreditation term, deduplicated across snapshots."""
    path = output or new_scratch_path(spark, "alerts")
    records = stream_table(spark, data_dir, "facility_records")
    monitors.emit_expiry_alerts(records, path, today, window_days).awaitTermination()
    return monitors.expiry_alerts_table(spark, path).read()


def stream_status_changes(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return the change feed of facilities that gained or lost accreditation."""
    path = output or new_scratch_path(spark, "status-changes")
    records = stream_table(spark, data_dir, "facility_records")
    monitors.track_status_changes(records, path).awaitTermination()
    return monitors.read_status_changes(spark, path)


def stream_reject_windows(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return counts of incoming records, and of rejects by reason, per landing hour."""
    path = output or new_scratch_path(spark, "reject-windows")
    records = stream_table(spark, data_dir, "facility_records")
    monitors.count_rejects_by_hour(records, path).awaitTermination()
    return monitors.reject_windows_table(spark, path).read()


def arrival_trigger_filter(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return the state report trigger decision for each storage notice."""
    path = output or new_scratch_path(spark, "decisions")
    stream = stream_table(spark, data_dir, "arrival_notices")
    notices.decide_triggers(stream, path).awaitTermination()
    return notices.decisions_table(spark, path).read()


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return the file delivery sessions for each snapshot folder."""
    path = output or new_scratch_path(spark, "sessions")
    stream = stream_table(spark, data_dir, "arrival_notices")
    notices.track_delivery_sessions(stream, path).awaitTermination()
    return notices.sessions_table(spark, path).read()
