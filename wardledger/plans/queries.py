"""Batch jobs exposed as named queries over a directory of input tables.

Each query runs its job, writing to `output` if given or to a new scratch directory otherwise, and
returns the written data. Incremental jobs are replayed in their original order: first on the data
that landed before `first_load_at`, then on the full dataset.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.defaults import FIRST_LOAD_AT, REPORT_DATE, WINDOW_DAYS
from wardledger.facilities.records import filter_landed_before, split_by_landing_time
from wardledger.facilities.states import States
from wardledger.functions.arrays import length_or_null
from wardledger.functions.file_keys import is_batch_file
from wardledger.operators.balancing import repartition_if_small
from wardledger.operators.joins import skew_aware_join
from wardledger.plans import (
    chunk_export,
    curation,
    current_facilities,
    expiry_rules,
    expiry_sweep,
    inventory,
    promotion,
    repair,
    salvage,
    state_report,
    suggestions,
    warehouse,
)
from wardledger.plans.archive import archive_raw_files
from wardledger.plans.change_feed import build_correction_change_feed
from wardledger.plans.replay import (
    Run,
    append_runs_to_table,
    build_replay_runs,
    scheduled_run_name,
)
from wardledger.plans.report_changes import compare_reports
from wardledger.plans.state_report import PROCESSED, REJECTED, STAGING, ReportOutput
from wardledger.session import in_parallel, materialize, new_scratch_path
from wardledger.sinks.exports import EXPORT_LINE_END
from wardledger.sinks.named_files import restore_raw_files
from wardledger.sources import bronze
from wardledger.sources.csv_records import read_csv_records
from wardledger.sources.tables import (
    create_literal_df,
    read_archived_lines,
    read_records,
    read_states,
    read_table,
)
from wardledger.sources.text_files import list_files, read_lines, with_line_numbers


def bronze_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a typed bronze table over the raw files and read all its records by table name."""
    raw_root = new_scratch_path(spark, "raw")
    table_name = _make_unique_name("bronze_facilities")
    restore_raw_files(read_archived_lines(spark, data_dir), raw_root)
    bronze.register_bronze_table(spark, table_name, raw_root)
    return spark.table(table_name).select(
        "source_key",
        "facility_id",
        "facility_name",
        "location.*",
        "employee_count",
        length_or_null("services").alias("service_count"),
        length_or_null("labs").alias("lab_count"),
        length_or_null("accreditations").alias("accreditation_count"),
        "snapshot_date",
    )


def snapshot_range_scan(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 8, 10),
    last: date = date(2025, 8, 13),
    today: date = REPORT_DATE,
) -> DataFrame:
    """Read the date partitions from `first` to `last` inclusive, pruning all others."""
    raw_root = new_scratch_path(spark, "raw")
    table_name = _make_unique_name("bronze_snapshots")
    restore_raw_files(read_archived_lines(spark, data_dir), raw_root)
    bronze.register_snapshot_table(spark, table_name, raw_root, today)
    return bronze.read_snapshots(spark, table_name, first, last).select(
        "snapshot_date",
        "source_key",
        "facility_id",
        "facility_name",
        "location.state",
        "employee_count",
        "record_snapshot_date",
    )


def ndjson_chunk_export(
    spark: SparkSession, data_dir: str, chunk_size: int = chunk_export.CHUNK_SIZE
) -> DataFrame:
    """Export the records as raw snapshot files in fixed-size chunks and return the file listing."""
    raw_root = new_scratch_path(spark, "snapshots")
    chunk_export.write_snapshots(read_records(spark, data_dir), raw_root, chunk_size)
    return chunk_export.file_inventory(spark, raw_root)


def raw_file_archive(
    spark: SparkSession, data_dir: str, first_load_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Compact two deliveries into tables and return every file and line, with any parsed record."""
    raw_root = new_scratch_path(spark, "raw")
    archive = new_scratch_path(spark, "archive")
    for _ in _stage_deliveries(spark, data_dir, raw_root, first_load_at):
        archive_raw_files(spark, raw_root, archive)
    lines = read_archived_lines(spark, archive)
    records = read_records(spark, archive)
    files = read_table(spark, archive, "landed_files").select("source_key")
    empty_files = files.join(
        lines.select("source_key").distinct(), "source_key", "left_anti"
    )
    joined = lines.join(records, ["source_key", "line_no"], "left")
    return joined.unionByName(empty_files, allowMissingColumns=True).select(
        *lines.columns,
        F.isnotnull("landed_at").alias("has_record"),
        "facility_id",
        "snapshot_date",
    )


def raw_file_inventory(
    spark: SparkSession, data_dir: str, first_load_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Return each raw file's size, checksum and the listing (1 or 2) it first appeared in."""
    raw_root = new_scratch_path(spark, "raw")
    path = new_scratch_path(spark, "inventory")
    for _ in _stage_deliveries(spark, data_dir, raw_root, first_load_at):
        inventory.update_inventory(spark, raw_root, path)
    return inventory.inventory_table(spark, path).read()


def named_tables_run(
    spark: SparkSession,
    data_dir: str,
    first_load_at: datetime = FIRST_LOAD_AT,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Summarize the five catalog tables from a separate session after each of two deliveries."""
    raw_root, root, summary_path = (
        new_scratch_path(spark, name) for name in ("raw", "warehouse", "found")
    )
    database = _make_unique_name("facilities")
    states = read_states(spark, data_dir)
    warehouse.register_warehouse(spark, raw_root, root, database)
    reader_session = spark.newSession()
    bronze.enable_raw_tables(reader_session)
    deliveries = _stage_deliveries(spark, data_dir, raw_root, first_load_at)
    for delivery_no, load_date in zip(deliveries, (first_load_at.date(), today)):
        warehouse.load_warehouse(spark, raw_root, root, database, load_date, states)
        delivery_col = F.lit(delivery_no).cast("bigint").alias("delivery")
        summary = warehouse.load_summary(reader_session, database)
        summary.select(delivery_col, "*").write.parquet(summary_path, "append")
    return spark.read.parquet(summary_path)


def facility_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated metrics table after a full load."""
    table_name = _make_unique_name("facility_metrics")
    table = curation.metrics_table(
        spark, new_scratch_path(spark, "metrics"), table_name
    )
    curation.create_metrics(
        table, curation.compute_metrics(read_records(spark, data_dir))
    )
    return table.read()


def facility_metric_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curation rejects table after a full load."""
    table_name = _make_unique_name("facility_metric_rejects")
    table = curation.rejects_table(
        spark, new_scratch_path(spark, "rejects"), table_name
    )
    curation.create_rejects(
        table, curation.compute_metrics(read_records(spark, data_dir))
    )
    return table.read()


def facility_metrics_incremental(
    spark: SparkSession, data_dir: str, first_load_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Return the curated metrics table after two incremental loads."""
    table = curation.metrics_table(spark, new_scratch_path(spark, "metrics"))
    records = read_records(spark, data_dir)
    for batch in (filter_landed_before(records, first_load_at), records):
        curation.append_metrics(table, curation.compute_metrics(batch))
    return table.read()


def facility_metric_rejects_incremental(
    spark: SparkSession, data_dir: str, first_load_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Return the curation rejects table after two incremental loads."""
    table = curation.rejects_table(spark, new_scratch_path(spark, "rejects"))
    records = read_records(spark, data_dir)
    for batch in (filter_landed_before(records, first_load_at), records):
        curation.append_rejects(table, curation.compute_metrics(batch))
    return table.read()


def curation_daily_run(
    spark: SparkSession, data_dir: str, first_load_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Return both curation tables after running the daily job on two days of raw files."""
    raw_root, metrics, rejects = (
        new_scratch_path(spark, n) for n in ("raw", "metrics", "rejects")
    )
    for _ in _stage_deliveries(spark, data_dir, raw_root, first_load_at):
        curation.run_curation(spark, raw_root, metrics, rejects)
    return curation.read_curation_tables(
        curation.metrics_table(spark, metrics), curation.rejects_table(spark, rejects)
    )


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both curation tables after a full load and a refresh from the resent files."""
    metrics = curation.metrics_table(spark, new_scratch_path(spark, "metrics"))
    rejects = curation.rejects_table(spark, new_scratch_path(spark, "rejects"))
    records = read_records(spark, data_dir)
    resent = read_table(spark, data_dir, "resent_records")
    computed_metrics = curation.compute_metrics(records)
    in_parallel(
        spark,
        lambda: curation.create_metrics(metrics, computed_metrics),
        lambda: curation.create_rejects(rejects, computed_metrics),
    )
    curation.refresh_snapshots(metrics, rejects, records, resent)
    return curation.read_curation_tables(metrics, rejects)


def correction_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated rows inserted, updated or deleted by resent files, with old and new values."""
    resent = read_table(spark, data_dir, "resent_records")
    return build_correction_change_feed(read_records(spark, data_dir), resent)


def facility_current_upsert(
    spark: SparkSession, data_dir: str, first_load_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Return each facility's current row after upserting two deliveries and the corrected files."""
    path = new_scratch_path(spark, "current")
    for delivery in split_by_landing_time(read_records(spark, data_dir), first_load_at):
        current_facilities.merge_delivery(path, delivery)
    resent = read_table(spark, data_dir, "resent_records")
    current_facilities.merge_delivery(path, resent, is_correction=True)
    return current_facilities.read_current_facilities(spark, path)


def reject_repair(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Repair records rejected for their name or employee count using an earlier valid record."""
    repairs = repair.repair_rejects(read_records(spark, data_dir))
    repair.write_repairs(repairs, output or new_scratch_path(spark, "repairs"))
    return repairs.select(
        "source_key",
        "line_no",
        "facility_id",
        "snapshot_date",
        "facility_name",
        "employee_count",
        "donor_snapshot_date",
        "repaired",
    )


def state_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a state for facilities whose state is unrecognized or missing."""
    return suggestions.suggest_states(
        read_records(spark, data_dir), read_states(spark, data_dir)
    )


def expiry_date_suggestions(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Suggest fixes for unparseable expiry dates and count the records each would accredit."""
    return suggestions.suggest_expiry_dates(read_records(spark, data_dir), today)


def malformed_line_salvage(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return records recovered from malformed lines, with the method used and a `loadable` flag."""
    salvaged = materialize(
        salvage.salvage_records(read_archived_lines(spark, data_dir))
    )
    salvage.write_salvaged_records(
        salvaged, output or new_scratch_path(spark, "salvaged")
    )
    return salvaged.select(
        "source_key",
        "line_no",
        "object_no",
        "method",
        "complete",
        "loadable",
        "facility_id",
        "facility_name",
        "location.state",
        "employee_count",
        length_or_null("accreditations").alias("accreditation_count"),
        "snapshot_date",
    )


def expiring_accreditations(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the Parquet report of accreditations in the raw lines expiring within the window."""
    root = new_scratch_path(spark, "sweep")
    evaluated = _evaluate_archived_lines(spark, data_dir, run_date, window_days)
    expiry_sweep.write_report_parquet(
        expiry_rules.expiring_rows(evaluated, run_date), root, run_date
    )
    return expiry_sweep.report_table(spark, root).read()


def expiring_report_changes(
    spark: SparkSession,
    data_dir: str,
    first_load_at: datetime = FIRST_LOAD_AT,
    run_date: date = REPORT_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return accreditations added or removed between the initial and full expiry reports."""
    root = new_scratch_path(spark, "sweep")
    lines = _read_batch_lines(spark, data_dir)
    files = read_table(spark, data_dir, "landed_files")
    first_date = first_load_at.date()
    for day, batch in (
        (first_date, filter_landed_before(files, first_load_at)),
        (run_date, files),
    ):
        batch_lines = skew_aware_join(
            lines, batch.select("source_key"), ["source_key"], "left_semi"
        )
        evaluated = expiry_rules.evaluate_lines(batch_lines, day, window_days)
        expiry_sweep.write_report_parquet(
            expiry_rules.expiring_rows(evaluated, day), root, day
        )
    reports = expiry_sweep.report_table(spark, root).read()
    return compare_reports(reports, first_date, run_date, window_days)


def accreditation_quarantine(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the table of quarantined lines, records and accreditations, with reject reasons."""
    table = expiry_sweep.quarantine_table(spark, new_scratch_path(spark, "quarantine"))
    evaluated = _evaluate_archived_lines(spark, data_dir, run_date)
    table.replace_partitions(expiry_rules.quarantine_rows(evaluated, run_date))
    return table.read()


def expiring_report_csv(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the CSV report's records with their positions. The header is at position 0."""
    root = new_scratch_path(spark, "sweep")
    evaluated = materialize(
        _evaluate_archived_lines(spark, data_dir, run_date, window_days)
    )
    expiry_sweep.write_report_csv(
        expiry_rules.expiring_rows(evaluated, run_date), root, run_date
    )
    folder = storage.join(root, expiry_sweep.CSV_FOLDER)
    csv_records = read_csv_records(spark, folder, expiry_sweep.CSV_LINE_END)
    return csv_records.select((F.col("record_no") - 1).alias("position"), "record_text")


def quarantine_file_export(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return every line of the quarantine files exported for data providers."""
    root = new_scratch_path(spark, "sweep")
    rejects = expiry_rules.quarantine_rows(
        _evaluate_archived_lines(spark, data_dir, run_date), run_date
    )
    expiry_sweep.write_quarantine_files(materialize(rejects), root)
    folder = storage.join(root, expiry_sweep.QUARANTINE_FOLDER)
    lines = read_lines(list_files(spark, folder), folder)
    fields = ("source_key", "reject_reason", "facility_id")
    return with_line_numbers(lines).select(
        F.col("source_key").alias("quarantine_key"),
        F.col("line_no").alias("position"),
        *(
            F.get_json_object("line_text", f"$.{field}").alias(field)
            for field in fields
        ),
        F.array_join(F.json_object_keys("line_text"), ",").alias("field_names"),
        F.col("line_text").alias("json_text"),
    )


def expiry_sweep_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Run the sweep end to end, writing both reports and the quarantine, and return its summary."""
    raw_root = new_scratch_path(spark, "raw")
    output_root = new_scratch_path(spark, "sweep")
    files = read_table(spark, data_dir, "landed_files")
    restore_raw_files(read_archived_lines(spark, data_dir), raw_root, files)
    summary = expiry_sweep.run_expiry_sweep(
        spark, raw_root, output_root, run_date, window_days
    )
    return create_literal_df(
        spark,
        [asdict(summary)],
        "processed_files bigint, expiring bigint, rejected bigint, snapshots array<string>,"
        " csv_key string, parquet_path string",
    )


def accredited_per_state(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    run_ts: str | None = None,
) -> DataFrame:
    """Return counts of currently accredited facilities per state and snapshot after one run."""
    run = Run(read_records(spark, data_dir), today, run_ts or scheduled_run_name(today))
    return _read_table_after_runs([run], PROCESSED, read_states(spark, data_dir))


def rejects_per_state(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    run_ts: str | None = None,
) -> DataFrame:
    """Return the table of IDs rejected by the state report after one run."""
    run = Run(read_records(spark, data_dir), today, run_ts or scheduled_run_name(today))
    return _read_table_after_runs([run], REJECTED, read_states(spark, data_dir))


def state_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts table after two runs. Counts written by the first run are never updated."""
    initial_run, full_run, _ = build_replay_runs(read_records(spark, data_dir))
    return _read_table_after_runs(
        [initial_run, full_run], PROCESSED, read_states(spark, data_dir)
    )


def state_rejects_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state rejects after two runs, each tagged with the run that inserted it."""
    initial_run, full_run, _ = build_replay_runs(read_records(spark, data_dir))
    return _read_table_after_runs(
        [initial_run, full_run], REJECTED, read_states(spark, data_dir)
    )


def state_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summaries of three end-to-end runs, the last of which inserts no new rows."""
    root = new_scratch_path(spark, "state-report")
    states = read_states(spark, data_dir)
    summaries = [
        state_report.run_state_report(run.records, root, run.today, run.name, states)
        for run in build_replay_runs(read_records(spark, data_dir))
    ]
    return create_literal_df(
        spark,
        map(asdict, summaries),
        "run_ts string, status string, inserted_processed bigint, inserted_rejects bigint,"
        " csv_processed_prefix string, csv_rejected_prefix string",
    )


def state_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV records exported by the second of two runs."""
    root = new_scratch_path(spark, "state-report")
    states = read_states(spark, data_dir)
    initial_run, full_run, _ = build_replay_runs(read_records(spark, data_dir))

    def load_and_export(output: ReportOutput) -> None:
        append_runs_to_table([initial_run, full_run], output, states, root)
        output.export(spark, root, full_run.name)

    in_parallel(
        spark, lambda: load_and_export(PROCESSED), lambda: load_and_export(REJECTED)
    )
    csv_records = read_csv_records(spark, storage.join(root, STAGING), EXPORT_LINE_END)
    export_name = F.split_part("file", F.lit("/"), F.lit(-3))
    return csv_records.select(export_name.alias("export"), "record_text")


def state_report_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production inventory after promoting three runs."""
    root = new_scratch_path(spark, "state-report")
    states = read_states(spark, data_dir)
    for run in build_replay_runs(read_records(spark, data_dir)):
        promotion.run_and_promote(
            run.records, data_dir, root, run.today, run.name, states
        )
    return promotion.production_inventory(spark, root)


def _stage_deliveries(
    spark: SparkSession, data_dir: str, raw_root: str, first_load_at: datetime
) -> Iterator[int]:
    """Stage files that landed before `first_load_at` and yield 1, then the rest and yield 2."""
    lines = read_archived_lines(spark, data_dir)
    files = read_table(spark, data_dir, "landed_files")
    for delivery_no, delivery_files in enumerate(
        split_by_landing_time(files, first_load_at), 1
    ):
        restore_raw_files(lines, raw_root, delivery_files)
        yield delivery_no


def _read_table_after_runs(
    runs: list[Run], output: ReportOutput, states: States
) -> DataFrame:
    spark = runs[0].records.sparkSession
    root = new_scratch_path(spark, "state-report")
    append_runs_to_table(runs, output, states, root)
    return output.table(spark, root).read()


def _read_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_archived_lines(spark, data_dir)
    return repartition_if_small(lines.filter(is_batch_file(F.col("source_key"))))


def _evaluate_archived_lines(
    spark: SparkSession, data_dir: str, run_date: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    return expiry_rules.evaluate_lines(
        _read_batch_lines(spark, data_dir), run_date, window_days
    )


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
