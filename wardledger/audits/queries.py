"""Audit queries that run against a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardledger.audits import deliveries, loads, profiles, rejects
from wardledger.defaults import FIRST_LOAD_AT, REPORT_DATE, WINDOW_DAYS
from wardledger.operators.balancing import repartition_if_small
from wardledger.sources.tables import (
    read_archived_lines,
    read_records,
    read_states,
    read_table,
)


def pending_snapshots(
    spark: SparkSession, data_dir: str, loaded_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Find the snapshot dates that the next load of each curation table must process."""
    return loads.find_pending_snapshots(read_records(spark, data_dir), loaded_at)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each snapshot's records as curated, duplicate, rejected or dropped."""
    return loads.reconcile_load(read_records(spark, data_dir))


def rule_set_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where curation, the expiry sweep and the state report validate records differently."""
    return loads.compare_rule_sets(
        read_records(spark, data_dir), read_states(spark, data_dir)
    )


def distinct_facility_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate normalized records and count the occurrences of each."""
    return loads.deduplicate_facility_records(read_records(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates with conflicting values, of which curation kept only one version."""
    return loads.conflicting_duplicates(read_records(spark, data_dir))


def multi_state_facilities(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Find facilities that are counted in more than one state."""
    records = read_records(spark, data_dir)
    states = read_states(spark, data_dir)
    return loads.find_multi_state_facilities(records, states, today)


def frozen_count_drift(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Count the facilities missing from each state count because it was stored on first arrival."""
    records = read_records(spark, data_dir)
    states = read_states(spark, data_dir)
    return loads.compute_stale_count_drift(records, states, today)


def rule_violation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every quality rule that each failing record violates."""
    return rejects.flag_rule_violations(
        read_records(spark, data_dir), read_states(spark, data_dir)
    )


def reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's reject rate and flag it if over twice the previous week's rate."""
    return rejects.compute_reject_rate_alerts(read_records(spark, data_dir))


def reject_resolution(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compute how long each facility took to send a valid record after a reject."""
    return rejects.compute_reject_resolution_times(read_records(spark, data_dir), today)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and sizes of every raw field, per snapshot."""
    return profiles.profile_bronze_columns(read_records(spark, data_dir))


def valid_until_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each accrediting body's expiry date formats and how many values can be parsed."""
    return profiles.audit_valid_until_formats(read_records(spark, data_dir))


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unknown keys and unexpected value types in the raw JSON of each folder."""
    return profiles.detect_json_schema_drift(
        repartition_if_small(read_archived_lines(spark, data_dir))
    )


def frequent_facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared or placeholder IDs that account for 2% or more of a snapshot."""
    return profiles.frequent_facility_ids(read_records(spark, data_dir))


def employee_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid employee counts over five times above or below the facility's typical count."""
    return profiles.find_employee_count_outliers(read_records(spark, data_dir))


def file_quality_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Summarize how the expiry sweep classifies the lines of each landed file."""
    lines = read_archived_lines(spark, data_dir)
    files = read_table(spark, data_dir, "landed_files")
    return deliveries.audit_file_quality(
        repartition_if_small(lines), files, run_date, window_days
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each snapshot's records arrived over the days after the snapshot date."""
    return deliveries.report_late_arrivals(read_records(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose content was already delivered under another name."""
    lines = read_archived_lines(spark, data_dir)
    files = read_table(spark, data_dir, "landed_files")
    return deliveries.find_redelivered_files(lines, files)


def notice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with late or missing notifications, and notifications for missing files."""
    files = read_table(spark, data_dir, "landed_files")
    return deliveries.reconcile_notifications(
        files, read_table(spark, data_dir, "arrival_notices")
    )
