"""Facility reports exposed as named queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.defaults import PERIOD_START, REPORT_DATE, WINDOW_DAYS
from wardledger.facilities.schema import RECORD_SCHEMA
from wardledger.insights import estimates, history, identity, offerings, outlook
from wardledger.session import new_scratch_path
from wardledger.sinks.exports import export_json_lines
from wardledger.sinks.parquet_table import ParquetTable
from wardledger.sources.tables import read_records, read_states


def facility_history(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write the SCD Type 2 facility history table and return its contents."""
    versions = history.build_facility_history(read_records(spark, data_dir))
    table = ParquetTable(
        spark, output or new_scratch_path(spark, "history"), versions.schema
    )
    table.create(versions)
    return table.read()


def accreditation_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renewals between snapshots and how early or late each was reported."""
    return history.find_accreditation_renewals(read_records(spark, data_dir))


def accreditation_lapse_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a facility kept reporting without an active accreditation."""
    return history.find_accreditation_lapses(read_records(spark, data_dir))


def reporting_gaps(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Find gaps of more than two weeks without a valid record from a facility."""
    return history.find_reporting_gaps(read_records(spark, data_dir), today)


def state_counts_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = PERIOD_START,
    last: date = REPORT_DATE,
) -> DataFrame:
    """Backfill a gap-free daily series of known and accredited facility counts per state."""
    records = read_records(spark, data_dir)
    states = read_states(spark, data_dir)
    return history.backfill_state_counts(records, states, first, last)


def facilities_expiring_six_months(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE, output: str = ""
) -> DataFrame:
    """Export facilities with an accreditation expiring within six months and summarize them."""
    export_dir = output or new_scratch_path(spark, "expiring-facilities")
    records = read_records(spark, data_dir)
    export_json_lines(
        outlook.get_expiring_facility_records(records, today, months=6), export_dir
    )
    return outlook.summarize_expiring(
        spark.read.json(export_dir, RECORD_SCHEMA), today, months=6
    )


def expiry_calendar(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Count upcoming expiries by month, state and accrediting body, for inspection planning."""
    return outlook.build_expiry_calendar(read_records(spark, data_dir), today)


def accreditation_runoff(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Project the daily number of accredited facilities per state, assuming no renewals."""
    records = read_records(spark, data_dir)
    states = read_states(spark, data_dir)
    return outlook.project_accreditation_runoff(records, states, today, days)


def most_urgent_per_state(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the ten facilities per state whose last accreditation expires soonest."""
    records = read_records(spark, data_dir)
    states = read_states(spark, data_dir)
    return outlook.rank_most_urgent_per_state(records, states, today, days)


def service_coverage_at_risk(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count accredited providers per city and service, today and after the window."""
    records = read_records(spark, data_dir)
    states = read_states(spark, data_dir)
    return outlook.assess_service_coverage_risk(records, states, today, days)


def accreditation_rows(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Flatten records to one row per accreditation, with its status."""
    return offerings.flatten_accreditations(read_records(spark, data_dir), today, days)


def facility_service_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all services, labs and certifications that each facility has reported."""
    return offerings.aggregate_facility_service_sets(read_records(spark, data_dir))


def lab_certification_coverage(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Count labs, facilities and unaccredited facilities by state, lab name and certification."""
    return offerings.compute_lab_certification_coverage(
        read_records(spark, data_dir), today
    )


def canonical_facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw facility ID to its canonical form."""
    return identity.canonicalize_facility_ids(read_records(spark, data_dir))


def shared_accreditation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accreditations claimed by more than one facility."""
    return identity.find_shared_accreditation_ids(read_records(spark, data_dir))


def facility_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facility IDs linked by shared addresses or accreditations."""
    return identity.cluster_facility_ids(read_records(spark, data_dir))


def similar_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: names within edit distance 2 in the same ZIP code."""
    return identity.similar_facility_names(read_records(spark, data_dir))


def approx_accredited_rollup(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write daily sketches and estimate distinct accredited facilities by state, week and total."""
    records = read_records(spark, data_dir)
    states = read_states(spark, data_dir)
    table = estimates.get_summary_table(
        spark, output or new_scratch_path(spark, "summaries")
    )
    table.create(estimates.build_daily_sketches(records, states))
    return estimates.compute_weekly_rollup(table.read())


def approx_expiry_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of days until expiry per snapshot and accrediting body."""
    return estimates.compute_remaining_term_quantiles(read_records(spark, data_dir))
