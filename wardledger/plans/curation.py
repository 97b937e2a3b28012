"""Curate records into one clean metrics row per facility and snapshot, plus a rejects table."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.facilities import quality
from wardledger.facilities.records import filter_valid
from wardledger.functions.arrays import first_element, length_or_zero
from wardledger.functions.dates import is_in_dates, strict_date
from wardledger.functions.text import strip
from wardledger.operators.dedup import first_per_key
from wardledger.operators.joins import skew_aware_join, filter_new_dates
from wardledger.operators.rules import reject_with_reason
from wardledger.plans.file_ledger import uncovered_records
from wardledger.session import cached, in_parallel, materialize
from wardledger.sinks.parquet_table import DatePartitionedTable

log = logging.getLogger(__name__)

_MEASURES_SCHEMA = (
    "facility_id string, facility_name string, employee_count bigint,"
    " number_of_offered_services bigint, expiry_date_of_first_accreditation date"
)
METRICS_SCHEMA = f"{_MEASURES_SCHEMA}, snapshot_date date"
REJECTS_SCHEMA = f"{_MEASURES_SCHEMA}, reject_reason string, snapshot_date date"

# Catalog names of the metrics and rejects tables.
TABLE_NAMES = ("facility_metrics", "facility_metric_rejects")

# Columns that can differ between duplicates, in tie-breaking order.
VALUE_COLUMNS = (
    "facility_name",
    "employee_count",
    "number_of_offered_services",
    "expiry_date_of_first_accreditation",
)

# The record fields that curation reads.
RAW_FIELDS = (
    "facility_id",
    "facility_name",
    "employee_count",
    "services",
    "accreditations",
    "snapshot_date",
)


def compute_metrics(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Project every record, valid or not, to the metrics table columns plus `extra_columns`.

    The first accreditation is the first in the list, not the first to expire.
    """
    first_expiry = strict_date(first_element("accreditations.valid_until"))
    return records.select(
        "facility_id",
        "facility_name",
        "employee_count",
        length_or_zero("services").alias("number_of_offered_services"),
        first_expiry.alias("expiry_date_of_first_accreditation"),
        "snapshot_date",
        *extra_columns,
    )


def trimmed(measured: DataFrame) -> DataFrame:
    """Trim whitespace from the facility ID and name. ID case is preserved."""
    return measured.withColumns(
        {name: strip(name) for name in ("facility_id", "facility_name")}
    )


def curate(measured: DataFrame) -> DataFrame:
    """Deduplicate valid rows by snapshot and ID, keeping the smallest for deterministic loads."""
    order_by = [F.asc_nulls_last(name) for name in VALUE_COLUMNS]
    return first_per_key(
        trimmed(filter_valid(measured)), ["facility_id", "snapshot_date"], order_by
    )


def select_rejects(measured: DataFrame, reject_null_id: bool = True) -> DataFrame:
    """Return every rejected row, including duplicates, with the first rule it fails."""
    return trimmed(
        reject_with_reason(measured, quality.build_basic_rules(reject_null_id))
    )


def metrics_table(
    spark: SparkSession, path: str, name: str | None = None
) -> DatePartitionedTable:
    """Return the curated metrics table at `path`."""
    return DatePartitionedTable(spark, path, METRICS_SCHEMA, "snapshot_date", name)


def rejects_table(
    spark: SparkSession, path: str, name: str | None = None
) -> DatePartitionedTable:
    """Return the rejects table at `path`."""
    return DatePartitionedTable(spark, path, REJECTS_SCHEMA, "snapshot_date", name)


def curation_tables(
    spark: SparkSession,
    metrics_path: str,
    rejects_path: str,
    database: str | None = None,
) -> tuple[DatePartitionedTable, DatePartitionedTable]:
    """Return the metrics and rejects tables, with catalog names if `database` is given."""
    metrics_name, rejects_name = (
        database and f"{database}.{name}" for name in TABLE_NAMES
    )
    metrics = metrics_table(spark, metrics_path, metrics_name)
    return metrics, rejects_table(spark, rejects_path, rejects_name)


def read_curation_tables(
    metrics: DatePartitionedTable, rejects: DatePartitionedTable
) -> DataFrame:
    """Return the union of both tables, with a `target` column identifying each row's table."""
    curated = metrics.read().withColumn("target", F.lit("metrics"))
    rejected = rejects.read().select(F.lit("rejects").alias("target"), "*")
    return rejected.unionByName(curated, allowMissingColumns=True)


def create_metrics(table: DatePartitionedTable, measured: DataFrame) -> None:
    """Run a full load of the metrics table, which must not exist yet."""
    table.create(curate(measured))


def create_rejects(table: DatePartitionedTable, measured: DataFrame) -> None:
    """Run a full load of the rejects table, which must not exist yet.

    Unlike incremental loads, this keeps undated rejects and doesn't reject for a null ID alone.
    """
    table.create(select_rejects(measured, reject_null_id=False))


def append_metrics(table: DatePartitionedTable, measured: DataFrame) -> None:
    """Append new dates to the metrics table. Late-arriving records never change a loaded date."""
    table.recover()
    table.append(curate(filter_new_dates(measured, table.read(), "snapshot_date")))


def append_rejects(table: DatePartitionedTable, measured: DataFrame) -> None:
    """Append rejected rows for dates that are not yet in the rejects table."""
    table.recover()
    table.append(
        select_rejects(filter_new_dates(measured, table.read(), "snapshot_date"))
    )


def run_curation(
    spark: SparkSession,
    raw_root: str,
    metrics_path: str,
    rejects_path: str,
    rescan: bool = False,
    database: str | None = None,
) -> None:
    """Run the daily job: create both tables from the raw files, or append any missing dates.

    Load state is derived from each table's contents, so an interrupted job can safely be rerun, and
    deleting a date partition causes it to be reloaded. Otherwise, files processed by earlier runs
    are skipped unless `rescan` is set. If `database` is given, the tables are registered there
    under `TABLE_NAMES`.
    """
    metrics, rejects = curation_tables(spark, metrics_path, rejects_path, database)
    for table in (metrics, rejects):
        table.recover()
    load_metrics = append_metrics if metrics.exists() else create_metrics

    def load_rejects(measured: DataFrame) -> None:
        if not rejects.exists():
            create_rejects(rejects, measured)
        # Also append on the first run: the full load skips dates whose only rejects are null IDs.
        append_rejects(rejects, measured)

    with (
        uncovered_records(raw_root, [metrics, rejects], RAW_FIELDS, rescan) as records,
        cached(compute_metrics(records)) as measured,
    ):
        in_parallel(
            spark,
            lambda: load_metrics(metrics, measured),
            lambda: load_rejects(measured),
        )
    log.info("curated %s into %s and %s", raw_root, metrics_path, rejects_path)


def reload_dates(
    metrics: DatePartitionedTable,
    rejects: DatePartitionedTable,
    measured: DataFrame,
    dates: Collection[date],
) -> None:
    """Recompute and overwrite the `dates` partitions in both tables, even if no rows remain."""
    with cached(
        measured.filter(is_in_dates(F.col("snapshot_date"), dates))
    ) as rows_to_reload:
        in_parallel(
            measured.sparkSession,
            lambda: metrics.replace_dates(curate(rows_to_reload), dates),
            lambda: rejects.replace_dates(select_rejects(rows_to_reload), dates),
        )
    log.info(
        "reloaded %d snapshot dates in %s and %s",
        len(dates),
        metrics.path,
        rejects.path,
    )


def refresh_snapshots(
    metrics: DatePartitionedTable,
    rejects: DatePartitionedTable,
    records: DataFrame,
    corrections: DataFrame,
) -> list[date]:
    """Reload the dates affected by corrected files in both tables, and return those dates.

    Each file in `corrections` replaces all of that file's rows in `records`.
    """
    records = compute_metrics(records, "source_key")
    corrections = compute_metrics(corrections, "source_key")
    corrected_files = materialize(corrections.select("source_key").distinct())
    file_dates = records.select("source_key", "snapshot_date").distinct()
    replaced = file_dates.join(corrected_files, "source_key", "left_semi")
    affected_dates = replaced.select("snapshot_date").union(
        corrections.select("snapshot_date")
    )
    dates = sorted(day for (day,) in affected_dates.dropna().distinct().collect())
    if dates:
        unchanged = skew_aware_join(
            records, corrected_files, ["source_key"], "left_anti"
        )
        reload_dates(metrics, rejects, unchanged.unionByName(corrections), dates)
    return dates
