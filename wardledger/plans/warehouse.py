"""Expose the raw files and the four result tables as persistent catalog tables in one database."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger import storage
from wardledger.facilities.states import US_STATES, States
from wardledger.functions.text import sql_string_literal
from wardledger.plans import curation
from wardledger.plans.file_ledger import uncovered_records
from wardledger.plans.state_report import (
    OUTPUTS,
    RAW_FIELDS,
    RunSummary,
    run_state_report,
)
from wardledger.session import in_parallel
from wardledger.sinks.parquet_table import ParquetTable
from wardledger.sources.bronze import enable_raw_tables, register_bronze_table

RAW_TABLE = "bronze_facilities"

_LOAD_SUMMARY_SQL = """
WITH figures AS (
    SELECT snapshot_date, 'raw_rows' AS figure, 1L AS amount FROM {database}.bronze_facilities
    UNION ALL SELECT snapshot_date, 'metric_rows', 1 FROM {database}.facility_metrics
    UNION ALL SELECT snapshot_date, 'reject_rows', 1 FROM {database}.facility_metric_rejects
    UNION ALL SELECT date(snapshot_date), 'state_rows', 1 FROM {database}.state_counts
    UNION ALL SELECT date(snapshot_date), 'state_reject_rows', 1 FROM {database}.state_rejects
    UNION ALL
    SELECT date(snapshot_date), 'accredited', facilities_currently_accredited
    FROM {database}.state_counts
    UNION ALL
    SELECT snapshot_date, 'curated_but_rejected', 1
    FROM {database}.facility_metrics AS curated
    LEFT SEMI JOIN {database}.state_rejects AS rejected
        ON curated.facility_id = rejected.facility_id
        AND curated.snapshot_date = date(rejected.snapshot_date)
)
SELECT snapshot_date,
       count_if(figure = 'raw_rows') AS raw_rows,
       count_if(figure = 'metric_rows') AS metric_rows,
       count_if(figure = 'reject_rows') AS reject_rows,
       count_if(figure = 'state_rows') AS state_rows,
       count_if(figure = 'state_reject_rows') AS state_reject_rows,
       sum(if(figure = 'accredited', amount, 0)) AS accredited,
       count_if(figure = 'curated_but_rejected') AS curated_but_rejected
FROM figures
GROUP BY snapshot_date
"""


def register_warehouse(
    spark: SparkSession, raw_root: str, output_root: str, database: str
) -> None:
    """Register the database, its raw table and any existing result tables, unless already registered.

    Raises `ValueError` if the database was created for other paths, to avoid mixing datasets.
    """
    raw_root, output_root = (
        storage.qualify(spark, root) for root in (raw_root, output_root)
    )
    description = f"Facility files in {raw_root}, with results in {output_root}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database}"
        f" COMMENT {sql_string_literal(description)} LOCATION {sql_string_literal(output_root)}"
    )
    if (
        existing_description := spark.catalog.getDatabase(database).description
    ) != description:
        raise ValueError(
            f"the database {database} is in use for something else: {existing_description!r}"
        )
    enable_raw_tables(spark)
    if not spark.catalog.tableExists(f"{database}.{RAW_TABLE}"):
        tables = [output.table(spark, output_root, database) for output in OUTPUTS]
        tables += curation.curation_tables(
            spark, *_curation_paths(output_root), database
        )
        for table in filter(ParquetTable.exists, tables):
            table.register()
        register_bronze_table(spark, f"{database}.{RAW_TABLE}", raw_root)


def load_warehouse(
    spark: SparkSession,
    raw_root: str,
    output_root: str,
    database: str,
    today: date | None = None,
    states: States = US_STATES,
) -> RunSummary:
    """Run curation and the state report on new raw files, writing to the database's catalog tables."""
    register_warehouse(spark, raw_root, output_root, database)

    def run_curation_job() -> None:
        curation.run_curation(
            spark, raw_root, *_curation_paths(output_root), database=database
        )

    def run_report_job() -> RunSummary:
        tables = [output.table(spark, output_root) for output in OUTPUTS]
        with uncovered_records(raw_root, tables, RAW_FIELDS) as records:
            return run_state_report(records, output_root, today, None, states, database)

    return in_parallel(spark, run_curation_job, run_report_job)[1]


def load_summary(spark: SparkSession, database: str) -> DataFrame:
    """Return row counts per snapshot date for the five tables, resolved by catalog name only.

    `curated_but_rejected` counts the curated facilities that the state report rejected that day.
    """
    return spark.sql(_LOAD_SUMMARY_SQL.format(database=database))


def _curation_paths(output_root: str) -> list[str]:
    return [storage.join(output_root, "tables", name) for name in curation.TABLE_NAMES]
