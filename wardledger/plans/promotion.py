"""Publish the state report's exports to production folders, and record an alert on failure."""

import logging
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.facilities.states import US_STATES, States
from wardledger.plans.state_report import (
    OUTPUTS,
    ReportOutput,
    RunSummary,
    generate_run_name,
    run_state_report,
)
from wardledger.session import in_parallel
from wardledger.sinks.exports import read_csv_export
from wardledger.sinks.named_files import copy_folder
from wardledger.sinks.parquet_table import ParquetTable
from wardledger.sources.tables import create_literal_df

log = logging.getLogger(__name__)

PRODUCTION = "production"

_ALERTS_SCHEMA = "source string, error string, run_ts string, raised_at timestamp"
_INVENTORY_SCHEMA = "run_ts string, export string, production_prefix string, row_count bigint, snapshots bigint"


def run_and_promote(
    records: DataFrame,
    source: str,
    output_root: str,
    today: date | None = None,
    run_ts: str | None = None,
    states: States = US_STATES,
) -> RunSummary:
    """Run the state report and promote its exports.

    On failure, append an alert to `alerts_table`, with `source` identifying the input, and
    re-raise. Pass the alert's `run_ts` to resume the run.
    """
    spark = records.sparkSession
    run_ts = run_ts or generate_run_name()
    try:
        summary = run_state_report(records, output_root, today, run_ts, states)
        promote(spark, output_root, summary)
    except Exception as error:
        log.exception("state report %s failed", run_ts)
        alert = {
            "source": source,
            "error": f"{type(error).__name__}: {error}",
            "run_ts": run_ts,
            "raised_at": datetime.now(UTC),
        }
        alerts_table(spark, output_root).append(
            create_literal_df(spark, [alert], _ALERTS_SCHEMA)
        )
        raise
    return summary


def promote(spark: SparkSession, output_root: str, summary: RunSummary) -> None:
    """Copy a run's non-empty exports to production, skipping any already promoted."""

    def copy_export(output: ReportOutput) -> None:
        staging_path = storage.join(output_root, output.export_prefix(summary.run_ts))
        prod_path = storage.join(
            output_root, output.export_prefix(summary.run_ts, PRODUCTION)
        )
        if storage.is_complete(spark, prod_path):
            return
        if not storage.is_complete(spark, staging_path):
            raise FileNotFoundError(f"no finished export in {staging_path}")
        copy_folder(spark, staging_path, prod_path)
        storage.mark_complete(spark, prod_path)

    row_counts = zip(
        OUTPUTS, (summary.inserted_processed, summary.inserted_rejects), strict=True
    )
    in_parallel(
        spark, *(partial(copy_export, output) for output, count in row_counts if count)
    )


def alerts_table(spark: SparkSession, output_root: str) -> ParquetTable:
    """Return the alerts table, which has one row per failed attempt."""
    return ParquetTable(spark, storage.join(output_root, "alerts"), _ALERTS_SCHEMA)


def production_inventory(spark: SparkSession, output_root: str) -> DataFrame:
    """Count the rows and distinct snapshot dates in each completed production export."""
    inventories = [create_literal_df(spark, [], _INVENTORY_SCHEMA)]
    for output in OUTPUTS:
        export_dir = f"{PRODUCTION}/{output.name}"
        folder_names = storage.children(spark, storage.join(output_root, export_dir))
        folders = [storage.join(output_root, export_dir, name) for name in folder_names]
        prefix = F.concat(F.lit(f"{export_dir}/run_ts="), "run_ts", F.lit("/"))
        inventories.append(
            read_csv_export(spark, folders, output.export_fields)
            .groupBy("run_ts")
            .agg(
                F.count("*").alias("rows"),
                F.count_distinct("snapshot_date").alias("snapshots"),
            )
            .select("run_ts", F.lit(output.name), prefix, "rows", "snapshots")
        )
    return reduce(DataFrame.union, inventories)
