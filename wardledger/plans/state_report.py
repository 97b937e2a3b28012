"""State report job: store the state counts and rejects, and export the new rows.

Both tables are insert-only, so the first write for a key wins. Each run's rows are tagged with the
run name, `run_ts`, and exported as CSV.
"""

import logging
import re
import secrets
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.facilities.states import US_STATES, States
from wardledger.functions.dates import utc_today
from wardledger.operators.joins import with_new_keys
from wardledger.plans.state_rows import (
    state_counts,
    state_rejects,
    aggregate_counts_and_rejects,
)
from wardledger.session import in_parallel, materialize
from wardledger.sinks.exports import export_csv_once
from wardledger.sinks.parquet_table import ParquetTable, RunPartitionedTable

log = logging.getLogger(__name__)

STAGING = "staging"

# The record fields that the report reads.
RAW_FIELDS = (
    "facility_id",
    "facility_name",
    "location",
    "employee_count",
    "accreditations",
    "snapshot_date",
)


@dataclass(frozen=True)
class ReportOutput:
    """One of the report's two outputs, each with a table of all runs and a CSV export per run."""

    name: str
    table_name: str
    rows: Callable[[DataFrame, str, States], DataFrame]
    schema: str
    keys: tuple[str, ...]
    export_fields: tuple[str, ...]

    def table(
        self,
        spark: SparkSession,
        output_root: str,
        database: str | None = None,
        by_run: bool = True,
    ) -> ParquetTable:
        """Return the table of all runs, with a catalog name if `database` is given.

        A new table is partitioned by run if `by_run` is set and unpartitioned otherwise. An existing
        table keeps its layout, so any job can append to a table that another job created.
        """
        path = storage.join(output_root, "tables", self.name)
        name = database and f"{database}.{self.table_name}"
        entries = storage.children(spark, path)
        if entries or storage.is_complete(spark, path):
            by_run = not any(entry.startswith("part-") for entry in entries)
        if by_run:
            return RunPartitionedTable(spark, path, self.schema, "run_ts", name)
        return ParquetTable(spark, path, self.schema, name=name)

    def export_prefix(self, run_ts: str, area: str = STAGING) -> str:
        """Return a run's export folder, relative to the output root."""
        if not re.fullmatch(r"[\w.-]+", run_ts, re.ASCII):
            raise ValueError(f"run_ts must be usable as a folder name, not {run_ts!r}")
        return f"{area}/{self.name}/run_ts={run_ts}/"

    def append(
        self, aggregated_df: DataFrame, output_root: str, run_ts: str, states: States
    ) -> None:
        """Compute a run's rows and append those with new keys, using null-safe key comparison."""
        table = self.table(aggregated_df.sparkSession, output_root)
        table.append(
            with_new_keys(
                self.rows(aggregated_df, run_ts, states), table.read(), self.keys
            )
        )

    def export(self, spark: SparkSession, output_root: str, run_ts: str) -> int:
        """Export a run's stored rows, if any and not already exported, and return the row count."""
        folder = storage.join(output_root, self.export_prefix(run_ts))
        run_df = self.table(spark, output_root).read().filter(F.col("run_ts") == run_ts)
        row_count = run_df.count()
        if row_count:
            export_csv_once(run_df.select(*self.export_fields), folder)
        return row_count


PROCESSED = ReportOutput(
    name="processed",
    table_name="state_counts",
    rows=state_counts,
    schema=(
        "state_name string, state_code string, facilities_currently_accredited bigint,"
        " snapshot_date string, run_ts string"
    ),
    keys=("state_code", "snapshot_date"),
    export_fields=(
        "state_name",
        "state_code",
        "facilities_currently_accredited",
        "snapshot_date",
        "run_ts",
    ),
)
REJECTED = ReportOutput(
    name="rejected",
    table_name="state_rejects",
    rows=state_rejects,
    schema=(
        "state_name string, state_code string, facility_id string, reject_reason string,"
        " snapshot_date string, run_ts string"
    ),
    keys=("facility_id", "state_code", "snapshot_date", "reject_reason"),
    export_fields=(
        "facility_id",
        "state_code",
        "reject_reason",
        "snapshot_date",
        "run_ts",
    ),
)
OUTPUTS = (PROCESSED, REJECTED)


@dataclass(frozen=True)
class RunSummary:
    """A run's inserted row counts. The export prefixes are set even if nothing was exported."""

    run_ts: str
    status: str
    inserted_processed: int
    inserted_rejects: int
    csv_processed_prefix: str
    csv_rejected_prefix: str


def generate_run_name(
    started_at: datetime | None = None, suffix: str | None = None
) -> str:
    """Build a run name from a UTC start time (default now) and six hex digits (default random)."""
    start_utc = (started_at or datetime.now(UTC)).astimezone(UTC)
    return f"{start_utc:%Y-%m-%d-%H-%M-%S}-{suffix or secrets.token_hex(3)}"


def run_state_report(
    records: DataFrame,
    output_root: str,
    today: date | None = None,
    run_ts: str | None = None,
    states: States = US_STATES,
    database: str | None = None,
) -> RunSummary:
    """Append new counts and rejects to the tables, and export this run's rows.

    To resume a run that failed at any point, call this again with the same `run_ts`: exports are
    built from the stored rows, so they include every attempt's inserts. Once a table's export is
    complete, no more rows are appended under that `run_ts`; late records are left to the next run.
    If `database` is given, the tables are registered there as `state_counts` and `state_rejects`.
    """
    spark = records.sparkSession
    run_ts = run_ts or generate_run_name()
    prefixes = [output.export_prefix(run_ts) for output in OUTPUTS]
    tables = {output: output.table(spark, output_root, database) for output in OUTPUTS}
    aggregated_df = materialize(
        aggregate_counts_and_rejects(
            records, today or utc_today(), states, tables[PROCESSED].read()
        )
    )

    def append_and_export(output: ReportOutput) -> int:
        if not storage.is_complete(
            spark, storage.join(output_root, output.export_prefix(run_ts))
        ):
            output.append(aggregated_df, output_root, run_ts, states)
        tables[output].register()
        return output.export(spark, output_root, run_ts)

    inserted_counts = in_parallel(
        spark, *(partial(append_and_export, output) for output in OUTPUTS)
    )
    summary = RunSummary(run_ts, "ok", *inserted_counts, *prefixes)
    log.info("state report finished: %s", summary)
    return summary


def read_report_tables(spark: SparkSession, output_root: str) -> DataFrame:
    """Return the union of both report tables, with `target` identifying each row's table."""
    counts, rejects = (
        output.table(spark, output_root).read().withColumn("target", F.lit(output.name))
        for output in OUTPUTS
    )
    return counts.unionByName(rejects, allowMissingColumns=True).select(
        "target",
        "state_name",
        "state_code",
        "facility_id",
        "reject_reason",
        "facilities_currently_accredited",
        "snapshot_date",
        "run_ts",
    )
