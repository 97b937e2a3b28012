"""Expiry sweep job: report accreditations that expire soon and quarantine invalid input."""

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.defaults import WINDOW_DAYS
from wardledger.functions.arrays import length_or_zero
from wardledger.functions.dates import utc_today
from wardledger.functions.file_keys import BATCH_FOLDER, file_stem, is_batch_file
from wardledger.functions.json_text import json_line
from wardledger.functions.text import format_csv_record
from wardledger.operators.projection import with_pushdown_barrier
from wardledger.plans import expiry_rules
from wardledger.plans.expiry_rules import BAD_DATE, BAD_JSON, SOURCE_ORDER
from wardledger.session import in_parallel
from wardledger.sinks.named_files import move_files, write_sorted_files
from wardledger.sinks.parquet_table import ParquetTable, RunPartitionedTable
from wardledger.sources.text_files import list_files, read_lines, with_line_numbers

log = logging.getLogger(__name__)

CSV_FOLDER = "expiring_csv"
PARQUET_FOLDER = "expiring_parquet"
QUARANTINE_FOLDER = "quarantine"
SUPERSEDED_FOLDER = "superseded"
CSV_LINE_END = "\r\n"
_REJECTS_SUFFIX = "_rejects.jsonl"

REPORT_SCHEMA = (
    "facility_id string, facility_name string, address string, city string, state string,"
    " zip string, employee_count bigint, accreditation_body string, accreditation_id string,"
    " valid_until string, days_until_expiry bigint, run_date string, snapshot_date string"
)
QUARANTINE_SCHEMA = (
    "reject_reason string, line_no bigint, facility_id string, accreditation_id string,"
    " accreditation_body string, raw_valid_until string, source_key string, snapshot_date string"
)


@dataclass(frozen=True)
class SweepSummary:
    """Results of a sweep. Paths are relative to the output root, or None if nothing expires."""

    processed_files: int
    expiring: int
    rejected: int
    snapshots: list[str]
    csv_key: str | None
    parquet_path: str | None


def run_expiry_sweep(
    spark: SparkSession,
    raw_root: str,
    output_root: str,
    run_date: date | None = None,
    window_days: int = WINDOW_DAYS,
    with_csv: bool = True,
) -> SweepSummary:
    """Process all JSON Lines files under `batch/`, reading and parsing each line once.

    Empty outputs are not written. A rerun for the same date overwrites the outputs and moves any it
    no longer produces to the `superseded` folder. Set `with_csv=False` to skip the single-file CSV
    when the report is too large for a spreadsheet.
    """
    run_date = run_date or utc_today()
    files = list_files(spark, raw_root, BATCH_FOLDER).filter(
        is_batch_file(F.col("source_key"))
    )
    snapshot_counts = files.groupBy(expiry_rules.snapshot_label(run_date)).count()
    files_per_snapshot, (findings, expiring_count, rejected_count) = in_parallel(
        spark,
        snapshot_counts.collect,
        lambda: _materialize_findings(
            read_lines(files, raw_root), run_date, window_days
        ),
    )

    report = expiry_rules.expiring_rows(findings, run_date)
    rejects = expiry_rules.quarantine_rows(findings, run_date)
    write_tasks = [lambda: write_quarantine_files(rejects, output_root)]
    if expiring_count:
        write_tasks.append(lambda: write_report_parquet(report, output_root, run_date))
    else:
        _archive_previous_output(spark, output_root, parquet_path(run_date))
    if expiring_count and with_csv:
        write_tasks.append(lambda: write_report_csv(report, output_root, run_date))
    else:
        _archive_previous_output(spark, output_root, csv_key(run_date))
    in_parallel(spark, *write_tasks)

    summary = SweepSummary(
        processed_files=sum(count for _, count in files_per_snapshot),
        expiring=expiring_count,
        rejected=rejected_count,
        snapshots=sorted(snapshot for snapshot, _ in files_per_snapshot),
        csv_key=csv_key(run_date) if expiring_count and with_csv else None,
        parquet_path=parquet_path(run_date) if expiring_count else None,
    )
    log.info("swept %s: %s", raw_root, summary)
    return summary


def csv_key(run_date: date) -> str:
    """Return the CSV report path for `run_date`, relative to the output root."""
    return f"{CSV_FOLDER}/run_date={run_date}/expiring_soon.csv"


def parquet_path(run_date: date) -> str:
    """Return the Parquet report partition path for `run_date`, relative to the output root."""
    return f"{PARQUET_FOLDER}/run_date={run_date}/"


def report_table(spark: SparkSession, output_root: str) -> ParquetTable:
    """Return the Parquet report table, partitioned by run date."""
    return RunPartitionedTable(
        spark, storage.join(output_root, PARQUET_FOLDER), REPORT_SCHEMA, "run_date"
    )


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table used for analysis, partitioned by snapshot date."""
    return ParquetTable(spark, path, QUARANTINE_SCHEMA, "snapshot_date")


def write_report_parquet(report: DataFrame, output_root: str, run_date: date) -> None:
    """Overwrite only the `run_date` partition. An empty report archives the existing partition."""
    spark = report.sparkSession
    folder = storage.join(output_root, parquet_path(run_date))
    old_files = storage.children(spark, folder)
    report_table(spark, output_root).replace_partitions(report)
    if storage.children(spark, folder) == old_files:
        _archive_previous_output(spark, output_root, parquet_path(run_date))


def write_report_csv(report: DataFrame, output_root: str, run_date: date) -> None:
    """Write a single CSV file with a header, in source order. An empty report leaves no file."""
    spark = report.sparkSession
    if (
        storage.exists(spark, storage.join(output_root, csv_key(run_date)))
        and report.isEmpty()
    ):
        _archive_previous_output(spark, output_root, csv_key(run_date))
    columns = [name for name in report.columns if name not in SOURCE_ORDER]
    write_sorted_files(
        report,
        output_root,
        key=F.lit(csv_key(run_date)),
        line=format_csv_record(*columns),
        order=SOURCE_ORDER,
        line_end=CSV_LINE_END,
        header=",".join(columns),
    )


def write_quarantine_files(rejects: DataFrame, output_root: str) -> None:
    """Write each input file's rejects to `<snapshot>/<stem>_rejects.jsonl`, for its sender.

    A line has only the keys that apply to its kind of reject. The files of inputs that no longer
    have rejects are moved to the folder `superseded`.
    """
    reason = F.col("reject_reason")
    lineage_cols = ("source_key", "snapshot_date")
    term_cols = (
        "facility_id",
        "accreditation_id",
        "accreditation_body",
        "raw_valid_until",
    )
    line = (
        F.when(reason == BAD_JSON, json_line(reason, "line_no", *lineage_cols))
        .when(reason == BAD_DATE, json_line(reason, *term_cols, *lineage_cols))
        .otherwise(json_line(reason, "facility_id", *lineage_cols))
    )
    stem = file_stem(F.col("source_key"))
    key = F.concat("snapshot_date", F.lit("/"), stem, F.lit(_REJECTS_SUFFIX))
    spark = rejects.sparkSession
    folder = storage.join(output_root, QUARANTINE_FOLDER)
    if storage.exists(spark, folder):
        old_files = list_files(spark, folder).filter(
            F.col("source_key").endswith(_REJECTS_SUFFIX)
        )
        current_keys = rejects.select(key.alias("source_key")).distinct()
        stale_files = old_files.join(current_keys, "source_key", "left_anti")
        move_files(
            stale_files, folder, _make_superseded_path(output_root, QUARANTINE_FOLDER)
        )
    write_sorted_files(rejects, folder, key, line, SOURCE_ORDER)


def _materialize_findings(
    lines: DataFrame, run_date: date, window_days: int
) -> tuple[DataFrame, int, int]:
    """Materialize lines with findings and return them with the report and quarantine row counts.

    The last line of each block is also retained because it is needed to compute line numbers.
    """
    evaluated = expiry_rules.evaluate_lines(lines, run_date, window_days)
    evaluated = with_pushdown_barrier(evaluated, "finding", F.col("finding"))
    reject_count = length_or_zero("finding.undated") + F.isnotnull(
        "finding.reject_reason"
    ).cast("int")
    totals = Observation()
    findings = with_line_numbers(
        evaluated.filter(expiry_rules.has_finding() | F.col("ends_block")).observe(
            totals,
            F.sum(length_or_zero("finding.expiring")).alias("expiring"),
            F.sum(reject_count).alias("rejected"),
        )
    )
    return findings, totals.get["expiring"] or 0, totals.get["rejected"] or 0


def _archive_previous_output(spark: SparkSession, output_root: str, key: str) -> None:
    """Move a previous run's output, if any, to the `superseded` folder. Nothing is deleted."""
    if storage.exists(spark, storage.join(output_root, key)):
        storage.move(
            spark,
            storage.join(output_root, key),
            _make_superseded_path(output_root, key),
        )


def _make_superseded_path(output_root: str, key: str) -> str:
    return storage.join(output_root, SUPERSEDED_FOLDER, uuid.uuid4().hex, key)
