"""Event-driven state report, triggered when a new JSON Lines file lands under `batch/`."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger import storage
from wardledger.facilities.schema import RECORD_SCHEMA
from wardledger.facilities.states import US_STATES, States
from wardledger.functions.file_keys import is_trigger_file
from wardledger.plans.file_ledger import FileLedger
from wardledger.plans.promotion import run_and_promote
from wardledger.plans.state_report import (
    OUTPUTS,
    RAW_FIELDS,
    generate_run_name,
    run_state_report,
)
from wardledger.session import new_scratch_path
from wardledger.sinks.parquet_table import ParquetTable
from wardledger.sources.bronze import read_bronze
from wardledger.sources.tables import create_literal_df
from wardledger.sources.text_files import list_files
from wardledger.streaming import runner


def start_file_trigger(
    raw_root: str,
    tables: Sequence[ParquetTable],
    job: Callable[[FileLedger], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Poll `raw_root` and call `job` in each micro-batch that finds a new trigger file.

    Spark's file source would skip hidden files and list the directory a second time, so the stream
    is used only as a timer. Each micro-batch runs one distributed listing and excludes the files
    already in the ledger for `tables`. That ledger acts as the stream's durable offset.
    """
    spark = tables[0].spark

    def poll_files(_tick: DataFrame, _batch_id: int) -> None:
        ledger = FileLedger(tables, list_files(spark, raw_root))
        if not ledger.news.filter(is_trigger_file(F.col("source_key"))).isEmpty():
            job(ledger)

    ticks = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1).writeStream
    return runner.start(
        ticks.foreachBatch(poll_files), new_scratch_path(spark, "ticks"), interval
    )


def report_on_arrival(
    spark: SparkSession,
    raw_root: str,
    output_root: str,
    today: date | None = None,
    states: States = US_STATES,
    interval: str | None = None,
    promote: bool = False,
) -> None:
    """Run the state report on new files, polling continuously if `interval` is set.

    A run covers all files under `raw_root`, because non-trigger files also count toward the
    report. Files processed by earlier runs are not read again.
    """

    def run_report(records: DataFrame, run_ts: str) -> None:
        if promote:
            run_and_promote(records, raw_root, output_root, today, run_ts, states)
        else:
            run_state_report(records, output_root, today, run_ts, states)

    def process_new_files(ledger: FileLedger) -> None:
        # Record the run name first, so a restart can export the rows an interrupted run wrote.
        run_index = str(ledger.finished_runs())
        attempts_path = storage.join(
            output_root, runner.CHECKPOINT_FOLDER, "runs", run_index
        )
        for interrupted_run_ts in storage.children(spark, attempts_path):
            run_report(create_literal_df(spark, [], RECORD_SCHEMA), interrupted_run_ts)
        run_ts = generate_run_name()
        storage.touch(spark, storage.join(attempts_path, run_ts))
        with ledger.covering() as files:
            run_report(read_bronze(spark, raw_root, RAW_FIELDS, files), run_ts)

    tables = [output.table(spark, output_root) for output in OUTPUTS]
    runner.await_all(
        [start_file_trigger(raw_root, tables, process_new_files, interval)]
    )
