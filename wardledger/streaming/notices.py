"""Tables updated incrementally from a stream of "file created" notices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger import storage
from wardledger.functions.arrays import first_element, length_or_zero
from wardledger.functions.file_keys import batch_segment, is_batch_file, is_trigger_file
from wardledger.operators.timelines import with_session_start
from wardledger.sinks.batch_tables import UpsertTable
from wardledger.sinks.parquet_table import StreamingTable
from wardledger.streaming import runner

RUN, MANUAL, SKIP = "run", "manual", "skip"

# Folder names are arbitrary, so file events are partitioned by a hash of the folder name.
_FOLDER_SLOTS = 1 << 16


def classify_notice() -> Column:
    """Classify a notice as `run` or `skip` by its first file, or `manual` if its file list is null."""
    source_keys = F.col("records.source_key")
    triggers_run = is_trigger_file(first_element(source_keys))
    return F.when(source_keys.isNull(), MANUAL).when(triggers_run, RUN).otherwise(SKIP)


def decisions_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table of `decide_triggers`."""
    schema = (
        "notice_id bigint, sent_at timestamp, source_key string, action string,"
        " deliveries bigint, ignored_triggers bigint"
    )
    return UpsertTable(spark, path, schema, ["notice_id"])


def decide_triggers(
    notices: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Track whether each notice triggers the state report and how many times it was delivered.

    `ignored_triggers` counts the files after the first that would have triggered a run.
    """
    source_keys = F.col("records.source_key")
    ignored_triggers = F.filter(
        source_keys, lambda key, index: (index > 0) & is_trigger_file(key)
    )
    decisions = notices.select(
        "notice_id",
        "sent_at",
        first_element(source_keys).alias("source_key"),
        classify_notice().alias("action"),
        length_or_zero(ignored_triggers).alias("ignored_triggers"),
    )
    counts = decisions.groupBy(*decisions.columns).agg(F.count("*").alias("deliveries"))
    return runner.write_updates(
        counts, decisions_table(notices.sparkSession, path), interval
    )


def sessions_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table of `track_delivery_sessions`."""
    schema = (
        "folder string, first_sent_at timestamp, last_sent_at timestamp,"
        " notices bigint, files bigint"
    )
    return UpsertTable(spark, path, schema, ["folder"])


def track_delivery_sessions(
    notices: DataFrame,
    path: str,
    session_gap: timedelta = timedelta(minutes=30),
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize file arrivals per snapshot folder, splitting on gaps longer than `session_gap`.

    Exact distinct counts would put all of a session's files in a single row of streaming state, so
    file events are stored by folder instead. Each micro-batch reads back only the affected folders
    and recomputes their sessions, which lets a late notice extend or merge existing sessions.
    """
    spark = notices.sparkSession
    sessions = sessions_table(spark, path)
    events_table = StreamingTable(
        spark,
        storage.join(path, runner.CHECKPOINT_FOLDER, "announced"),
        "folder string, source_key string, notice_id bigint, sent_at timestamp, slot bigint",
        "slot",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= sessions.batch_count():
            events_table.write_batch(batch_df.distinct(), batch_id)
            slots = [slot for (slot,) in batch_df.select("slot").distinct().collect()]
            sessions.write(
                _sessionize(
                    events_table.read_partitions(slots) if slots else batch_df,
                    session_gap,
                )
            )

    source_key = F.col("source_key")
    file_events = (
        notices.select(
            "notice_id", "sent_at", F.explode("records.source_key").alias("source_key")
        )
        .filter(is_batch_file(source_key))
        .withColumn("folder", batch_segment(source_key))
        .withColumn("slot", F.crc32("folder") % _FOLDER_SLOTS)
    )
    return runner.start(
        file_events.writeStream.foreachBatch(process_batch), path, interval
    )


def _sessionize(file_events: DataFrame, session_gap: timedelta) -> DataFrame:
    return (
        with_session_start(file_events, "folder", "sent_at", session_gap)
        .groupBy("folder", F.col("session_start").alias("first_sent_at"))
        .agg(
            F.max("sent_at").alias("last_sent_at"),
            F.count_distinct("notice_id").alias("notices"),
            F.count_distinct("source_key").alias("files"),
        )
    )
