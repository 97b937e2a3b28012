"""Start streaming queries and write their output to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardledger import storage
from wardledger.sinks.batch_tables import AppendTable

CHECKPOINT_FOLDER = "_checkpoint"


def start(
    writer: DataStreamWriter, output_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval` or, if unset, processes available data and stops.

    The checkpoint is stored under `output_path`, so it is kept or reset together with the output.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = storage.join(output_path, CHECKPOINT_FOLDER)
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_path).start()
    )


def start_parquet(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start appending to a Parquet table. Spark's file sink log prevents duplicate writes."""
    return start(writer.format("parquet").option("path", path), path, interval)


def write_updates(
    updates: DataFrame,
    table: AppendTable,
    interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply `transform` to each micro-batch of updated rows and write it to `table` as one batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.batch_count():
            # This batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(transform(batch_df))

    return start(
        updates.writeStream.outputMode("update").foreachBatch(process_batch),
        table.path,
        interval,
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    Streaming `dropDuplicates` shuffles every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences share one batch timestamp.
    """
    grouped = df.withColumn("_batch_time", F.current_timestamp()).groupBy(*df.columns)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the rest."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
