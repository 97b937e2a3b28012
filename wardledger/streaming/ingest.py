"""Ingest a stream of raw lines into a typed Parquet table and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardledger import storage
from wardledger.facilities.schema import (
    LANDED_RECORD_SCHEMA,
    RECORD_SCHEMA,
    RECORD_FIELDS,
)
from wardledger.session import cached, in_parallel
from wardledger.sinks.parquet_table import StreamingTable
from wardledger.sources.bronze import typed_field_exprs, with_text_record
from wardledger.sources.tables import SCHEMAS
from wardledger.streaming import runner

_INGESTED_RECORD_SCHEMA = StructType(
    [
        *RECORD_SCHEMA,
        LANDED_RECORD_SCHEMA["source_key"],
        LANDED_RECORD_SCHEMA["line_no"],
    ]
)


def records_table(spark: SparkSession, output_root: str) -> StreamingTable:
    """Return the table of parsed records with source file and line, partitioned by snapshot date."""
    path = storage.join(output_root, "records")
    return StreamingTable(spark, path, _INGESTED_RECORD_SCHEMA, "snapshot_date")


def quarantine_table(spark: SparkSession, output_root: str) -> StreamingTable:
    """Return the table of malformed lines, including their raw text."""
    return StreamingTable(
        spark, storage.join(output_root, "quarantine"), SCHEMAS["facility_lines"]
    )


def ingest_lines(
    lines: DataFrame, output_root: str, interval: str | None = None
) -> StreamingQuery:
    """Start streaming to the records and quarantine tables, reading and parsing each line once."""
    spark = lines.sparkSession
    records = records_table(spark, output_root)
    quarantine = quarantine_table(spark, output_root)
    parsed = with_text_record(
        lines.filter(F.col("line_text") != ""), RECORD_FIELDS
    ).selectExpr(
        *typed_field_exprs(),
        "source_key",
        "line_no",
        "if(record IS NULL, line_text, NULL) AS line_text"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            malformed_lines = cached_df.filter(F.isnotnull("line_text"))
            # This small write warms the cache. With a cold cache, the two parallel writes would
            # each read and parse the same lines on different executors.
            quarantine.stage_batch(malformed_lines, batch_id)
            in_parallel(
                spark,
                lambda: records.write_batch(
                    cached_df.filter(F.isnull("line_text")), batch_id
                ),
                lambda: quarantine.write_batch(malformed_lines, batch_id),
            )

    return runner.start(
        parsed.writeStream.foreachBatch(process_batch), output_root, interval
    )
