"""Index of raw lines partitioned by expiry quarter, so the daily report avoids a full scan.

A full scan parses the entire history every day. The index parses each line once, on arrival, and
the daily report reads only the few Parquet partitions that overlap its window.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger.functions.dates import within_days
from wardledger.functions.file_keys import is_batch_file
from wardledger.plans import expiry_rules
from wardledger.streaming import runner

_INDEX_SCHEMA = (
    "facility_id string, facility_name string, address string, city string, state string,"
    " zip string, employee_count bigint, accreditation_body string, accreditation_id string,"
    " valid_until date, source_key string, source_line bigint, element_no int, quarter date"
)


def index_lines(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Index every accreditation that could appear in a report for any date, exactly once."""
    batch_lines = lines.filter(is_batch_file(F.col("source_key")))
    max_days = (date.max - date.min).days
    terms = expiry_rules.expiring_terms(
        expiry_rules.evaluate_lines(batch_lines, date.min, max_days)
    )
    writer = terms.withColumn(
        "quarter", _quarter_start(F.col("valid_until"))
    ).writeStream
    return runner.start_parquet(writer.partitionBy("quarter"), path, interval)


def read_report_from_index(
    spark: SparkSession, path: str, run_date: date, window_days: int
) -> DataFrame:
    """Return the rows that a full scan of the indexed lines would report on `run_date`."""
    start_date = F.lit(run_date)
    end_date = F.lit(run_date + timedelta(days=window_days))
    terms = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(path)
        .filter(F.col("quarter").between(_quarter_start(start_date), end_date))
        .filter(within_days(F.col("valid_until"), run_date, window_days))
    )
    return expiry_rules.build_report(terms.drop("quarter"), run_date)


def _quarter_start(date_col: Column) -> Column:
    return F.trunc(date_col, "quarter")
