"""Read the raw, unparsed records of CSV files written by the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.operators.numbering import running_total
from wardledger.session import materialize


def read_csv_records(spark: SparkSession, csv_dir: str, line_end: str) -> DataFrame:
    """Return each record's `file`, 1-based `record_no` and `record_text`; empty if `csv_dir` is missing.

    Quoted fields may contain line breaks, which limits Spark's CSV reader to one task per file. This
    reader keeps files splittable: a line starts a record if an even number of quotes precedes it.
    """
    paths = [csv_dir] if storage.exists(spark, csv_dir) else []
    text = F.col("value")
    lines_df = materialize(
        spark.read.text(paths, lineSep=line_end, recursiveFileLookup=True).select(
            text,
            (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))).alias(
                "quotes"
            ),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    window_kwargs = {"group": "file", "block": "split_start", "order": "serial"}
    quote_counts_df = running_total(
        lines_df, "quotes_so_far", F.col("quotes"), **window_kwargs
    )
    starts_record = 1 - (F.col("quotes_so_far") - F.col("quotes")) % 2
    sorted_lines = F.sort_array(F.collect_list(F.struct("split_start", "serial", text)))
    return (
        running_total(quote_counts_df, "record_no", starts_record, **window_kwargs)
        .groupBy("file", "record_no")
        .agg(F.array_join(sorted_lines["value"], line_end).alias("record_text"))
    )
