"""Export records as raw snapshots: daily directories of evenly sized JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.facilities.quality import has_snapshot_date
from wardledger.facilities.schema import RECORD_FIELDS
from wardledger.functions.dates import strict_date
from wardledger.functions.file_keys import BATCH_FOLDER, batch_segment
from wardledger.functions.json_text import json_line
from wardledger.functions.text import format_padded_label
from wardledger.operators.numbering import assign_sorted_blocks, number_rows
from wardledger.sinks.named_files import write_named_files
from wardledger.sources.text_files import list_files, read_lines

CHUNK_SIZE = 100


def write_snapshots(
    records: DataFrame, raw_root: str, chunk_size: int = CHUNK_SIZE
) -> None:
    """Write the dated records to `batch/<snapshot_date>/facilities_<n>.jsonl` under `raw_root`.

    Every file except the last for each date has exactly `chunk_size` records. Files with the same
    names are overwritten. Raises `FileExistsError` before writing anything if a date's directory
    already has more chunks than this export, since the leftover chunks would duplicate records.

    Records are not shuffled. Each task writes its own records one block at a time, and only files
    that span a block boundary are assembled from parts.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")
    dated = records.filter(has_snapshot_date())
    lines = dated.select("snapshot_date", json_line(*RECORD_FIELDS).alias("line_text"))
    blocks = assign_sorted_blocks(lines, "snapshot_date")
    numbered = number_rows(blocks, "record_no", "snapshot_date", "block", "serial")
    file_no = F.expr(f"(record_no - 1) div {chunk_size:d} + 1")
    file_name = F.concat(
        format_padded_label("facilities_", file_no, 4), F.lit(".jsonl")
    )
    file_key = F.concat_ws("/", F.lit(BATCH_FOLDER), "snapshot_date", file_name)
    last_chunk_end = F.ceil(F.max("record_no") / chunk_size) * chunk_size
    next_chunks = numbered.groupBy("snapshot_date").agg(
        (last_chunk_end + 1).alias("record_no")
    )
    for (next_key,) in next_chunks.select(file_key).collect():
        if storage.exists(records.sparkSession, storage.join(raw_root, next_key)):
            raise FileExistsError(
                f"{next_key} of an earlier, longer export is in the way"
            )
    write_named_files(numbered, raw_root, file_key, F.col("line_text"), F.col("block"))


def file_inventory(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read the snapshot files and return each file's key, directory date and line count."""
    lines = read_lines(list_files(spark, raw_root, BATCH_FOLDER), raw_root)
    line_counts = lines.groupBy("source_key").count()
    return line_counts.select(
        F.col("source_key").alias("file_key"),
        strict_date(batch_segment(F.col("source_key"))).alias("snapshot_date"),
        F.col("count").alias("records"),
    )
