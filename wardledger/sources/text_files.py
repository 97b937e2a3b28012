"""List and read plain and gzipped text files under a root directory.

Spark's built-in file sources skip names starting with a dot or underscore, drop empty files and
byte-order marks, and fail on corrupt gzip files. Upstream deliveries include all of these, so tasks
list and read the files directly. The listing is a DataFrame that can be filtered and joined.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.operators.balancing import repartition_by_cores
from wardledger.operators.numbering import number_rows
from wardledger.session import materialize
from wardledger.sources import file_reading
from wardledger.sources.tables import SCHEMAS, create_literal_df

# A gzip file of this size decompresses to more text than Spark would assign to one task.
LARGE_GZIP_BYTES = 16 * 1024 * 1024

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 1024 * 1024

# One task lists down to the date directories at this depth; their contents are listed in parallel.
_PARALLEL_LISTING_DEPTH = 2


def list_files(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """List the `source_key`, `size_bytes` and `landed_at` of files currently in `root`/`folder`.

    The key is the path relative to `root`, at any depth and with any name. Only uncommitted write
    directories and Hadoop checksum files are excluded. A missing directory gives an empty listing.
    """
    root = storage.qualify(spark, root)
    schema = SCHEMAS["landed_files"]
    prefix_df = create_literal_df(
        spark, [{"source_key": folder and f"{folder}/"}], schema
    )
    depth = 1 if folder else _PARALLEL_LISTING_DEPTH
    shallow_listing_df = prefix_df.mapInArrow(
        partial(file_reading.enter_folders, root, depth), schema
    )
    repartitioned_df = repartition_by_cores(shallow_listing_df, "source_key")
    return materialize(
        repartitioned_df.mapInArrow(
            partial(file_reading.enter_folders, root, -1), schema
        )
    )


def read_lines(files: DataFrame, root: str) -> DataFrame:
    """Read all lines of `files`, given as rows from `list_files`. No other files are opened.

    Returns `source_key`, `line_text`, and the ordering columns `split_start`, `serial` and
    `ends_block` used by `with_line_numbers`. Lines end at LF, CR or CRLF, and byte-order marks are
    preserved. A corrupt gzip file yields its readable lines, followed by one malformed line
    containing a corruption marker.

    Gzip files are not splittable. Lines from large ones are repartitioned across all cores to
    parallelize parsing, which is much slower than decompression.
    """
    size = F.col("size_bytes")
    is_large_gzip = F.col("source_key").endswith(".gz") & (size > LARGE_GZIP_BYTES)
    totals = (
        files.filter(size > 0)
        .groupBy(is_large_gzip)
        .agg(F.sum(size), F.count("*"))
        .collect()
    )
    totals_by_group = {
        is_large: (total_bytes, count) for is_large, total_bytes, count in totals
    }
    lines_df = _read_file_splits(
        files.filter(~is_large_gzip), root, *totals_by_group.get(False, (0, 0))
    )
    if True in totals_by_group:
        large_gzip_lines_df = _read_file_splits(
            files.filter(is_large_gzip), root, *totals_by_group[True]
        )
        lines_df = lines_df.union(repartition_by_cores(large_gzip_lines_df, "serial"))
    return lines_df


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace the three ordering columns with a 1-based `line_no` within each file.

    The input is materialized, so drop unneeded rows and columns first. Any row may be filtered out
    except those where `ends_block` is true.
    """
    numbered_df = number_rows(
        lines, "line_no", "source_key", "split_start", "serial", first_serial=1
    )
    return numbered_df.drop("split_start", "serial", "ends_block")


def compute_content_stats(files: DataFrame, root: str) -> DataFrame:
    """Compute each listed file's `stored_bytes` and uncompressed `content_bytes` and `content_sha256`."""
    total_bytes, count = files.agg(
        F.zeroifnull(F.sum("size_bytes")), F.count("*")
    ).first()
    compute_stats = partial(
        file_reading.measure_contents, storage.qualify(files.sparkSession, root)
    )
    repartitioned_df = files.repartition(
        _estimate_task_count(files.sparkSession, total_bytes, count), "source_key"
    )
    return repartitioned_df.mapInArrow(compute_stats, file_reading.CONTENT_STATS_SCHEMA)


def split_bytes(spark: SparkSession) -> int:
    """The most that one task should read: `spark.sql.files.maxPartitionBytes`."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _estimate_task_count(spark: SparkSession, total_bytes: int, files: int) -> int:
    open_cost_bytes = min(_FILE_OPEN_COST_BYTES, split_bytes(spark) // 16)
    total_cost_bytes = total_bytes + files * open_cost_bytes
    effective_parallelism = min(
        spark.sparkContext.defaultParallelism, total_cost_bytes // open_cost_bytes
    )
    return max(
        math.ceil(total_cost_bytes / split_bytes(spark)), effective_parallelism, 1
    )


def _read_file_splits(
    files: DataFrame, root: str, total_bytes: int, count: int
) -> DataFrame:
    spark = files.sparkSession
    size = F.col("size_bytes")
    num_tasks = _estimate_task_count(spark, total_bytes, count)
    # With several splits per task, hash partitioning balances the load well enough.
    plain_split_size = max(total_bytes // (4 * num_tasks), 1024)
    split_size = F.when(F.col("source_key").endswith(".gz"), size).otherwise(
        plain_split_size
    )
    splits_df = (
        files.filter(size > 0)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), split_size)),
        )
        .select(
            "source_key",
            "start",
            F.least(F.col("start") + split_size, size).alias("end"),
        )
    )
    lines_df = splits_df.repartition(num_tasks, "source_key", "start").mapInArrow(
        partial(file_reading.read_splits, storage.qualify(spark, root)),
        file_reading.LINES_SCHEMA,
    )
    return lines_df.withColumn("line_text", F.col("line").cast("string")).drop("line")
