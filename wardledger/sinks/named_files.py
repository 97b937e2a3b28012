"""Write files with exact names, which Spark's built-in writers do not support."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.operators.balancing import repartition_by_cores
from wardledger.operators.joins import skew_aware_join
from wardledger.sinks import file_tasks

_LINES_PER_PIECE = 50_000


def write_named_files(
    rows: DataFrame,
    root: str,
    key: Column,
    line: Column,
    piece: Column,
    line_end: str = "\n",
    header: str | None = None,
) -> None:
    """Write each row's `line` to the UTF-8 file `key` under `root`, after an optional `header`.

    Keys ending in `.gz` are gzipped, and a null line only ensures that its file exists. Each file
    is published atomically and overwrites any existing file with the same name.

    Rows are not shuffled: each task encodes and compresses consecutive rows with the same key and
    `piece` number into a part file. The only single-task step per output file is concatenating the
    bytes of its part files in `piece` order.
    """
    root = storage.qualify(rows.sparkSession, root)
    labelled_df = rows.select(
        F.concat_ws(":", piece, key).alias("label"),
        F.coalesce(F.concat(line, F.lit(line_end)), F.lit(""))
        .cast("binary")
        .alias("content"),
    )
    with _staging_folder(root) as staging_dir:
        parts_df = labelled_df.mapInArrow(
            partial(file_tasks.write_pieces, staging_dir), file_tasks.PART_FILES_SCHEMA
        )
        label_fields = F.split("label", ":", 2)
        parts_df = parts_df.withColumn("key", label_fields[1])
        sorted_df = repartition_by_cores(parts_df, "key").sortWithinPartitions(
            "key", label_fields[0].cast("bigint")
        )
        header_bytes = (header + line_end).encode() if header else b""
        publish = partial(file_tasks.publish, staging_dir, root, header_bytes)
        _execute_tasks(sorted_df.mapInArrow(publish, file_tasks.PART_FILES_SCHEMA))


def write_sorted_files(
    rows: DataFrame,
    root: str,
    key: Column,
    line: Column,
    order: Sequence[str],
    line_end: str = "\n",
    header: str | None = None,
) -> None:
    """Like `write_named_files`, but sort each file's lines by `order`. `rows` is evaluated twice.

    Rows are range-partitioned so that large files are sorted in parallel.
    """
    sorted_df = (
        rows.withColumn("_key", key)
        .repartitionByRange("_key", *order)
        .sortWithinPartitions("_key", *order)
    )
    write_named_files(
        sorted_df, root, F.col("_key"), line, F.spark_partition_id(), line_end, header
    )


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a directory's non-hidden files in parallel, preserving their names and bytes."""
    target = storage.qualify(spark, target)
    files_df = spark.read.load(source, "binaryFile").select("path")
    with _staging_folder(target) as staging_dir:
        _execute_tasks(
            files_df.mapInArrow(
                partial(file_tasks.copy_files, staging_dir, target), files_df.schema
            )
        )


def move_files(files_df: DataFrame, source: str, target: str) -> None:
    """Move the listed files from `source` to `target`, preserving each file's `source_key`."""
    roots = (storage.qualify(files_df.sparkSession, root) for root in (source, target))
    _execute_tasks(
        files_df.mapInArrow(partial(file_tasks.move_files, *roots), files_df.schema)
    )


def restore_raw_files(
    lines_df: DataFrame, raw_root: str, files_df: DataFrame | None = None
) -> None:
    """Rebuild the original raw files from archived lines.

    If `files_df` is given, only the files it lists are restored, including empty ones.
    """
    if files_df is not None:
        keys_df = files_df.select("source_key")
        lines_df = skew_aware_join(
            lines_df, keys_df, ["source_key"], "left_semi", ["line_no"]
        )
        lines_df = lines_df.unionByName(keys_df, allowMissingColumns=True)
    key = F.col("source_key")
    part_number = F.floor(F.zeroifnull("line_no") / _LINES_PER_PIECE)
    sorted_df = lines_df.repartition(key, part_number).sortWithinPartitions(
        key, "line_no"
    )
    write_named_files(sorted_df, raw_root, key, F.col("line_text"), part_number)


@contextmanager
def _staging_folder(root: str) -> Iterator[str]:
    """Yield a hidden staging directory on `root`'s filesystem, so files can be renamed into place."""
    staging_dir = storage.join(root, f"_staging-{uuid.uuid4().hex}")
    try:
        yield staging_dir
    finally:
        filesystem, path = file_tasks.resolve_arrow_path(staging_dir)
        if file_tasks.exists(filesystem, path):
            filesystem.delete_dir(path)


def _execute_tasks(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
