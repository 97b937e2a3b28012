"""Repartition small inputs for parallelism and large inputs for balanced task sizes."""

from pyspark.sql import Column, DataFrame

# Inputs up to this size get very few partitions from Spark and are too small for skew to matter.
SMALL_BYTES = 32 * 1024 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for `rows`, based on source file sizes, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_by_cores(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to one partition per core. The explicit count prevents AQE from coalescing."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input before expensive per-row work. Larger inputs aren't shuffled."""
    return (
        repartition_by_cores(rows) if estimate_size_bytes(rows) <= SMALL_BYTES else rows
    )


def repartition_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Repartition to write one file per small table partition and evenly sized files otherwise."""
    if estimate_size_bytes(rows) > SMALL_BYTES:
        return rows.hint("rebalance", *partition_by)
    # Rebalancing a small input would make a single task write all the files sequentially.
    return repartition_by_cores(rows, *partition_by) if partition_by else rows
