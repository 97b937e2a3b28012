"""Count hashed features across a table, with memory usage independent of table size."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.text_batches import Batches

BucketFunction = Callable[[Batches], Iterator[np.ndarray]]


def count_buckets(df: DataFrame, find: BucketFunction, buckets: int) -> np.ndarray:
    """Count occurrences per bucket, using `find` to map record batches to arrays of bucket IDs.

    Each task pre-aggregates its partition, so it shuffles at most `buckets` rows. At most `buckets`
    rows are collected to the driver.
    """
    partial_counts = df.mapInArrow(
        partial(_count_partition_buckets, find, buckets), "bucket bigint, uses bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _count_partition_buckets(
    find: BucketFunction, buckets: int, batches: Batches
) -> Batches:
    counts = np.zeros(buckets, np.int64)
    for bucket_ids in find(batches):
        np.add.at(counts, bucket_ids, 1)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "uses": counts[counts > 0]}
    )
