"""Row numbers and running totals within groups of any size.

A window partitioned by group processes the whole group in one task. These operators split groups
into ordered blocks, run that window over block totals only, and join the offsets back to the rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardledger.operators.joins import materialize_and_join
from wardledger.session import materialize
from wardledger.sources.tables import create_literal_df

# Approximate amount of data that a task sorts at a time.
BLOCK_BYTES = 16 * 1024 * 1024

# Number of low bits that `monotonically_increasing_id` uses for its per-partition counter.
_SERIAL_BITS = 33


def with_global_index(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add a 0-based index in the given order. `rows` is read twice, so it should be materialized.

    The sort is distributed, and only one count per partition is collected to the driver.
    """
    indexed = materialize(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_block", F.shiftright(name, _SERIAL_BITS))
    offsets, start_index = [], 0
    for block, row_count in sorted(indexed.groupBy("_block").count().collect()):
        offsets.append(
            {"_block": block, "_shift": start_index - (block << _SERIAL_BITS)}
        )
        start_index += row_count
    offsets = F.broadcast(
        create_literal_df(rows.sparkSession, offsets, "_block bigint, _shift bigint")
    )
    reindexed = indexed.join(offsets, "_block").withColumn(
        name, F.col(name) + F.col("_shift")
    )
    return reindexed.drop("_block", "_shift")


def assign_sorted_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Add `block` and `serial` columns for `number_rows` when order within a group is irrelevant.

    Each partition is split into blocks of about `BLOCK_BYTES`, and each block is sorted by `group`.
    A task buffers only one block at a time regardless of input size, and no shuffle is needed.
    """

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= BLOCK_BYTES:
                yield buffer
                buffer, buffer_bytes = [], 0
        if buffer:
            yield buffer

    def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(pa.concat_batches, iter_blocks(batches)):
            serials = pa.array(np.arange(len(block), dtype=np.int64))
            yield block.sort_by(group).append_column("serial", serials)

    schema = StructType([*rows.schema, StructField("serial", LongType())])
    block_start_id = F.monotonically_increasing_id() - F.col("serial")
    return rows.mapInArrow(sort_blocks, schema).withColumn("block", block_start_id)


def number_rows(
    rows: DataFrame,
    name: str,
    group: str,
    block: str,
    serial: str,
    first_serial: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `block` and `serial`.

    Within a block, `serial` must increment by one, like `monotonically_increasing_id`. If it starts
    at `first_serial` in every block, any row except a block's last may be missing, leaving a gap in
    the numbering. The rows are materialized once to keep them stable, but need not be shuffled.
    """
    rows = materialize(rows)
    start_serial = F.min(serial) if first_serial is None else F.lit(first_serial)
    block_totals = rows.groupBy(group, block).agg(
        (F.max(serial) - start_serial + 1).alias("_total"), start_serial.alias("_first")
    )
    offset = _preceding_blocks_total(group, block) - F.col("_first") + 1
    offsets = block_totals.select(group, block, offset.alias("_shift"))
    return materialize_and_join(
        rows, offsets, [group, block], spread_by=[serial]
    ).select(*rows.columns, (F.col(serial) + F.col("_shift")).alias(name))


def running_total(
    rows: DataFrame, name: str, amount: Column, group: str, block: str, order: str
) -> DataFrame:
    """Add the cumulative sum of `amount` within each group, ordered by `block` and `order`.

    `rows` is read twice and must be deterministic.
    """
    totals = rows.groupBy(group, block).agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        group, block, _preceding_blocks_total(group, block).alias("_offset")
    )
    cumulative_window = (
        Window.partitionBy(group, block)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.withColumn("_in_block", F.sum(amount).over(cumulative_window))
        .join(offsets, [group, block])
        .select(*rows.columns, (F.col("_offset") + F.col("_in_block")).alias(name))
    )


def _preceding_blocks_total(group: str, block: str) -> Column:
    return F.sum("_total").over(Window.partitionBy(group).orderBy(block)) - F.col(
        "_total"
    )
