"""Deduplication and top-N selection per key.

Spark also applies a row number limit before the shuffle, so each task emits only its local top
rows and hot keys do not cause skew. It also prunes columns that are unused downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return top_per_key(df, keys, order_by, 1).drop("position")


def last_per_key(df: DataFrame, keys: Columns, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def top_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, limit: int
) -> DataFrame:
    """Return the first `limit` rows for each key, with a 1-based `position` column.

    Keep `limit` within `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1000 by default.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("position", position)
        .filter(F.col("position") <= limit)
        .withColumn("position", F.col("position").cast("bigint"))
    )
