"""Add an expensive column without letting predicate pushdown recompute it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but downstream filters reuse the computed value.

    Spark pushes a filter through a projection by inlining the projected expression at every
    reference. It does not push the filter through a generator.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))
