"""Sessionization and as-of lookups that avoid sorting a whole timeline in one task."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.dates import to_micros, micros_between
from wardledger.operators.joins import materialize_and_join


def with_session_start(
    events: DataFrame, key: str, time_column: str, gap: timedelta
) -> DataFrame:
    """Add `session_start`, starting a new session after a key is inactive for more than `gap`.

    Events are grouped into time buckets of width `gap`. Only a bucket's first event can start a
    session, so only each bucket's first and last timestamps are sorted, even for a hot key.
    """
    bucketed = events.withColumn("_slot", _time_bucket(time_column, gap))
    bucket_bounds = bucketed.groupBy(key, "_slot").agg(
        F.min(time_column).alias("_first"), F.max(time_column).alias("_last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    idle_micros = micros_between(F.lag("_last").over(window), "_first")
    start_time = F.when(
        idle_micros.isNull() | (idle_micros > to_micros(gap)), F.col("_first")
    )
    session_starts = bucket_bounds.withColumn("_opened", start_time).select(
        key, "_slot", F.max("_opened").over(window).alias("session_start")
    )
    sessionized = materialize_and_join(bucketed, session_starts, [key, "_slot"])
    return sessionized.select(*events.columns, "session_start")


def find_next_timestamps(
    lookups: DataFrame,
    events: DataFrame,
    name: str,
    bucket_width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the earliest event time at or after each distinct lookup time as `name`, or null.

    Both inputs have one timestamp column and are read twice. Each lookup searches its own time
    bucket, then falls back to the first event in a later bucket, taken from a table with one row
    per bucket.
    """
    (time_column,) = lookups.columns
    lookup_rows = lookups.select(
        time_column, F.lit(True).alias("_asked"), F.lit(None).alias("_mark")
    )
    event_rows = events.toDF(time_column).withColumns(
        {"_asked": F.lit(False), "_mark": F.col(time_column)}
    )
    timeline = (
        lookup_rows.unionByName(event_rows)
        .distinct()
        .withColumn("_slot", _time_bucket(time_column, bucket_width))
    )

    # This window is unpartitioned, but with hourly buckets it sorts only 8,760 rows per year.
    later_buckets = Window.orderBy(F.desc("_slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    fallbacks = (
        timeline.groupBy("_slot")
        .agg(F.min("_mark").alias("_mark"))
        .select("_slot", F.min("_mark").over(later_buckets).alias("_beyond"))
    )
    bucket_window = Window.partitionBy("_slot").orderBy(F.desc(time_column))
    return (
        timeline.withColumn("_within", F.min("_mark").over(bucket_window))
        .filter("_asked")
        .join(fallbacks, "_slot")
        .select(time_column, F.coalesce("_within", "_beyond").alias(name))
    )


def _time_bucket(time_column: str, bucket_width: timedelta) -> Column:
    micros = F.unix_micros(time_column)
    return micros - F.pmod(micros, F.lit(to_micros(bucket_width)))
