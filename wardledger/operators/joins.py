"""Skew-aware joins and joins for incremental loads."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from wardledger.functions.dates import date_literal, is_in_dates
from wardledger.session import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Any key outside the N most frequent keys accounts for at most 1/N of the rows.
COMMONEST_KEYS = 10_000

# A key is hot if it has at least this fraction of the rows, so there are at most 200 hot keys.
_HOT_KEY_FRACTION = 0.005

# Hash table overhead per row and per field, excluding variable-length data.
_ROW_BYTES, _FIELD_BYTES = 16, 8

# Maximum number of excluded date ranges pushed down to a scan. The rest are filtered after it.
_MAX_PUSHDOWN_RANGES = 16


def skew_aware_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all `rows` of a hot key to one task.

    `other` is broadcast if its measured size is small enough. Otherwise hot keys are salted, and
    their rows in `other` are replicated for every salt value. Both inputs may be read twice. The
    salt is derived from the partition ID and the `spread_by` columns (default: all atomic
    columns), which should vary between the rows of a hot key.

    Adaptive query execution alone is not enough: it can't split a skewed key when one side is
    aggregated by that key, and it only switches to a broadcast join after it has started shuffling
    the large side.
    """
    (size,) = other.agg(_total_bytes(other)).first()
    return _broadcast_or_salted_join(rows, other, size, keys, how, spread_by)


def materialize_and_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Like `skew_aware_join`, but materialize and measure an expensive `other` in one pass."""
    observation = Observation()
    materialized = materialize(
        other.observe(observation, _total_bytes(other).alias("size"))
    )
    return _broadcast_or_salted_join(
        rows, materialized, observation.get["size"], keys, how, spread_by
    )


def _broadcast_or_salted_join(
    rows: DataFrame,
    other: DataFrame,
    size: int,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    if size <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(other), list(keys), how)

    key_types = {key: rows.schema[key].dataType.simpleString() for key in keys}
    key_hash = F.xxhash64(
        *(F.col(key).cast(data_type) for key, data_type in key_types.items())
    )
    (hot_hashes,) = (
        rows.select(key_hash.alias("key")).freqItems(["key"], _HOT_KEY_FRACTION).first()
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_salts = F.when(key_hash.isin(hot_hashes), parallelism).otherwise(1)
    atomic_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    # Unlike a random salt, this hash is deterministic across task retries.
    row_hash = F.hash(F.spark_partition_id(), *(spread_by or atomic_columns))
    salted = rows.withColumn("_salt", F.pmod(row_hash, num_salts))
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _total_bytes(rows: DataFrame) -> Column:
    sizes = (
        _estimate_value_bytes(rows[index], field.dataType)
        for index, field in enumerate(rows.schema)
    )
    return F.coalesce(F.sum(sum(sizes, F.lit(_ROW_BYTES).cast("bigint"))), F.lit(0))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        field_sizes = (
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
        return sum(field_sizes, F.lit(_FIELD_BYTES))
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + _FIELD_BYTES
    if isinstance(kind, AtomicType):
        return F.lit(_FIELD_BYTES)
    return _estimate_value_bytes(F.to_json(value), StringType())


def join_with_key_counts(
    rows: DataFrame, key_counts: DataFrame, key: str, count: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to `key_counts`, which has one small row per `key` with its `count`.

    The counts identify the hot keys, so no measurement is needed. Rows with the `COMMONEST_KEYS`
    most frequent keys use a broadcast join; only the remaining rows are shuffled.
    Both sides are read twice, so they should be materialized.
    """
    top_keys = F.broadcast(key_counts.orderBy(F.desc(count), key).limit(COMMONEST_KEYS))
    long_tail = rows.join(top_keys, key, "left_anti").join(key_counts, key, how)
    return rows.join(top_keys, key).unionByName(long_tail)


def filter_new_dates(rows: DataFrame, target: DataFrame, date_column: str) -> DataFrame:
    """Return the rows whose date is non-null and not yet in `target`.

    The target's dates are collected into a filter, so `rows` is not shuffled and Parquet can skip
    row groups within a contiguous loaded range. There are at most 3.7 million possible dates.
    """
    row_date = F.col(date_column)
    loaded_dates = sorted(
        day for (day,) in target.select(row_date).dropna().distinct().collect()
    )
    groups = groupby(
        enumerate(loaded_dates), lambda item: item[1].toordinal() - item[0]
    )
    ranges = sorted(
        ([day for _, day in group] for _, group in groups), key=len, reverse=True
    )
    is_new = row_date.isNotNull() & ~is_in_dates(
        row_date, (day for days in ranges[_MAX_PUSHDOWN_RANGES:] for day in days)
    )
    for days in ranges[:_MAX_PUSHDOWN_RANGES]:
        is_new &= (row_date < date_literal(days[0])) | (
            row_date > date_literal(days[-1])
        )
    return rows.filter(is_new)


def with_new_keys(
    rows: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Return the rows whose key is not in `target`.

    Without `null_safe` this behaves like SQL's NOT EXISTS with `=`, so a key containing a null is
    always treated as new.
    """
    existing_keys = target.select(*(F.col(key).alias(f"_held_{key}") for key in keys))
    key_pairs = [(F.col(key), F.col(f"_held_{key}")) for key in keys]
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return rows.join(existing_keys, conditions, "left_anti")
