"""Monitoring tables updated incrementally from a stream of facility records.

Each job is a single streaming aggregation, so duplicates and hot keys are combined before the
shuffle. No job uses a watermark, because late records must still correct earlier results. See
docs/operations.md for state store sizing.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger.facilities import quality
from wardledger.facilities import records as views
from wardledger.facilities.states import States
from wardledger.functions.dates import days_between, within_days
from wardledger.operators.rules import first_failure_reason
from wardledger.plans.state_rows import COUNT_COLUMN, state_name
from wardledger.sinks.batch_tables import AppendTable, UpsertTable
from wardledger.streaming.runner import deduplicate_stream, write_updates

_REASON_BY_COUNT_COLUMN = {
    "bad_ids": quality.BAD_ID,
    "bad_names": quality.BAD_NAME,
    "bad_employee_counts": quality.BAD_EMPLOYEE_COUNT,
}


def state_counts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table of `refresh_state_counts`."""
    schema = f"state_name string, state_code string, {COUNT_COLUMN} bigint, snapshot_date string"
    return UpsertTable(spark, path, schema, ["state_code", "snapshot_date"])


def refresh_state_counts(
    records: DataFrame,
    path: str,
    today: date,
    states: States,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the exact count of accredited facilities per state and snapshot.

    Each micro-batch increments the stored counts by the number of newly seen facilities.
    """
    table = state_counts_table(records.sparkSession, path)

    def merge_counts(batch_df: DataFrame) -> DataFrame:
        increments = batch_df.select(
            "state_code",
            F.col("snapshot_date").cast("string"),
            F.col("facility_id").isNotNull().cast("bigint").alias(COUNT_COLUMN),
            F.lit(True).alias("changed"),
        )
        return (
            increments.unionByName(table.read(), allowMissingColumns=True)
            .groupBy(*table.keys)
            .agg(
                F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
                F.bool_or("changed").alias("changed"),
            )
            .filter("changed")
            .withColumn("state_name", state_name(states))
        )

    # Keep unaccredited records with a null facility ID so their states still get a count of 0.
    accredited_id = F.when(views.is_accredited_on(today), F.col("facility_id")).alias(
        "facility_id"
    )
    eligible = views.get_eligible_records(records, states).select(
        *table.keys, accredited_id
    )
    return write_updates(deduplicate_stream(eligible), table, interval, merge_counts)


def expiry_alerts_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table of `emit_expiry_alerts`."""
    schema = (
        "facility_id string, accreditation_body string, accreditation_id string,"
        " valid_until date, days_until_expiry bigint"
    )
    return AppendTable(spark, path, schema)


def emit_expiry_alerts(
    records: DataFrame,
    path: str,
    today: date,
    window_days: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per accreditation term expiring within the window, when first seen."""
    expiring = (
        views.explode_accreditations(records)
        .filter(within_days(F.col("valid_until"), today, window_days))
        .drop("snapshot_date")
    )
    days_left = days_between(F.lit(today), "valid_until")
    alerts = deduplicate_stream(expiring).withColumn("days_until_expiry", days_left)
    return write_updates(
        alerts, expiry_alerts_table(records.sparkSession, path), interval
    )


def track_status_changes(
    records: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Track the dates on which each facility gained or lost accreditation.

    The streaming state holds each facility's snapshot dates and accredited dates, so its size is
    bounded by the number of calendar days. Each micro-batch replaces all status changes for the
    facilities it updates.
    """
    snapshot_date = F.col("snapshot_date")
    timelines = (
        views.get_valid_records(records)
        .withColumn(
            "good_day", F.when(views.is_accredited_on(snapshot_date), snapshot_date)
        )
        .groupBy("facility_id")
        .agg(
            F.sort_array(F.collect_set(snapshot_date)).alias("days"),
            F.collect_set("good_day").alias("good"),
        )
    )

    def detect_transition(current: Column, index: Column) -> Column:
        previous = F.get("days", index - 1)
        was_accredited = F.array_contains("good", previous)
        is_accredited = F.array_contains("good", current)
        change = F.struct(
            current.alias("snapshot_date"),
            previous.alias("previous_date"),
            F.when(is_accredited, "gained").otherwise("lost").alias("transition"),
        )
        return F.when(was_accredited != is_accredited, change)

    # Emit a null row for a facility with no changes, so the upsert clears any stale ones.
    changes = F.inline_outer(F.array_compact(F.transform("days", detect_transition)))
    table = _status_table(records.sparkSession, path)
    return write_updates(timelines.select("facility_id", changes), table, interval)


def read_status_changes(spark: SparkSession, path: str) -> DataFrame:
    """Return the status changes as of the latest micro-batch of `track_status_changes`."""
    return _status_table(spark, path).read().filter(F.col("transition").isNotNull())


def reject_windows_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table of `count_rejects_by_hour`."""
    schema = (
        "window_start timestamp, window_end timestamp, records bigint, bad_ids bigint,"
        " bad_names bigint, bad_employee_counts bigint, reject_rate double"
    )
    return UpsertTable(spark, path, schema, ["window_start"])


def count_rejects_by_hour(
    records: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of records, and of rejects by first failing rule, per UTC landing hour."""
    reason = F.col("reason")
    hourly_counts = (
        records.withColumn("reason", first_failure_reason(quality.build_basic_rules()))
        .groupBy(F.window("landed_at", "1 hour"))
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(reason == value).alias(name)
                for name, value in _REASON_BY_COUNT_COLUMN.items()
            ),
            (F.count(reason) / F.count("*")).alias("reject_rate"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    return write_updates(
        hourly_counts, reject_windows_table(records.sparkSession, path), interval
    )


def _status_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = (
        "facility_id string, snapshot_date date, previous_date date, transition string"
    )
    return UpsertTable(spark, path, schema, ["facility_id"])
