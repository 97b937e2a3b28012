"""Build the state report rows: accredited facility counts per state, and rejected records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.facilities import quality
from wardledger.facilities.records import is_accredited_on, state_code
from wardledger.facilities.states import States
from wardledger.functions.text import lookup, strip
from wardledger.operators.joins import with_new_keys
from wardledger.operators.rules import first_failure_reason

COUNT_COLUMN = "facilities_currently_accredited"


def aggregate_counts_and_rejects(
    records: DataFrame,
    today: date | Column,
    states: States,
    existing_counts: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute both outputs in one aggregation: a row per count and a row per distinct reject.

    If only one output is used, Spark prunes the other's columns and rows. Groups already in
    `existing_counts` are dropped before their ids are shuffled; the size of that broadcast is
    bounded by the number of states and dates. `by` lists additional grouping columns.
    """
    reason = F.col("reject_reason")
    facility_id = F.col("facility_id")
    validated_df = records.select(
        state_code(),
        "snapshot_date",
        first_failure_reason(quality.build_state_rules(states)).alias("reject_reason"),
        strip(facility_id).alias("facility_id"),
        is_accredited_on(today).alias("accredited"),
        *by,
    )
    if existing_counts is not None:
        snapshot_date = F.col("snapshot_date").cast("date")
        null_reason = F.lit(None).cast("string")
        existing_keys = existing_counts.select(
            "state_code", snapshot_date, null_reason.alias("reject_reason")
        )
        validated_df = with_new_keys(
            validated_df, F.broadcast(existing_keys), existing_keys.columns
        )
    # Keep unaccredited records in their group so a state with no accredited facility gets a count of 0.
    accredited_id = F.when(reason.isNull() & F.col("accredited"), F.upper(facility_id))
    rejected_id = F.when(reason.isNotNull(), facility_id).alias("rejected_id")
    return validated_df.groupBy(
        "state_code", "snapshot_date", reason, rejected_id, *by
    ).agg(F.count_distinct(accredited_id).alias(COUNT_COLUMN))


def state_counts(tallied: DataFrame, run_ts: str | Column, states: States) -> DataFrame:
    """Return the number of distinct accredited facilities per state and snapshot."""
    eligible_df = tallied.filter(F.isnull("reject_reason") & F.isnotnull("state_code"))
    return eligible_df.select(
        state_name(states), "state_code", COUNT_COLUMN, *_run_metadata_columns(run_ts)
    )


def state_rejects(
    tallied: DataFrame, run_ts: str | Column, states: States
) -> DataFrame:
    """Return the distinct rejected ids per state, snapshot and reason, preserving id case."""
    return tallied.filter(F.isnotnull("reject_reason")).select(
        state_name(states),
        "state_code",
        F.col("rejected_id").alias("facility_id"),
        "reject_reason",
        *_run_metadata_columns(run_ts),
    )


def state_name(states: States) -> Column:
    """Look up the state name for `state_code`; null for an unknown code."""
    return lookup("state_code", states).alias("state_name")


def _run_metadata_columns(run_ts: str | Column) -> list[Column]:
    return [F.col("snapshot_date").cast("string"), F.lit(run_ts).alias("run_ts")]
