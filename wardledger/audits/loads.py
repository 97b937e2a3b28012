"""Load audits: pending snapshots, row count reconciliation, duplicates and stale counts."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.facilities import quality
from wardledger.facilities.records import (
    get_eligible_records,
    facility_id,
    is_accredited_on,
    filter_valid,
)
from wardledger.facilities.states import States
from wardledger.functions.arrays import length_or_null
from wardledger.functions.file_keys import is_trigger_file
from wardledger.functions.text import blank_to_null, strip, upper_key
from wardledger.operators.joins import materialize_and_join
from wardledger.operators.rules import Rule, all_pass, validation_status
from wardledger.operators.timelines import find_next_timestamps
from wardledger.plans.curation import VALUE_COLUMNS, compute_metrics, trimmed
from wardledger.plans.expiry_rules import NO_ACCREDITATIONS
from wardledger.session import in_parallel, materialize


def find_pending_snapshots(records: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return the snapshots, with counts, that each curation table lacks after a load at `loaded_at`.

    A snapshot with no invalid records is never written to the rejects table, so it stays pending
    for that table.
    """
    is_valid = all_pass(quality.build_basic_rules())
    landed_before_load = F.col("landed_at") < loaded_at
    snapshot_stats = (
        records.filter(quality.has_snapshot_date())
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("source_key").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.bool_or(landed_before_load & is_valid).alias("metrics"),
            F.bool_or(landed_before_load & ~is_valid).alias("rejects"),
        )
    )
    summary_columns = ["snapshot_date", "records", "files", "first_landed_at"]
    status_by_target = snapshot_stats.unpivot(
        summary_columns, ["metrics", "rejects"], "target", "loaded"
    )
    return status_by_target.filter(~F.col("loaded")).select("target", *summary_columns)


def reconcile_load(records: DataFrame) -> DataFrame:
    """Count the curated, duplicate, rejected and silently dropped rows per snapshot in a full load."""
    outcome = F.col("outcome")
    curated_count = F.count_distinct(
        F.when(outcome == "accepted", strip("facility_id"))
    )
    return (
        records.withColumn("outcome", validation_status(_build_full_load_rules()))
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("input_rows"),
            curated_count.alias("curated_rows"),
            (F.count_if(outcome == "accepted") - curated_count).alias("duplicate_rows"),
            F.count_if(outcome == "rejected").alias("rejected_rows"),
            F.count_if(outcome == "dropped").alias("dropped_rows"),
        )
    )


def compare_rule_sets(records: DataFrame, states: States) -> DataFrame:
    """Count records per snapshot by curation, expiry sweep and state report validation status."""
    accreditations_rule = Rule(NO_ACCREDITATIONS, quality.has_accreditations())
    return records.groupBy(
        "snapshot_date",
        validation_status(_build_full_load_rules()).alias("curation_verdict"),
        validation_status([*quality.build_basic_rules(), accreditations_rule]).alias(
            "sweep_verdict"
        ),
        validation_status(quality.build_state_rules(states)).alias("state_verdict"),
    ).agg(F.count("*").alias("records"))


def deduplicate_facility_records(records: DataFrame) -> DataFrame:
    """Deduplicate normalized records, adding an occurrence count and the first source file and line."""
    flattened = records.select("*", "location.state").drop("location")
    normalized = flattened.withColumns(
        {
            "facility_id": facility_id(),
            "facility_name": blank_to_null("facility_name"),
            "state_code": upper_key("state"),
        }
    )
    dedup_columns = [
        "facility_id",
        "facility_name",
        "employee_count",
        "state_code",
        "snapshot_date",
    ]
    return (
        normalized.groupBy(*dedup_columns, "accreditations")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("source_key", "line_no")).alias("origin"),
        )
        .withColumn("accreditation_count", length_or_null("accreditations"))
        .select(*dedup_columns, "accreditation_count", "copies", "origin.*")
    )


def conflicting_duplicates(records: DataFrame) -> DataFrame:
    """Find ids whose valid records conflict within a snapshot, forcing curation to pick one.

    Three distinct aggregations make Spark expand every row into four, so records with a unique
    id and date are filtered out first.
    """
    key_columns = ["snapshot_date", "facility_id"]
    metrics = trimmed(compute_metrics(filter_valid(records), "source_key"))
    duplicate_keys = metrics.groupBy(*key_columns).count().filter(F.col("count") > 1)
    # Hashing keeps the duplicate keys small and forces a separate shuffle, which Spark needs to
    # split a skewed id. Unique records kept by a hash collision are removed by the final filter.
    key_hash = F.xxhash64(*key_columns)
    duplicate_hashes = duplicate_keys.select(key_hash.alias("wanted")).hint(
        "shuffle_hash"
    )
    return (
        metrics.join(duplicate_hashes, key_hash == F.col("wanted"), "left_semi")
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("variants"),
            F.count_distinct("facility_name").alias("names"),
            F.count_distinct("source_key").alias("files"),
            F.min("employee_count").alias("min_employee_count"),
            F.max("employee_count").alias("max_employee_count"),
        )
        .filter(F.col("variants") > 1)
    )


def find_multi_state_facilities(
    records: DataFrame, states: States, as_of_date: date
) -> DataFrame:
    """Find facilities that appear in multiple states within a snapshot.

    `counted_in` is the number of those states that count the facility as accredited.
    """
    state_code = F.col("state_code")
    return (
        get_eligible_records(records, states)
        .groupBy("facility_id", "snapshot_date")
        .agg(
            F.collect_set(state_code).alias("seen"),
            F.collect_set(F.when(is_accredited_on(as_of_date), state_code)).alias(
                "counted"
            ),
        )
        .filter(F.array_size("seen") > 1)
        .select(
            "facility_id",
            "snapshot_date",
            F.array_size("seen").cast("bigint").alias("state_count"),
            F.array_join(F.sort_array("seen"), ",").alias("state_codes"),
            F.array_size("counted").cast("bigint").alias("counted_in"),
        )
    )


def compute_stale_count_drift(
    records: DataFrame, states: States, as_of_date: date
) -> DataFrame:
    """Compare the first count written for each state and snapshot with the count over all records.

    A run starts whenever a trigger file lands, and later runs never update a written count.
    `frozen_count` is null for groups that no run has processed yet.
    """
    group_columns = ["state_code", "snapshot_date"]
    landed_at = F.col("landed_at")
    increments = (
        get_eligible_records(records, states)
        .withColumn(
            "facility_id", F.when(is_accredited_on(as_of_date), F.col("facility_id"))
        )
        .groupBy(*group_columns, "facility_id")
        .agg(F.min(landed_at).alias("landed_at"))
        .groupBy(*group_columns, landed_at)
        .agg(F.count("facility_id").alias("gained"))
    )
    trigger_times = (
        records.filter(is_trigger_file(F.col("source_key")))
        .select(landed_at)
        .distinct()
    )
    increments, trigger_times = in_parallel(
        records.sparkSession,
        lambda: materialize(increments),
        lambda: materialize(trigger_times),
    )
    # Use a struct as the join key so that null snapshot dates still match.
    increments = increments.select(
        F.struct(*group_columns).alias("group"), landed_at, "gained"
    )
    first_arrivals = increments.groupBy("group").agg(
        F.min(landed_at).alias("opened_at")
    )
    next_triggers = find_next_timestamps(
        first_arrivals.select("opened_at"), trigger_times, "frozen_at"
    )
    group_cutoffs = first_arrivals.join(next_triggers, "opened_at")
    landed_by_cutoff = (landed_at <= F.col("frozen_at")).cast("bigint")
    return (
        materialize_and_join(increments, group_cutoffs, ["group"])
        .groupBy("group", "frozen_at")
        .agg(
            F.sum(landed_by_cutoff * F.col("gained")).alias("frozen_count"),
            F.sum("gained").alias("final_count"),
        )
        .select("group.*", "frozen_at", "frozen_count", "final_count")
        .withColumn("missed", F.col("final_count") - F.col("frozen_count"))
    )


def _build_full_load_rules() -> list[Rule]:
    """Build the curation rules for a full load, which drop records with a null id or date."""
    snapshot_date_rule = Rule(
        "no_snapshot_date", F.when(quality.has_snapshot_date(), True)
    )
    return [*quality.build_basic_rules(reject_null_id=False), snapshot_date_rule]
