"""Facility change history and time-series reports.

Records are first reduced to one row per facility and day using partial aggregation. Downstream
window partitions are therefore bounded by the number of dates, however many records an ID has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardledger.facilities import records as views
from wardledger.facilities.states import States, build_state_day_spine
from wardledger.functions.dates import days_between


def build_facility_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each facility's name, state, employee count and expiry date.

    `valid_to` is exclusive, and null for the current version.
    """
    tracked_cols = ["facility_name", "state_code", "employee_count", "accredited_until"]
    cleaned_cols = views.facility_name(), views.state_code(), views.accredited_until()
    daily_records = views.get_latest_daily_records(
        records, "employee_count", *cleaned_cols
    )
    facility_window = _snapshot_window("facility_id")
    full_window = facility_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = (
        daily_records.withColumn("values", F.struct(*tracked_cols))
        .withColumns(
            {
                "unchanged": F.col("values").eqNullSafe(
                    F.lag("values").over(facility_window)
                ),
                "report_no": F.row_number().over(facility_window),
                "end_no": F.count("*").over(full_window) + 1,
            }
        )
        .filter(~F.col("unchanged"))
    )
    next_version_start = F.coalesce(F.lead("report_no").over(facility_window), "end_no")
    return version_starts.select(
        "facility_id",
        F.row_number().over(facility_window).cast("bigint").alias("version"),
        *tracked_cols,
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(facility_window).alias("valid_to"),
        (next_version_start - F.col("report_no")).alias("reports"),
    )


def find_accreditation_renewals(records: DataFrame) -> DataFrame:
    """Find snapshots where an accreditation's expiry date exceeds its previous maximum.

    `days_late` is negative if the renewal was reported before the previous expiry date.
    """
    key_cols = ["facility_id", *views.ACCREDITATION_KEY_COLUMNS]
    daily_expiries = (
        views.explode_accreditations(records)
        .filter(views.has_accreditation_key())
        .groupBy(*key_cols, "snapshot_date")
        .agg(F.max("valid_until").alias("valid_until"))
    )
    previous_expiry = F.col("previous_valid_until")
    return (
        daily_expiries.withColumn(
            "previous_valid_until",
            F.max("valid_until").over(_preceding_snapshots_window(*key_cols)),
        )
        .filter(F.col("valid_until") > previous_expiry)
        .select(
            *key_cols,
            "snapshot_date",
            previous_expiry,
            "valid_until",
            days_between(previous_expiry, "valid_until").alias("extension_days"),
            days_between(previous_expiry, "snapshot_date").alias("days_late"),
        )
    )


def find_accreditation_lapses(records: DataFrame) -> DataFrame:
    """Find runs of consecutive reports in which a facility had no active accreditation."""
    day = F.col("snapshot_date")
    is_accredited = F.col("accredited")
    daily_status = (
        views.get_valid_records(records)
        .withColumn("accredited", views.is_accredited_on(day))
        .groupBy("facility_id", day)
        .agg(F.bool_or(is_accredited).alias("accredited"))
        .withColumns(
            {
                "good_day": F.when(is_accredited, day),
                "lapsed_day": F.when(~is_accredited, day),
            }
        )
    )
    # Gaps and islands: a lapse and the report that ends it share the same previous accredited date.
    last_accredited_on = F.max("good_day").over(
        _preceding_snapshots_window("facility_id")
    )
    return (
        daily_status.withColumn("last_accredited_on", last_accredited_on)
        .groupBy("facility_id", "last_accredited_on")
        .agg(
            F.min("lapsed_day").alias("first_date"),
            F.max("lapsed_day").alias("last_date"),
            F.count("lapsed_day").alias("reports"),
            F.max("good_day").alias("restored_on"),
        )
        .filter(F.col("reports") > 0)
        .select(
            "facility_id",
            "first_date",
            "last_date",
            "reports",
            "last_accredited_on",
            "restored_on",
        )
    )


def find_reporting_gaps(
    records: DataFrame, today: date, max_gap_days: int = 14
) -> DataFrame:
    """Find gaps over `max_gap_days` between a facility's valid records, or since its latest one.

    `missed_snapshots` counts the dates within the gap on which any other facility reported.
    """
    report_dates = (
        views.get_valid_records(records)
        .filter(F.col("snapshot_date") <= today)
        .select("facility_id", "snapshot_date")
    )
    # Collect all snapshot dates plus today into a sorted array, bounded at one element per day.
    all_dates = F.array_union(F.collect_set("snapshot_date"), F.array(F.lit(today)))
    calendar = report_dates.agg(F.sort_array(all_dates)).scalar()
    gap_end = F.coalesce("next_seen", F.lit(today))
    num_missed = (
        F.array_position(calendar, gap_end)
        - F.array_position(calendar, F.col("last_seen"))
        - 1
    )
    return (
        report_dates.distinct()
        .withColumn(
            "next_seen", F.lead("snapshot_date").over(_snapshot_window("facility_id"))
        )
        .withColumnRenamed("snapshot_date", "last_seen")
        .withColumn("gap_days", days_between("last_seen", gap_end))
        .filter(F.col("gap_days") > max_gap_days)
        .withColumn("missed_snapshots", num_missed)
    )


def backfill_state_counts(
    records: DataFrame, states: States, start_date: date, end_date: date
) -> DataFrame:
    """Count known and accredited facilities per state and day, forward-filling between reports.

    Each report emits a +1 delta on the day it takes effect and a -1 on the day it stops applying,
    so the cost scales with the number of reports rather than facilities times days.
    """
    num_days = (end_date - start_date).days + 1

    def to_day_offset(day: Column | str) -> Column:
        return F.greatest(days_between(F.lit(start_date), day), F.lit(0))

    daily_records = views.get_latest_daily_records(
        records.filter(F.col("snapshot_date") <= end_date),
        views.state_code(),
        views.accredited_until(),
    )
    start, end = F.col("start"), F.col("end")
    intervals = (
        daily_records.withColumn("start", to_day_offset("snapshot_date"))
        .withColumn(
            "end", F.lead(start, default=num_days).over(_snapshot_window("facility_id"))
        )
        .filter(F.col("state_code").isin(list(states)))
    )
    lapse_day = F.least(
        F.greatest(to_day_offset(F.date_add("accredited_until", 1)), start), end
    )

    def make_delta(day: Column, known: int, accredited: int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(known).alias("known"),
            F.lit(accredited).alias("accredited"),
        )

    deltas = F.array(
        make_delta(start, 1, 1), make_delta(lapse_day, 0, -1), make_delta(end, -1, 0)
    )
    daily_deltas = (
        intervals.select("state_code", F.inline(deltas))
        .filter(F.col("day") < num_days)
        .unionByName(
            build_state_day_spine(records.sparkSession, states, num_days),
            allowMissingColumns=True,
        )
        .groupBy("state_code", "day")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("known", "accredited"))
        )
    )
    cumulative_window = Window.partitionBy("state_code").orderBy("day")
    return daily_deltas.select(
        "state_code",
        F.date_add(F.lit(start_date), F.col("day").cast("int")).alias("report_date"),
        F.sum("known").over(cumulative_window).alias("known_facilities"),
        F.sum("accredited").over(cumulative_window).alias("accredited_facilities"),
        F.when(F.col("day") > 0, F.col("accredited")).alias("net_change"),
    )


def _snapshot_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("snapshot_date")


def _preceding_snapshots_window(*keys: str) -> WindowSpec:
    return _snapshot_window(*keys).rowsBetween(Window.unboundedPreceding, -1)
