"""Reports on upcoming accreditation expiries, based on each facility's latest valid record."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.facilities import records as views
from wardledger.facilities.schema import RECORD_FIELDS
from wardledger.facilities.states import States, build_state_day_spine
from wardledger.functions.arrays import length_or_zero
from wardledger.functions.dates import days_between, strict_date, within_days
from wardledger.functions.text import strip, upper_key
from wardledger.operators.dedup import last_per_key, top_per_key


def get_expiring_facility_records(
    records: DataFrame, today: date, months: int
) -> DataFrame:
    """Return the latest records, nested and unchanged, with an expiry within `months` months."""
    latest = last_per_key(
        views.filter_valid(records), [upper_key("facility_id")], views.RECENCY_COLUMNS
    )
    return latest.select(*RECORD_FIELDS).filter(
        F.array_size(_expiry_dates_within(today, months)) > 0
    )


def summarize_expiring(
    expiring_records: DataFrame, today: date, months: int
) -> DataFrame:
    """Summarize upcoming expiries for each row from `get_expiring_facility_records`.

    `loses_all` is true if none of the facility's accreditations extends beyond the window.
    """
    return expiring_records.withColumn(
        "ending", _expiry_dates_within(today, months)
    ).select(
        views.facility_id(),
        views.facility_name(),
        views.state_code(),
        "snapshot_date",
        length_or_zero("ending").alias("expiring_count"),
        F.array_min("ending").alias("next_expiry"),
        (views.accredited_until() == F.array_max("ending")).alias("loses_all"),
    )


def build_expiry_calendar(records: DataFrame, today: date) -> DataFrame:
    """Roll up upcoming expiries by month, state and accrediting body, with subtotals.

    `level` is the number of columns a row is grouped by. The grand total (level 0) is always
    present, even if nothing expires.
    """
    group_cols = ["expiry_month", "state_code", "accreditation_body"]
    count_cols = ["accreditations", "facilities"]
    rolled_up = (
        views.get_latest_records(records, views.state_code(), "accreditations")
        .select("facility_id", "state_code", F.inline("accreditations"))
        .withColumn("expiry", strict_date(F.col("valid_until")))
        .filter(F.col("expiry") >= today)
        .withColumn("expiry_month", F.trunc("expiry", "month"))
        .withColumn("accreditation_body", strip("accreditation_body"))
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id()))
            .cast("bigint")
            .alias("level"),
            F.count("*").alias("accreditations"),
            F.count_distinct("facility_id").alias("facilities"),
        )
    )
    placeholder_total = records.sparkSession.range(1, numPartitions=1).toDF("level")
    return (
        rolled_up.unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("level", *group_cols)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )


def project_accreditation_runoff(
    records: DataFrame, states: States, today: date, days: int
) -> DataFrame:
    """Project the daily number of accredited facilities per state, assuming no renewals."""
    # Clamp expiries beyond the horizon to the day after it.
    expiry_offset = F.least(
        days_between(F.lit(today), "accredited_until"), F.lit(days + 1)
    )
    daily_expiries = (
        _get_facilities_in_states(records, states)
        .filter(F.col("accredited_until") >= today)
        .select("state_code", expiry_offset.alias("day"), "facility_id")
        .unionByName(
            build_state_day_spine(records.sparkSession, states, days + 1),
            allowMissingColumns=True,
        )
        .groupBy("state_code", F.col("day").alias("days_ahead"))
        .agg(F.count("facility_id").alias("ending"))
    )
    state_window = Window.partitionBy("state_code")
    still_accredited = F.sum("ending").over(state_window.orderBy(F.desc("days_ahead")))
    return daily_expiries.select(
        "state_code",
        "days_ahead",
        F.date_add(F.lit(today), F.col("days_ahead").cast("int")).alias("on_date"),
        still_accredited.alias("still_accredited"),
        "ending",
        F.try_divide(still_accredited, F.sum("ending").over(state_window)).alias(
            "remaining_share"
        ),
    ).filter(F.col("days_ahead") <= days)


def rank_most_urgent_per_state(
    records: DataFrame, states: States, today: date, days: int, limit: int = 10
) -> DataFrame:
    """Rank each state's facilities by earliest final expiry, then by highest employee count."""
    facilities = _get_facilities_in_states(
        records, states, views.facility_name(), "employee_count"
    )
    candidates = facilities.filter(within_days(F.col("accredited_until"), today, days))
    sort_cols = ["accredited_until", F.desc("employee_count"), "facility_id"]
    return top_per_key(candidates, ["state_code"], sort_cols, limit).select(
        "state_code",
        "position",
        "facility_id",
        "facility_name",
        "employee_count",
        "accredited_until",
        days_between(F.lit(today), "accredited_until").alias("days_left"),
    )


def assess_service_coverage_risk(
    records: DataFrame, states: States, today: date, days: int
) -> DataFrame:
    """Count providers per city and service.

    A service is at risk if it has accredited providers and all of them lapse within `days` days.
    """
    accredited_until = F.col("accredited_until")
    return (
        _get_facilities_in_states(records, states, "location.city", "services")
        .withColumn("city", upper_key("city"))
        .filter(F.col("city") != "")
        .withColumn("service", F.explode(views.service_set()))
        .groupBy("state_code", "city", "service")
        .agg(
            F.count("*").alias("providers"),
            F.count_if(accredited_until >= today).alias("accredited_now"),
            F.count_if(accredited_until > today + timedelta(days=days)).alias(
                "accredited_later"
            ),
        )
        .withColumn(
            "at_risk", (F.col("accredited_now") > 0) & (F.col("accredited_later") == 0)
        )
    )


def _get_facilities_in_states(
    records: DataFrame, states: States, *extra_cols: Column | str
) -> DataFrame:
    """Return the facilities currently in `states`, with `accredited_until` and `extra_cols`."""
    latest = views.get_latest_records(
        records, views.state_code(), views.accredited_until(), *extra_cols
    )
    return latest.filter(F.col("state_code").isin(list(states)))


def _expiry_dates_within(today: date, months: int) -> Column:
    horizon = F.add_months(F.lit(today), months)
    return F.filter(views.expiry_dates(), lambda expiry: expiry.between(today, horizon))
