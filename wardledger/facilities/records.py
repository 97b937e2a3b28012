"""Views of the typed records, shared across jobs.

A *facility* is a trimmed, upper-cased `facility_id`. A record is *valid* if it passes the basic
rules and has a snapshot date, and *eligible* for the state counts if it passes the state rules.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.facilities import quality
from wardledger.facilities.states import States
from wardledger.functions.arrays import sorted_set
from wardledger.functions.dates import strict_date
from wardledger.functions.text import strip, upper_key
from wardledger.operators.dedup import last_per_key
from wardledger.operators.rules import keep_valid

# Sort order for choosing the latest record. Records that tie on all columns are duplicates.
RECENCY_COLUMNS = ("snapshot_date", "landed_at", "source_key", "line_no")
ACCREDITATION_KEY_COLUMNS = ("accreditation_body", "accreditation_id")


def facility_id() -> Column:
    """Return the trimmed, upper-cased facility ID."""
    return upper_key("facility_id").alias("facility_id")


def facility_name() -> Column:
    """Return the trimmed facility name."""
    return strip("facility_name").alias("facility_name")


def state_code() -> Column:
    """Return the trimmed, upper-cased state code without validating it."""
    return upper_key("location.state").alias("state_code")


def service_set() -> Column:
    """Return the record's distinct services, trimmed and lower-cased."""
    return sorted_set("services", lambda service: F.lower(strip(service)))


def expiry_dates() -> Column:
    """Parse the last valid date of each accreditation; null where unparseable."""
    return F.transform("accreditations.valid_until", strict_date)


def accredited_until() -> Column:
    """Return the latest expiry date among the record's accreditations."""
    return F.array_max(expiry_dates()).alias("accredited_until")


def is_accredited_on(as_of_date: Column | date) -> Column:
    """Check whether any accreditation is valid until `as_of_date` or later. Never null."""
    is_accredited = F.exists(
        "accreditations.valid_until", lambda text: strict_date(text) >= as_of_date
    )
    return F.coalesce(is_accredited, F.lit(False))


def filter_landed_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the records or files that landed before `cutoff`."""
    return df.filter(F.col("landed_at") < cutoff)


def split_by_landing_time(
    df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split records or files into those landed before `cutoff` and those landed at or after it."""
    return filter_landed_before(df, cutoff), df.filter(F.col("landed_at") >= cutoff)


def filter_valid(records: DataFrame) -> DataFrame:
    """Return the valid records without normalizing them."""
    return keep_valid(records, quality.build_basic_rules()).filter(
        quality.has_snapshot_date()
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records with a normalized `facility_id`."""
    return filter_valid(records).withColumn("facility_id", facility_id())


def get_attributable_records(records: DataFrame) -> DataFrame:
    """Return the records, valid or not, that have a facility ID and a snapshot date."""
    attributable = records.filter(
        quality.has_facility_id() & quality.has_snapshot_date()
    )
    return attributable.withColumn("facility_id", facility_id())


def get_eligible_records(records: DataFrame, states: States) -> DataFrame:
    """Return the eligible records with a normalized `facility_id` and `state_code`."""
    return keep_valid(records, quality.build_state_rules(states)).withColumns(
        {"facility_id": facility_id(), "state_code": state_code()}
    )


def get_latest_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` from the latest valid record for each facility."""
    latest = last_per_key(get_valid_records(records), ["facility_id"], RECENCY_COLUMNS)
    return latest.select("facility_id", *columns)


def get_latest_daily_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` from the latest valid record for each facility and snapshot date."""
    # Most records are already unique per facility and day, so prune columns before the shuffle.
    candidates = filter_valid(records).select(facility_id(), *RECENCY_COLUMNS, *columns)
    latest = last_per_key(
        candidates, ["facility_id", "snapshot_date"], RECENCY_COLUMNS[1:]
    )
    return latest.drop(*RECENCY_COLUMNS[1:])


def explode_accreditations(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode valid records into one row per accreditation, with trimmed keys and a parsed date."""
    exploded = get_valid_records(records).withColumn(
        "element", F.explode("accreditations")
    )
    return exploded.select(
        "facility_id",
        *(strip(f"element.{name}").alias(name) for name in ACCREDITATION_KEY_COLUMNS),
        strict_date(F.col("element.valid_until")).alias("valid_until"),
        "snapshot_date",
        *columns,
    )


def has_accreditation_key() -> Column:
    """Check that a row from `explode_accreditations` has both a body and an ID."""
    return (F.col("accreditation_body") != "") & (F.col("accreditation_id") != "")
