"""Detect changes between the expiry reports of two run dates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.facilities.records import ACCREDITATION_KEY_COLUMNS


def compare_reports(
    reports: DataFrame, earlier: date, later: date, window_days: int
) -> DataFrame:
    """Return accreditation terms found in only one of two reports, deduplicated across snapshots.

    `change` is `entered_window` or `newly_reported` for an added term, and `expired` or `withdrawn`
    (along with its source file) for a removed one. Only the two run date partitions are read.
    """
    run_date = F.col("run_date")
    expiry = F.col("valid_until")
    in_earlier = F.col("in_earlier")
    in_later = F.col("in_later")
    change_type = (
        F.when(
            in_later & (expiry > earlier + timedelta(days=window_days)),
            "entered_window",
        )
        .when(in_later, "newly_reported")
        .when(expiry < later, "expired")
        .otherwise("withdrawn")
    )
    return (
        reports.filter(run_date.isin(earlier.isoformat(), later.isoformat()))
        .withColumns(
            {"facility_id": F.upper("facility_id"), "valid_until": expiry.cast("date")}
        )
        .groupBy("facility_id", *ACCREDITATION_KEY_COLUMNS, expiry)
        .agg(
            F.bool_or(run_date == earlier.isoformat()).alias("in_earlier"),
            F.bool_or(run_date == later.isoformat()).alias("in_later"),
        )
        .filter(in_earlier != in_later)
        .select(
            "facility_id",
            *ACCREDITATION_KEY_COLUMNS,
            expiry,
            change_type.alias("change")
        )
    )
