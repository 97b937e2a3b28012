"""Reports that flatten a record's nested arrays: accreditations, services and labs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.facilities import records as views
from wardledger.functions.arrays import sorted_set
from wardledger.functions.dates import strict_date, within_days
from wardledger.functions.text import blank_to_null, strip


def flatten_accreditations(
    records: DataFrame, today: date, window_days: int
) -> DataFrame:
    """Explode records to one row per accreditation, keeping one row for records that have none."""
    expiry = F.col("valid_until")
    status = (
        F.when(F.col("position").isNull(), "none")
        .when(expiry.isNull(), "unreadable")
        .when(expiry < today, "expired")
        .when(within_days(expiry, today, window_days), "expiring")
        .otherwise("current")
    )
    exploded = records.select(
        "*", F.posexplode_outer("accreditations").alias("index", "element")
    )
    return exploded.select(
        "source_key",
        "line_no",
        "facility_id",
        "snapshot_date",
        "location.city",
        "location.state",
        (F.col("index") + 1).cast("bigint").alias("position"),
        "element.accreditation_body",
        "element.accreditation_id",
        strict_date(F.col("element.valid_until")).alias("valid_until"),
    ).withColumn("status", status)


def aggregate_facility_service_sets(records: DataFrame) -> DataFrame:
    """Collect sorted sets of all services, lab names and certifications each facility reported."""
    array_cols = {
        "services": F.col("services"),
        "lab_names": F.col("labs.lab_name"),
        "certifications": F.flatten(F.array_compact("labs.certifications")),
    }
    # Snapshots are largely redundant, so deduplicate the rows before exploding their arrays.
    distinct_records = (
        views.get_valid_records(records)
        .select("facility_id", "services", "labs")
        .distinct()
    )
    exploded = (
        distinct_records.withColumns(array_cols)
        .unpivot("facility_id", list(array_cols), "kind", "values")
        .withColumn("value", F.explode_outer("values"))
        .withColumn("value", blank_to_null("value"))
    )
    set_aggs = (
        F.collect_set(F.when(F.col("kind") == kind, F.col("value")))
        for kind in array_cols
    )
    return (
        exploded.groupBy("facility_id")
        .agg(*map(F.sort_array, set_aggs))
        .toDF("facility_id", *array_cols)
    )


def compute_lab_certification_coverage(records: DataFrame, today: date) -> DataFrame:
    """Count the labs in each facility's latest record by state, lab name and certification.

    Uncertified labs are counted under a null certification.
    """
    is_accredited = views.is_accredited_on(today).alias("accredited")
    group_cols = ["state_code", "lab_name", "certification"]
    return (
        views.get_latest_records(records, views.state_code(), is_accredited, "labs")
        .withColumn("lab", F.explode("labs"))
        .filter(F.col("lab").isNotNull())
        .withColumn("lab_name", strip("lab.lab_name"))
        .withColumn("certification", F.explode_outer(sorted_set("lab.certifications")))
        .groupBy(*group_cols, "facility_id", "accredited")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("labs"),
            F.count("*").alias("facilities"),
            F.count_if(~F.col("accredited")).alias("unaccredited_facilities"),
        )
    )
