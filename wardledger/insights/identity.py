"""Facility entity resolution by ID format, shared accreditations, address or name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.facilities import records as views
from wardledger.facilities.quality import ID_DIGITS, ID_PREFIX
from wardledger.functions.text import format_padded_label, strip, upper_key
from wardledger.operators.components import connected_components
from wardledger.operators.joins import materialize_and_join
from wardledger.operators.similarity import find_similar_texts
from wardledger.session import materialize

_MAX_DAYS_IN_MONTH = 31


def canonicalize_facility_ids(records: DataFrame) -> DataFrame:
    """Map each raw ID to its canonical form (` fac-42` to `FAC00042`), or null if unparseable."""
    digits = F.regexp_extract(strip("raw_id"), rf"\A(?i){ID_PREFIX}[-_ ]?0*(\d+)\z", 1)
    canonical_id = F.when(
        digits != "", format_padded_label(ID_PREFIX, digits, ID_DIGITS)
    )
    id_mapping = materialize(
        records.filter(F.col("facility_id").isNotNull())
        .groupBy(F.col("facility_id").alias("raw_id"))
        .agg(F.count("*").alias("records"))
        .withColumn("canonical_id", canonical_id)
    )
    variant_counts = id_mapping.groupBy("canonical_id").agg(
        F.count("*").alias("spellings")
    )
    return materialize_and_join(
        id_mapping, variant_counts, ["canonical_id"], "left"
    ).select("raw_id", "canonical_id", "records", "spellings")


def find_shared_accreditation_ids(records: DataFrame) -> DataFrame:
    """Find accreditations claimed by multiple facilities and count the days the claims overlap.

    Snapshots are largely redundant, so each facility's claim is aggregated to one row per month
    with a bitmask of days. Overlapping days are counted only for shared accreditations.
    """
    key_cols = views.ACCREDITATION_KEY_COLUMNS
    monthly_claims = materialize(
        views.explode_accreditations(records)
        .filter(views.has_accreditation_key())
        .groupBy(
            *key_cols, "facility_id", F.trunc("snapshot_date", "month").alias("month")
        )
        .agg(
            F.bit_or(F.expr("shiftleft(1, dayofmonth(snapshot_date) - 1)")).alias(
                "days"
            ),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )
    date_range_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    shared_ids = (
        monthly_claims.groupBy(*key_cols, "facility_id")
        .agg(*date_range_aggs)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("facilities"),
            F.min("facility_id").alias("lowest_facility_id"),
            F.max("facility_id").alias("highest_facility_id"),
            *date_range_aggs,
        )
        .filter(F.col("facilities") > 1)
    )
    daily_counts = F.array(
        *(F.sum(F.getbit("days", F.lit(day))) for day in range(_MAX_DAYS_IN_MONTH))
    )
    return (
        materialize_and_join(
            monthly_claims.select(*key_cols, "month", "days"), shared_ids, key_cols
        )
        .groupBy(*shared_ids.columns, "month")
        .agg(
            F.size(F.filter(daily_counts, lambda count: count > 1)).alias(
                "overlap_days"
            )
        )
        .groupBy(*shared_ids.columns)
        .agg(F.sum("overlap_days").alias("overlap_days"))
    )


def cluster_facility_ids(records: DataFrame) -> DataFrame:
    """Cluster facility IDs into connected components by shared address or accreditation.

    Facilities that share a match key are linked to the group's minimum ID rather than pairwise, so
    the edge count is bounded by the match key rows. The cluster ID is its minimum facility ID.
    """

    def make_match_key(kind: str, first: Column, second: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), first.alias("first"), second.alias("second")
        )

    # Snapshots are largely redundant, so deduplicate the records before exploding them.
    accreditation_cols = (
        f"accreditations.{name}" for name in views.ACCREDITATION_KEY_COLUMNS
    )
    distinct_records = (
        views.get_valid_records(records)
        .select("facility_id", "location.address", "location.zip", *accreditation_cols)
        .distinct()
    )
    address_key = make_match_key("address", upper_key("address"), strip("zip"))
    accreditation_keys = F.zip_with(
        *views.ACCREDITATION_KEY_COLUMNS,
        lambda body, number: make_match_key("papers", strip(body), strip(number)),
    )
    all_keys = F.array_append(F.coalesce(accreditation_keys, F.array()), address_key)
    match_keys = materialize(distinct_records.select("facility_id", F.inline(all_keys)))
    key_cols = ["kind", "first", "second"]
    valid_keys = match_keys.filter((F.col("first") != "") & (F.col("second") != ""))
    hubs = (
        valid_keys.groupBy(*key_cols)
        .agg(F.min("facility_id").alias("hub"), F.max("facility_id").alias("last"))
        .filter(F.col("hub") != F.col("last"))
    )
    edges = materialize_and_join(valid_keys, hubs, key_cols).select(
        "facility_id", "hub"
    )
    components = connected_components(edges)
    return (
        match_keys.select("facility_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "facility_id"), "facility_id", "left"
        )
        .select(
            "facility_id",
            F.coalesce("component", "facility_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def similar_facility_names(records: DataFrame, max_edits: int = 2) -> DataFrame:
    """Fuzzy-match facilities' latest names by edit distance, blocking on five-digit ZIP code."""
    facilities = materialize(
        views.get_latest_records(records, "facility_name", "location.zip")
        .select(
            "facility_id",
            F.substring(strip("zip"), 1, 5).alias("zip"),
            F.lower(strip("facility_name")).alias("name"),
        )
        .filter(F.col("zip") != "")
    )
    pairs = find_similar_texts(facilities, "facility_id", "zip", "name", max_edits)
    return pairs.toDF("facility_id_a", "facility_id_b", "zip", "edits")
