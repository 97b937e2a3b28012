"""Suggest corrections to data providers for values that exclude a facility from the state counts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.facilities import quality
from wardledger.facilities import records as views
from wardledger.facilities.states import States
from wardledger.functions.dates import leading_date, strict_date
from wardledger.functions.text import lookup, strip, upper_key
from wardledger.operators.dedup import first_per_key
from wardledger.operators.rules import keep_valid


def suggest_states(records: DataFrame, states: States) -> DataFrame:
    """Suggest a state per facility, zip code and unknown or missing state in otherwise valid records.

    `basis` is `name` if the state was spelled out, or else `zip` if it was inferred from other
    records with the same zip code. The state reported by the most facilities is used, with ties
    broken by state code.
    """
    locations = keep_valid(records, quality.build_basic_rules()).select(
        views.facility_id(), "location.state", views.state_code(), _extract_zip_code()
    )
    is_known_state = F.col("state_code").isin(list(states))
    zip_state_counts = (
        locations.filter(is_known_state)
        .groupBy("zip", "state_code")
        .agg(F.count_distinct("facility_id").alias("facilities"))
    )
    # Safe to broadcast: five-digit zip codes limit the lookup table to 100,000 rows.
    zip_lookup = F.broadcast(
        first_per_key(zip_state_counts, ["zip"], [-F.col("facilities"), "state_code"])
    )
    code_from_name = lookup(
        upper_key("state"), {name.upper(): code for code, name in states.items()}
    )
    basis = F.when(code_from_name.isNotNull(), "name").when(
        F.isnotnull("state_code"), "zip"
    )
    return (
        locations.filter(F.isnull("state") | ~is_known_state)
        .groupBy("facility_id", "state", "zip")
        .agg(F.count("*").alias("records"))
        .join(zip_lookup, "zip", "left")
        .select(
            "facility_id",
            "state",
            "zip",
            "records",
            F.coalesce(code_from_name, "state_code").alias("suggested_state"),
            basis.alias("basis"),
        )
    )


def suggest_expiry_dates(records: DataFrame, today: date) -> DataFrame:
    """Suggest a date, where one can be inferred, for each facility's unparseable `valid_until` values.

    `basis` is `prefix` for a timestamp, an annotated date or yyyyMMdd, `us_order` for M/d/yyyy,
    and `month` for yyyy-M, which is assumed to expire on the first. `records_restored` counts the
    records that aren't accredited as of `today` but would be with the suggested date.
    """
    raw_expiry = F.col("valid_until")
    trimmed = F.col("trimmed")
    reordered_us_date = F.regexp_replace(
        trimmed, r"\A(\d\d?)/(\d\d?)/(\d{4})\z", "$3-$1-$2"
    )
    candidate_dates = {
        "prefix": leading_date(trimmed),
        "us_order": strict_date(reordered_us_date),
        "month": strict_date(F.concat(trimmed, F.lit("-1"))),
    }
    suggested_date = F.coalesce(*candidate_dates)
    return (
        views.get_valid_records(records)
        .select(
            "facility_id",
            views.is_accredited_on(today).alias("accredited"),
            F.array_distinct("accreditations.valid_until").alias("texts"),
        )
        .withColumn("valid_until", F.explode("texts"))
        .filter(raw_expiry.isNotNull() & strict_date(raw_expiry).isNull())
        .groupBy("facility_id", raw_expiry)
        .agg(
            F.count("*").alias("records"),
            F.count_if(~F.col("accredited")).alias("uncounted"),
        )
        .withColumn("trimmed", strip(raw_expiry))
        .withColumns(candidate_dates)
        .select(
            "facility_id",
            raw_expiry,
            "records",
            suggested_date.alias("suggested_date"),
            F.coalesce(
                *(F.when(F.isnotnull(name), name) for name in candidate_dates)
            ).alias("basis"),
            F.when(suggested_date >= today, F.col("uncounted"))
            .otherwise(0)
            .alias("records_restored"),
        )
    )


def _extract_zip_code() -> Column:
    prefix = F.substring(strip("location.zip"), 1, 5)
    return F.when(prefix.rlike(r"\d{5}"), prefix).alias("zip")
