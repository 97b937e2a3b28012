"""Approximate reports built on sketches whose size is bounded regardless of data volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.facilities import records as views
from wardledger.facilities.states import States
from wardledger.functions.dates import days_between
from wardledger.sinks.parquet_table import ParquetTable

# 2 ** 15 registers: at most 32 KiB per sketch, and a standard error of 0.6%.
_SKETCH_BITS = 15

# The relative rank error within each group is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10_days": 0.1, "p50_days": 0.5, "p90_days": 0.9}


def get_summary_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the daily sketch table. Sketches of late-arriving records can simply be appended."""
    schema = "state_code string, snapshot_date date, facilities binary, records bigint"
    return ParquetTable(spark, path, schema)


def build_daily_sketches(records: DataFrame, states: States) -> DataFrame:
    """Build a HyperLogLog sketch of the accredited facilities per state and snapshot date."""
    return (
        views.get_eligible_records(records, states)
        .filter(views.is_accredited_on(F.col("snapshot_date")))
        .groupBy("state_code", "snapshot_date")
        .agg(
            F.hll_sketch_agg("facility_id", _SKETCH_BITS).alias("facilities"),
            F.count("*").alias("records"),
        )
    )


def compute_weekly_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct accredited facilities per state and week; null keys mark the totals."""
    return (
        daily_sketches.withColumn("week_start", F.trunc("snapshot_date", "week"))
        .cube("state_code", "week_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("facilities")).alias(
                "facilities_estimate"
            ),
            F.sum("records").alias("records"),
        )
    )


def compute_remaining_term_quantiles(records: DataFrame) -> DataFrame:
    """Compute approximate quantiles of days until expiry per snapshot and accrediting body."""
    days_remaining = F.col("days")
    quantiles = F.percentile_approx(
        days_remaining, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        views.explode_accreditations(records)
        .withColumn("days", days_between("snapshot_date", "valid_until"))
        .groupBy("snapshot_date", "accreditation_body")
        .agg(
            F.count(days_remaining).alias("elements"),
            F.min(days_remaining).alias("min_days"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max(days_remaining).alias("max_days"),
        )
        .filter(F.col("elements") > 0)
    )
