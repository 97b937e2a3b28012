"""Impute a rejected record's missing name or employee count from the facility's last valid record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.facilities.quality import has_employee_count, has_name
from wardledger.facilities.records import (
    get_attributable_records,
    get_latest_daily_records,
    facility_name,
)
from wardledger.facilities.schema import LANDED_RECORD_SCHEMA
from wardledger.operators.joins import materialize_and_join
from wardledger.session import in_parallel, materialize
from wardledger.sinks.parquet_table import ParquetTable

_FACILITY_DAY_KEY = ["facility_id", "snapshot_date"]


def repair_rejects(records: DataFrame) -> DataFrame:
    """Return each record with an invalid name or employee count, imputed from a donor if one exists.

    The donor is the facility's latest valid record as of the rejected record's snapshot date. The
    result has the raw columns plus `donor_snapshot_date` and `repaired`.
    """
    rejects = materialize(
        get_attributable_records(records)
        .filter(~(has_name() & has_employee_count()))
        .dropDuplicates(["source_key", "line_no"])
    )
    donors = get_latest_daily_records(
        records, facility_name(), "employee_count"
    ).select(
        *_FACILITY_DAY_KEY,
        F.struct("snapshot_date", "facility_name", "employee_count").alias("donor")
    )
    # The timeline has at most two rows per facility and day, regardless of the record count.
    reject_keys = rejects.select(*_FACILITY_DAY_KEY).distinct()
    timeline = donors.unionByName(reject_keys, allowMissingColumns=True)
    as_of_window = Window.partitionBy("facility_id").orderBy("snapshot_date")
    matches = (
        timeline.withColumn(
            "match", F.last("donor", ignorenulls=True).over(as_of_window)
        )
        .filter(F.col("donor").isNull())
        .drop("donor")
    )
    match = F.col("match")
    return (
        materialize_and_join(rejects, matches, _FACILITY_DAY_KEY)
        .withColumns(
            {
                "facility_name": F.when(has_name(), facility_name()).otherwise(
                    match.facility_name
                ),
                "employee_count": F.when(
                    has_employee_count(), F.col("employee_count")
                ).otherwise(match.employee_count),
                "donor_snapshot_date": match.snapshot_date,
                "repaired": match.isNotNull(),
            }
        )
        .drop("match")
    )


def repair_table(spark: SparkSession, output_root: str, repaired: bool) -> ParquetTable:
    """Return the raw-schema table of either repaired (ready to reload) or unrepaired records."""
    folder = "repaired" if repaired else "unrepaired"
    return ParquetTable(spark, storage.join(output_root, folder), LANDED_RECORD_SCHEMA)


def write_repairs(repairs: DataFrame, output_root: str) -> None:
    """Write the result of `repair_rejects` to two new tables. The input is evaluated twice."""
    spark = repairs.sparkSession
    in_parallel(
        spark,
        lambda: repair_table(spark, output_root, True).create(
            repairs.filter("repaired")
        ),
        lambda: repair_table(spark, output_root, False).create(
            repairs.filter("NOT repaired")
        ),
    )
