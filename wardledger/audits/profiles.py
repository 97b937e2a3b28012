"""Raw data profiling: column statistics, date formats, schema drift, frequent ids and outliers."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from wardledger.facilities.quality import has_snapshot_date
from wardledger.facilities.records import (
    get_latest_daily_records,
    facility_id,
    get_valid_records,
)
from wardledger.facilities.schema import RECORD_SCHEMA
from wardledger.functions.arrays import length_or_null
from wardledger.functions.dates import leading_date, strict_date
from wardledger.functions.file_keys import parent_folder
from wardledger.functions.json_text import object_signature, parse_signature_fields
from wardledger.functions.text import lookup, strip
from wardledger.operators import balancing
from wardledger.operators.joins import materialize_and_join
from wardledger.operators.rules import is_not_blank
from wardledger.session import materialize
from wardledger.sources.text_files import split_bytes

_TEXT_FIELDS = {
    "facility_id": "facility_id",
    "facility_name": "facility_name",
    "address": "location.address",
    "city": "location.city",
    "state": "location.state",
    "zip": "location.zip",
}
# For arrays of structs, read a single nested field to get the length.
_LIST_FIELDS = {
    "services": "services",
    "labs": "labs.lab_name",
    "accreditations": "accreditations.accreditation_body",
}
_FIELDS = [*_TEXT_FIELDS, "employee_count", *_LIST_FIELDS]

# One day per bit of a bigint bitmask.
_PERIOD_DAYS = 64

_JSON_TYPES = {LongType: "number", StructType: "object", ArrayType: "array"}
_EXPECTED_TYPES = {
    field.name: _JSON_TYPES.get(type(field.dataType), "string")
    for field in RECORD_SCHEMA
}


def profile_bronze_columns(records: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and min/max size for each field per snapshot.

    Size is the string length, the array length or the employee count itself. Values are
    deduplicated first so that each is evaluated only once.
    """
    fields = records.select(
        "snapshot_date",
        *(F.col(path).alias(field) for field, path in _TEXT_FIELDS.items()),
        "employee_count",
        *(length_or_null(path).alias(field) for field, path in _LIST_FIELDS.items()),
    )
    if _has_large_splits(records):
        # A partition with all snapshots of a few zip codes has far fewer distinct values than one
        # with a full day. Rebalancing also limits partition size and splits skewed or null zip codes.
        fields = fields.hint("rebalance", "zip")
    string_values = F.array(*(F.col(field).cast("string") for field in _FIELDS))
    unpivoted = fields.select(
        "snapshot_date", F.posexplode(string_values).alias("field_no", "text")
    )
    field = F.col("field")
    text = F.col("text")
    size = F.col("size")
    is_text = field.isin(*_TEXT_FIELDS)
    is_list = field.isin(*_LIST_FIELDS)
    distinct_values = (
        _deduplicate_field_values(unpivoted)
        .withColumn("field", F.lit(_FIELDS)[F.col("field_no")])
        .withColumn(
            "size", F.when(is_text, F.length(text)).otherwise(text.try_cast("bigint"))
        )
    )
    return distinct_values.groupBy("snapshot_date", "field").agg(
        # Array fields have a count for every value, so their total is the snapshot's row count.
        F.max(F.sum("count"))
        .over(Window.partitionBy("snapshot_date"))
        .alias("records"),
        _count_where(size.isNull()).alias("null_values"),
        _count_where((strip("text") == "") | (is_list & (size == 0))).alias(
            "empty_values"
        ),
        F.when(~is_list, F.count(size)).alias("distinct_values"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
    )


def audit_valid_until_formats(records: DataFrame) -> DataFrame:
    """Count expiry dates and parse results by accrediting body and format, such as `9999-99-99`.

    `strict_ok` uses the tables' date parser and `prefix_ok` uses the expiry sweep's.
    """
    valid_until = F.col("valid_until")
    value_counts = (
        records.select(F.explode("accreditations").alias("element"))
        .filter(F.col("element").isNotNull())
        .groupBy("element.accreditation_body", "element.valid_until")
        .count()
        .withColumn("strict", strict_date(valid_until).isNotNull())
        .withColumn("prefix", leading_date(valid_until).isNotNull())
    )
    format_pattern = F.regexp_replace(
        F.regexp_replace(valid_until, "[0-9]", "9"), "[A-Za-z]", "a"
    )
    accreditation_body = strip("accreditation_body").alias("accreditation_body")
    return value_counts.groupBy(accreditation_body, format_pattern.alias("shape")).agg(
        F.sum("count").alias("elements"),
        _count_where(F.col("strict")).alias("strict_ok"),
        _count_where(F.col("prefix")).alias("prefix_ok"),
        _count_where(~F.col("strict") & ~F.col("prefix")).alias("unreadable"),
        F.min(valid_until).alias("example"),
    )


def detect_json_schema_drift(lines: DataFrame) -> DataFrame:
    """Compare the top-level JSON keys and types in each folder's lines with the declared schema."""
    folder = parent_folder(F.col("source_key")).alias("folder")
    signature_counts = materialize(
        lines.groupBy(folder, object_signature("line_text").alias("shape")).count()
    ).filter(F.col("shape").isNotNull())
    folder_totals = signature_counts.groupBy("folder").agg(
        F.sum("count").alias("objects")
    )
    expected_type = lookup("json_key", _EXPECTED_TYPES)
    finding = (
        F.when(expected_type.isNull(), "unknown_key")
        .when(F.col("json_type").isin(expected_type, "null"), "ok")
        .otherwise("wrong_type")
    )
    field_counts = (
        signature_counts.select(
            "folder", "count", F.inline(parse_signature_fields(F.col("shape")))
        )
        .groupBy("folder", "json_key", "json_type")
        .agg(F.sum("count").alias("occurrences"))
    )
    share = F.col("occurrences") / F.col("objects")
    return materialize_and_join(field_counts, folder_totals, ["folder"]).select(
        *field_counts.columns, share.alias("share"), finding.alias("finding")
    )


def frequent_facility_ids(
    records: DataFrame, share: float = 0.02, tolerance: float = 0.005
) -> DataFrame:
    """Find ids that make up at least `share` of a snapshot, excluding any below `share - tolerance`.

    Only one fixed-size frequent-items sketch is shuffled per task and snapshot. The count error
    is bounded by `tolerance / 2` times the snapshot's record count.
    """
    if not 0 < tolerance < share:
        raise ValueError("tolerance must lie between 0 and share")
    threshold = share - tolerance / 2
    max_candidates = math.ceil(1 / (share - tolerance))
    # A sketch that tracks k items has a count error of at most 3.5 / k of its input size.
    max_items_tracked = max(math.ceil(3.5 / (tolerance / 2)), max_candidates)
    top_k = F.call_function(
        "approx_top_k",
        F.col("facility_id"),
        F.lit(max_candidates),
        F.lit(max_items_tracked),
    )
    return (
        records.filter(has_snapshot_date() & F.col("facility_id").isNotNull())
        .select("snapshot_date", facility_id())
        .groupBy("snapshot_date")
        .agg(top_k.alias("top"), F.count("*").alias("snapshot_records"))
        .select(
            "snapshot_date",
            F.inline("top").alias("facility_id", "records_estimate"),
            "snapshot_records",
        )
        .filter(F.col("records_estimate") >= F.col("snapshot_records") * threshold)
    )


def find_employee_count_outliers(
    records: DataFrame, factor: int = 5, min_reports: int = 3
) -> DataFrame:
    """Find valid records with an employee count over `factor` times above or below the facility median.

    `usual_count` is the lower median of the facility's `reports` (its latest record for each day).
    All of its records are compared with the median, since curation may keep any record for a day.
    A count of 0 is treated as 1, and lines that were read twice are deduplicated.
    """
    facility_window = Window.partitionBy("facility_id")
    employee_count = F.col("employee_count")
    is_median = F.row_number().over(facility_window.orderBy(employee_count)) == F.ceil(
        F.col("reports") / 2
    )
    medians = (
        get_latest_daily_records(records, employee_count)
        .withColumn("reports", F.count("*").over(facility_window))
        .withColumn("is_middle", is_median)
        .filter(F.col("is_middle") & (F.col("reports") >= min_reports))
        .select("facility_id", employee_count.alias("usual_count"), "reports")
    )
    lineage_columns = ["source_key", "line_no"]
    reported_counts = get_valid_records(records).select(
        "facility_id", "snapshot_date", *lineage_columns, employee_count
    )
    smaller_count = F.greatest(F.least(employee_count, "usual_count"), F.lit(1))
    return (
        materialize_and_join(
            reported_counts, medians, ["facility_id"], spread_by=lineage_columns
        )
        .filter(
            F.greatest(employee_count, "usual_count")
            > F.try_multiply(smaller_count, F.lit(factor))
        )
        .distinct()
    )


def _has_large_splits(df: DataFrame) -> bool:
    """Return whether `df` has input splits so large that a task's values may not fit in memory."""
    spark = df.sparkSession
    bytes_per_core = (
        balancing.estimate_size_bytes(df) // spark.sparkContext.defaultParallelism
    )
    return min(bytes_per_core, split_bytes(spark)) > balancing.SMALL_BYTES


def _deduplicate_field_values(field_values: DataFrame) -> DataFrame:
    """Deduplicate values per snapshot and field. Only nulls, blanks and array lengths get a `count`.

    Other values have high cardinality and mostly repeat across snapshots, so each is stored and
    shuffled once per period instead of once per day, with a bitmask of the days it occurs on.
    """
    is_list = F.col("field_no").isin(*map(_FIELDS.index, _LIST_FIELDS))
    needs_count = is_list | ~is_not_blank(F.col("text"))
    day_offset = F.pmod(F.unix_date("snapshot_date"), F.lit(_PERIOD_DAYS))
    return (
        field_values.withColumn(
            "day", F.when(~needs_count & has_snapshot_date(), day_offset).otherwise(0)
        )
        .groupBy(F.date_sub("snapshot_date", "day").alias("start"), "field_no", "text")
        .agg(
            F.when(needs_count, F.count("*")).alias("count"),
            F.bit_or(F.expr("shiftleft(1L, day)")).alias("days"),
        )
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(_PERIOD_DAYS - 1))))
        .filter(F.getbit("days", "day") == 1)
        .select(
            F.date_add("start", "day").alias("snapshot_date"),
            "field_no",
            "text",
            "count",
        )
    )


def _count_where(condition: Column) -> Column:
    """Sum the pre-aggregated `count` column over rows that match `condition`."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
