"""Validation and expiry rules that the expiry sweep applies to raw lines.

The rules run on the raw JSON rather than on typed records: a name must be a JSON string, an
employee count may be any value coercible to a number, and an invalid date rejects only the
accreditation it belongs to.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.facilities.quality import BAD_NAME, ID_PREFIX
from wardledger.functions.dates import days_between, leading_date, within_days
from wardledger.functions.file_keys import batch_segment
from wardledger.functions.json_text import json_type, parse_tagged_leaves
from wardledger.functions.reuse import built_once
from wardledger.functions.text import strip, whole_number
from wardledger.operators import rules
from wardledger.operators.rules import Rule
from wardledger.sources.bronze import with_text_record

# Reject reasons at line, record (along with `BAD_NAME`) and accreditation level.
BAD_JSON = "json_decode_error"
BAD_ID = "bad_facility_id_prefix"
BAD_EMPLOYEE_COUNT = "employee_count_negative_or_invalid"
NO_ACCREDITATIONS = "accreditations_missing_or_empty"
BAD_DATE = "invalid_or_missing_valid_until"

# Sort columns that order findings by their position in the raw files.
SOURCE_ORDER = ("source_key", "source_line", "element_no")

_FIELDS = (
    "facility_id",
    "facility_name",
    "location",
    "employee_count",
    "accreditations",
)
_TYPE_CHECK_SCHEMA = "facility_name string, employee_count string, accreditations array<struct<valid_until: string>>"
_MAY_BE_NON_STRING = r'\A(?:["\[{]|(?:true|false|-?\d[\d.eE+-]*)\z)'


def evaluate_lines(lines: DataFrame, run_date: date, window_days: int) -> DataFrame:
    """Replace `line_text` with a `finding` struct, preserving all rows and other columns.

    The struct holds the line- or record-level `reject_reason`, the raw `facility_id` and, for valid
    records, arrays of `expiring` and `undated` accreditations. `details` is populated only when at
    least one accreditation is expiring. `finding` is null for empty lines.
    """
    if window_days < 0:
        raise ValueError("window_days must not be negative")
    parsed = with_text_record(lines, _FIELDS).withColumn(
        "tags", _type_tags_if_ambiguous()
    )
    validated = (
        parsed.withColumn("employee_count", _parse_employee_count())
        .withColumn("reject_reason", _reject_reason())
        .withColumn(
            "terms", F.when(F.col("reject_reason").isNull(), _accreditation_terms())
        )
        .withColumn(
            "expiring",
            F.filter(
                "terms", lambda term: within_days(term.day, run_date, window_days)
            ),
        )
    )
    details = F.struct("record.facility_name", "record.location", "employee_count")
    finding = F.struct(
        "reject_reason",
        "record.facility_id",
        F.when(F.array_size("expiring") > 0, details).alias("details"),
        "expiring",
        F.filter("terms", lambda term: term.day.isNull()).alias("undated"),
    )
    other_cols = [name for name in lines.columns if name != "line_text"]
    return validated.select(
        *other_cols, F.when(F.col("line_text") != "", finding).alias("finding")
    )


def has_finding() -> Column:
    """Return whether an evaluated line produces any report or quarantine rows."""
    term_count = F.array_size("finding.expiring") + F.array_size("finding.undated")
    return F.isnotnull("finding.reject_reason") | (term_count > 0)


def expiring_rows(judged: DataFrame, run_date: date) -> DataFrame:
    """Return one row per expiring accreditation, with the report and `SOURCE_ORDER` columns."""
    return build_report(expiring_terms(judged), run_date)


def expiring_terms(judged: DataFrame) -> DataFrame:
    """Return the columns of `expiring_rows` that do not depend on the run date."""
    return judged.select("*", F.inline("finding.expiring")).select(
        strip("finding.facility_id").alias("facility_id"),
        strip("finding.details.facility_name").alias("facility_name"),
        "finding.details.location.*",
        "finding.details.employee_count",
        "accreditation_body",
        "accreditation_id",
        F.col("day").alias("valid_until"),
        "source_key",
        F.col("line_no").alias("source_line"),
        "element_no",
    )


def build_report(terms: DataFrame, run_date: date) -> DataFrame:
    """Build the report rows for `run_date` from the output of `expiring_terms`."""
    return terms.select(
        *terms.drop("valid_until", *SOURCE_ORDER).columns,
        F.col("valid_until").cast("string"),
        days_between(F.lit(run_date), "valid_until").alias("days_until_expiry"),
        F.lit(run_date.isoformat()).alias("run_date"),
        snapshot_label(run_date),
        *SOURCE_ORDER,
    )


def quarantine_rows(judged: DataFrame, run_date: date) -> DataFrame:
    """Return a quarantine row, with `SOURCE_ORDER`, per rejected line, record or accreditation."""
    reason = F.col("finding.reject_reason")
    raw_id = F.col("finding.facility_id")
    null_placeholder = F.array(F.lit(None))
    rejected_terms = F.when(reason.isNull(), F.col("finding.undated")).otherwise(
        null_placeholder
    )
    return judged.withColumn("term", F.explode(rejected_terms)).select(
        F.coalesce(reason, F.lit(BAD_DATE)).alias("reject_reason"),
        F.when(reason == BAD_JSON, F.col("line_no")).alias("line_no"),
        F.when(reason.isNull(), strip(raw_id)).otherwise(raw_id).alias("facility_id"),
        "term.accreditation_id",
        "term.accreditation_body",
        "term.raw_valid_until",
        "source_key",
        snapshot_label(run_date),
        F.col("line_no").alias("source_line"),
        "term.element_no",
    )


def snapshot_label(run_date: date) -> Column:
    """Derive the snapshot from the file's folder name (unvalidated), defaulting to `run_date`."""
    segment = F.nullif(batch_segment(F.col("source_key")), F.lit(""))
    return F.coalesce(segment, F.lit(run_date.isoformat())).alias("snapshot_date")


@built_once
def _type_tags_if_ambiguous() -> Column:
    """Parse JSON type tags only for the few lines where a value such as `5` is ambiguous."""
    name = F.col("record.facility_name")
    is_ambiguous = (
        (~name.between("A", "Z") & name.rlike(_MAY_BE_NON_STRING))
        | F.col("record.employee_count").rlike("[.eE]")
        | F.exists(
            "record.accreditations.valid_until", lambda text: F.octet_length(text) == 8
        )
    )
    return F.when(
        is_ambiguous,
        parse_tagged_leaves("line_text", StructType.fromDDL(_TYPE_CHECK_SCHEMA)),
    )


def _is_string(tag: Column) -> Column:
    """Check for a JSON string. Untagged values either are strings or validate the same way."""
    return tag.isNull() | (json_type(tag) == "string")


@built_once
def _parse_employee_count() -> Column:
    """Parse the count from an integer, integer string, float (truncated) or boolean (1 or 0)."""
    text = F.col("record.employee_count")
    value_type = json_type(F.col("tags.employee_count"))
    as_double = text.try_cast("double")
    return F.coalesce(
        whole_number(strip(text)),
        F.when(
            (value_type == "number") & (as_double < 2.0**63),
            as_double.try_cast("bigint"),
        ),
        F.when(value_type == "boolean", (text == "true").cast("bigint")),
    )


@built_once
def _reject_reason() -> Column:
    record = F.col("record")
    has_name = rules.is_not_blank(record.facility_name) & _is_string(
        F.col("tags.facility_name")
    )
    ordered_rules = [
        Rule(BAD_JSON, record.isNotNull()),
        Rule(BAD_ID, rules.has_prefix(record.facility_id, ID_PREFIX).eqNullSafe(True)),
        Rule(BAD_NAME, has_name),
        Rule(BAD_EMPLOYEE_COUNT, rules.is_non_negative(F.col("employee_count"))),
        Rule(NO_ACCREDITATIONS, rules.is_non_empty(record.accreditations)),
    ]
    return rules.first_failure_reason(ordered_rules)


@built_once
def _accreditation_terms() -> Column:
    def build_term(accreditation: Column, index: Column) -> Column:
        is_json_string = _is_string(F.get("tags.accreditations", index).valid_until)
        return F.struct(
            (index + 1).alias("element_no"),
            accreditation.accreditation_body.alias("accreditation_body"),
            accreditation.accreditation_id.alias("accreditation_id"),
            accreditation.valid_until.alias("raw_valid_until"),
            F.when(is_json_string, leading_date(accreditation.valid_until)).alias(
                "day"
            ),
        )

    return F.transform("record.accreditations", build_term)
