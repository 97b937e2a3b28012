"""Data quality rules for typed records. Their reasons appear in the reject tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.facilities.states import States
from wardledger.functions.text import upper_key
from wardledger.operators.rules import (
    Rule,
    has_prefix,
    is_non_empty,
    is_non_negative,
    is_not_blank,
)

ID_PREFIX = "FAC"
ID_DIGITS = 5

# Reject reasons for curation and the state report, in priority order.
BAD_ID = "facility_id_does_not_start_with_FAC"
BAD_NAME = "facility_name_blank_after_trim"
BAD_EMPLOYEE_COUNT = "employee_count_negative_or_null"
BAD_STATE = "state_invalid"


def has_facility_id() -> Column:
    """Check that the ID has the facility prefix; null for a null ID."""
    return has_prefix(F.col("facility_id"), ID_PREFIX)


def has_name() -> Column:
    """Check that the record has a non-blank name."""
    return is_not_blank(F.col("facility_name"))


def has_employee_count() -> Column:
    """Check that the record has a non-negative employee count."""
    return is_non_negative(F.col("employee_count"))


def has_snapshot_date() -> Column:
    """Check that the snapshot date is not null."""
    return F.col("snapshot_date").isNotNull()


def has_accreditations() -> Column:
    """Check for at least one accreditation, parseable or not. Only one nested field is needed."""
    return is_non_empty(F.col("accreditations.valid_until"))


def has_known_state(states: States) -> Column:
    """Check that the normalized state is in `states`; null for a null state or location."""
    return upper_key("location.state").isin(list(states))


def build_basic_rules(reject_null_id: bool = True) -> list[Rule]:
    """Build the rules all jobs share. Without `reject_null_id`, null IDs are dropped, not rejected."""
    is_valid_id = has_facility_id()
    if reject_null_id:
        is_valid_id = F.col("facility_id").isNotNull() & is_valid_id
    return [
        Rule(BAD_ID, is_valid_id),
        Rule(BAD_NAME, has_name()),
        Rule(BAD_EMPLOYEE_COUNT, has_employee_count()),
    ]


def build_state_rules(states: States) -> list[Rule]:
    """Build the state report rules. A record with a null state is neither counted nor rejected."""
    return [*build_basic_rules(), Rule(BAD_STATE, has_known_state(states))]
