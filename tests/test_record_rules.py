"""Tests for the record-level rules of the three jobs. Expected values are computed by hand."""

from datetime import date

import pytest

from tests.support import (
    TODAY,
    make_json_line,
    create_lines_df,
    make_location,
    record,
    create_records_df,
    make_accreditation,
    values,
)
from wardledger.facilities.states import US_STATES
from wardledger.plans import curation, expiry_rules, state_rows

BAD_ID = "facility_id_does_not_start_with_FAC"
BAD_NAME = "facility_name_blank_after_trim"
BAD_COUNT = "employee_count_negative_or_null"
BAD_DATE = "invalid_or_missing_valid_until"
NOVEMBER = date(2025, 11, 15)


def make_expiry_overrides(*expiry_dates) -> dict:
    return {
        "accreditations": [
            make_accreditation(expiry_date) for expiry_date in expiry_dates
        ]
    }


@pytest.mark.parametrize(
    ("changes", "metrics"),
    [
        ({}, ("FAC00007", 12, 3, NOVEMBER)),
        ({"facility_id": " fac7\t", "employee_count": 0}, ("fac7", 0, 3, NOVEMBER)),
        ({"services": None, "accreditations": None}, ("FAC00007", 12, 0, None)),
        (
            {"services": [None, "A", "A"], "accreditations": [None]},
            ("FAC00007", 12, 3, None),
        ),
        (
            make_expiry_overrides("2027-01-01", "2025-09-01"),
            ("FAC00007", 12, 3, date(2027, 1, 1)),
        ),
        (make_expiry_overrides("2025-02-30", "2025-11-15"), ("FAC00007", 12, 3, None)),
    ],
)
def test_computes_metrics_for_valid_record(spark, changes, metrics):
    curated_df = curation.curate(
        curation.compute_metrics(create_records_df(spark, record(**changes)))
    )
    assert curated_df.drop("facility_name", "snapshot_date").collect() == [metrics]


@pytest.mark.parametrize(
    ("changes", "at_full_load", "at_later_loads"),
    [
        ({"facility_id": "XYZ1", "facility_name": ""}, [BAD_ID], [BAD_ID]),
        ({"facility_id": None}, [], [BAD_ID]),
        ({"facility_id": None, "facility_name": " "}, [BAD_NAME], [BAD_ID]),
        ({"facility_name": None, "employee_count": -1}, [BAD_NAME], [BAD_NAME]),
        ({"employee_count": None}, [BAD_COUNT], [BAD_COUNT]),
        ({"snapshot_date": None}, [], []),
    ],
)
def test_reject_reasons_for_records_excluded_from_curation(
    spark, changes, at_full_load, at_later_loads
):
    metrics_df = curation.compute_metrics(create_records_df(spark, record(**changes)))
    assert curation.curate(metrics_df).isEmpty()
    assert (
        values(
            curation.select_rejects(metrics_df, reject_null_id=False), "reject_reason"
        )
        == at_full_load
    )
    assert (
        values(curation.select_rejects(metrics_df), "reject_reason") == at_later_loads
    )


def test_deduplication_keeps_first_valid_record_in_sort_order(spark):
    records_df = create_records_df(
        spark,
        record(facility_name="A", employee_count=-1),
        record(facility_name="B", accreditations=[]),
        record(facility_name=" B"),
        record(facility_name="a", employee_count=1),
        record(facility_name="other case", facility_id="fac00007"),
    )
    curated_df = curation.curate(curation.compute_metrics(records_df))
    actual = values(curated_df, "facility_name", "expiry_date_of_first_accreditation")
    assert actual == [("B", NOVEMBER), ("other case", NOVEMBER)]


@pytest.mark.parametrize(
    ("changes", "counts", "rejects"),
    [
        ([make_expiry_overrides("2025-08-15")], [("Michigan", 1)], []),
        (
            [make_expiry_overrides("2025-08-14", "2025-11-15T10:00:00Z")],
            [("Michigan", 0)],
            [],
        ),
        ([{"accreditations": None}, {"accreditations": [None]}], [("Michigan", 0)], []),
        (
            [{"location": make_location(" mi "), "snapshot_date": None}],
            [("Michigan", 1)],
            [],
        ),
        (
            [{"facility_id": " fac00007"}, {}, make_expiry_overrides()],
            [("Michigan", 1)],
            [],
        ),
        ([{}, {"location": make_location("OH")}], [("Michigan", 1), ("Ohio", 1)], []),
        ([{"location": None}, {"location": make_location(None)}], [], []),
        ([{"location": make_location("")}], [], [(None, "state_invalid")]),
        (
            [{"location": make_location("ZZ"), "employee_count": -1}],
            [],
            [(None, BAD_COUNT)],
        ),
        ([{"facility_id": None}] * 2, [], [("Michigan", BAD_ID)]),
    ],
)
def test_state_report_counts_and_rejects(spark, changes, counts, rejects):
    records_df = create_records_df(
        spark, *(record(**overrides) for overrides in changes)
    )
    report_args = (
        state_rows.aggregate_counts_and_rejects(records_df, TODAY, US_STATES),
        "run",
        US_STATES,
    )
    assert (
        values(
            state_rows.state_counts(*report_args), "state_name", state_rows.COUNT_COLUMN
        )
        == counts
    )
    assert (
        values(state_rows.state_rejects(*report_args), "state_name", "reject_reason")
        == rejects
    )


def test_expiry_sweep_classifies_each_line(spark):
    bad_count = "employee_count_negative_or_invalid"
    no_accreditations = "accreditations_missing_or_empty"
    # Map each line to its expected (employee_count, days_until_expiry) rows and reject reasons.
    # The malformed lines are synthetic.
    cases = {
        "": [],
        " ": ["json_decode_error"],
        "null": ["json_decode_error"],
        make_json_line()[:-1]: ["json_decode_error"],
        make_json_line() + " junk": ["json_decode_error"],
        make_json_line(): [(12, 92)],
        make_json_line()[:-1] + ', "employee_count": 5}': [(5, 92)],
        make_json_line(location="Elmton, MI", snapshot_date=None): [(12, 92)],
        make_json_line(facility_id=None): ["bad_facility_id_prefix"],
        make_json_line(facility_id=["FAC1"], facility_name=""): [
            "bad_facility_id_prefix"
        ],
        make_json_line(facility_name=5): [BAD_NAME],
        make_json_line(facility_name="5"): [(12, 92)],
        make_json_line(employee_count=" 13\n"): [(13, 92)],
        make_json_line(employee_count=13.7): [(13, 92)],
        make_json_line(employee_count=-0.5): [(0, 92)],
        make_json_line(employee_count=True): [(1, 92)],
        make_json_line(employee_count="13.7"): [bad_count],
        make_json_line(employee_count="true"): [bad_count],
        make_json_line(employee_count=2**63): [bad_count],
        make_json_line(employee_count=1e30): [bad_count],
        make_json_line(accreditations=[]): [no_accreditations],
        make_json_line(accreditations=make_accreditation("2025-11-15")): [
            no_accreditations
        ],
        make_json_line(
            accreditations=["on file", make_accreditation("2025-11-15"), None]
        ): [(12, 92), BAD_DATE, BAD_DATE],
        make_json_line(
            **make_expiry_overrides(
                "2025-08-14", "2025-08-15", "2026-02-11", "2026-02-12"
            )
        ): [(12, 0), (12, 180)],
        make_json_line(**make_expiry_overrides("2025-11-15T10:00:00Z", "20251115")): [
            (12, 92),
            (12, 92),
        ],
        make_json_line(
            **make_expiry_overrides("2025-1-5", " 2025-11-15", "11/15/2025", 20251115)
        ): [BAD_DATE]
        * 4,
    }
    evaluated_df = expiry_rules.evaluate_lines(
        create_lines_df(spark, *cases), TODAY, 180
    )
    actual = [[] for _ in cases]
    for row in expiry_rules.expiring_rows(evaluated_df, TODAY).collect():
        actual[row.source_line - 1].append((row.employee_count, row.days_until_expiry))
    for row in expiry_rules.quarantine_rows(evaluated_df, TODAY).collect():
        actual[row.source_line - 1].append(row.reject_reason)
    assert dict(zip(cases, actual, strict=True)) == cases
