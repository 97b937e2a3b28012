"""Tests for salvaging malformed lines and repairing records. Corrupt inputs are synthetic."""

import json
from datetime import date

import pytest

from tests.support import (
    TODAY,
    august,
    land,
    make_json_line,
    create_lines_df,
    make_location,
    record,
    create_records_df,
    run_sql,
    make_accreditation,
    values,
)
from wardledger.facilities.schema import RECORD_FIELDS
from wardledger.facilities.states import US_STATES
from wardledger.plans import curation, repair, salvage, suggestions
from wardledger.plans.queries import malformed_line_salvage
from wardledger.sources.bronze import read_bronze
from wardledger.sql import with_shared_views

OVERRIDES = {
    "facility_name": 'St. Ann\'s "East" {Wing}, caf\xe9 \\',
    "employee_count": 1234,
    "accreditations": [
        make_accreditation("2025-11-15"),
        make_accreditation(None, accreditation_id="B-2"),
    ],
}
VALID_LINE = make_json_line(**OVERRIDES)
EXPECTED = {name: record(**OVERRIDES)[name] for name in RECORD_FIELDS}


def extract_record_fields(row) -> dict:
    return {name: row.asDict(recursive=True)[name] for name in RECORD_FIELDS}


def test_salvage_recovers_complete_objects_unchanged(spark, tmp_path):
    cases = {
        VALID_LINE: [],
        "no object here": [],
        VALID_LINE + VALID_LINE: ["extracted", "extracted"],
        f"[{VALID_LINE}]": ["extracted"],
        f"{VALID_LINE} # checked": ["extracted"],
        repr(json.loads(VALID_LINE)): ["requoted"],
        VALID_LINE[:-1] + ", }": ["requoted"],
        VALID_LINE[:60] + VALID_LINE: ["closed", "extracted"],
    }
    salvaged_df = salvage.salvage_records(create_lines_df(spark, *cases))
    methods_by_line = [[] for _ in cases]
    for row in salvaged_df.sort("object_no").collect():
        methods_by_line[row.line_no - 1].append(row.method)
    assert methods_by_line == list(cases.values())

    salvage.write_salvaged_records(salvaged_df, str(tmp_path))
    reloaded_rows = read_bronze(spark, str(tmp_path / "reload")).collect()
    assert [extract_record_fields(row) for row in reloaded_rows] == [EXPECTED] * 7


def test_line_truncated_at_any_offset_yields_only_original_values(spark):
    truncated_lines = [VALID_LINE[:length] for length in range(1, len(VALID_LINE))]
    rows = (
        salvage.salvage_records(create_lines_df(spark, *truncated_lines))
        .sort("line_no")
        .collect()
    )
    assert [row.line_no for row in rows] == list(
        range(VALID_LINE.index(","), len(VALID_LINE))
    )
    for row in rows:
        assert not row.complete
        for name, value in extract_record_fields(row).items():
            expected = EXPECTED[name]
            assert value in (
                None,
                expected[: len(value)] if isinstance(value, list) else expected,
            )
    assert extract_record_fields(rows[-1]) == EXPECTED and not any(
        row.loadable for row in rows
    )


def test_truncated_duplicate_never_replaces_intact_record(spark, tmp_path):
    date_first_line = json.dumps({"snapshot_date": None} | json.loads(VALID_LINE))
    malformed_df = create_lines_df(
        spark, date_first_line[: date_first_line.index("Hospice")], f"{VALID_LINE} junk"
    )
    salvage.write_salvaged_records(
        salvage.salvage_records(malformed_df), str(tmp_path / "salvaged")
    )
    land(tmp_path, "intact.jsonl", VALID_LINE)
    (curated_row,) = curation.curate(
        curation.compute_metrics(read_bronze(spark, str(tmp_path)))
    ).collect()
    assert curated_row[3:5] == (3, date(2025, 11, 15))
    partial_df = spark.read.parquet(str(tmp_path / "salvaged/partial"))
    assert values(partial_df, "line_no", "complete", "services") == [
        (1, False, ["Dialysis"])
    ]


def test_salvages_at_least_90_percent_of_malformed_lines_starting_with_id(
    spark, data_dir
):
    malformed_sql = with_shared_views(
        """SELECT source_key, line_no, regexp_matches(line_text, '^{.facility_id.: .FAC\\d+.,')
           FROM swept_lines WHERE NOT is_object"""
    )
    has_id = {
        (key, line_no): matched
        for key, line_no, matched in run_sql(malformed_sql, data_dir).fetchall()
    }
    salvaged_keys = set(
        values(malformed_line_salvage(spark, data_dir), "source_key", "line_no")
    )
    assert salvaged_keys <= set(has_id)
    assert sum(has_id[line_key] for line_key in salvaged_keys) >= 0.9 * sum(
        has_id.values()
    )


def test_repaired_and_unrepaired_records_are_written_separately(spark, tmp_path):
    records_df = create_records_df(
        spark,
        record(snapshot_date=august(1), employee_count=None),
        record(snapshot_date=august(2), facility_name="Donor", employee_count=5),
        record(snapshot_date=august(3), facility_name="Own", employee_count=-1),
        record(snapshot_date=august(4), facility_name=" ", employee_count=9),
        record(snapshot_date=august(5), facility_name="Too late"),
    )
    repair.write_repairs(repair.repair_rejects(records_df), str(tmp_path))
    repaired_df, unrepaired_df = (
        repair.repair_table(spark, str(tmp_path), is_repaired).read()
        for is_repaired in (True, False)
    )
    assert values(repaired_df, "facility_name", "employee_count") == [
        ("Donor", 9),
        ("Own", 5),
    ]
    assert values(unrepaired_df, "snapshot_date") == [august(1)]
    assert repaired_df.schema == records_df.schema


def test_zip_code_maps_to_state_by_facility_count_not_record_count(spark):
    records_df = create_records_df(
        spark,
        *[record(location=make_location("OH"))] * 5,
        *(record(facility_id=facility_id) for facility_id in ("FAC1", "FAC2")),
        record(location=make_location(None, zip_code="49503-1234")),
        record(location=make_location(" texas")),
        record(location=make_location("ZZ", zip_code="495")),
    )
    actual = values(
        suggestions.suggest_states(records_df, US_STATES), "suggested_state", "basis"
    )
    assert actual == [(None, None), ("MI", "zip"), ("TX", "name")]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["11/05/2025"], (date(2025, 11, 5), "us_order", 1)),
        (["2025-08"], (august(1), "month", 0)),
        (["2025-11-15 (provisional)", "2026-01-01"], (date(2025, 11, 15), "prefix", 0)),
        (["pending", "pending", None], (None, None, 0)),
    ],
)
def test_suggested_expiry_dates(spark, texts, expected):
    records_df = create_records_df(
        spark, record(accreditations=[make_accreditation(text) for text in texts])
    )
    suggestions_df = suggestions.suggest_expiry_dates(records_df, TODAY)
    assert values(suggestions_df, "suggested_date", "basis", "records_restored") == [
        expected
    ]
