"""Edge-case tests for the audit and insight reports."""

from datetime import UTC, date, datetime, timedelta

from tests.support import (
    TODAY,
    august,
    create_df,
    make_location,
    record,
    create_records_df,
    make_accreditation,
    values,
)
from wardledger.audits import deliveries, loads, profiles, rejects
from wardledger.insights import history, identity, outlook
from wardledger.sources.tables import SCHEMAS

TWO_STATES = {"MI": "Michigan", "OH": "Ohio"}
NOON = datetime(2025, 8, 10, 12, tzinfo=UTC)


def make_snapshot_record(
    day: int, valid_until: date | None = date(2026, 1, 1), **overrides
) -> dict:
    accreditations = (
        [make_accreditation(valid_until.isoformat())] if valid_until else []
    )
    return record(snapshot_date=august(day), accreditations=accreditations) | overrides


def test_reverting_to_earlier_values_starts_new_version(spark):
    records_df = create_records_df(
        spark,
        make_snapshot_record(1),
        make_snapshot_record(2, employee_count=99),
        make_snapshot_record(2, facility_id=" fac00007"),
        make_snapshot_record(5, location=None),
        make_snapshot_record(6, location=make_location(None)),
        make_snapshot_record(9),
    )
    versions_df = history.build_facility_history(records_df)
    assert values(
        versions_df, "version", "state_code", "valid_from", "valid_to", "reports"
    ) == [
        (1, "MI", august(1), august(5), 2),
        (2, None, august(5), august(9), 2),
        (3, "MI", august(9), None, 1),
    ]


def test_renewal_requires_expiry_after_all_previous_expiry_dates(spark):
    expiry_by_day = {
        1: august(10),
        2: august(5),
        3: august(10),
        4: august(20),
        25: august(30),
    }
    records_df = create_records_df(
        spark,
        *(
            make_snapshot_record(day, valid_until)
            for day, valid_until in expiry_by_day.items()
        ),
    )
    renewals_df = history.find_accreditation_renewals(records_df)
    actual = values(renewals_df, "snapshot_date", "extension_days", "days_late")
    assert actual == [(august(4), 10, -6), (august(25), 10, 5)]


def test_lapse_spans_days_without_snapshots(spark):
    expiry_by_day = {
        1: None,
        2: august(2),
        3: august(2),
        9: None,
        10: august(10),
        11: august(10),
    }
    records_df = create_records_df(
        spark,
        *(
            make_snapshot_record(day, valid_until)
            for day, valid_until in expiry_by_day.items()
        ),
    )
    lapses_df = history.find_accreditation_lapses(records_df)
    assert values(lapses_df, *lapses_df.columns[1:]) == [
        (august(1), august(1), 1, None, august(2)),
        (august(3), august(9), 2, august(2), august(10)),
        (august(11), august(11), 1, august(10), None),
    ]


def test_flags_only_reporting_gaps_longer_than_14_days(spark):
    records_df = create_records_df(
        spark,
        make_snapshot_record(1),
        make_snapshot_record(15),
        make_snapshot_record(16, facility_id="FAC2"),
    )
    gaps_df = history.find_reporting_gaps(records_df, today=august(30))
    assert gaps_df.collect() == [("FAC00007", august(15), None, 15, 1)]


def test_backfill_forward_fills_snapshots_and_counts_accreditation_until_expiry(spark):
    records_df = create_records_df(
        spark,
        make_snapshot_record(1, august(2)),
        make_snapshot_record(4, location=make_location("OH")),
    )
    daily_counts_df = history.backfill_state_counts(
        records_df, TWO_STATES, august(2), august(4)
    )
    assert values(daily_counts_df, *daily_counts_df.columns) == [
        ("MI", august(2), 1, 1, None),
        ("MI", august(3), 1, 0, -1),
        ("MI", august(4), 0, 0, 0),
        ("OH", august(2), 0, 0, None),
        ("OH", august(3), 0, 0, 0),
        ("OH", august(4), 1, 1, 1),
    ]


def test_facility_is_still_accredited_on_expiry_date(spark):
    records_df = create_records_df(
        spark,
        make_snapshot_record(1),
        make_snapshot_record(2, august(16)),
        make_snapshot_record(1, facility_id="FAC2"),
    )
    runoff_df = outlook.project_accreditation_runoff(
        records_df, TWO_STATES, TODAY, days=2
    ).drop("on_date")
    assert values(runoff_df, *runoff_df.columns) == [
        ("MI", 0, 2, 0, 1.0),
        ("MI", 1, 2, 1, 1.0),
        ("MI", 2, 1, 0, 0.5),
        *(("OH", day, 0, 0, None) for day in range(3)),
    ]


def test_clusters_by_address_or_accreditation_id_ignoring_blanks(spark):
    def make_facility(number: int, address: str, accreditation_id: str) -> dict:
        location = make_location(address=address)
        accreditations = [make_accreditation(None, accreditation_id=accreditation_id)]
        return record(
            facility_id=f"FAC{number}", location=location, accreditations=accreditations
        )

    records_df = create_records_df(
        spark,
        make_facility(3, "1 Elm St", "A"),
        make_facility(2, " 1 ELM ST", "B"),
        make_facility(1, "", "B "),
        make_facility(4, "", "b"),
    )
    clusters_df = identity.cluster_facility_ids(records_df)
    assert values(clusters_df, "cluster_id", "cluster_size") == [("FAC1", 3)] * 3 + [
        ("FAC4", 1)
    ]


def test_reject_rate_at_exactly_twice_baseline_does_not_alert(spark):
    reject_counts_by_day = {1: 1, 8: 2, 20: 0, 21: 1}
    records = [
        make_snapshot_record(day, employee_count=-1 if index < reject_count else 1)
        for day, reject_count in reject_counts_by_day.items()
        for index in range(3)
    ]
    alerts_df = rejects.compute_reject_rate_alerts(create_records_df(spark, *records))
    assert values(alerts_df, "snapshot_date", "baseline_rate", "alert") == [
        (august(1), None, False),
        (august(8), 1 / 3, False),
        (august(20), None, False),
        (august(21), 0.0, True),
    ]


def test_state_count_freezes_at_first_trigger_file_after_first_record(spark):
    def make_landed_record(hours: int, key: str, **overrides) -> dict:
        file_metadata = {"source_key": key, "landed_at": NOON + timedelta(hours=hours)}
        return record(facility_id=f"FAC{hours}", **file_metadata, **overrides)

    records_df = create_records_df(
        spark,
        make_landed_record(0, "batch/a.jsonl.gz"),
        make_landed_record(30, "batch/b.jsonl"),
        make_landed_record(31, "batch/c.jsonl"),
        make_landed_record(32, "manual/d.jsonl", location=make_location("OH")),
    )
    drift_df = loads.compute_stale_count_drift(records_df, TWO_STATES, TODAY)
    actual = values(drift_df, "state_code", "frozen_count", "final_count", "missed")
    assert actual == [("MI", 2, 3, 1), ("OH", None, 1, None)]


def test_reconciliation_classifies_each_file_notification_mismatch(spark):
    listed_keys = ["hidden", "ok", "slow", "unannounced"]
    files_df = create_df(
        spark, SCHEMAS["landed_files"], [(key, 1, NOON) for key in listed_keys]
    )
    keys_by_delay = {600: ["ok", "hidden", "unlisted"], 601: ["slow", "ok"]}
    notifications = [
        (
            seconds,
            NOON + timedelta(seconds=seconds),
            [{"source_key": key} for key in keys],
        )
        for seconds, keys in keys_by_delay.items()
    ]
    result_df = deliveries.reconcile_notifications(
        files_df, create_df(spark, SCHEMAS["arrival_notices"], notifications)
    )
    assert values(result_df, "source_key", "status") == [
        (key, key) for key in [*listed_keys, "unlisted"]
    ]


def test_employee_count_outliers_are_measured_against_median(spark):
    counts = [10, 50, 51, 10, 2, 1, 10, 2**63 - 1]
    records = (
        make_snapshot_record(day, employee_count=count)
        for day, count in enumerate(counts, 1)
    )
    outliers_df = profiles.find_employee_count_outliers(
        create_records_df(spark, *records)
    )
    assert values(outliers_df, "employee_count", "usual_count") == [
        (1, 10),
        (51, 10),
        (2**63 - 1, 10),
    ]


def test_outlier_is_not_masked_by_later_record_on_same_date(spark):
    records = [
        make_snapshot_record(1, employee_count=1),
        *(make_snapshot_record(day, employee_count=100) for day in (1, 2, 3)),
    ]
    records_df = create_records_df(spark, *records)
    outliers_df = profiles.find_employee_count_outliers(records_df.union(records_df))
    assert values(outliers_df, "line_no", "employee_count", "usual_count") == [
        (1, 1, 100)
    ]


def test_shared_accreditation_ids_overlap_only_on_exact_date_match(spark):
    shared_dates = [date(1969, 12, 31), date(2024, 2, 29), date(2025, 7, 31), august(1)]
    dates_by_facility = {
        "FAC1": [*shared_dates, date(2025, 7, 5), august(9), august(9), august(20)],
        "FAC2": [*shared_dates, august(5), date(2024, 8, 20)],
        "FAC3": [august(1), date(2026, 1, 1)],
    }
    records = (
        record(
            facility_id=facility_id,
            snapshot_date=day,
            accreditations=[make_accreditation(None)] * 2,
        )
        for facility_id, days in dates_by_facility.items()
        for day in days
    )
    assert identity.find_shared_accreditation_ids(
        create_records_df(spark, *records)
    ).collect() == [
        ("Board", "B-1", 3, "FAC1", "FAC3", date(1969, 12, 31), date(2026, 1, 1), 4)
    ]


def test_duplicates_conflict_only_when_valid_and_different_within_snapshot(spark):
    invalid_pairs = [
        record(employee_count=count, **overrides)
        for overrides in (
            {"facility_id": None},
            {"snapshot_date": None},
            {"facility_name": None},
        )
        for count in (1, 2)
    ]
    records_df = create_records_df(
        spark,
        *invalid_pairs,
        record(facility_id="FAC1", services=None, accreditations=None),
        record(
            facility_id="FAC1", services=[], accreditations=[make_accreditation("soon")]
        ),
        record(facility_id="FAC2"),
        record(facility_id="FAC2", employee_count=-1),
        record(facility_id="fac2", employee_count=1),
        record(facility_id="FAC2", employee_count=1, snapshot_date=august(11)),
        record(facility_id="FAC3", facility_name=" Elmton Clinic"),
        record(facility_id="\u3000FAC3\t", accreditations=[None], source_key=None),
    )
    find_conflicts = loads.conflicting_duplicates
    assert find_conflicts(records_df).collect() == [
        (august(10), "FAC3", 2, 2, 1, 1, 12, 12)
    ]
    assert find_conflicts(records_df.union(records_df)).collect() == [
        (august(10), "FAC3", 4, 2, 1, 1, 12, 12)
    ]
    assert find_conflicts(create_records_df(spark)).collect() == []


def test_profile_groups_adjacent_extreme_and_null_dates_separately(spark):
    days = [
        None,
        date(1600, 1, 1),
        *(date(1969, 10, 25) + timedelta(n) for n in range(140)),
    ]
    days.append(date(9999, 12, 31))
    names = ["Elm", "Elm", "elm", "Elm ", None, "", "\u3000", "\u3000", "\U0001f3e5"]
    names_by_day = {
        day: names[index % 4 : 4 + index % 6] for index, day in enumerate(days)
    }
    records = (
        record(snapshot_date=day, facility_name=name)
        for day in days
        for name in names_by_day[day]
    )
    profile_rows = profiles.profile_bronze_columns(
        create_records_df(spark, *records)
    ).collect()
    stats_by_day = {
        row.snapshot_date: row[2:]
        for row in profile_rows
        if row.field == "facility_name"
    }
    assert len(profile_rows) == 10 * len(days)
    for day, all_names in names_by_day.items():
        non_null_names = [name for name in all_names if name is not None]
        counts = (
            len(all_names),
            all_names.count(None),
            sum(not name.strip() for name in non_null_names),
        )
        assert stats_by_day[day] == (
            *counts,
            len(set(non_null_names)),
            min(map(len, non_null_names)),
            max(map(len, non_null_names)),
        )


def test_profile_counts_nulls_empty_arrays_and_duplicates(spark):
    records_df = create_records_df(
        spark,
        record(employee_count=-(2**63), location=None, services=[], labs=None),
        record(employee_count=2**63 - 1, location=None, services=[None], labs=None),
        record(
            employee_count=0,
            location=make_location(zip_code="0"),
            services=None,
            labs=None,
        ),
        record(
            employee_count=None,
            location=make_location(zip_code="00"),
            services=[],
            labs=None,
        ),
    )
    profile_df = profiles.profile_bronze_columns(records_df.union(records_df))
    stats_by_field = {row.field: row[2:] for row in profile_df.collect()}
    assert stats_by_field["facility_id"] == (8, 0, 0, 1, 8, 8)
    assert stats_by_field["zip"] == (8, 4, 0, 2, 1, 2)
    assert stats_by_field["employee_count"] == (8, 2, 0, 3, -(2**63), 2**63 - 1)
    assert stats_by_field["services"] == (8, 2, 4, None, 0, 1)
    assert stats_by_field["labs"] == (8, 8, 0, None, None, None)
    assert profiles.profile_bronze_columns(create_records_df(spark)).collect() == []
