"""Tests for physical plan properties whose effects are only visible at scale."""

import re

import pytest

from tests.support import (
    TODAY,
    august,
    create_df,
    make_location,
    plan,
    record,
    create_records_df,
    make_accreditation,
)
from wardledger.audits import loads, profiles
from wardledger.facilities.records import get_latest_records
from wardledger.facilities.states import US_STATES
from wardledger.insights import identity, outlook
from wardledger.operators import balancing
from wardledger.operators.joins import filter_new_dates
from wardledger.plans import chunk_export, curation, expiry_rules, state_rows
from wardledger.session import changed_settings, materialize
from wardledger.sources.tables import read_archived_lines, read_records


@pytest.fixture
def records(spark, sample_dir):
    return read_records(spark, sample_dir)


@pytest.fixture
def stored_frames(spark, monkeypatch) -> list:
    """Capture checkpointed DataFrames, since checkpointing truncates the result's lineage."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))

    def checkpoint_spy(df, checkpoint=df_class.checkpoint):
        checkpointed_dfs.append(df)
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def get_executed_plan_nodes(dfs, name_suffix: str) -> list:
    """Return the nodes in the DataFrames' executed plans whose names end with `name_suffix`."""

    def walk_plan(node):
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    plans = (df._jdf.queryExecution().executedPlan() for df in dfs)
    return [
        node
        for root in plans
        for node in walk_plan(root)
        if node.nodeName().endswith(name_suffix)
    ]


def get_output_row_counts(df, name_suffix: str) -> list[int]:
    """Return the output row count of each executed plan node whose name ends with `name_suffix`."""
    return [
        node.metrics().apply("numOutputRows").value()
        for node in get_executed_plan_nodes([df], name_suffix)
    ]


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan(df), re.MULTILINE))


def get_read_schema_fields(df) -> set[str]:
    return set(re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan(df))[1]))


def test_curation_pushes_down_filters_and_deduplicates_before_single_shuffle(records):
    curated_df = curation.curate(curation.compute_metrics(records))
    assert "GreaterThanOrEqual(employee_count,0)" in plan(curated_df)
    assert count_shuffles(curated_df) == 1 and "row_number(), 1, Partial" in plan(
        curated_df
    )
    assert not get_read_schema_fields(curated_df) & {
        "location",
        "labs",
        "accreditation_body",
    }
    assert (
        count_shuffles(curation.select_rejects(curation.compute_metrics(records))) == 0
    )


def test_state_outputs_prune_unused_columns(records):
    run_args = (
        state_rows.aggregate_counts_and_rejects(records, TODAY, US_STATES),
        "run",
        US_STATES,
    )
    validation_fields = {
        "facility_id",
        "facility_name",
        "location",
        "state",
        "employee_count",
        "snapshot_date",
    }
    assert (
        get_read_schema_fields(state_rows.state_rejects(*run_args)) == validation_fields
    )
    assert get_read_schema_fields(
        state_rows.state_counts(*run_args)
    ) == validation_fields | {"accreditations", "valid_until"}
    assert count_shuffles(state_rows.state_rejects(*run_args)) == 1


def test_incremental_load_pushes_down_loaded_date_filter(spark, records):
    loaded_df = create_df(
        spark, "snapshot_date date", [(august(day),) for day in (1, 2, 3, 9)]
    )
    query_plan = plan(filter_new_dates(records, loaded_df, "snapshot_date"))
    assert (
        "Or(LessThan(snapshot_date,2025-08-01),GreaterThan(snapshot_date,2025-08-03))"
        in query_plan
    )


def test_existing_state_counts_are_excluded_before_aggregation(spark, records):
    aggregated_df = state_rows.aggregate_counts_and_rejects(records, TODAY, US_STATES)
    existing_df = materialize(state_rows.state_counts(aggregated_df, "run", US_STATES))
    rerun_df = state_rows.aggregate_counts_and_rejects(
        records, TODAY, US_STATES, existing_df
    )
    node_names = re.findall(
        r"^\(\d+\) (BroadcastHashJoin|Exchange)", plan(rerun_df), re.MULTILINE
    )
    assert node_names[0] == "BroadcastHashJoin"
    assert rerun_df.count() == aggregated_df.count() - existing_df.count()


def test_sweep_parses_each_line_once_in_jvm_without_shuffle(spark, sample_dir):
    evaluated_df = expiry_rules.evaluate_lines(
        read_archived_lines(spark, sample_dir), TODAY, 180
    )
    for build_output in (expiry_rules.expiring_rows, expiry_rules.quarantine_rows):
        output_df = build_output(evaluated_df, TODAY)
        assert plan(output_df).count("from_json") == plan(evaluated_df).count(
            "from_json"
        )
        assert count_shuffles(output_df) == 0 and "Python" not in plan(output_df)


def test_hot_keys_are_reduced_before_shuffle(records):
    latest_df = get_latest_records(records, "location.zip")
    assert "row_number(), 1, Partial" in plan(latest_df)
    assert not get_read_schema_fields(latest_df) & {
        "address",
        "services",
        "labs",
        "accreditations",
    }
    ranking_plan = plan(
        outlook.rank_most_urgent_per_state(records, US_STATES, TODAY, 180)
    )
    assert "row_number(), 10, Partial" in ranking_plan


def test_repeated_accreditation_ids_are_not_aggregated_per_day(spark, stored_frames):
    reports = [
        record(
            facility_id=f"FAC{i}",
            snapshot_date=august(day),
            accreditations=[
                make_accreditation(None, accreditation_id=f"B-{max(i, 1)}")
            ],
        )
        for i in range(10)
        for day in range(1, 32)
    ]
    shared_ids_df = identity.find_shared_accreditation_ids(
        create_records_df(spark, *reports).coalesce(1)
    )
    assert shared_ids_df.collect() == [
        ("Board", "B-1", 2, "FAC0", "FAC1", august(1), august(31), 31)
    ]
    aggregate_nodes = get_executed_plan_nodes(
        [*stored_frames, shared_ids_df], "Aggregate"
    )
    assert (
        max(node.metrics().apply("numOutputRows").value() for node in aggregate_nodes)
        == 10
    )


def test_snapshot_export_does_not_sort_or_shuffle_line_text(
    records, tmp_path, stored_frames
):
    chunk_export.write_snapshots(records, str(tmp_path))
    assert any("line_text" in df.columns for df in stored_frames)
    for name_suffix in ("Sort", "Exchange"):
        schemas = [
            node.schema().simpleString()
            for node in get_executed_plan_nodes(stored_frames, name_suffix)
        ]
        assert not [schema for schema in schemas if "line_text" in schema]


def test_unique_records_are_filtered_out_before_distinct_counts(spark):
    unique_records = [record(facility_id=f"FAC{i}") for i in range(100)]
    records_df = create_records_df(
        spark, *unique_records, record(), record(employee_count=13)
    )
    conflicts_df = loads.conflicting_duplicates(records_df)
    assert conflicts_df.collect() == [(august(10), "FAC00007", 2, 2, 1, 1, 12, 13)]
    assert sum(get_output_row_counts(conflicts_df, "Expand")) <= 2 * 4


def test_conflicting_duplicates_uses_skew_join_for_hot_key(spark):
    duplicate_records = [record(facility_name=f"Site {i}") for i in range(2000)]
    records_df = materialize(
        create_records_df(spark, *duplicate_records).repartition(8)
    )
    aqe_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with changed_settings(spark, aqe_settings):
        conflicts_df = loads.conflicting_duplicates(records_df)
        assert conflicts_df.collect() == [
            (august(10), "FAC00007", 2000, 2000, 2000, 1, 12, 12)
        ]
    assert get_executed_plan_nodes([conflicts_df], "Join(skew=true)")


@pytest.mark.parametrize(
    ("splits", "small_bytes"), [(1, balancing.SMALL_BYTES), (10, -1)]
)
def test_profile_does_not_aggregate_repeated_values_per_day(
    spark, monkeypatch, splits, small_bytes
):
    monkeypatch.setattr(balancing, "SMALL_BYTES", small_bytes)
    reports = [
        record(
            facility_id=f"FAC{i}",
            facility_name=f"Clinic {i}",
            location=make_location(address=f"{i} Elm St", zip_code=f"{i:05d}"),
            snapshot_date=august(day),
        )
        for day in range(1, 11)
        for i in range(200)
    ]
    partitioned_df = materialize(
        create_records_df(spark, *reports).repartition(splits, "snapshot_date")
    )
    profile_df = profiles.profile_bronze_columns(partitioned_df)
    assert [
        row.distinct_values for row in profile_df.collect() if row.field == "zip"
    ] == [200] * 10
    assert max(get_output_row_counts(profile_df, "Aggregate")) < len(reports)
    assert ("REBALANCE" in plan(profile_df)) == (small_bytes < 0)


def test_profile_splits_skewed_partition_of_null_zip_codes(spark, large_sides):
    reports = [record(facility_id=f"FAC{i}", location=None) for i in range(2000)]
    records_df = materialize(create_records_df(spark, *reports).repartition(8))
    with changed_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    ):
        profile_df = profiles.profile_bronze_columns(records_df)
        assert (
            august(10),
            "facility_id",
            2000,
            0,
            0,
            2000,
            4,
            7,
        ) in profile_df.collect()
    assert any(
        node.hasSkewedPartition()
        for node in get_executed_plan_nodes([profile_df], "ShuffleRead")
    )
