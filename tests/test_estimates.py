"""Test approximate aggregations and fuzzy name matching against exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    TODAY,
    assert_same_rows,
    edit_distance,
    record,
    create_records_df,
    run_sql,
)
from wardledger.audits.profiles import frequent_facility_ids
from wardledger.catalog import QUERIES
from wardledger.facilities.states import US_STATES
from wardledger.insights import estimates
from wardledger.sql import statement


def get_exact_rows_by_key(sql: str, data_dir: str) -> dict:
    """Run a SQL query and index its rows by the first two columns."""
    return {row[:2]: row[2:] for row in run_sql(sql, data_dir).fetchall()}


def index_by_key(df) -> dict:
    rows = df.collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row for row in rows}


def test_rollup_is_within_five_percent_at_every_level(spark, data_dir):
    sql = statement("insights", "exact_accredited_rollup")
    expected = get_exact_rows_by_key(sql, data_dir)
    actual = index_by_key(QUERIES["approx_accredited_rollup"](spark, data_dir))
    assert actual.keys() == expected.keys()
    for key, (facility_count, record_count) in expected.items():
        assert actual[key].facilities_estimate == pytest.approx(
            facility_count, rel=0.05, abs=2
        )
        assert actual[key].records == record_count


def test_sketches_stay_small_and_merge_without_double_counting(spark):
    records_df = create_records_df(spark, record()).withColumn(
        "n", F.expr("explode(sequence(1, 200000))")
    )
    records_df = records_df.withColumn("facility_id", F.concat(F.lit("FAC"), "n"))
    sketches_df = estimates.build_daily_sketches(records_df, US_STATES)
    assert len(sketches_df.first().facilities) < 40_000
    for row in estimates.compute_weekly_rollup(
        sketches_df.union(sketches_df)
    ).collect():
        assert row.facilities_estimate == pytest.approx(200_000, rel=0.02)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    sql = statement("insights", "sorted_remaining_days")
    expected = get_exact_rows_by_key(sql, data_dir)
    actual = index_by_key(QUERIES["approx_expiry_quantiles"](spark, data_dir))
    assert actual.keys() == expected.keys()
    for key, (days,) in expected.items():
        row, tolerance = actual[key], 0.01 * len(days) + 1
        assert (row.elements, row.min_days, row.max_days) == (
            len(days),
            days[0],
            days[-1],
        )
        for quantile, value in (
            (0.1, row.p10_days),
            (0.5, row.p50_days),
            (0.9, row.p90_days),
        ):
            min_rank = bisect_left(days, value) + 1
            max_rank = bisect_right(days, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(days) <= max_rank + tolerance
            )


def test_finds_all_frequent_ids_and_excludes_rare_ids(spark, data_dir):
    sql = statement("audits", "records_per_facility_id")
    expected = get_exact_rows_by_key(sql, data_dir)
    actual = index_by_key(QUERIES["frequent_facility_ids"](spark, data_dir))
    assert actual.keys() >= {
        key for key, (count, total) in expected.items() if count * 50 >= total
    }
    for key, row in actual.items():
        count, total = expected[key]
        assert row.snapshot_records == total and count * 100 >= total
        assert abs(row.records_estimate - count) * 200 <= total


def test_finds_frequent_ids_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    facility_id = (
        F.when(bucket < 20, "JUST 2%")
        .when(bucket < 29, "UNDER 1%")
        .otherwise(F.hex("id"))
    )
    columns = {"facility_id": facility_id, "snapshot_date": F.lit(TODAY)}
    (row,) = frequent_facility_ids(spark.range(400_000).withColumns(columns)).collect()
    assert row.facility_id == "JUST 2%" and row.records_estimate == pytest.approx(
        8000, abs=2000
    )


def test_similar_names_match_brute_force_comparison(spark, data_dir):
    sql = statement("insights", "names_per_zip_code")
    expected = [
        (id_a, id_b, zip_code, distance)
        for zip_code, facilities in run_sql(sql, data_dir).fetchall()
        for (id_a, name_a), (id_b, name_b) in combinations(sorted(facilities), 2)
        if (distance := edit_distance(name_a.lower(), name_b.lower(), 2)) is not None
    ]
    assert_same_rows(
        QUERIES["similar_facility_names"](spark, data_dir).collect(), expected
    )
