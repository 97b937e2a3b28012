"""Tests for the models: exact rows and labels, test-set accuracy, and no data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    august,
    record,
    create_records_df,
    run_sql,
    make_accreditation,
)
from wardledger.models import queries
from wardledger.models.lapse_risk import predict_lapse_risk
from wardledger.models.peer_groups import assign_peer_groups
from wardledger.models.staffing import estimate_employee_counts
from wardledger.sources.tables import read_records
from wardledger.sql import statement, with_shared_views


@pytest.fixture(params=["sample", "large"])
def scaled_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir).fetchall()


def load_service_sets(data_dir: str) -> dict[str, set[str]]:
    latest_rows = fetch_sql_rows(
        with_shared_views("SELECT facility, services FROM latest"), data_dir
    )
    service_sets = {
        facility: {service.strip().lower() for service in services or [] if service}
        - {""}
        for facility, services in latest_rows
    }
    return {
        facility: services for facility, services in service_sets.items() if services
    }


def compute_squared_distances(service_sets: list[set[str]]) -> list[float]:
    counts = Counter(service for services in service_sets for service in services)
    return [
        sum(
            ((service in services) - count / len(service_sets)) ** 2
            for service, count in counts.items()
        )
        for services in service_sets
    ]


def test_lapse_model_returns_split_label_and_probability_per_term(spark, data_dir):
    sql = statement("models", "labelled_terms")
    rows = queries.lapse_risk_model(spark, data_dir).collect()
    assert_same_rows((row[:-1] for row in rows), fetch_sql_rows(sql, data_dir))
    assert all(0 <= row.lapse_probability <= 1 for row in rows)


def test_lapse_model_meets_auc_threshold_on_test_set(spark, scaled_dir):
    test_pdf = (
        queries.lapse_risk_model(spark, scaled_dir).where("split = 'test'").toPandas()
    )
    lapsed_scores, renewed_scores = (
        test_pdf.lapse_probability[test_pdf.lapsed == label] for label in (True, False)
    )
    auc = (
        np.sign(np.subtract.outer(lapsed_scores.values, renewed_scores.values)).mean()
        / 2
        + 0.5
    )
    assert len(test_pdf) >= 50 and auc >= (0.66 if len(test_pdf) >= 500 else 0.6)


def test_staffing_model_returns_split_and_estimate_per_facility(spark, data_dir):
    sql = statement("models", "latest_staff_counts")
    rows = queries.employee_count_estimates(spark, data_dir).collect()
    assert_same_rows((row[:-1] for row in rows), fetch_sql_rows(sql, data_dir))
    assert all(0 <= row.estimate < float("inf") for row in rows)


def test_staffing_model_outperforms_median_baseline_on_test_set(spark, scaled_dir):
    estimates_pdf = queries.employee_count_estimates(spark, scaled_dir).toPandas()
    train_pdf, test_pdf = (
        estimates_pdf[estimates_pdf.split == split] for split in ("train", "test")
    )

    def compute_log_mae(estimate) -> float:
        return np.abs(np.log1p(estimate) - np.log1p(test_pdf.employee_count)).mean()

    assert len(test_pdf) >= 100 and compute_log_mae(
        test_pdf.estimate
    ) <= 0.6 * compute_log_mae(train_pdf.employee_count.median())


@pytest.mark.parametrize(
    "query", [queries.lapse_risk_model, queries.employee_count_estimates]
)
def test_scoring_succeeds_after_observation_in_same_session(spark, sample_dir, query):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert query(spark, sample_dir).collect()


def test_held_out_labels_do_not_leak_into_staffing_model(spark, sample_dir):
    records_df = read_records(spark, sample_dir)
    employee_count = F.col("employee_count")
    modified_count = F.when(F.col("facility_id").endswith("0"), 7).otherwise(
        employee_count
    )
    before, after = (
        dict(estimate_employee_counts(df).select("facility_id", "estimate").collect())
        for df in (records_df, records_df.withColumn("employee_count", modified_count))
    )
    assert after == pytest.approx(before, abs=0.002)


def test_distances_are_measured_from_peer_group_centroid(spark, data_dir):
    service_sets = load_service_sets(data_dir)
    groups = defaultdict(list)
    labels = {}
    rows = queries.facility_peer_groups(spark, data_dir).collect()
    assert_same_rows(
        (row[:2] for row in rows),
        (
            (facility_id, len(services))
            for facility_id, services in service_sets.items()
        ),
    )
    for row in rows:
        assert (
            labels.setdefault(frozenset(service_sets[row.facility_id]), row.peer_group)
            == row.peer_group
        )
        groups[row.peer_group].append(row)
    assert set(groups) <= set(range(6))
    for members in groups.values():
        expected = compute_squared_distances(
            [service_sets[row.facility_id] for row in members]
        )
        assert [row.squared_distance for row in members] == pytest.approx(
            expected, abs=1e-8
        )


def test_peer_groups_explain_over_a_third_of_variance(spark, scaled_dir):
    groups_df = queries.facility_peer_groups(spark, scaled_dir)
    service_sets = load_service_sets(scaled_dir)
    service_counts = Counter(
        service for services in service_sets.values() for service in services
    )
    total_sum_of_squares = sum(
        count - count**2 / len(service_sets) for count in service_counts.values()
    )
    assert (
        groups_df.agg(F.sum("squared_distance")).first()[0]
        <= 0.65 * total_sum_of_squares
    )


def collect_peer_groups(spark, service_lists) -> list[int]:
    rows = (
        record(facility_id=f"FAC{n:05d}", services=services)
        for n, services in enumerate(service_lists)
    )
    return [
        row.peer_group
        for row in sorted(assign_peer_groups(create_records_df(spark, *rows)).collect())
    ]


def test_finds_large_clusters_despite_outliers_and_high_service_cardinality(spark):
    inliers = [
        [f"usual {group} {n}" for n in range(4)]
        for group in range(5)
        for _ in range(200)
    ]
    outliers = [
        [f"odd {group} {n}" for n in range(100 if group else 4100)]
        for group in range(41)
    ]
    labels = collect_peer_groups(spark, inliers + outliers)
    assert sorted(Counter(labels[:1000]).values()) == [200] * 5 and len(labels) == 1041


def test_distinct_vectors_get_separate_clusters_when_fewer_than_k(spark):
    first, second, third = collect_peer_groups(spark, [["a"], ["A "], ["a", "b"]])
    assert first == second != third


def test_staffing_model_uses_rare_service_despite_high_cardinality(spark):
    rows = [
        record(facility_id=f"FAC{n}x", services=[f"s{n % 400}"], employee_count=10)
        for n in range(2400)
    ]
    rare_service_headcounts = {"FAC1": 50, "FAC2": 50, "FAC3": 50, "FAC4": None}
    rows += [
        record(facility_id=k, services=["rare"], employee_count=n)
        for k, n in rare_service_headcounts.items()
    ]
    estimates_df = estimate_employee_counts(create_records_df(spark, *rows))
    assert estimates_df.where("split = 'missing'").first().estimate > 11


def test_held_out_labels_do_not_leak_into_lapse_model(spark):
    def predict_probabilities(renewed_test_terms: range) -> dict:
        def make_report(facility_number: int, valid_until: str, day: int) -> dict:
            accreditations = [
                make_accreditation(valid_until, body=f"body {facility_number % 2}")
            ]
            facility_id = f"FAC{facility_number}"
            return record(
                facility_id=facility_id,
                accreditations=accreditations,
                snapshot_date=august(day),
            )

        rows = [
            make_report(n, "2025-07-01" if n < 40 else "2025-07-20", 1)
            for n in range(60)
        ]
        rows += [
            make_report(n, "2027-01-01", 9)
            for n in [*range(0, 36, 2), 1, *renewed_test_terms]
        ]
        predictions_df = predict_lapse_risk(
            create_records_df(spark, *rows), queries.LAPSE_SPLITS
        )
        return dict(predictions_df.select("facility_id", "lapse_probability").collect())

    without_renewals = predict_probabilities(range(0))
    with_renewals = predict_probabilities(range(41, 60, 2))
    assert (
        with_renewals == pytest.approx(without_renewals, abs=1e-4)
        and with_renewals["FAC41"] > with_renewals["FAC42"]
    )
