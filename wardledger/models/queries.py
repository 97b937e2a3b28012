"""Named queries that run the models on a directory of input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardledger.defaults import PERIOD_START, REPORT_DATE, WINDOW_DAYS
from wardledger.models.lapse_risk import TEST, TRAIN, UPCOMING, predict_lapse_risk
from wardledger.models.peer_groups import assign_peer_groups
from wardledger.models.staffing import estimate_employee_counts
from wardledger.sources.tables import read_records

# Exclude terms that expired in the last two weeks, as their renewal may still be pending.
LAPSE_SPLITS = {
    TRAIN: (PERIOD_START, date(2025, 7, 15)),
    TEST: (date(2025, 7, 16), date(2025, 7, 31)),
    UPCOMING: (REPORT_DATE, REPORT_DATE + timedelta(days=WINDOW_DAYS)),
}


def lapse_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of non-renewal for past and upcoming accreditation terms."""
    return predict_lapse_risk(read_records(spark, data_dir), LAPSE_SPLITS)


def employee_count_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every facility's employee count, as a suggested value where the count is missing."""
    return estimate_employee_counts(read_records(spark, data_dir))


def facility_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into six groups by services, with squared distances to the centroids."""
    return assign_peer_groups(read_records(spark, data_dir))
