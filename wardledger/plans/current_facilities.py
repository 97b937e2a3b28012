"""Maintain one current row per facility by upserting each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.facilities import records as views
from wardledger.session import materialize
from wardledger.sinks.batch_tables import UpsertTable

# The ordering columns are stored in the table, so a merge never has to reread earlier deliveries.
_ORDER_COLUMNS = (*views.RECENCY_COLUMNS, "is_correction")
_SCHEMA = (
    "facility_id string, facility_name string, state_code string, employee_count bigint,"
    " accredited_until date, snapshot_date date, first_snapshot_date date,"
    " landed_at timestamp, source_key string, line_no bigint, is_correction boolean"
)


def merge_delivery(path: str, delivery: DataFrame, is_correction: bool = False) -> None:
    """Upsert the facilities that have a valid record in `delivery`.

    The latest record is kept regardless of delivery order, and corrections take precedence on ties,
    so the merge is idempotent. Only facilities in the delivery are written.
    """
    table = _table(delivery.sparkSession, path)
    candidates = views.filter_valid(delivery).select(
        views.facility_id(),
        views.facility_name(),
        views.state_code(),
        "employee_count",
        views.accredited_until(),
        F.col("snapshot_date").alias("first_snapshot_date"),
        *views.RECENCY_COLUMNS,
        F.lit(is_correction).alias("is_correction"),
    )
    incoming = materialize(_deduplicate_facilities(candidates))
    existing = table.read().join(incoming, "facility_id", "left_semi")
    table.write(_deduplicate_facilities(incoming.unionByName(existing)))


def read_current_facilities(spark: SparkSession, path: str) -> DataFrame:
    """Return the facilities as of the last completed merge."""
    return _table(spark, path).read().drop(*_ORDER_COLUMNS[1:])


def _deduplicate_facilities(df: DataFrame) -> DataFrame:
    value_columns = df.drop("facility_id", "first_snapshot_date").columns
    return (
        df.groupBy("facility_id")
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(*_ORDER_COLUMNS)).alias(
                "winner"
            ),
            F.min("first_snapshot_date").alias("first_snapshot_date"),
        )
        .select("facility_id", "winner.*", "first_snapshot_date")
    )


def _table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, _SCHEMA, ["facility_id"])
