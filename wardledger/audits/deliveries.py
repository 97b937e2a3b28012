"""File delivery audits: data quality, late arrivals, duplicates and storage notifications."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.facilities.quality import has_snapshot_date
from wardledger.functions.arrays import length_or_zero
from wardledger.functions.dates import days_between, to_micros, micros_between, utc_date
from wardledger.functions.file_keys import BATCH_FOLDER, is_batch_file
from wardledger.operators.file_contents import find_duplicate_files
from wardledger.operators.joins import materialize_and_join
from wardledger.plans.expiry_rules import BAD_JSON, evaluate_lines
from wardledger.session import materialize


def audit_file_quality(
    lines: DataFrame, files: DataFrame, run_date: date, window_days: int
) -> DataFrame:
    """Return validation counts for each listed file and whether the expiry sweep reads it."""
    is_sweep_input = is_batch_file(F.col("source_key"))
    input_lines = lines.select(
        "source_key",
        (F.col("line_text") == "").alias("empty"),
        F.when(is_sweep_input, F.col("line_text")).alias("line_text"),
    )
    reject_reason = F.col("finding.reject_reason")
    aggregations = {
        "line_count": F.count("*"),
        "empty_lines": F.count_if("empty"),
        "malformed_lines": F.count_if(reject_reason == BAD_JSON),
        "rejected_records": F.count_if(reject_reason != BAD_JSON),
        "accepted_records": F.count("finding") - F.count(reject_reason),
        "rejected_elements": F.sum(length_or_zero("finding.undated")),
        "expiring": F.sum(length_or_zero("finding.expiring")),
    }
    file_metrics = (
        evaluate_lines(input_lines, run_date, window_days)
        .groupBy("source_key")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return files.join(file_metrics, "source_key", "left").select(
        "source_key",
        is_sweep_input.alias("swept"),
        *(F.zeroifnull(name).alias(name) for name in aggregations),
    )


def report_late_arrivals(records: DataFrame) -> DataFrame:
    """Report record counts and cumulative completeness per snapshot by days of delay.

    `misfiled` counts the records delivered outside their snapshot's folder.
    """
    expected_prefix = F.concat_ws("/", F.lit(BATCH_FOLDER), "snapshot_date", F.lit(""))
    misfiled_count = F.when(
        F.col("source_key").startswith(expected_prefix), 0
    ).otherwise(F.col("count"))
    days_late = days_between("snapshot_date", utc_date("landed_at")).alias("days_late")
    counts_by_delay = (
        records.filter(has_snapshot_date())
        .groupBy("snapshot_date", days_late, "source_key")
        .count()
        .groupBy("snapshot_date", "days_late")
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("files"),
            F.sum(misfiled_count).alias("misfiled"),
        )
    )
    snapshot_window = Window.partitionBy("snapshot_date")
    share = F.sum("records").over(snapshot_window.orderBy("days_late")) / F.sum(
        "records"
    ).over(snapshot_window)
    return counts_by_delay.withColumn("cumulative_share", share)


def find_redelivered_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return listed files whose non-empty lines duplicate those of an earlier file."""
    duplicate_files = find_duplicate_files(lines.filter(F.col("line_text") != ""))
    listed_duplicates = materialize(
        duplicate_files.join(files.select("source_key", "landed_at"), "source_key")
    )
    original_files = listed_duplicates.groupBy("content").agg(
        F.min(F.struct("landed_at", "source_key")).alias("original")
    )
    delay_micros = micros_between("original.landed_at", "landed_at")
    return (
        materialize_and_join(listed_duplicates, original_files, ["content"])
        .filter(F.col("source_key") != F.col("original.source_key"))
        .select(
            "source_key",
            F.col("original.source_key").alias("original_key"),
            "content.line_count",
            F.call_function("div", delay_micros, F.lit(1_000_000)).alias(
                "delay_seconds"
            ),
        )
    )


def reconcile_notifications(
    files: DataFrame, notices: DataFrame, max_delay: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Reconcile storage notices against the file listing.

    Each file gets the first status that applies: `unlisted` (missing from the listing),
    `unannounced` (not in any notice), `hidden` (never the first file in a notice), `slow` (first
    notice sent more than `max_delay` after it landed) or `ok`.
    """
    notices_by_file = (
        notices.select(
            "*", F.posexplode("records.source_key").alias("index", "source_key")
        )
        .filter(F.col("source_key").isNotNull())
        .groupBy("source_key")
        .agg(
            F.count_distinct("notice_id").alias("notices"),
            F.min("sent_at").alias("first_sent_at"),
            F.min("index").alias("best_index"),
        )
    )
    status = (
        F.when(F.col("landed_at").isNull(), "unlisted")
        .when(F.col("notices").isNull(), "unannounced")
        .when(F.col("best_index") > 0, "hidden")
        .when(
            micros_between("landed_at", "first_sent_at") > to_micros(max_delay), "slow"
        )
        .otherwise("ok")
    )
    return files.join(notices_by_file, "source_key", "full").select(
        "source_key",
        "landed_at",
        F.zeroifnull("notices").alias("notices"),
        "first_sent_at",
        status.alias("status"),
    )
