"""Audits of rule violations, reject rates and reject resolution times."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.facilities import quality
from wardledger.facilities.records import get_attributable_records
from wardledger.facilities.states import States
from wardledger.functions.dates import days_between
from wardledger.operators.rules import Rule, all_pass, flag_violations


def flag_rule_violations(records: DataFrame, states: States) -> DataFrame:
    """Return records that don't pass all rules, flagging each violation rather than only the first.

    `bad_id` and `bad_state` are null where there is no value to test.
    """
    rules = [
        Rule("bad_id", quality.has_facility_id()),
        Rule("bad_name", quality.has_name()),
        Rule("bad_employee_count", quality.has_employee_count()),
        Rule("bad_state", quality.has_known_state(states)),
        Rule("no_accreditations", quality.has_accreditations()),
        Rule("no_snapshot_date", quality.has_snapshot_date()),
    ]
    flag_columns = [rule.reason for rule in rules]
    return flag_violations(records, rules).select(
        "source_key", "line_no", "facility_id", *flag_columns, "violations"
    )


def compute_reject_rate_alerts(
    records: DataFrame, baseline_days: int = 7, factor: int = 2
) -> DataFrame:
    """Compute each snapshot's reject rate; alert if above `factor` times the trailing baseline."""
    daily_counts = (
        records.filter(quality.has_snapshot_date())
        .groupBy(F.col("snapshot_date").alias("day"))
        .agg(
            F.count("*").alias("all"),
            F.count_if(~all_pass(quality.build_basic_rules())).alias("bad"),
        )
    )
    # Each day contributes to its own totals and to the baselines of the next `baseline_days` days.
    is_current_day = F.col("age") == 0
    totals = (
        daily_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .groupBy(F.date_add("day", F.col("age")).alias("snapshot_date"))
        .agg(
            F.sum(F.when(is_current_day, F.col("all"))).alias("records"),
            F.sum(F.when(is_current_day, F.col("bad"))).alias("rejects"),
            F.sum(F.when(~is_current_day, F.col("all"))).alias("baseline_records"),
            F.sum(F.when(~is_current_day, F.col("bad"))).alias("baseline_rejects"),
        )
        .filter(F.col("records").isNotNull())
    )
    decimal_counts = {
        name: F.col(name).cast("decimal(19, 0)")
        for name in ("rejects", "baseline_rejects")
    }
    exceeds_threshold = decimal_counts["rejects"] * F.col("baseline_records") > (
        decimal_counts["baseline_rejects"] * F.col("records") * factor
    )
    return totals.select(
        "snapshot_date",
        "records",
        "rejects",
        (F.col("rejects") / F.col("records")).alias("reject_rate"),
        (F.col("baseline_rejects") / F.col("baseline_records")).alias("baseline_rate"),
        exceeds_threshold.eqNullSafe(True).alias("alert"),
    )


def compute_reject_resolution_times(records: DataFrame, today: date) -> DataFrame:
    """Compute days until a valid record (or `today`) per facility, snapshot and reject reason."""
    reasons = [quality.BAD_NAME, quality.BAD_EMPLOYEE_COUNT]
    has_name = quality.has_name()
    has_employee_count = quality.has_employee_count()
    daily_counts = (
        get_attributable_records(records)
        .groupBy("facility_id", "snapshot_date")
        .agg(
            F.count_if(~has_name).alias(quality.BAD_NAME),
            F.count_if(has_name & ~has_employee_count).alias(
                quality.BAD_EMPLOYEE_COUNT
            ),
            F.max(F.when(has_name & has_employee_count, F.col("snapshot_date"))).alias(
                "good_on"
            ),
        )
    )
    lookahead_window = Window.partitionBy("facility_id").orderBy(
        F.desc("snapshot_date")
    )
    days_open = days_between("snapshot_date", F.coalesce("resolved_on", F.lit(today)))
    return (
        daily_counts.withColumn("resolved_on", F.min("good_on").over(lookahead_window))
        .unpivot(
            ["facility_id", "snapshot_date", "resolved_on"],
            reasons,
            "reject_reason",
            "count",
        )
        .filter(F.col("count") > 0)
        .select(
            "facility_id",
            "snapshot_date",
            "reject_reason",
            F.col("count").alias("rejected_records"),
            "resolved_on",
            days_open.alias("days_open"),
        )
    )
