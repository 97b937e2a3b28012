"""Replay the state report as it would have run while the records were landing."""

from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardledger.defaults import FIRST_LOAD_AT, REPORT_DATE
from wardledger.facilities.quality import build_basic_rules
from wardledger.facilities.records import filter_landed_before
from wardledger.facilities.states import States
from wardledger.operators.rules import keep_valid
from wardledger.plans.state_report import PROCESSED, ReportOutput, generate_run_name
from wardledger.plans.state_rows import aggregate_counts_and_rejects


class Run(NamedTuple):
    """A run's input records, as-of date and name (`run_ts`)."""

    records: DataFrame
    today: date
    name: str


def scheduled_run_name(start: date | datetime) -> str:
    """Return a deterministic name for a replayed run. A date is treated as midnight UTC."""
    started_at = (
        start if isinstance(start, datetime) else datetime.combine(start, time(), UTC)
    )
    return generate_run_name(started_at, "000000")


def build_replay_runs(
    records: DataFrame,
    first_load_at: datetime = FIRST_LOAD_AT,
    today: date = REPORT_DATE,
) -> list[Run]:
    """Build three runs: the initial load, a full run at the start of `today`, and one an hour later."""
    midnight = datetime.combine(today, time(), UTC)
    schedule = [
        (first_load_at, filter_landed_before(records, first_load_at)),
        (midnight, records),
        (midnight + timedelta(hours=1), records),
    ]
    return [
        Run(input_df, start.date(), scheduled_run_name(start))
        for start, input_df in schedule
    ]


def append_runs_to_table(
    runs: list[Run], output: ReportOutput, states: States, output_root: str
) -> None:
    """Append each run's new rows to one of the report tables, in run order."""
    for run in runs:
        records, existing_counts = run.records, None
        if output is PROCESSED:
            # When only counts are needed, the validation rules can be pushed down to the scan.
            records = keep_valid(records, build_basic_rules())
            existing_counts = output.table(records.sparkSession, output_root).read()
        output.append(
            aggregate_counts_and_rejects(records, run.today, states, existing_counts),
            output_root,
            run.name,
            states,
        )
