"""Recover facility records from the lines that the sweep quarantined as malformed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.facilities import quality
from wardledger.facilities.schema import RECORD_FIELDS
from wardledger.functions.file_keys import is_batch_file
from wardledger.functions.json_mending import CLOSED, repair_json_objects
from wardledger.operators.rules import all_pass
from wardledger.sinks.exports import export_json_lines
from wardledger.sources.bronze import filter_malformed_lines, parse_records

RELOAD_FOLDER = "reload"
PARTIAL_FOLDER = "partial"


def salvage_records(lines: DataFrame) -> DataFrame:
    """Return a typed record for each JSON object with a facility id recovered from a malformed line.

    The result has the record fields plus `source_key`, `line_no`, `object_no` (position in the line)
    and the recovery `method`. `complete` is false for a truncated record, whose arrays may be missing
    elements. `loadable` is true if a record is complete and passes curation's validation rules.

    Only malformed lines are sent to Python, and the repaired JSON must pass the strict parser.
    """
    malformed_lines = filter_malformed_lines(
        lines.filter(is_batch_file(F.col("source_key")))
    )
    recovered = F.posexplode(
        repair_json_objects(F.col("line_text"), "facility_id")
    ).alias("index", "found")
    candidates = malformed_lines.select("source_key", "line_no", recovered).select(
        "source_key",
        "line_no",
        (F.col("index") + 1).cast("bigint").alias("object_no"),
        "found.method",
        F.col("found.json_text").alias("line_text"),
    )
    is_complete = F.col("method") != CLOSED
    is_valid = all_pass(quality.build_basic_rules()) & quality.has_snapshot_date()
    return (
        parse_records(candidates)
        .filter(F.col("facility_id").isNotNull())
        .withColumns({"complete": is_complete, "loadable": is_complete & is_valid})
    )


def write_salvaged_records(salvaged_df: DataFrame, folder: str) -> None:
    """Write the loadable records to `reload` as JSON Lines in the raw schema.

    Deduplication in curation could pick a truncated record over its intact copy, so truncated
    records go to `partial` with their source metadata for manual review. They are written as
    Parquet so that they can't be ingested as raw input.
    """
    loadable_df = salvaged_df.filter("loadable").select(*RECORD_FIELDS)
    export_json_lines(loadable_df, storage.join(folder, RELOAD_FOLDER))
    salvaged_df.filter(~F.col("complete")).write.parquet(
        storage.join(folder, PARTIAL_FOLDER)
    )
