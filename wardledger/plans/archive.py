"""Compact raw files into the input tables for audits, reports and models."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.facilities.states import US_STATES, States
from wardledger.operators.joins import skew_aware_join, with_new_keys
from wardledger.session import in_parallel, materialize
from wardledger.sinks.parquet_table import ParquetTable
from wardledger.sources.bronze import parse_records
from wardledger.sources.tables import SCHEMAS, create_literal_df, table_path
from wardledger.sources.text_files import list_files, read_lines, with_line_numbers


def archive_raw_files(
    spark: SparkSession, raw_root: str, data_dir: str, states: States = US_STATES
) -> None:
    """Ingest raw files with new keys, including empty files, into the tables in `data_dir`.

    Writes `facility_lines` (used by `restore_raw_files` to rebuild the files), `facility_records`
    (the parsed lines), `landed_files` and `state_names`. `landed_files` is written last, so an
    interrupted job can safely be rerun and will append only the missing lines.
    """

    def get_table(name: str) -> ParquetTable:
        return ParquetTable(spark, table_path(data_dir, name), SCHEMAS[name])

    manifest = get_table("landed_files")
    files = materialize(
        list_files(spark, raw_root).join(manifest.read(), "source_key", "left_anti")
    )
    lines = with_line_numbers(read_lines(files, raw_root))
    records = parse_records(
        skew_aware_join(lines, files, ["source_key"], spread_by=["line_no"])
    )

    def append_missing(name: str, df: DataFrame) -> None:
        keys = get_table(name).read().select("source_key", "line_no")
        existing = skew_aware_join(
            keys, files.select("source_key"), ["source_key"], "left_semi"
        )
        missing = (
            df if existing.isEmpty() else with_new_keys(df, existing, keys.columns)
        )
        get_table(name).append(missing)

    in_parallel(
        spark,
        lambda: append_missing("facility_lines", lines),
        lambda: append_missing("facility_records", records),
    )
    if not get_table("state_names").exists():
        state_rows = (
            {"state_code": code, "state_name": name} for code, name in states.items()
        )
        get_table("state_names").create(
            create_literal_df(spark, state_rows, SCHEMAS["state_names"])
        )
    manifest.append(files)
