"""Read raw (bronze) JSON Lines files as typed facility records."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardledger import storage
from wardledger.facilities.schema import RECORD_SCHEMA, RECORD_FIELDS
from wardledger.functions.dates import strict_date_sql, utc_today
from wardledger.functions.file_keys import BATCH_FOLDER
from wardledger.functions.json_text import (
    is_json_object,
    parse_json_object,
    parse_json_object_sql,
)
from wardledger.functions.text import sql_string_literal, whole_number_sql
from wardledger.operators.projection import with_pushdown_barrier
from wardledger.session import active_session
from wardledger.sources.file_reading import LINES_SCHEMA, RawLinesDataSource
from wardledger.sources.tables import create_literal_df
from wardledger.sources.text_files import list_files, read_lines, split_bytes

# Date directories before this date are excluded from the partitioned table.
FIRST_SNAPSHOT = date(2024, 1, 1)

# These fields are parsed as strings and cast afterwards, so both "12" and 12 are accepted.
_CONVERTERS = {"employee_count": whole_number_sql, "snapshot_date": strict_date_sql}

# Spark rejects concurrent registration of the same data source from multiple threads.
_REGISTRATION_LOCK = Lock()


def text_schema(fields: Sequence[str]) -> StructType:
    """Return the schema of the given record fields with all leaf fields as strings."""
    string_fields = {name: StructField(name, StringType()) for name in _CONVERTERS}
    return StructType([string_fields.get(name, RECORD_SCHEMA[name]) for name in fields])


def with_text_record(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse `line_text` into `record` using `text_schema`; null unless it is one strict JSON object."""
    return with_pushdown_barrier(
        lines_df, "record", parse_json_object("line_text", text_schema(fields))
    )


def typed_field_exprs(fields: Sequence[str] = RECORD_FIELDS) -> list[str]:
    """Return SQL expressions that cast the given `record` fields to their declared types."""
    return [
        f"{_CONVERTERS.get(name, str)(f'record.{name}')} AS {name}" for name in fields
    ]


def parse_records(
    lines_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Replace `line_text` with typed record fields, dropping lines that aren't a single JSON object.

    Keys are case-sensitive, and duplicate keys resolve to the last value. A type mismatch nulls
    only the affected field or array element.
    """
    parsed_df = with_text_record(lines_df, fields)
    other_columns = [name for name in lines_df.columns if name != "line_text"]
    return parsed_df.filter(F.col("record").isNotNull()).selectExpr(
        *typed_field_exprs(fields), *other_columns
    )


def filter_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty lines that `parse_records` drops."""
    return lines_df.filter((F.col("line_text") != "") & ~is_json_object("line_text"))


def read_bronze(
    spark: SparkSession,
    raw_root: str,
    fields: Sequence[str] = RECORD_FIELDS,
    files_df: DataFrame | None = None,
) -> DataFrame:
    """Read records and their `source_key` from all files under `raw_root`, or those in `files_df`."""
    lines_df = read_lines(
        list_files(spark, raw_root) if files_df is None else files_df, raw_root
    )
    return parse_records(lines_df.select("source_key", "line_text"), fields)


def enable_raw_tables(spark: SparkSession) -> None:
    """Register the data source that a session needs to read the raw tables in its catalog."""
    with _REGISTRATION_LOCK, active_session(spark):
        spark.dataSource.register(RawLinesDataSource)


def register_bronze_table(spark: SparkSession, name: str, raw_root: str) -> None:
    """Register a persistent view `name` over the nested records in the files under `raw_root`.

    Each query sees the files present at query time, including from any other session that has
    called `enable_raw_tables`. Registering the same name with another root replaces the view.
    """
    enable_raw_tables(spark)
    options = _source_options(spark, raw_root, "")
    options_sql = ", ".join(
        f"{option} = {sql_string_literal(value)}" for option, value in options.items()
    )
    # Spark passes a Python data source the query's options, not those stored with the table.
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name}_lines ({LINES_SCHEMA}) USING {RawLinesDataSource.name()}"
        f" LOCATION {sql_string_literal(options['root'])}"
    )
    record_sql = parse_json_object_sql("line_text", text_schema(RECORD_FIELDS))
    spark.sql(f"""CREATE OR REPLACE VIEW {name} AS
        SELECT {", ".join(typed_field_exprs())}, source_key
        FROM (SELECT source_key, string(line) AS line_text FROM {name}_lines WITH ({options_sql}))
        LATERAL VIEW OUTER explode(array({record_sql})) AS record
        WHERE record IS NOT NULL""")


def register_snapshot_table(
    spark: SparkSession, name: str, raw_root: str, today: date | None = None
) -> None:
    """Register the raw files as temp view `name`, partitioned by `batch/<yyyy-MM-dd>/` directory.

    `snapshot_date` is the directory name and `record_snapshot_date` is the record's own date. Only
    the date directory names are listed here. Each becomes a union branch, which Spark can prune
    with a `snapshot_date` filter before listing or opening its files. The view is session-scoped.
    Call this again to pick up new files and directories, or to switch to another root.
    """
    enable_raw_tables(spark)
    ordinals = range(FIRST_SNAPSHOT.toordinal(), (today or utc_today()).toordinal() + 1)
    valid_dates = {date.fromordinal(ordinal).isoformat() for ordinal in ordinals}

    def read_partition_lines(day: str) -> DataFrame:
        options = _source_options(spark, raw_root, f"{BATCH_FOLDER}/{day}/")
        lines_df = spark.read.load(
            format=RawLinesDataSource.name(), schema=LINES_SCHEMA, **options
        )
        return lines_df.select(F.lit(day), "source_key", F.col("line").cast("string"))

    partition_dates = sorted(
        valid_dates & set(storage.children(spark, storage.join(raw_root, BATCH_FOLDER)))
    )
    empty_df = create_literal_df(
        spark, [], "folder_date string, source_key string, line_text string"
    )
    records_df = parse_records(
        reduce(DataFrame.union, map(read_partition_lines, partition_dates), empty_df)
    )
    records_df = records_df.withColumnRenamed("snapshot_date", "record_snapshot_date")
    records_df.withColumnRenamed(
        "folder_date", "snapshot_date"
    ).createOrReplaceTempView(name)


def read_snapshots(
    spark: SparkSession, name: str, start_date: date, end_date: date
) -> DataFrame:
    """Read an inclusive range of date partitions from a view created by `register_snapshot_table`."""
    in_range = F.col("snapshot_date").between(
        start_date.isoformat(), end_date.isoformat()
    )
    return spark.table(name).filter(in_range)


def _source_options(spark: SparkSession, raw_root: str, folder: str) -> dict[str, str]:
    return {
        "root": storage.qualify(spark, raw_root),
        "folder": folder,
        "split_bytes": str(split_bytes(spark)),
        "cores": str(spark.sparkContext.defaultParallelism),
    }
