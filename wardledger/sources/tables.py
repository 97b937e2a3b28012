"""Read input tables, stored as `<table>.parquet` files or directories in one data directory."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger import storage
from wardledger.facilities.schema import LANDED_RECORD_SCHEMA
from wardledger.facilities.states import States

SCHEMAS: Mapping[str, StructType | str] = {
    "facility_records": LANDED_RECORD_SCHEMA,
    "resent_records": LANDED_RECORD_SCHEMA,
    "facility_lines": "source_key string, line_no bigint, line_text string",
    "landed_files": "source_key string, size_bytes bigint, landed_at timestamp",
    "arrival_notices": (
        "notice_id bigint, sent_at timestamp,"
        " records array<struct<source_key: string, size_bytes: bigint>>"
    ),
    "state_names": "state_code string, state_name string",
}

# By default, the file stream source skips files over a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# A state code is two uppercase letters.
_MAX_STATES = 26 * 26


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned facility records."""
    return read_table(spark, data_dir, "facility_records")


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived text of the landed files, one row per line."""
    return read_table(spark, data_dir, "facility_lines")


def read_states(spark: SparkSession, data_dir: str) -> States:
    """Collect the valid states. The lookup is small enough to inline as literals, avoiding a join."""
    rows = read_table(spark, data_dir, "state_names").take(_MAX_STATES + 1)
    if len(rows) > _MAX_STATES:
        raise ValueError("state_names has more rows than there are two-letter codes")
    return {row.state_code: row.state_name for row in rows}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    path_glob = storage.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(path_glob)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame, such as a run summary, that can be read without a Spark job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
