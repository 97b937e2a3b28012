"""Builders for small synthetic inputs and helpers for comparing results."""

import gzip
import io
import json
import os
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger.facilities.schema import LANDED_RECORD_SCHEMA, RECORD_FIELDS
from wardledger.facilities.states import US_STATES
from wardledger.sources.tables import SCHEMAS, create_literal_df

TODAY = date(2025, 8, 15)

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_FILE_FIELDS = {"source_key": _TEXT, "size_bytes": _NUMBER}
_ARROW_SCHEMAS = {
    "facility_records": to_arrow_schema(LANDED_RECORD_SCHEMA),
    "resent_records": to_arrow_schema(LANDED_RECORD_SCHEMA),
    "facility_lines": pa.schema(
        {"source_key": _TEXT, "line_no": _NUMBER, "line_text": _TEXT}
    ),
    "landed_files": pa.schema(_FILE_FIELDS | {"landed_at": _TIME}),
    "arrival_notices": pa.schema(
        {
            "notice_id": _NUMBER,
            "sent_at": _TIME,
            "records": pa.list_(pa.struct(_FILE_FIELDS)),
        }
    ),
    "state_names": pa.schema({"state_code": _TEXT, "state_name": _TEXT}),
}


def august(day: int) -> date:
    return date(2025, 8, day)


def make_accreditation(valid_until, body="Board", accreditation_id="B-1") -> dict:
    return {
        "accreditation_body": body,
        "accreditation_id": accreditation_id,
        "valid_until": valid_until,
    }


def make_location(
    state="MI", address="1 Elm St", city="Elmton", zip_code="49503"
) -> dict:
    return {"address": address, "city": city, "state": state, "zip": zip_code}


def record(**overrides) -> dict:
    """Build a valid Michigan record with one accreditation expiring 92 days after `TODAY`."""
    return {
        "facility_id": "FAC00007",
        "facility_name": "Elmton Clinic",
        "location": make_location(),
        "employee_count": 12,
        "services": ["Dialysis", "Hospice", "Telehealth"],
        "labs": [{"lab_name": "Serum Bench", "certifications": ["LQM"]}],
        "accreditations": [make_accreditation("2025-11-15")],
        "snapshot_date": august(10),
        "source_key": "batch/2025-08-10/feed.jsonl",
        "line_no": 1,
        "landed_at": datetime(2025, 8, 10, 6, tzinfo=UTC),
    } | overrides


def make_json_line(**overrides) -> str:
    """Serialize a `record` as a raw JSON line. Overrides may have any JSON type."""
    fields = {
        name: value
        for name, value in record(**overrides).items()
        if name in RECORD_FIELDS
    }
    return json.dumps(fields, default=str, ensure_ascii=False)


def add_line_numbers(*records: dict) -> list[dict]:
    return [row | {"line_no": line_no} for line_no, row in enumerate(records, 1)]


def create_df(spark, schema: str, rows):
    columns = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def evaluate(column_fn, inputs: list, data_type: str = "string") -> list:
    """Apply a column function to each input in a Spark task."""
    df = create_df(
        SparkSession.active(), f"number int, value {data_type}", enumerate(inputs)
    )
    result_df = df.repartition(4).select(
        "number", column_fn(F.col("value")).alias("result")
    )
    return result_df.toArrow().sort_by("number")["result"].to_pylist()


def inject_failure(df):
    """Return a DataFrame that raises an error when its rows are evaluated."""
    return df.where(
        F.assert_true(F.spark_partition_id() < 0, "made-up failure").isNull()
    )


def inject_first_attempt_failure(df):
    """Return a DataFrame whose tasks fail on their first attempt, after emitting all rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def plan(df) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def edit_distance(a: str, b: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `max_distance`."""
    if abs(len(a) - len(b)) > max_distance:
        return None
    prev_row = list(range(len(b) + 1))
    for char_a in a:
        row = [prev_row[0] + 1]
        for i, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[i + 1] + 1, prev_row[i] + (char_a != char_b))
            )
        if min(row) > max_distance:
            return None
        prev_row = row
    return prev_row[-1] if prev_row[-1] <= max_distance else None


def create_records_df(spark, *records: dict):
    return create_literal_df(spark, add_line_numbers(*records), LANDED_RECORD_SCHEMA)


def make_file_lines(key: str, lines) -> list[dict]:
    return add_line_numbers(*({"source_key": key, "line_text": line} for line in lines))


def create_lines_df(spark, *lines: str, key="batch/2025-08-10/feed.jsonl"):
    return create_literal_df(
        spark, make_file_lines(key, lines), SCHEMAS["facility_lines"]
    )


def land(root: Path, key: str, *lines: str) -> Path:
    """Write a raw file under `root`, gzip-compressed if `key` ends in `.gz`."""
    path = root / key
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if key.endswith(".gz") else content)
    return path


def overwrite_with_sentinel(path: Path) -> None:
    """Overwrite a file with a sentinel to detect rereads, preserving its size and timestamps.

    The sentinel is a valid record with a snapshot date that no test input uses.
    """
    file_stat = path.stat()
    fields = {"facility_id": "FAC", "facility_name": "x", "employee_count": 0}
    sentinel = json.dumps(
        fields | {"location": {"state": "MI"}, "snapshot_date": "1999-1-1"}
    )
    content = (
        gzip.compress(sentinel.encode())
        if path.suffix == ".gz"
        else f"{sentinel}\n".encode()
    )
    assert len(content) <= file_stat.st_size
    path.write_bytes(content.ljust(file_stat.st_size, b"\0"))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def append_part_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, _ARROW_SCHEMAS[table]), part_path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all six input tables, each as three part files.

    Omitted tables are empty, except `state_names`, which defaults to `US_STATES`.
    """
    states = [
        {"state_code": code, "state_name": name} for code, name in US_STATES.items()
    ]
    for table in _ARROW_SCHEMAS:
        rows = ({"state_names": states} | tables).get(table, [])
        for part in range(3):
            append_part_file(folder, table, rows[part::3])
    return str(folder)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in _ARROW_SCHEMAS:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    return connection.sql(sql)


def to_multiset(rows) -> Counter:
    """Normalize Spark or DuckDB rows into a multiset for order-independent comparison."""

    def normalize(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return round(value, 9) if isinstance(value, float) else value

    return Counter(map(normalize, rows))


def assert_same_rows(actual, expected, about: str = "") -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{about}\nsurplus: {extra[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall(), about=data_dir)


def values(df, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_visible_files(root: Path) -> dict[str, bytes]:
    """Return the contents of all non-hidden files under `root`, keyed by relative path."""
    paths = (
        path.relative_to(root) for path in sorted(root.rglob("*")) if path.is_file()
    )
    visible_paths = (
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    )
    return {str(path): (root / path).read_bytes() for path in visible_paths}


# Simulate large inputs by forcing many splits, tasks and Arrow batches.
LARGE_INPUT_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
