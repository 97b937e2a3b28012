"""Write pages to WARC archives with payload deduplication, and read archives as DataFrames.

Each file is streamed by a single task, so memory holds one record at a time.
"""

import hashlib
import uuid
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardledger import storage
from wardledger.llm.text_batches import Batches, slice_batches
from wardledger.llm.warc_format import encode_record, read_records
from wardledger.operators.joins import skew_aware_join
from wardledger.session import materialize
from wardledger.sinks.file_tasks import exists, resolve_arrow_path

MIN_REVISIT_BYTES = 100
FILE_BYTES = 256 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES, _BATCH_RECORDS = 4 << 20, 2000


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` into a new or empty folder.

    The payload is the UTF-8 encoded HTML. Among pages with identical payloads of at least
    `min_revisit_bytes`, the smallest id gets a response record and the rest get revisit records
    that refer to it. All records are dated `captured_at` (default: now). Files roll over once they
    reach `file_bytes`.

    A null `html` becomes an empty payload, and payloads are never truncated. A null `url` becomes
    `about:blank`, and control characters in URLs are percent-encoded. A row with a null id is
    always a response. Duplicate rows produce duplicate records, empty input produces no archives,
    and other columns are ignored.

    Tasks write to hidden temporary files, and only those from attempts that Spark accepted are
    committed by renaming. Failed or retried tasks therefore cause no corrupt files or duplicates.
    """
    spark = pages.sparkSession
    if storage.children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = storage.qualify(spark, folder)
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    hashed_pages = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.unhex(F.sha2("payload", 256))
    )
    originals = (
        hashed_pages.where(
            (F.length("payload") >= min_revisit_bytes) & F.isnotnull("page_id")
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last"),
        )
        .where(F.col("last") > F.col("original.page_id"))
        .drop("last")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    joined = skew_aware_join(
        hashed_pages, materialize(originals), ["digest"], "left", ["page_id"]
    )
    staged_files = joined.mapInArrow(
        partial(_write_files, folder, date, file_bytes), "name string"
    )
    materialize(staged_files).mapInArrow(
        partial(_commit_files, folder), "name string"
    ).count()
    storage.mark_complete(spark, folder)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read `*.warc.gz` records as rows of `file`, `offset`, `headers`, `payload` and `error`.

    Lengths, gzip checksums and declared digests are validated. An invalid record has `error` set,
    and the rest of its file is still read. Header names are lowercased. A folder without archives,
    or an empty file, produces no rows.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    # With the content column pruned, Spark only lists the files and assigns them to tasks by size.
    files = reader.option("pathGlobFilter", "*.warc.gz").load(path).select("path")
    return files.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def describe_pages(records: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Extract page fields from records written by `write_warc`. A corrupt record fails the job.

    The columns are `page_id`, `url`, `record_type`, `refers_to`, the `payload` stored in the record
    itself, and the `payload_bytes` and hex `payload_digest` of the page's full payload.
    """

    def get_header(name: str) -> Column:
        return F.try_element_at("headers", F.lit(name))

    error_message = F.format_string("%s at byte %d: %s", "file", "offset", "error")
    is_revisit = get_header("warc-type") == "revisit"
    declared_digest = F.substring_index(get_header("warc-payload-digest"), ":", -1)
    return records.where(
        F.assert_true(F.isnull("error"), error_message).isNull()
    ).select(
        get_header("page-id").cast(id_type).alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-type").alias("record_type"),
        get_header("refers-to-page-id").cast(id_type).alias("refers_to"),
        "payload",
        F.when(is_revisit, get_header("payload-length").cast("bigint"))
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
    )


def restore_pages(records: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Return each page's `page_id`, `url` and `html`, resolving revisits to the original payload."""
    pages = describe_pages(records, id_type)
    responses = pages.where(F.isnull("refers_to"))
    revisits = materialize(
        pages.where(F.isnotnull("refers_to")).select("page_id", "url", "payload_digest")
    )
    revisit_digests = revisits.select("payload_digest").distinct()
    payloads = skew_aware_join(
        responses, revisit_digests, ["payload_digest"], "left_semi", ["page_id"]
    )
    payloads = materialize(payloads.select("payload_digest", "payload").distinct())
    resolved_revisits = skew_aware_join(revisits, payloads, ["payload_digest"], "left")
    columns = "page_id", "url", F.col("payload").cast("string").alias("html")
    return responses.select(*columns).union(resolved_revisits.select(*columns))


def _record_id(page: dict, digest: bytes) -> str:
    record_hash = hashlib.sha256(
        repr((page["page_id"], page["url"])).encode() + digest
    ).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=record_hash[:16], version=4)}>"


def _encode_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original is None or page["page_id"] in (None, original["page_id"]):
        return encode_record(headers, _HTTP_HEAD % len(payload) + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": original["url"] or "about:blank",
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
        "Payload-Length": len(payload),
    }
    return encode_record(headers | revisit_headers, _HTTP_HEAD % len(payload))


def _write_files(folder: str, date: str, file_bytes: int, batches: Batches) -> Batches:
    filesystem, path = resolve_arrow_path(folder)
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    gzip_members = (_encode_page(page, date) for page in pages)
    for first_member in gzip_members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/_{name}.open", None, _BATCH_BYTES
        ) as stream:
            for member in chain([first_member], gzip_members):
                stream.write(member)
                if stream.tell() >= file_bytes:
                    break
        yield pa.record_batch({"name": [name]})


def _commit_files(folder: str, batches: Batches) -> Batches:
    filesystem, path = resolve_arrow_path(folder)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if not exists(filesystem, f"{path}/{name}"):
                filesystem.move(f"{path}/_{name}.open", f"{path}/{name}")
        yield batch


def _read_files(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch["path"].to_pylist()):
        filesystem, path = resolve_arrow_path(file)
        with BufferedReader(filesystem.open_input_file(path), _BATCH_BYTES) as stream:
            for record in read_records(stream):
                rows.append({"file": file, **vars(record)})
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
