"""Tests for lossless WARC round trips and handling of synthetically corrupted records."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from tests.llm.support import assert_matches_sql
from tests.support import (
    assert_same_rows,
    inject_first_attempt_failure,
    create_df,
    values,
)
from wardledger.llm.queries import archived_pages
from wardledger.llm.sql import statement
from wardledger.llm.warc import describe_pages, read_warc, restore_pages, write_warc
from wardledger.llm.warc_format import encode_record, read_records

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(block: bytes, **headers) -> bytes:
    return encode_record(
        {name.replace("_", "-"): value for name, value in headers.items()}, block
    )


def replace_in_record(record: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(record).replace(old, new))


def read_payloads_or_errors(*members: bytes) -> list:
    return [
        record.error or record.payload
        for record in read_records(io.BytesIO(b"".join(members)))
    ]


def test_round_trip_is_lossless_after_task_retries(spark, tmp_path, as_if_large):
    edge_case_html = "\r\n\r\nWARC/1.1\r\n\x00" + "\xe9" * 50
    large_html = random.Random(15).randbytes(2 << 20).hex()
    payloads = [
        edge_case_html,
        "x" * 99,
        None,
        "x" * 100,
        large_html,
        edge_case_html,
        "x" * 99,
        "",
        "x" * 100,
        edge_case_html,
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(payloads)
    ]
    output_dir = str(tmp_path / "a b%20+")
    write_warc(
        inject_first_attempt_failure(create_df(spark, PAGES_SCHEMA, rows[::-1])),
        output_dir,
        file_bytes=1,
    )
    records_df = read_warc(spark, output_dir)
    assert len(set(values(records_df, "file"))) == len(rows)
    revisits_df = describe_pages(records_df).filter("record_type = 'revisit'")
    actual = values(revisits_df, "page_id", "refers_to", "payload_bytes", "payload")
    assert actual == [(5, 0, 115, b""), (8, 3, 100, b""), (9, 0, 115, b"")]
    assert_same_rows(
        restore_pages(records_df).collect(), [(*row[:2], row[2] or "") for row in rows]
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        archived_pages(spark, sample_dir), statement("archived_pages"), sample_dir
    )


def test_handles_edge_case_ids_and_urls_duplicates_and_column_collisions(
    spark, tmp_path
):
    rows = [(None, None), (1, "a\r\nPage-ID: 9"), (1, "a\r\nPage-ID: 9"), (2, "b")]
    pages_df = create_df(
        spark, f"{PAGES_SCHEMA}, digest int", [(*row, "x" * 100, 0) for row in rows]
    )
    write_warc(pages_df, str(tmp_path))
    actual = values(
        describe_pages(read_warc(spark, str(tmp_path))), "page_id", "url", "refers_to"
    )
    duplicates = [(1, "a%0D%0APage-ID: 9", None)] * 2
    assert actual == [(None, "about:blank", None), *duplicates, (2, "b", 1)]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    write_warc(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert describe_pages(read_warc(spark, str(tmp_path / "none"))).collect() == []


def test_each_record_is_a_gzip_member_at_its_offset():
    members = [
        make_warc_record(random.Random(size).randbytes(size))
        for size in (0, 100_000, 5, 16_384)
    ]
    offsets = [record.offset for record in read_records(io.BytesIO(b"".join(members)))]
    assert offsets == [len(b"".join(members[:i])) for i in range(4)]
    assert gzip.decompress(members[0]).endswith(
        b"\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    assert read_payloads_or_errors(
        make_warc_record(bytes(5 << 20)), make_warc_record(b"next")
    ) == [bytes(5 << 20), b"next"]


def test_reports_corruption_without_losing_other_records():
    valid_record = make_warc_record(b"good")
    record = make_warc_record(b"body")
    cases = {
        replace_in_record(record, b"body", b"bodx"): "the block digest is wrong",
        replace_in_record(
            record, b"Length: 4", b"Length: 3"
        ): "the member doesn't end where",
        replace_in_record(
            record, b"Length: 4", b"Length: 40"
        ): "the member doesn't end where",
        replace_in_record(
            record, b"Length: 4", b"Length: -4"
        ): "the record states no length",
        make_warc_record(
            b"body", WARC_Payload_Digest="sha256:00"
        ): "the payload digest is wrong",
        gzip.compress(b"something else"): "not a WARC record",
        record[:-8] + bytes(8): "Error -3",
        b"junk \x1f\x8b\x08 junk": "Error -3",
    }
    for corrupt_record, expected_error in cases.items():
        before, error, after = read_payloads_or_errors(
            valid_record, corrupt_record, valid_record
        )
        assert before == after == b"good" and error.startswith(expected_error)
    for length in range(1, len(record)):
        assert read_payloads_or_errors(valid_record, record[:length]) == [
            b"good",
            "the file ends within a record",
        ]


def test_accepts_base32_sha1_digests_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"page").digest()).decode()
    headers = {
        "Content_Type": "application/http",
        "WARC_Payload_Digest": f"sha1:{digest}",
    }
    assert read_payloads_or_errors(
        make_warc_record(b"HTTP/1.1 200 OK\r\n\r\npage", **headers)
    ) == [b"page"]


def test_corrupt_record_yields_error_row_and_fails_describe_pages(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_warc_record(b"good") + make_warc_record(b"body")[:-20]
    )
    records_df = read_warc(spark, str(tmp_path))
    assert values(records_df, "error") == [None, "the file ends within a record"]
    with pytest.raises(Exception, match="ends within a record"):
        describe_pages(records_df).collect()
