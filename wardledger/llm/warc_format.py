"""Encode and parse WARC 1.1 records (ISO 28500), stored as one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO
from urllib.parse import quote

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_GZIP_START = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_READ_BYTES, _INFLATE_BYTES = 1 << 14, 1 << 20
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A WARC record at byte `offset` in a file. Header names are lowercased.

    `payload` is the content block without any HTTP headers. A corrupt record has `error` set.
    """

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding length and block digest and omitting None headers."""
    fields = {name: value for name, value in headers.items() if value is not None}
    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields["Content-Length"] = len(block)
    lines = (f"{name}: {value}" for name, value in fields.items())
    escaped = (
        _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), line).encode()
        for line in lines
    )
    record = b"".join(
        [_LINE_END.join([b"WARC/1.1", *escaped]), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a file in order, holding one in memory at a time.

    After a corrupt record, reading resumes at the next gzip member, so no other records are lost.
    """
    offset, buffer, resyncing = 0, b"", False
    while buffer := buffer or stream.read(_READ_BYTES):
        member = _GzipMember(stream, buffer)
        try:
            record = _parse_record(member, offset)
        except (ValueError, EOFError, zlib.error) as exc:
            if not resyncing or member.began_as_record:
                yield Record(offset, error=str(exc))
            (offset, buffer), resyncing = _find_next_member(stream, offset + 1), True
        else:
            yield record
            offset, buffer, resyncing = offset + member.size, member.surplus, False


class _GzipMember:
    """A reader that lazily decompresses a single gzip member."""

    def __init__(self, stream: BinaryIO, start: bytes):
        self._stream = stream
        self._input = start
        self._taken = len(start)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._plain = bytearray()
        self.began_as_record = False

    @property
    def surplus(self) -> bytes:
        return self._inflater.unused_data

    @property
    def size(self) -> int:
        return self._taken - len(self.surplus)

    def read(self, length: int) -> bytes:
        while len(self._plain) < length and self._inflate():
            continue
        chunk = bytes(self._plain[:length])
        del self._plain[:length]
        return chunk

    def read_through(self, delimiter: bytes) -> bytes:
        search_start = 0
        while (index := self._plain.find(delimiter, search_start)) < 0:
            search_start = max(len(self._plain) - len(delimiter), 0)
            if not self._inflate():
                raise ValueError("the header has no end")
        return self.read(index + len(delimiter))

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        if not self._input:
            self._input = self._stream.read(_READ_BYTES)
            self._taken += len(self._input)
        inflated = self._inflater.decompress(self._input, _INFLATE_BYTES)
        if not (inflated or self._input):
            raise EOFError("the file ends within a record")
        self._plain += inflated
        self._input = self._inflater.unconsumed_tail
        return True


def _parse_record(member: _GzipMember, offset: int) -> Record:
    member.began_as_record = member.read(5) == b"WARC/"
    if not member.began_as_record:
        raise ValueError("not a WARC record")
    header_text = re.sub(
        r"\r\n[ \t]+", " ", member.read_through(_BLANK_LINE).decode(errors="replace")
    )
    fields = (line.partition(":") for line in header_text.split("\r\n")[1:-2])
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("the record states no length")
    block = member.read(int(headers["content-length"]))
    # Request one extra byte to reach the end of the member, where zlib verifies the CRC.
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise ValueError("the member doesn't end where the stated length does")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Revisit and segmented records declare the full payload's digest but store none or part of it.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-segment-number" not in headers
    )
    error = None
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        error = "the block digest is wrong"
    elif has_full_payload and not _digest_matches(
        headers.get("warc-payload-digest", ""), payload
    ):
        error = "the payload digest is wrong"
    return Record(offset, headers, payload, error)


def _digest_matches(declared_digest: str, content: bytes) -> bool:
    """Verify a hex or Base32 digest. Return True if it is missing or its algorithm is unknown."""
    algorithm, _, value = declared_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == _base32(digest)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _find_next_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Return the offset and initial bytes of the next candidate gzip member, if any."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer += chunk
        if (index := buffer.find(_GZIP_START)) >= 0:
            return offset + index, buffer[index:]
        skipped_bytes = max(len(buffer) - len(_GZIP_START), 0)
        offset = offset + skipped_bytes
        buffer = buffer[skipped_bytes:]
    return offset, b""
