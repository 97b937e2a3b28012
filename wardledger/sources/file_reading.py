"""Executor-side helpers for `text_files`: list directories and split files into lines."""

import gzip
import hashlib
import re
import sys
import zlib
from collections.abc import Iterator
from io import BufferedReader
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from wardledger.sinks.file_tasks import (
    Batches,
    resolve_arrow_path,
    path_to_key,
    stored_path,
)

FILE_LISTING_SCHEMA = pa.schema(
    {
        "source_key": pa.string(),
        "size_bytes": pa.int64(),
        "landed_at": pa.timestamp("us", "UTC"),
    }
)
LINES_SCHEMA = "source_key string, line binary, split_start bigint, serial bigint, ends_block boolean"
CONTENT_STATS_SCHEMA = "source_key string, stored_bytes bigint, content_bytes bigint, content_sha256 string"

# The last line of a truncated or corrupt gzip file ends with this marker, so it fails parsing.
CORRUPT_GZIP_MARKER = b"<the rest of this gzip file is unreadable>"

_BLOCK_BYTES = 4 * 1024 * 1024
_ENTRIES_PER_BATCH = 10_000
_UNCOMMITTED_FOLDER_PATTERN = re.compile(
    r"/(_staging-[0-9a-f]{32}|_temporary/\d+/(_temporary|task_\w+))\Z"
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def walk_files(
    filesystem: fs.FileSystem, root: str, folder: str, depth: int = -1
) -> Iterator[dict]:
    """Recursively list the files in `folder`, a key prefix that is empty or ends in a slash.

    Directories at `depth` are yielded without a size, not traversed. A missing one yields nothing.
    """
    root = root.rstrip("/")
    path = f"{root}/{stored_path(folder[:-1])}" if folder else root or "/"
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        return
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    checksum_names = {f".{entry.base_name}.crc" for entry in entries if entry.is_file}
    for entry in entries:
        key = folder + path_to_key(entry.base_name)
        if entry.is_file and entry.base_name not in checksum_names:
            yield {
                "source_key": key,
                "size_bytes": entry.size,
                "landed_at": entry.mtime_ns // 1000,
            }
        elif (
            entry.type == fs.FileType.Directory
            and not _UNCOMMITTED_FOLDER_PATTERN.search(entry.path)
        ):
            if depth == 1:
                yield {"source_key": f"{key}/"}
            else:
                yield from walk_files(filesystem, root, f"{key}/", depth - 1)


def enter_folders(qualified_root: str, depth: int, batches: Batches) -> Batches:
    """Expand the directories in a listing into their contents, passing files through unchanged."""
    filesystem, root = resolve_arrow_path(qualified_root)
    entries = (
        entry
        for row in _iter_rows(batches)
        for entry in (
            walk_files(filesystem, root, row["source_key"], depth)
            if row["size_bytes"] is None
            else [row]
        )
    )
    while batch_entries := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_entries, FILE_LISTING_SCHEMA)


def read_splits(qualified_root: str, batches: Batches) -> Batches:
    """Yield the lines of each split, defined by a `source_key` and `start` and `end` byte offsets."""
    filesystem, root = resolve_arrow_path(qualified_root)
    for split in _iter_rows(batches):
        yield from _read_split(filesystem, root, **split)


def measure_contents(qualified_root: str, batches: Batches) -> Batches:
    """Compute each listed file's uncompressed size and SHA-256; null if decompression fails."""
    filesystem, root = resolve_arrow_path(qualified_root)
    for file in _iter_rows(batches):
        key = file["source_key"]
        digest = hashlib.sha256()
        content_bytes = 0
        for chunk in _read_chunks(
            filesystem, f"{root}/{stored_path(key)}", 0, file["size_bytes"]
        ):
            if chunk is None:
                digest = content_bytes = None
            else:
                digest.update(chunk)
                content_bytes += len(chunk)
        yield pa.record_batch(
            {
                "source_key": [key],
                "stored_bytes": [file["size_bytes"]],
                "content_bytes": pa.array([content_bytes], pa.int64()),
                "content_sha256": pa.array(
                    [digest and digest.hexdigest()], pa.string()
                ),
            }
        )


class RawLinesDataSource(DataSource):
    """Reads lines from all files under the `root` and `folder` options, re-listing on every query."""

    @classmethod
    def name(cls) -> str:
        return "raw_lines"

    def schema(self) -> str:
        return LINES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        int_options = (int(self.options[name]) for name in ("split_bytes", "cores"))
        return _RawLinesReader(
            self.options["root"], self.options["folder"], *int_options
        )


class _RawLinesReader(DataSourceReader):
    def __init__(self, root: str, folder: str, split_bytes: int, cores: int):
        self.root = root
        self.folder = folder
        self.split_bytes = split_bytes
        self.cores = cores

    def partitions(self) -> list[InputPartition]:
        splits = []
        for file in walk_files(*resolve_arrow_path(self.root), self.folder):
            key, size = file["source_key"], file["size_bytes"]
            split_size = max(size, 1) if key.endswith(".gz") else self.split_bytes
            splits += [
                (key, start, min(start + split_size, size))
                for start in range(0, size, split_size)
            ]
        splits.sort(key=lambda split: split[1] - split[2])
        num_tasks_by_size = (
            sum(end - start for _, start, end in splits) // self.split_bytes
        )
        num_tasks = min(max(num_tasks_by_size, self.cores), len(splits)) or 1
        return [
            InputPartition(splits[task_index::num_tasks])
            for task_index in range(num_tasks)
        ]

    def read(self, partition: InputPartition) -> Batches:
        filesystem, root = resolve_arrow_path(self.root)
        for split in partition.value:
            yield from _read_split(filesystem, root, *split)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _read_split(
    filesystem: fs.FileSystem, root: str, source_key: str, start: int, end: int
) -> Batches:
    lines_read = 0
    for block in _align_chunks_to_lines(
        _read_chunks(filesystem, f"{root}/{stored_path(source_key)}", start, end)
    ):
        if lines := block.splitlines():
            serials = np.arange(lines_read, lines_read := lines_read + len(lines)) + 1
            yield pa.record_batch(
                {
                    "source_key": pa.repeat(source_key, len(lines)),
                    "line": pa.array(lines, pa.binary()),
                    "split_start": np.full(len(lines), start),
                    "serial": serials,
                    "ends_block": serials == lines_read,
                }
            )


def _read_chunks(
    filesystem: fs.FileSystem, path: str, start: int, end: int
) -> Iterator[bytes | None]:
    """Yield the bytes of lines starting in a split, or of a whole gzip file. None signals corruption."""
    with BufferedReader(filesystem.open_input_file(path), 64 * 1024) as stream:
        if path.endswith(".gz"):
            gzip_stream = gzip.GzipFile(fileobj=stream, mode="rb")
            try:
                while chunk := gzip_stream.read1(_BLOCK_BYTES):
                    yield chunk
            except (EOFError, gzip.BadGzipFile, zlib.error):
                yield None
            return
        if start:
            stream.seek(start - 1)
            stream.readline()
        while chunk := stream.read(min(_BLOCK_BYTES, max(end - stream.tell(), 0))):
            yield chunk if chunk.endswith(b"\n") else chunk + stream.readline()


def _align_chunks_to_lines(chunks: Iterator[bytes | None]) -> Iterator[bytes]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += CORRUPT_GZIP_MARKER if chunk is None else chunk
        if len(buffer) >= _BLOCK_BYTES and (line_boundary := buffer.rfind(b"\n") + 1):
            yield bytes(buffer[:line_boundary])
            del buffer[:line_boundary]
    yield bytes(buffer)
