"""Executor-side file operations for `named_files`.

Each task attempt writes to a unique path in the staging folder and then renames the file, so
failed, retried or duplicate attempts never leave a corrupt output file.
"""

import gzip
import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from posixpath import basename, dirname
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

PART_FILES_SCHEMA = "label string, piece string"

Batches = Iterator[pa.RecordBatch]

_COPY_BUFFER_BYTES = 4 * 1024 * 1024
_GZIP_LEVEL = 3

# Object store keys may contain segments that are invalid as folder names. On disk these are prefixed
# with this noncharacter, which Unicode reserves for internal use. All other keys are unchanged.
_PLACEHOLDER_CHAR = "\ufdd0"
_INVALID_SEGMENT_PATTERN = r"(?=\.{0,2}(?:/|\Z))"

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", qualified_path), safe="/:@")
    )


def stored_path(key: str) -> str:
    """Return the relative storage path for a key, escaped to prevent path traversal."""
    return re.sub(rf"(?<![^/]){_INVALID_SEGMENT_PATTERN}", _PLACEHOLDER_CHAR, key)


def path_to_key(path: str) -> str:
    """Convert a relative storage path back to its key."""
    return re.sub(rf"(?<![^/]){_PLACEHOLDER_CHAR}{_INVALID_SEGMENT_PATTERN}", "", path)


def exists(filesystem: fs.FileSystem, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def write_pieces(staging: str, batches: Batches) -> Batches:
    """Write a part file per run of consecutive rows with the same label, and yield the file list.

    Each label ends with the file key of its rows.
    """
    filesystem, staging_path = resolve_arrow_path(staging)
    part_files = []
    for label, runs in groupby(_group_consecutive_rows(batches), itemgetter(0)):
        part_path = _write_part_file(
            filesystem, staging_path, label, (content for _, content in runs)
        )
        part_files.append({"label": label, "piece": part_path})
    if part_files:
        yield pa.RecordBatch.from_pylist(part_files)


def publish(staging: str, root: str, opening: bytes, batches: Batches) -> Batches:
    """Concatenate each file's parts, which must arrive in order, and move it to its final path."""
    filesystem, staging_path = resolve_arrow_path(staging)
    _, root_path = resolve_arrow_path(root)
    part_files = (row for batch in batches for row in batch.to_pylist())
    for key, rows in groupby(part_files, itemgetter("key")):
        parts = [row["piece"] for row in rows]
        if opening:
            parts.insert(0, _write_part_file(filesystem, staging_path, key, [opening]))
        merged_path = (
            parts[0]
            if len(parts) == 1
            else _concatenate_files(filesystem, parts, filesystem, staging_path)
        )
        target = f"{root_path}/{stored_path(key)}"
        filesystem.create_dir(dirname(target))
        try:
            filesystem.move(merged_path, target)
        except OSError:
            moved_by_earlier_attempt = not exists(filesystem, merged_path) and exists(
                filesystem, target
            )
            if not moved_by_earlier_attempt:
                raise
    return iter(())


def copy_files(staging: str, target: str, batches: Batches) -> Batches:
    """Copy each listed file into the `target` folder."""
    filesystem, staging_path = resolve_arrow_path(staging)
    _, target_path = resolve_arrow_path(target)
    for batch in batches:
        for qualified_path in batch["path"].to_pylist():
            source_fs, source_path = resolve_arrow_path(qualified_path)
            temp_path = _concatenate_files(
                source_fs, [source_path], filesystem, staging_path
            )
            filesystem.move(temp_path, f"{target_path}/{basename(source_path)}")
    return iter(())


def move_files(source: str, target: str, batches: Batches) -> Batches:
    """Move each listed key from one root to another, skipping those an earlier attempt moved."""
    (filesystem, source_path), (_, target_path) = resolve_arrow_path(
        source
    ), resolve_arrow_path(target)
    for batch in batches:
        for path in map(stored_path, batch["source_key"].to_pylist()):
            if exists(filesystem, f"{source_path}/{path}"):
                filesystem.create_dir(dirname(f"{target_path}/{path}"))
                filesystem.move(f"{source_path}/{path}", f"{target_path}/{path}")
    return iter(())


def _group_consecutive_rows(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the label and concatenated content of each run of same-label rows within a batch."""
    for batch in batches:
        labels = pc.run_end_encode(batch["label"])
        runs = pa.ListArray.from_arrays(
            [0, *labels.run_ends.to_pylist()], batch["content"]
        )
        concatenated = pc.binary_join(runs, pa.scalar(b"", batch["content"].type))
        yield from zip(
            labels.values.to_pylist(), (content.as_buffer() for content in concatenated)
        )


def _new_temp_path(filesystem: fs.FileSystem, folder: str) -> str:
    filesystem.create_dir(folder)
    return f"{folder}/{uuid.uuid4().hex}"


def _write_part_file(
    filesystem: fs.FileSystem,
    folder: str,
    key: str,
    chunks: Iterable[bytes | pa.Buffer],
) -> str:
    part_path = _new_temp_path(filesystem, folder)
    with filesystem.open_output_stream(part_path, compression=None) as out:
        for chunk in chunks:
            # Concatenated gzip members form a valid gzip file.
            should_compress = key.endswith(".gz") and len(chunk) > 0
            out.write(
                gzip.compress(chunk, _GZIP_LEVEL, mtime=0) if should_compress else chunk
            )
    return part_path


def _concatenate_files(
    source_fs: fs.FileSystem,
    source_paths: list[str],
    target_fs: fs.FileSystem,
    folder: str,
) -> str:
    merged_path = _new_temp_path(target_fs, folder)
    with target_fs.open_output_stream(merged_path, compression=None) as out:
        for source in source_paths:
            with source_fs.open_input_stream(source, compression=None) as input_stream:
                shutil.copyfileobj(input_stream, out, _COPY_BUFFER_BYTES)
    return merged_path
