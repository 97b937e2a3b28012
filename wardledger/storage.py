"""File and directory utilities for any Hadoop filesystem configured in the session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(root: str, *parts: str) -> str:
    """Append relative path segments to a path or URI."""
    return "/".join([root.rstrip("/"), *parts])


def _hadoop_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_scala_seq(spark: SparkSession, java_array):
    return spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(java_array)


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, with its scheme, so it resolves the same on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    # Fetching the listing as a single string takes one JVM call instead of several per entry.
    names = map(basename, _to_scala_seq(spark, paths).mkString("\0").split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the `_SUCCESS` marker, as Spark does after a successful write."""
    touch(spark, join(folder, SUCCESS_MARKER))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    (filesystem, source_path), target_path = _resolve_hadoop_path(
        spark, source
    ), _hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"can't move {source} to {target}")


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Move the non-hidden contents of `source` into `target`, merging directories of the same name."""
    existing_names = set(children(spark, target))
    for name in children(spark, source):
        (move_into if name in existing_names else move)(
            spark, join(source, name), join(target, name)
        )


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique directory path under `parent`. It is deleted on success and kept on failure."""
    working_dir = join(parent, uuid.uuid4().hex)
    yield working_dir
    filesystem, hadoop_path = _resolve_hadoop_path(spark, working_dir)
    filesystem.delete(hadoop_path, True)
