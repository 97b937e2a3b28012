"""File keys: paths relative to a root folder, such as `batch/2025-08-10/feed.jsonl`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_FOLDER = "batch"


def is_trigger_file(key: Column) -> Column:
    """Check whether this file's arrival triggers the state report."""
    return key.startswith(f"{BATCH_FOLDER}/") & key.endswith(".jsonl")


def is_batch_file(key: Column) -> Column:
    """Check whether this is a plain or gzipped JSON Lines file under `batch/`."""
    return key.startswith(f"{BATCH_FOLDER}/") & (
        key.endswith(".jsonl") | key.endswith(".jsonl.gz")
    )


def batch_segment(key: Column) -> Column:
    """Return the path segment after `batch/`, which is usually but not always a snapshot date."""
    return F.split_part(key, F.lit("/"), F.lit(2))


def parent_folder(key: Column) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return F.left(key, F.length(key) - F.length(F.substring_index(key, "/", -1)) - 1)


def file_stem(key: Column) -> Column:
    """Return the base name with `.jsonl.gz` and `.jsonl` removed."""
    basename = F.substring_index(key, "/", -1)
    return F.replace(F.replace(basename, F.lit(".jsonl.gz")), F.lit(".jsonl"))
