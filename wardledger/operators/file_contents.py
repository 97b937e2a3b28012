"""Detect duplicate files (same lines, same order) without loading a whole file into one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.joins import skew_aware_join, materialize_and_join
from wardledger.operators.numbering import running_total
from wardledger.session import materialize

_LINES_PER_BLOCK = 100_000
_LANE_DIGITS = 16
_SUM_TYPE = "decimal(38, 0)"


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return `source_key` and a `content` fingerprint that matches exactly for duplicate files.

    Line numbers are only used for ordering, so gaps don't matter. Files already known to be unique
    may be omitted.

    The first pass sums each file's line hashes into an order-independent checksum, shuffling one
    row per file. Only files with matching checksums reach the second pass, which sums the SHA-256
    of each line combined with its rank.
    """
    block = F.floor(F.col("line_no") / _LINES_PER_BLOCK).alias("block")
    candidates = skew_aware_join(
        lines, _find_checksum_matches(lines), ["source_key"], "left_semi"
    )
    digests = materialize(
        candidates.select(
            "source_key", block, "line_no", F.sha2("line_text", 256).alias("digest")
        )
    )
    ranked = running_total(digests, "rank", F.lit(1), "source_key", "block", "line_no")
    lane_sums = [
        F.sum(
            F.conv(F.substring("digest", start, _LANE_DIGITS), 16, 10).cast(_SUM_TYPE)
        )
        for start in range(1, 64, _LANE_DIGITS)
    ]
    fingerprint = F.struct(
        F.count("*").alias("line_count"), F.array(*lane_sums).alias("digest")
    )
    return (
        ranked.withColumn("digest", F.sha2(F.concat_ws(":", "rank", "digest"), 256))
        .groupBy("source_key")
        .agg(fingerprint.alias("content"))
    )


def _find_checksum_matches(lines: DataFrame) -> DataFrame:
    checksum = F.sum(F.xxhash64("line_text").cast(_SUM_TYPE)).alias("checksum")
    files = materialize(lines.groupBy("source_key").agg(checksum))
    duplicates = files.groupBy("checksum").count().filter(F.col("count") > 1)
    return materialize_and_join(files, duplicates, ["checksum"], "left_semi").select(
        "source_key"
    )
