"""An exact edit distance self-join that avoids all-pairs comparison within large groups.

Based on Pass-Join (Li, Deng, Wang and Feng, VLDB 2011). If a text is split into k + 1 segments, k
edits leave at least one segment intact and shift it by a bounded amount. The shorter text of a pair
is therefore indexed by its segments, the longer one probes for them at the few possible positions,
and only texts that share a bucket are compared.

Common phrases such as "general hospital" produce oversized buckets. In those, the shared segment is
removed from every member, along with any common prefix and suffix. This never increases a pair's
edit distance, and the algorithm is repeated on the remaining text.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.operators.balancing import repartition_by_cores
from wardledger.operators.joins import skew_aware_join, materialize_and_join
from wardledger.session import materialize

# Stop splitting a bucket once its index or probe side has at most this many texts.
_SMALL_BUCKET_SIZE = 32


def find_similar_texts(
    rows: DataFrame, key: str, group: str, text: str, max_edits: int
) -> DataFrame:
    """Return all row pairs in a `group` whose texts are within `max_edits` code point edits.

    `key` must be unique and `rows` is read several times. The result contains the smaller key, the
    larger key, the group and the edit distance.
    """
    rows = rows.select(key, group, text).toDF("key", "group", "text")
    texts = rows.groupBy("group", "text").count()
    exact_matches = texts.filter(F.col("count") > 1).select(
        "group", "text", "text", F.lit(0)
    )
    matches = materialize(
        _find_similar_pairs(texts.drop("count"), max_edits).union(exact_matches)
    )
    # A frequent text fans out into many pairs, so repartition its rows before the second join.
    left = skew_aware_join(
        rows.toDF("key_a", "group", "text_a"), matches, ["group", "text_a"]
    )
    right = rows.toDF("key_b", "group", "text_b")
    return (
        skew_aware_join(repartition_by_cores(left, "key_a"), right, ["group", "text_b"])
        .filter((F.col("edits") > 0) | (F.col("key_a") < F.col("key_b")))
        .select(
            F.least("key_a", "key_b").alias("key_a"),
            F.greatest("key_a", "key_b").alias("key_b"),
            "group",
            F.col("edits").cast("bigint"),
        )
    )


def _find_similar_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each pair of distinct texts within `max_edits` exactly once.

    For probe rows, `extra` is how much longer the text is than its matches. It is null for index rows.
    """
    length_diffs = F.array(F.lit(None), *map(F.lit, range(max_edits + 1)))
    members = texts.withColumns({"bucket": F.xxhash64("group"), "rest": F.col("text")})
    members = members.withColumn("extra", F.explode(length_diffs))
    leaf_buckets = []
    while True:
        members = materialize(
            _prune_buckets(_split_buckets(members, max_edits), max_edits)
        )
        leaf_buckets.append(members.filter(~F.col("crowded")))
        members = members.filter("crowded").drop("crowded")
        if members.isEmpty():
            break
        members = _strip_common_affixes(members)

    members = reduce(DataFrame.union, leaf_buckets)
    indexed = members.filter(F.col("extra").isNull()).select("bucket", "group", "text")
    probes = members.filter(F.col("extra").isNotNull()).select(
        "bucket", "group", "text", "extra"
    )
    indexed = indexed.withColumnRenamed("text", "text_a")
    probes = probes.withColumnRenamed("text", "text_b")
    return (
        skew_aware_join(probes, indexed, ["bucket", "group"])
        .filter((F.col("extra") > 0) | (F.col("text_a") < F.col("text_b")))
        .withColumn("edits", F.levenshtein("text_a", "text_b", max_edits))
        .filter(F.col("edits") > 0)
        .select("group", "text_a", "text_b", "edits")
        .distinct()
    )


def _split_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to one bucket per segment that it indexes or probes."""
    remainder = F.col("rest")
    length_diff = F.col("extra")
    segment = F.col("part")
    shifts = F.when(
        length_diff.isNull(), _shifts_to_array([(i, 0) for i in range(max_edits + 1)])
    )
    for diff in range(max_edits + 1):
        shifts = shifts.when(
            length_diff == diff, _shifts_to_array(_segment_shifts(diff, max_edits))
        )

    size = F.col("size")
    base_start, base_end = (
        F.floor(size * i / (max_edits + 1)).cast("int") for i in (segment, segment + 1)
    )
    start = base_start + F.col("shift")
    width = base_end - base_start
    return (
        members.withColumn("size", F.length(remainder) - F.zeroifnull(length_diff))
        .select("*", F.inline(shifts))
        .filter(
            (size >= 0)
            & (start >= 0)
            & (start + width <= size + F.zeroifnull(length_diff))
        )
        .withColumns(
            {
                "bucket": F.xxhash64(
                    "bucket", size, segment, F.substr(remainder, start + 1, width)
                ),
                "rest": F.concat(
                    F.left(remainder, start), F.substr(remainder, start + width + 1)
                ),
            }
        )
        .select(*members.columns)
        .distinct()
    )


def _prune_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Keep the buckets that can produce a pair, and flag oversized ones for another split."""
    members = materialize(members)
    is_index_row = F.col("extra").isNull()
    # Every indexed text also probes its own bucket, so a pair requires more than one probe.
    bucket_stats = (
        members.groupBy("bucket")
        .agg(
            F.count_if(is_index_row).alias("offers"),
            F.count("extra").alias("seekers"),
            F.min(F.length("rest")).alias("size"),
        )
        .filter((F.col("offers") > 0) & (F.col("seekers") > 1))
    )
    is_oversized = (F.least("offers", "seekers") > _SMALL_BUCKET_SIZE) & (
        F.col("size") > max_edits
    )
    bucket_flags = bucket_stats.select("bucket", is_oversized.alias("crowded"))
    return materialize_and_join(members, bucket_flags, ["bucket"])


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which would create more oversized buckets."""
    remainder = F.col("rest")
    bounds = members.groupBy("bucket").agg(
        F.array(F.min(remainder), F.max(remainder)).alias("forwards"),
        F.array(F.min(F.reverse(remainder)), F.max(F.reverse(remainder))).alias(
            "backwards"
        ),
        F.min(F.length(remainder)).alias("shortest"),
    )
    prefix_len, suffix_len = (
        _common_prefix_length(F.col(name)) for name in ("forwards", "backwards")
    )
    affix_len = F.least(prefix_len + suffix_len, "shortest")
    affix_lengths = bounds.select(
        "bucket", prefix_len.alias("head"), affix_len.alias("cut")
    )
    stripped = F.substr(
        remainder, F.col("head") + 1, F.length(remainder) - F.col("cut")
    )
    joined = materialize_and_join(members, affix_lengths, ["bucket"])
    return joined.withColumn("rest", stripped).select(*members.columns)


def _common_prefix_length(pair: Column) -> Column:
    """Return the common prefix length of two texts. Texts sorting between them share the prefix."""
    matches = F.zip_with(
        F.split(pair[0], ""), F.split(pair[1], ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = F.array_position(F.array_append(matches, False), False).cast("int")
    return F.least(first_mismatch - 1, F.length(pair[0]))


def _segment_shifts(length_diff: int, max_edits: int) -> list[tuple[int, int]]:
    """Return the possible (segment, shift) pairs, given the edits before and after each segment."""
    return [
        (segment, shift)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _shifts_to_array(shifts: list[tuple[int, int]]) -> Column:
    structs = (
        f"struct({segment} AS part, {shift} AS shift)" for segment, shift in shifts
    )
    return F.array(*map(F.expr, structs))
