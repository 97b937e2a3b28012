"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

The index follows Li, Yu and Koudas, "LES3: Learning-based exact set similarity search" (2021).
Similar sets are partitioned into groups of bounded size, and the matrix records which tokens are
in each group's union. A set's overlap with the union is an upper bound on its overlap with any
member, so groups that cannot meet the threshold are pruned. The bound is applied in three
progressively tighter stages:

1. against the union of all other documents, which prunes most sets cheaply;
2. between groups, on the rarest tokens of their members, to avoid joining on common tokens;
3. between each member and the full union of a group that passed the second stage.

The grouping affects only performance, not results. Shingles are compared by 64-bit hashes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm import token_groups
from wardledger.llm.corpus import row_key, get_column_type
from wardledger.llm.grouping import apply_per_group
from wardledger.llm.links import (
    TILE_SUMMARY_SCHEMA,
    group_by_fingerprint,
    resolve_links,
)
from wardledger.operators.joins import (
    skew_aware_join,
    join_with_key_counts,
    materialize_and_join,
)
from wardledger.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Approximate limits on members and tokens per group. A single document may exceed the token limit.
GROUP_MEMBERS = 128
GROUP_TOKENS = 1 << 18

# The fraction of a set's tokens that the first stage probes beyond those allowed to be unmatched.
_EXTRA_PROBE_FRACTION = 0.15

# Groups sharing a prefix token are split into blocks of about this size to spread pairing over tasks.
_GROUPS_PER_BLOCK = 64


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link near duplicates and return each row's id, `n_shingles`, `component_id` and `n_links`.

    Text is split on ASCII whitespace, with A-Z lowercased. Each text is represented by its set of
    shingles, or by a single shingle if it has fewer than `shingle_words` words. Two rows are linked
    if their Jaccard similarity is at least `min_percent` percent. `n_links` counts direct
    neighbours, and `component_id` is the smallest id in the connected component.

    Texts that are null or have no words produce an empty set and are never linked; long texts are
    not truncated. Duplicate rows are linked to each other and each produce an output row. Rows
    that share only an id are separate documents. `component_id` is null only if all ids in the
    component are null. Empty input gives empty output, and other columns are ignored.
    """
    return _compute_jaccard_components(
        docs, shingle_words, min_percent, id_column, text
    ).select(
        F.col("key.id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("keeper.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per `jaccard_join` component, preserving all columns.

    Rows without words are never linked, so they are all kept.
    """
    linked_docs = _compute_jaccard_components(
        docs, shingle_words, min_percent, id_column, text
    ).filter(F.col("n_links") > 0)
    is_canonical = F.col("key") == F.col("keeper")
    key_counts = linked_docs.groupBy("key", is_canonical.alias("stays")).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    keyed_docs = docs.select(
        row_key(id_column, text).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = skew_aware_join(
        keyed_docs, duplicate_keys.select("key"), ["key"], "left_anti"
    )
    duplicate_canonical_keys = duplicate_keys.filter("stays").select("key")
    if not duplicate_canonical_keys.isEmpty():
        exact_duplicates = skew_aware_join(
            keyed_docs, duplicate_canonical_keys, ["key"], "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _compute_jaccard_components(
    docs: DataFrame, width: int, min_percent: int, id_column: str, text: str
) -> DataFrame:
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the percentage must be 1 to 100"
        )
    texts = docs.select(
        row_key(id_column, text).alias("key"), F.col(text).cast("string").alias("text")
    )
    set_metadata = texts.mapInArrow(
        partial(
            token_groups.describe_sets,
            width,
            1 - min_percent / 100 + _EXTRA_PROBE_FRACTION,
        ),
        f"key {get_column_type(texts, 'key')}, size bigint, fingerprint binary,"
        " sketch array<bigint>, probes array<bigint>",
    )
    rows = materialize(set_metadata.withColumn("node", F.monotonically_increasing_id()))
    distinct_sets = materialize(group_by_fingerprint(rows, "size", "sketch"))
    groups = _build_groups(
        _filter_candidate_sets(rows, distinct_sets, min_percent), texts, width
    )
    summaries = _build_comparison_inputs(groups, min_percent).mapInArrow(
        partial(token_groups.open_groups, min_percent), TILE_SUMMARY_SCHEMA
    )
    return resolve_links(
        rows.select("key", "size", "fingerprint"), distinct_sets, summaries
    )


def _filter_candidate_sets(
    rows: DataFrame, distinct_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Prune sets that can't meet the threshold because too many probed tokens are unique to them."""
    unshared_token_counts = (
        rows.select("node", F.explode("probes").alias("token"))
        .groupBy("token")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    candidates = distinct_sets.join(unshared_token_counts, "node", "left").filter(
        100 * max_overlap >= min_percent * F.col("size")
    )
    return materialize(candidates.select("node", "first", "copies", "size", "sketch"))


def _build_groups(candidates: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Bucket the sets by grouping token and split oversized buckets evenly."""
    sketch_tokens = candidates.select("node", F.explode("sketch").alias("token"))
    token_counts = materialize(sketch_tokens.groupBy("token").count())
    grouping_tokens = (
        join_with_key_counts(sketch_tokens, token_counts, "token", "count")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("votes"))
        .select("node", _select_grouping_token(F.col("votes")).alias("leader"))
    )
    bucketed_sets = materialize(candidates.drop("sketch").join(grouping_tokens, "node"))
    effective_size = F.greatest("size", F.lit(GROUP_TOKENS // GROUP_MEMBERS))
    buckets = bucketed_sets.groupBy("leader").agg(
        F.ceil(F.sum(effective_size) / GROUP_TOKENS).alias("parts")
    )
    members = join_with_key_counts(
        bucketed_sets, materialize(buckets), "leader", "parts"
    ).select(
        F.col("first").alias("key"),
        "node",
        "copies",
        "leader",
        F.pmod(F.xxhash64("first"), "parts").alias("part"),
    )
    groups = apply_per_group(
        materialize_and_join(texts, members, ["key"], spread_by=["key"])
        .drop("key")
        .distinct(),
        ["leader", "part"],
        partial(token_groups.build_group, width),
        f"group bigint, {token_groups.GROUP_SCHEMA}",
    )
    content = F.struct("nodes", "copies", "sets", "tokens")
    return materialize(groups.select("group", content.alias("content")))


def _select_grouping_token(token_counts: Column) -> Column:
    """Select the smallest sketch token with a frequency within a factor of two of the sketch's median.

    Using the overall minimum would separate near duplicates when an edit introduced that token,
    and would group unrelated texts when it came from shared boilerplate.
    """
    median_count = F.get(token_counts, F.floor(F.size(token_counts) / 2).cast("int"))[
        "count"
    ]
    typical_tokens = F.filter(
        token_counts,
        lambda entry: entry["count"].between(median_count / 2, median_count * 2),
    )
    return F.array_min(typical_tokens["token"])


def _build_prefix_postings(groups: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per candidate `group` and rare prefix token, with its members' size range."""
    group_tokens = groups.select("group", F.explode("content.tokens").alias("token"))
    token_counts = materialize(
        group_tokens.groupBy("token").count().filter(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    shared_tokens = join_with_key_counts(group_tokens, token_counts, "token", "count")
    prefixes = groups.join(
        shared_tokens.groupBy("group").agg(rarest_first.alias("shared")), "group"
    ).mapInArrow(
        partial(token_groups.group_prefixes, min_percent),
        "group bigint, smallest bigint, largest bigint, prefix array<bigint>",
    )
    return materialize(prefixes).withColumn("token", F.explode("prefix")).drop("prefix")


def _find_candidate_group_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return the group pairs with compatible member sizes and enough shared prefix tokens."""
    token_counts = materialize(
        postings.groupBy("token").count().filter(F.col("count") > 1)
    )
    postings = join_with_key_counts(postings, token_counts, "token", "count")
    n_blocks = F.ceil(F.col("count") / _GROUPS_PER_BLOCK)
    group_info = F.struct("group", "smallest", "largest")
    assigned_block = F.pmod(F.xxhash64("group"), n_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), n_blocks - 1))
    scaled_min_overlap = min_percent * F.greatest("a.smallest", "b.smallest")
    return (
        postings.select("token", assigned_block.alias("block"), group_info.alias("a"))
        .join(
            postings.select("token", all_blocks.alias("block"), group_info.alias("b")),
            ["token", "block"],
        )
        .filter(F.col("a.group") < F.col("b.group"))
        .filter(100 * F.least("a.largest", "b.largest") >= scaled_min_overlap)
        .withColumns(
            {
                "a_group": F.col("a.group"),
                "b_group": F.col("b.group"),
                "needed": scaled_min_overlap,
            }
        )
        .groupBy("a_group", "b_group", "needed")
        .count()
        .filter(
            100 * F.col("count")
            >= F.least("needed", F.lit(100 * token_groups.PREFIX_HITS))
        )
    )


def _build_comparison_inputs(groups: DataFrame, min_percent: int) -> DataFrame:
    """Return the contents of each candidate group pair and of each group with multiple sets."""
    cross_group = (
        _find_candidate_group_pairs(
            _build_prefix_postings(groups, min_percent), min_percent
        )
        .join(groups.toDF("a_group", "one"), "a_group")
        .join(groups.toDF("b_group", "other"), "b_group")
    )
    within_group = groups.filter(F.size("content.nodes") > 1).select(
        F.col("content").alias("one")
    )
    return cross_group.select("one", "other").unionByName(
        within_group, allowMissingColumns=True
    )
