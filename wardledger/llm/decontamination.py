"""Detect benchmark contamination with a prefix-filtered set join, using only Spark built-ins.

Each benchmark item is split into sliding word windows, and each window is represented by its
positional shingles. A document span that matches a window with at most k mismatched words misses
at most k * `width` of these shingles, so it must contain one of any k * `width` + 1 of them. Only
that many, the rarest in the corpus, are used as join keys. Each join match gives a candidate
position for the window, which is verified word by word if it is within the document's bounds.

Documents are scanned but never shuffled. Only rows for the positions of rare shingles are shuffled.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm.corpus import row_key
from wardledger.operators.joins import skew_aware_join
from wardledger.session import materialize

WINDOW_WORDS = 10

# Java regex uses a lookup table for single characters, which is twice as fast as testing ranges.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)
_SHINGLE_WORDS = 3

# Document shingles are prefiltered on this many bits of their hash, which caps the broadcast
# table at 2 ** 22 values regardless of the benchmark size.
_PREFILTER_BITS = 22


def tokenize_words(column: str) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    text = _text_or_empty(column)
    # `lower` is much faster, but would also change non-ASCII letters.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    wrong_words: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, `n_words`, `n_hit`, `items` and `contaminated` for each row of `docs`.

    `benchmark` must have the columns `item_id` and `text`. A window is `window_words` consecutive
    words of an item, or the whole item if it is shorter. It matches a document span if at most
    `wrong_words` words differ and at least one is equal. `n_hit` counts the words covered by any
    match, and `items` lists the distinct ids of the matched items in ascending order.

    Null and empty texts in either input have no words, and long texts are not truncated. Rows with
    a null or duplicate id are each evaluated on their own text. Duplicate items count once; an
    item with a null id contributes to `n_hit` but not to `items`. If the benchmark is empty, no
    document is flagged. Other columns are ignored.
    """
    key = row_key(id_column, text).alias("key")
    tokenized_docs = docs.select(key, tokenize_words(text).alias("words"))
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    occurrences = materialize(_find_occurrences(tokenized_docs, windows, wrong_words))
    match_stats = materialize(
        _count_matched_words(occurrences).join(
            _aggregate_matched_items(occurrences, windows), "key"
        )
    )
    n_words = F.regexp_count(_text_or_empty(text), F.lit(_WORD_PATTERN)).cast("bigint")
    word_counts = docs.select(key, n_words.alias("n_words"))
    return word_counts.join(match_stats, "key", "left").select(
        F.col("key.id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
        F.isnotnull("n_hit").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    wrong_words: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    key = row_key(id_column, text).alias("key")
    tokenized_docs = docs.select(key, tokenize_words(text).alias("words"))
    occurrences = _find_occurrences(
        tokenized_docs,
        materialize(_build_benchmark_windows(benchmark, window_words)),
        wrong_words,
    )
    contaminated_keys = materialize(occurrences.select("key").distinct())
    keyed_docs = docs.select(key, F.struct("*").alias("row"))
    return skew_aware_join(keyed_docs, contaminated_keys, ["key"], "left_anti").select(
        "row.*"
    )


def _text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's sliding windows, with the words in `wanted` and their hash in `window`."""
    items = benchmark.select("item_id", tokenize_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window_tokens = F.slice("words", "first", window_words)
    return items.withColumn("first", F.explode(start_positions)).select(
        "item_id",
        F.unhex(F.sha2(F.array_join(window_tokens, " "), 256)).alias("window"),
        window_tokens.alias("wanted"),
    )


def _find_occurrences(
    tokenized_docs: DataFrame, windows: DataFrame, wrong_words: int
) -> DataFrame:
    """Return the document `key`, `window` id, `start` and `end` of each window match."""
    window_shingles = materialize(_build_window_shingles(windows, wrong_words))
    widths, max_window_size = window_shingles.agg(
        F.collect_set("width"), F.max(F.size("wanted"))
    ).first()
    widths = sorted(widths or [1])
    max_window_size = max_window_size or 1
    doc_shingles = _build_document_shingles(tokenized_docs, widths)
    prefixes = materialize(_select_prefix_shingles(window_shingles, doc_shingles))

    # Any window with a shingle at this position lies within this slice of the document.
    context_start = F.greatest(F.col("place") - (max_window_size - 1), F.lit(0))
    contexts = _prefilter_shingles(doc_shingles, prefixes).select(
        "key",
        "shingle",
        "place",
        F.size("words").alias("n_words"),
        context_start.alias("origin"),
        F.slice("words", context_start + 1, 2 * max_window_size - 1).alias("around"),
    )
    candidates = skew_aware_join(
        contexts, prefixes, ["shingle"], spread_by=["key", "place"]
    )

    window_size = F.size("wanted")
    start = F.col("place") - F.col("offset")
    is_long_enough = F.col("n_words") >= window_size
    is_in_bounds = (start >= 0) & (start + window_size <= F.col("n_words"))
    span = F.slice("around", start - F.col("origin") + 1, window_size)
    mismatches = F.array_remove(F.zip_with(span, "wanted", lambda a, b: a != b), False)
    is_match = F.when(
        is_long_enough & is_in_bounds, F.size(mismatches) <= F.col("allowed")
    )
    return candidates.filter(is_match).select(
        "key", "window", start.alias("start"), (start + window_size).alias("end")
    )


def _hash_shingle(words_column: str, position: Column, width: Column | int) -> Column:
    """Hash `width` words from `position`. Collisions only add candidates, which are verified later."""
    shingle_words = (
        F.when(F.lit(width) > offset, F.get(words_column, position + offset))
        for offset in range(_SHINGLE_WORDS)
    )
    return F.xxhash64(*shingle_words)


def _build_window_shingles(windows: DataFrame, wrong_words: int) -> DataFrame:
    """Shingle each distinct window at a width where `allowed` mismatches leave one shingle intact."""
    window_size = F.size("wanted")
    max_mismatches = F.least(F.lit(wrong_words), window_size - 1)
    width = F.least(
        F.lit(_SHINGLE_WORDS), F.floor(window_size / (max_mismatches + 1)).cast("int")
    )
    return (
        windows.select("window", "wanted")
        .distinct()
        .withColumns({"allowed": max_mismatches, "width": width})
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), window_size - F.col("width")))
        )
        .withColumn("shingle", _hash_shingle("wanted", F.col("offset"), F.col("width")))
    )


def _build_document_shingles(tokenized_docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per document, word position and width, with the shingle starting there."""
    # Spark infers a filter before a non-outer explode, which would tokenize the text twice.
    positions = tokenized_docs.select(
        "key", "words", F.posexplode_outer("words").alias("place", "word")
    )
    hashes = [_hash_shingle("words", F.col("place"), width) for width in widths]
    shingle = F.explode_outer(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
    return positions.select("key", "words", "place", shingle.alias("shingle"))


def _prefilter_shingles(
    doc_shingles: DataFrame, target_shingles: DataFrame
) -> DataFrame:
    """Keep shingles that may be in `target_shingles`, with few false positives and no false negatives."""
    hash_prefix = F.shiftrightunsigned("shingle", 64 - _PREFILTER_BITS)
    target_hash_prefixes = F.broadcast(
        target_shingles.select(hash_prefix.alias("bits")).distinct()
    )
    return doc_shingles.join(
        target_hash_prefixes, hash_prefix == F.col("bits"), "left_semi"
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Select enough of each window's rarest shingles that every match contains at least one.

    Shingles absent from the corpus count towards the prefix length but are not returned.
    """
    corpus_counts = (
        _prefilter_shingles(doc_shingles, window_shingles)
        .groupBy("shingle")
        .agg(F.count("*").alias("uses"))
    )
    window_counts = window_shingles.groupBy("shingle").agg(
        F.count("*").alias("sharers")
    )
    # The product is the number of candidates that joining on the shingle would produce.
    shingle_costs = corpus_counts.join(window_counts, "shingle").select(
        "shingle", (F.col("uses").cast("double") * F.col("sharers")).alias("cost")
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("cost"), "offset"
    )
    return (
        skew_aware_join(
            window_shingles, materialize(shingle_costs), ["shingle"], "left"
        )
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(
            (F.col("rank") <= F.col("allowed") * F.col("width") + 1)
            & F.isnotnull("cost")
        )
        .select("shingle", "window", "wanted", "offset", "allowed")
    )


def _count_matched_words(occurrences: DataFrame) -> DataFrame:
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = F.col("end") - F.greatest(
        "start", F.max("end").over(preceding_rows)
    )
    spans = occurrences.groupBy("key", "start").agg(F.max("end").alias("end"))
    return (
        spans.withColumn("new_words", F.greatest(new_word_count, F.lit(0)))
        .groupBy("key")
        .agg(F.sum("new_words").alias("n_hit"))
    )


def _aggregate_matched_items(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    matched_windows = occurrences.select("key", "window").distinct()
    window_items = windows.select("window", "item_id").distinct()
    return (
        skew_aware_join(matched_windows, window_items, ["window"], spread_by=["key"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
