"""Tests for the generic operators, compared with brute-force results on heavily skewed inputs."""

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    august,
    edit_distance,
    create_df,
    plan,
    values,
)
from wardledger.operators import dedup, joins, numbering, rules, similarity, timelines
from wardledger.operators.balancing import repartition_for_write, repartition_if_small
from wardledger.operators.components import connected_components
from wardledger.operators.file_contents import find_duplicate_files
from wardledger.operators.similarity import find_similar_texts

NOON = datetime(2025, 8, 10, 12, tzinfo=UTC)


def test_rules_use_three_valued_logic_and_first_failure_sets_reject_reason(spark):
    cases = [(1, True, True), (2, False, False), (3, None, False), (4, None, True)]
    df = create_df(spark, "id int, a boolean, b boolean", cases)
    validation_rules = [
        rules.Rule("not_a", F.col("a")),
        rules.Rule("not_b", F.col("b")),
    ]
    assert values(rules.keep_valid(df, validation_rules), "id") == [1]
    rejected_df = rules.reject_with_reason(df, validation_rules)
    assert values(rejected_df, "id", "reject_reason") == [(2, "not_a"), (3, "not_b")]
    flagged_rows = values(
        rules.flag_violations(df, validation_rules),
        "id",
        "not_a",
        "not_b",
        "violations",
    )
    assert flagged_rows == [(2, True, True, 2), (3, None, True, 1), (4, None, False, 0)]


def test_dedup_keeps_first_last_or_top_n_rows_per_key(spark):
    cases = [("a", 1, "y"), ("a", 2, "x"), ("a", None, "z"), (None, 5, None)]
    df = create_df(spark, "key string, rank int, text string", cases)
    assert_same_rows(dedup.first_per_key(df, ["key"], ["rank"]).collect(), cases[2:])
    assert_same_rows(dedup.last_per_key(df, ["key"], ["rank"]).collect(), cases[1::2])
    top_df = dedup.top_per_key(df, ["key"], ["text"], 2)
    assert values(top_df, "text", "position") == [(None, 1), ("x", 1), ("y", 2)]


def test_filter_new_dates_excludes_null_dates(spark):
    source_df = create_df(
        spark, "day date", [(august(1),), (august(2),), (august(2),), (None,)]
    )
    target_df = create_df(spark, "day date", [(august(1),), (august(3),)])
    assert values(joins.filter_new_dates(source_df, target_df, "day"), "day") == [
        august(2),
        august(2),
    ]


def test_filter_new_dates_handles_many_non_contiguous_loaded_dates(spark):
    days = [(date.min + timedelta(days=offset),) for offset in range(100)]
    source_df, target_df = (
        create_df(spark, "day date", rows) for rows in (days, days[::2])
    )
    new_df = joins.filter_new_dates(source_df, target_df, "day")
    assert new_df.toArrow().sort_by("day")["day"].to_pylist() == [
        day for (day,) in days[1::2]
    ]


def test_existing_null_key_is_new_only_without_null_safe_equality(spark):
    source_df = create_df(spark, "a int, b int", [(1, 1), (1, None), (2, 1)])
    target_df = source_df.filter("a = 1")
    assert values(joins.with_new_keys(source_df, target_df, "ab"), "a", "b") == [(2, 1)]
    null_unsafe_df = joins.with_new_keys(source_df, target_df, "ab", null_safe=False)
    assert values(null_unsafe_df, "a", "b") == [(1, None), (2, 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("limit", "is_broadcast"), [(100_000, True), (100, False)])
def test_skew_aware_join_matches_standard_join(
    spark, monkeypatch, how, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    left_df = create_df(
        spark, "key int", zip([7] * 300 + [None] * 200 + [-1] * 200 + list(range(400)))
    )
    right_df = create_df(
        spark, "key bigint, n int", zip([7, None, *range(0, 500, 7)], range(100))
    )
    joined_df = joins.skew_aware_join(left_df, right_df, ["key"], how)
    assert ("BroadcastHashJoin" in plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key", how).collect())


@pytest.mark.parametrize(
    ("keys", "is_broadcast"), [(0, True), (10, True), (100, False)]
)
def test_materialized_side_is_broadcast_only_if_small(
    spark, as_if_large, monkeypatch, keys, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    left_df = create_df(
        spark, "key int", zip([7] * 300 + [None] * 20 + list(range(200)))
    )
    right_df = left_df.filter(F.col("key") < keys).groupBy("key").count()
    joined_df = joins.materialize_and_join(left_df, right_df, ["key"], "left")
    assert ("BroadcastHashJoin" in plan(joined_df)) == is_broadcast
    assert_same_rows(
        joined_df.collect(), left_df.join(right_df, "key", "left").collect()
    )


def test_skew_aware_join_distributes_identical_rows_across_tasks(spark, as_if_large):
    duplicates_df = spark.range(8000, numPartitions=16).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = joins.skew_aware_join(
        duplicates_df, duplicates_df.groupBy("key").count(), ["key"]
    )
    rows_per_task = Counter(
        values(joined_df.withColumn("task", F.spark_partition_id()), "task")
    )
    assert rows_per_task.total() == 8000 and max(rows_per_task.values()) <= 4000


def test_skew_aware_join_distributes_hot_key_from_single_partition(spark, as_if_large):
    df = (
        spark.range(32_000, numPartitions=4)
        .filter("id < 8000")
        .selectExpr("id", "0 * id AS key")
    )
    joined_df = joins.skew_aware_join(df, df.groupBy("key").count(), ["key"])
    rows_per_task = Counter(
        values(joined_df.withColumn("task", F.spark_partition_id()), "task")
    )
    assert rows_per_task.total() == 8000 and max(rows_per_task.values()) <= 4500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_key_counts_matches_standard_join(spark, as_if_large, how):
    df = create_df(
        spark, "key int", zip([7] * 300 + [None] * 20 + [-1] * 200 + list(range(400)))
    )
    key_counts_df = df.filter("key < 300").groupBy("key").count()
    joined_df = joins.join_with_key_counts(df, key_counts_df, "key", "count", how)
    assert_same_rows(joined_df.collect(), df.join(key_counts_df, "key", how).collect())


def test_global_index_follows_sort_order_across_partitions(spark, as_if_large):
    indexed_df = numbering.with_global_index(spark.range(500), "place", F.desc("id"))
    assert values(indexed_df, "id", "place") == [(i, 499 - i) for i in range(500)]


def test_repartitions_only_small_inputs_and_rebalances_only_large_inputs(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**10)
    assert "Exchange" in plan(repartition_if_small(small_df))
    assert "Exchange" not in plan(repartition_if_small(large_df))
    assert "REBALANCE" not in plan(repartition_for_write(small_df, "id"))
    assert "REBALANCE" in plan(repartition_for_write(large_df, "id"))


def test_running_total_accumulates_across_blocks(spark, as_if_large):
    rng = random.Random(1)
    running_totals = Counter()
    expected = []
    for position in range(600):
        group = rng.choice("aaaabc")
        amount = rng.randint(0, 3)
        running_totals[group] += amount
        expected.append(
            (group, position // 50, position, amount, running_totals[group])
        )
    shuffled_rows = [row[:4] for row in rng.sample(expected, len(expected))]
    df = create_df(
        spark, "g string, block int, position int, amount int", shuffled_rows
    )
    result_df = numbering.running_total(
        df, "total", F.col("amount"), "g", "block", "position"
    )
    assert_same_rows(result_df.collect(), expected)


def test_new_session_starts_only_when_gap_is_exceeded(spark, as_if_large):
    rng = random.Random(2)
    gap = timedelta(minutes=30)
    expected = []
    intervals = [timedelta(0), gap / 7, gap, gap + timedelta(microseconds=1), gap * 3]
    for key, num_events in (("hot", 300), ("cold", 5)):
        event_time = session_start = NOON
        for _ in range(num_events):
            expected.append((key, event_time, session_start))
            interval = rng.choice(intervals)
            event_time += interval
            session_start = event_time if interval > gap else session_start
    events_df = create_df(
        spark, "key string, at timestamp", [row[:2] for row in expected]
    )
    assert_same_rows(
        timelines.with_session_start(events_df, "key", "at", gap).collect(), expected
    )


def test_find_next_timestamps_handles_exact_distant_and_missing_matches(
    spark, as_if_large
):
    rng = random.Random(3)
    timestamps = [NOON + timedelta(minutes=10 * step) for step in range(200)]
    candidates = rng.choices(timestamps[:150], k=25)
    events_df, candidates_df = (
        create_df(spark, "at timestamp", zip(times))
        for times in (timestamps * 2, candidates)
    )
    expected = [
        (
            ts,
            min(
                (candidate for candidate in candidates if candidate >= ts), default=None
            ),
        )
        for ts in timestamps
    ]
    assert_same_rows(
        timelines.find_next_timestamps(events_df, candidates_df, "next").collect(),
        expected,
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(4)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((1100, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randint(2000, 2200), rng.randint(2000, 2200)) for _ in range(100)
    ] * 2
    component_by_node: dict[int, set[int]] = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges)).collect(),
        expected,
    )


def test_duplicate_files_require_same_lines_in_same_order(spark):
    contents = {
        "first": {1: "a", 2: "b", 3: "a"},
        "with gaps": {7: "a", 250_000: "b", 900_000: "a"},
        "reordered": {1: "a", 2: "a", 3: "b"},
        "shorter": {1: "a", 2: "b"},
        "cut elsewhere": {1: "ab", 2: "a"},
    }
    rows = [
        (key, *numbered_line)
        for key, lines in contents.items()
        for numbered_line in lines.items()
    ]
    lines_df = create_df(
        spark, "source_key string, line_no bigint, line_text string", rows
    )
    groups_df = (
        find_duplicate_files(lines_df)
        .groupBy("content")
        .agg(F.collect_set("source_key"))
    )
    duplicate_groups = [
        sorted(keys) for _, keys in groups_df.collect() if len(keys) > 1
    ]
    assert duplicate_groups == [["first", "with gaps"]]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_find_similar_texts_returns_all_matches_in_skewed_group(spark, max_edits):
    rng = random.Random(5)

    def generate_word(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    texts = [
        ("hot", f"{generate_word('abcdefgh', 5)} general hospital") for _ in range(200)
    ]
    texts += [("hot", generate_word("ab\N{HERB}", 6)) for _ in range(200)]
    texts += [
        (
            "hot",
            f"st. \N{HERB} {generate_word('abc', 6)} on a hill{generate_word('s', 1)}",
        )
        for _ in range(200)
    ]
    texts += [
        ("hot", f"{generate_word('ab', 3)}ababababab{generate_word('ab', 4)}")
        for _ in range(200)
    ]
    texts += [("cold", text) for _, text in texts[::20]]
    rows = [(key, *pair) for key, pair in enumerate(texts)]
    expected = [
        (a[0], b[0], a[1], distance)
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
        and (distance := edit_distance(a[2], b[2], max_edits)) is not None
    ]
    df = create_df(spark, "id int, town string, name string", rows)
    assert_same_rows(
        find_similar_texts(df, "id", "town", "name", max_edits).collect(), expected
    )


def test_long_common_prefix_and_suffix_do_not_cause_row_explosion(spark, monkeypatch):
    def materialize_and_check_size(df, materialize=similarity.materialize):
        df = materialize(df)
        assert df.count() < 300 * 50
        return df

    monkeypatch.setattr(similarity, "materialize", materialize_and_check_size)
    common_text = F.lit(" / ".join(f"annex {i}" for i in range(50)))
    name = F.concat(common_text, F.md5(F.hex("id")), common_text)
    names_df = spark.range(300).withColumns({"town": F.lit("one"), "name": name})
    assert find_similar_texts(names_df, "id", "town", "name", 2).isEmpty()
