"""Test the point-in-time blocklist join against a per-capture replay of the change log."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import assert_same_rows, evaluate, create_df, values
from wardledger.llm.url_filters import (
    filter_captures,
    host_of,
    build_validity_intervals,
)

CHANGES_SCHEMA = "entry string, category string, action string, listed_at timestamp"
CAPTURES_SCHEMA = "number int, url string, fetched_at timestamp"
ACTIONS = ["remove", "allow", "block"]


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def replay_changes(changes, url: str, as_of: datetime) -> tuple:
    state = {}
    for entry, category, action, ts in sorted(
        changes, key=lambda c: (c[3], ACTIONS.index(c[2]))
    ):
        if ts <= as_of:
            state[entry, category] = action, ts
    host, *path = url.split("/")
    matches = [(0, 0, False, None, None, None)]
    for (entry, category), (action, valid_from) in state.items():
        entry_host, *entry_path = entry.split("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{entry_host}")
            and path[: len(entry_path)] == entry_path
        ):
            matches.append(
                (
                    len(entry_host),
                    len(entry_path),
                    action == "block",
                    entry,
                    category,
                    valid_from,
                )
            )
    return max(matches)[2:]


@pytest.mark.parametrize("large", [False, True])
def test_filter_matches_change_log_replay(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(16)
    hosts = ["a.example", "x.a.example", "y.x.a.example", "xa.example", "b.example"]
    urls = [host + path for host in hosts for path in ("", "", "/p", "/p/q", "/pq")]
    changes = [
        (
            rng.choice(urls),
            rng.choice("st"),
            rng.choice(ACTIONS),
            timestamp_at_hour(rng.randrange(120)),
        )
        for _ in range(150)
    ]
    changes += [
        ("b.example", "s", ACTIONS[i % 3], timestamp_at_hour(i // 2))
        for i in range(150)
    ]
    captures = [
        (i, rng.choice(urls), timestamp_at_hour(rng.randrange(-5, 130)))
        for i in range(600)
    ]
    capture_rows = [(i, f"https://{url}?a=/p#b", ts) for i, url, ts in captures]
    result_df = filter_captures(
        create_df(spark, CAPTURES_SCHEMA, capture_rows),
        create_df(spark, CHANGES_SCHEMA, changes * 2),
    )
    assert_same_rows(
        result_df.select(
            "number", "blocked", "entry", "category", "valid_from"
        ).collect(),
        [(i, *replay_changes(changes, url, ts)) for i, url, ts in captures],
    )


def test_changes_become_half_open_intervals(spark):
    log = [
        ("block", 0),
        ("remove", 1),
        ("Allow ", 30),
        ("remove", 99),
        ("block", 99),
        ("x", 5),
    ]
    changes = [
        ("*.A.example/p/", None, action, timestamp_at_hour(hour))
        for action, hour in log
    ]
    changes += [
        (None, "s", "block", timestamp_at_hour(0)),
        ("b", "s", None, timestamp_at_hour(0)),
        ("b", "s", "block", None),
    ]
    intervals = [
        ("block", timestamp_at_hour(0), timestamp_at_hour(1)),
        ("allow", timestamp_at_hour(30), timestamp_at_hour(99)),
        ("block", timestamp_at_hour(99), None),
    ]
    actual = build_validity_intervals(
        create_df(spark, CHANGES_SCHEMA, changes)
    ).collect()
    assert_same_rows(
        actual, [("a.example/p", None, *interval) for interval in intervals]
    )


def test_extracts_normalized_host(spark):
    cases = {
        " HTTP://user:x@WWW.A.example.:80/b@c": "www.a.example",
        "a.example:8080/x": "a.example",
        "//a.example?u=http://b.example": "a.example",
        "http://[::1]:80/": "[::1]",
        "http:///x": None,
        "": None,
        None: None,
    }
    assert evaluate(host_of, list(cases)) == list(cases.values())


def test_handles_edge_case_captures_column_collisions_and_empty_tables(spark):
    entries = "a.example/bad", "3.4", "1.2.3.5"
    changes_df = create_df(
        spark,
        CHANGES_SCHEMA,
        [(entry, "s", "block", timestamp_at_hour(0)) for entry in entries],
    )
    cases = [
        (None, timestamp_at_hour(1), False),
        ("http://a.example/bad", None, False),
        ("http://a.example//%62ad/", timestamp_at_hour(1), True),
        ("http://a.example/bad/100%", timestamp_at_hour(1), True),
        ("http://1.2.3.4/", timestamp_at_hour(1), False),
        ("http://1.2.3.5/", timestamp_at_hour(1), True),
        (
            "http://" + "x." * 20_000 + "a.example/bad" + "/y" * 20_000,
            timestamp_at_hour(1),
            True,
        ),
    ] * 2
    rows = [(i, url, ts, 5, 6, 7) for i, (url, ts, _) in enumerate(cases)]
    captures_df = create_df(
        spark, f"{CAPTURES_SCHEMA}, entry int, row int, capture int", rows
    )
    actual = values(
        filter_captures(captures_df, changes_df), "number", "blocked", "row", "capture"
    )
    assert actual == [(i, case[2], 6, 7) for i, case in enumerate(cases)]
    assert values(filter_captures(captures_df, changes_df.limit(0)), "blocked") == [
        False
    ] * len(cases)
    assert filter_captures(captures_df.limit(0), changes_df).collect() == []
