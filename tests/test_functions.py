"""Tests for the column functions, compared with Python equivalents where available."""

import csv
import io
import re
from datetime import UTC, date, datetime
from itertools import product

import pytest

from tests.support import TODAY, evaluate
from wardledger.functions import arrays, dates, file_keys, text

pytestmark = pytest.mark.usefixtures("spark")


def parse_date_or_none(pattern: str, value: str) -> date | None:
    try:
        return date(*map(int, re.fullmatch(pattern, value, re.ASCII).groups()))
    except (AttributeError, ValueError):
        return None


def generate_date_like_strings() -> list[str]:
    parts = product(
        ["", " ", "\xa0", "+", "\x01"],
        ["2024", "2025", "0000", "0001", "1582", "9999", "25", "12025"],
        ["-", ""],
        ["2", "02", "10", "13", "00", ""],
        ["1", "10", "29", "32", "00", "001", ""],
        ["", "\n", "T10:00", " or so"],
    )
    return [
        f"{prefix}{year}{sep}{month}{sep}{day}{suffix}"
        for prefix, year, sep, month, day, suffix in parts
    ]


def test_strip_matches_python_for_unicode_characters():
    characters = [chr(code) for code in range(0x3100)] + ["\N{HERB}"]
    texts = [
        template.format(c)
        for c in characters
        for template in ("{0}", "{0}a", "a{0}", "a{0}b")
    ]
    assert evaluate(text.strip, [*texts, "", None]) == [
        *map(str.strip, texts),
        "",
        None,
    ]


def test_upper_key_and_blank_to_null_normalize_strings():
    texts = ["\tfac7 ", "\xa0", None]
    assert evaluate(text.upper_key, texts) == ["FAC7", "", None]
    assert evaluate(text.blank_to_null, texts) == ["fac7", None, None]


def test_whole_number_accepts_only_sign_and_digits_within_int64_range():
    valid = ["0", "007", "-5", "+5", str(2**63 - 1), str(-(2**63))]
    invalid = ["", " 5", "5\n", "5.0", "1e3", "5L", "1_000", "\N{FULLWIDTH DIGIT ONE}"]
    invalid += [str(2**63), None]
    assert evaluate(text.whole_number, valid + invalid) == [*map(int, valid)] + [
        None
    ] * len(invalid)


def test_format_padded_label_does_not_truncate():
    actual = evaluate(
        lambda n: text.format_padded_label("FAC", n, 5),
        [7, 12345, 1234567, None],
        "bigint",
    )
    assert actual == ["FAC00007", "FAC12345", "FAC1234567", None]


def test_lookup_matches_exactly_and_handles_special_characters():
    mapping = {"MI": "Michigan", '"\\': "caf\xe9\n"}
    actual = evaluate(lambda code: text.lookup(code, mapping), [*mapping, "mi", None])
    assert actual == [*mapping.values(), None, None]
    assert evaluate(lambda code: text.lookup(code, {}), ["MI"]) == [None]


def test_format_csv_record_matches_csv_module():
    fields = [None, "", " a ", "a,b", 'a"b', "a\nb", "a\rb", "a\\b", "\xe9\t#"]
    pairs = [{"a": a, "b": b} for a, b in product(fields, repeat=2)]
    expected = io.StringIO()
    csv.DictWriter(expected, "ab").writerows(pairs)
    data_type = "struct<a: string, b: string>"
    actual = evaluate(
        lambda _: text.format_csv_record("value.a", "value.b"), pairs, data_type
    )
    assert "".join(f"{record}\r\n" for record in actual) == expected.getvalue()


def test_strict_date_accepts_only_complete_valid_dates():
    texts = generate_date_like_strings()
    expected = [
        parse_date_or_none(r"(\d{4})-(\d\d?)-(\d\d?)", value.strip()) for value in texts
    ]
    assert evaluate(dates.strict_date, [*texts, None]) == [*expected, None]


def test_leading_date_parses_first_ten_characters():
    texts = generate_date_like_strings()
    expected = [
        parse_date_or_none(r"(\d{4})-(\d\d)-(\d\d)", prefix)
        or parse_date_or_none(r"(\d{4})(\d\d)(\d\d)", prefix)
        for prefix in (value[:10] for value in texts)
    ]
    assert evaluate(dates.leading_date, [*texts, None]) == [*expected, None]


def test_within_days_bounds_are_inclusive():
    days = [date(2025, 8, 14), TODAY, date(2026, 2, 11), date(2026, 2, 12), None]
    actual = evaluate(lambda day: dates.within_days(day, TODAY, 180), days, "date")
    assert actual == [False, True, True, False, None]


def test_utc_date_ignores_session_time_zone():
    timestamps = [
        datetime(2025, 8, 10, tzinfo=UTC),
        datetime(2025, 8, 10, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert evaluate(dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_array_helpers_handle_nulls():
    inputs = [None, [], [None], ["b", " a", "a ", "", None, "B"]]
    data_type = "array<string>"
    assert evaluate(arrays.length_or_null, inputs, data_type) == [None, 0, 1, 6]
    assert evaluate(arrays.length_or_zero, inputs, data_type) == [0, 0, 1, 6]
    assert evaluate(arrays.first_element, inputs, data_type) == [None, None, None, "b"]
    assert evaluate(arrays.sorted_set, inputs, data_type) == [
        [],
        [],
        [],
        ["B", "a", "b"],
    ]


def test_file_key_helpers_classify_and_parse_keys():
    keys = [
        "batch/day/re/a.jsonl",
        "batch//a.jsonl.b.jsonl.gz",
        "batch/x/A.JSONL",
        "a.jsonl",
    ]
    assert evaluate(file_keys.is_trigger_file, keys) == [True, False, False, False]
    assert evaluate(file_keys.is_batch_file, keys) == [True, True, False, False]
    assert evaluate(file_keys.batch_segment, keys) == ["day", "", "x", ""]
    assert evaluate(file_keys.file_stem, keys) == ["a", "a.b", "A.JSONL", "a"]
    expected_folders = ["batch/day/re", "batch/", "batch/x", ""]
    assert evaluate(file_keys.parent_folder, keys) == expected_folders
